"""Build charts from Arrow batches of units and extract the output columns that a job needs.

For each word, a unit's `leaves` column holds the `word`, its candidate `tags` (cost and tag, in
ascending cost order) and an `unknown` flag. A reader returns the unit index of each output row,
along with the new columns.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from syntaxmill.chart.dense import fill_densely
from syntaxmill.chart.factoring import factor_grammar
from syntaxmill.chart.forest import NULL_NODE, Edges, build_forest
from syntaxmill.chart.grammar import INFINITE_COST, ChartGrammar
from syntaxmill.chart.sparse import ChartCapacityError, fill_sparsely
from syntaxmill.chart.table import (
    BitChart,
    Block,
    Chart,
    Workspace,
    cells_per_unit,
    is_run_start,
    select,
)
from syntaxmill.chart.writing import TreeTextBuffer

Reader = Callable[[Chart, pa.RecordBatch], tuple[np.ndarray, dict]]

# Bounds per-task memory regardless of partition size.
MAX_CELLS = 2**24
# Cells in a narrow chart use half the memory.
MAX_NARROW_CELLS = 2 * MAX_CELLS
MAX_BIT_CELLS = 32 * MAX_CELLS
# Dense and sparse fills produce the same cells. Above this many symbols, most are tails of rare
# rules and blocks hold few units, so the sparse fill is faster.
MAX_DENSE_SYMBOLS = 1500

EMPTY_TREE_COLUMNS = {
    "cost": pa.array([], pa.int64()),
    "bracket": pa.array([], pa.string()),
}


def _flatten_entries(
    units: pa.RecordBatch,
) -> tuple[pa.StructArray, np.ndarray, pa.StructArray]:
    words = units["leaves"].flatten()
    tags = words.field("tags")
    return words, pc.list_parent_indices(tags).to_numpy(), tags.flatten()


def _build_block(units: pa.RecordBatch, grammar: ChartGrammar) -> Block:
    lengths = units["leaves"].value_lengths().to_numpy().astype(np.int64)
    _, word_idx, entries = _flatten_entries(units)
    unit = np.arange(len(lengths)).repeat(lengths)[word_idx]
    tag = pc.index_in(entries.field("tag"), pa.array(grammar.symbols)).to_numpy()
    position = word_idx - (lengths.cumsum() - lengths)[unit]
    return Block(lengths, unit, position, tag, entries.field("cost").to_numpy())


def _batch_by_length(
    units: pa.RecordBatch, grammar: ChartGrammar, max_cells: int
) -> Iterator:
    """Batch units by length to limit padding, capping each chart at roughly `max_cells` cells."""
    lengths = units["leaves"].value_lengths().to_numpy()
    rows = np.argsort(-lengths, kind="stable")
    while len(rows):
        max_length = int(lengths[rows[0]])
        capacity = max_cells // cells_per_unit(grammar, max_length).sum() + 1
        size = min(capacity, np.count_nonzero(lengths[rows] >= 0.75 * max_length))
        yield units.take(rows[:size])
        rows = rows[size:]


def _fill_charts(
    blocks: Iterable[pa.RecordBatch], grammar: ChartGrammar, **options
) -> Iterator:
    """Yield each block with its filled chart, halving and retrying blocks that exceed capacity."""
    fill = fill_densely if len(grammar.symbols) <= MAX_DENSE_SYMBOLS else fill_sparsely
    for units in blocks:
        try:
            fill(chart := Chart(grammar, _build_block(units, grammar), **options))
        except ChartCapacityError:
            chart = None
        if chart is None:
            halves = np.array_split(np.arange(units.num_rows), 2)
            yield from _fill_charts(map(units.take, halves), grammar, **options)
        else:
            yield units, chart


def _build_output_batch(
    units: pa.RecordBatch, unit_idx: np.ndarray, columns: dict
) -> pa.RecordBatch:
    passthrough_cols = {
        name: units[name].take(unit_idx) for name in units.schema.names[:-1]
    }
    return pa.record_batch(passthrough_cols | columns)


def read_charts(
    batches: Iterable[pa.RecordBatch],
    grammar: ChartGrammar,
    reader: Reader,
    max_cells: int = MAX_CELLS,
    rough: bool = False,
    narrow: bool = False,
    workspace: Workspace | None = None,
) -> Iterator[pa.RecordBatch]:
    """Fill a chart per block of units and emit the reader's columns in place of `leaves`.

    If a `rough` or `narrow` chart may have lost all of a unit's trees, the unit is retried with a
    full chart.
    """
    options = {"rough": rough, "narrow": narrow, "workspace": workspace or Workspace()}
    for batch in batches:
        retry_batches = []
        blocks = _batch_by_length(batch, grammar, max_cells)
        for units, chart in _fill_charts(blocks, grammar, **options):
            unit_idx, columns = reader(chart, units)
            rows = _build_output_batch(units, unit_idx, columns)
            if (rough or narrow) and (needs_retry := chart.may_have_lost_trees()).any():
                rows = rows.filter(~needs_retry[unit_idx])
                retry_batches.append(units.filter(needs_retry))
            yield rows
        if retry_batches:
            yield from read_charts(
                [pa.concat_batches(retry_batches)], grammar, reader, max_cells
            )


def read_best_trees(
    batches: Iterable[pa.RecordBatch], grammar: ChartGrammar, rough: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield the output of `tree_or_tags`, computing costs only for parseable units.

    A bit chart identifies those units exactly, using 1/32 of the memory.
    """
    workspace = Workspace()
    for batch in filter(len, batches):
        n_words = pc.max(batch["leaves"].value_lengths()).as_py()
        # Skip factoring for rough charts, which round each rule's cost as a whole.
        batch_grammar = grammar if rough else factor_grammar(grammar, n_words)
        if len(batch_grammar.symbols) <= MAX_DENSE_SYMBOLS:
            parseable = []
            for units in _batch_by_length(batch, batch_grammar, MAX_BIT_CELLS):
                fill_densely(
                    chart := BitChart(
                        batch_grammar, _build_block(units, batch_grammar), workspace
                    )
                )
                parseable.append(units.filter(has_tree := chart.has_tree()))
                if len(unparsed := units.filter(~has_tree)):
                    yield _build_output_batch(
                        unparsed,
                        *_with_tag_fallback(
                            unparsed, np.empty(0, int), EMPTY_TREE_COLUMNS
                        ),
                    )
            batch = pa.concat_batches(parseable)
        yield from read_charts(
            [batch],
            batch_grammar,
            tree_or_tags,
            MAX_NARROW_CELLS,
            rough,
            narrow=True,
            workspace=workspace,
        )


def _format_tag_nodes(tags: pa.Array, words: pa.Array) -> pa.Array:
    """Format `(tag word)` nodes with a leading space, like every other serialized node here."""
    return pc.binary_join_element_wise(" (", tags, " ", words, ")", "")


def _run_starts(is_first: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each row."""
    return is_first.nonzero()[0][is_first.cumsum() - 1]


def _rank_level(
    edges: Edges,
    grammar: ChartGrammar,
    cost: np.ndarray,
    text: np.ndarray,
    buffer: TreeTextBuffer,
) -> None:
    """Populate `cost[node, rank]` and `text[node, rank]` for the parents of one level's edges."""
    (step, parent, left, right), k = edges, grammar.k
    cost, text = cost.ravel(), text.ravel()
    if k > 1:
        # A tree built from its children's i-th and j-th best trees ranks no better than i * j.
        i, j = np.nonzero(np.outer(range(1, k + 1), range(1, k + 1)) <= k)
        step = step.repeat(len(i))
        parent = parent.repeat(len(i))
        left = (k * left[:, None] + i).ravel()
        right = (k * right[:, None] + j).ravel()
    totals = grammar.cost[step] + cost[left] + cost[right]
    edge = np.flatnonzero(totals < INFINITE_COST)
    edge = edge[np.lexsort((totals[edge], parent[edge]))]

    # Serialize each node's top k trees, plus any that tie with them on cost.
    node_start = _run_starts(is_new_node := is_run_start(parent[edge]))
    tie_start = _run_starts(is_new_node | is_run_start(totals[edge]))
    rank = np.arange(len(edge)) - node_start
    edge, rank, tie_group = select(tie_start - node_start < k, edge, rank, tie_start)
    trees = buffer.join(step[edge], text[left[edge]], text[right[edge]])
    if (is_tied := np.bincount(tie_group)[tie_group] > 1).any():
        trees[is_tied] = buffer.sorted_within(tie_group[is_tied], trees[is_tied])

    edge, rank, trees = select(rank < k, edge, rank, trees)
    flat_idx = k * parent[edge] + rank
    cost[flat_idx], text[flat_idx] = totals[edge], trees


def best_trees(chart: Chart, units: pa.RecordBatch) -> tuple[np.ndarray, dict]:
    """Return the grammar's k best trees per unit, ordered by cost and then by serialized form.

    No serialized tree is a prefix of another, so a node's best trees are built from the best
    trees of its children.
    """
    forest = build_forest(chart, chart.grammar.k)
    buffer = TreeTextBuffer(chart.grammar)
    cost = np.full((forest.n_nodes, chart.grammar.k), INFINITE_COST)
    text = np.zeros_like(cost)
    words, word_idx, entries = _flatten_entries(units)
    used = forest.leaves.nonzero()[0]
    leaves = _format_tag_nodes(
        entries.field("tag").take(used), words.field("word").take(word_idx[used])
    )
    text[forest.leaves[used], 0] = buffer.add(leaves)
    cost[forest.leaves[used], 0], cost[NULL_NODE, 0] = chart.block.cost[used], 0
    for edges in forest.levels:
        _rank_level(edges, chart.grammar, cost, text, buffer)

    cost[NULL_NODE] = INFINITE_COST
    unit, rank = np.nonzero(cost[forest.roots] < INFINITE_COST)
    root = forest.roots[unit]
    return unit, {
        "rank": pa.array(rank + 1, pa.int32()),
        "cost": cost[root, rank],
        "gap": cost[root, rank] - cost[root, 0],
        "bracket": pc.ascii_ltrim(buffer.take(text[root, rank]), " ").cast(pa.string()),
    }


def _with_tag_fallback(
    units: pa.RecordBatch, parsed: np.ndarray, trees: dict
) -> tuple[np.ndarray, dict]:
    unit_idx = np.arange(units.num_rows)
    leaves = units["leaves"]
    tree_idx = pc.index_in(unit_idx, pa.array(parsed))
    brackets = trees["bracket"].take(tree_idx)
    if len(unparsed := leaves.filter(tree_idx.is_null())):
        words = unparsed.flatten()
        tags = pc.list_element(words.field("tags"), 0).field("tag")
        nodes = pa.ListArray.from_arrays(
            unparsed.offsets, _format_tag_nodes(tags, words.field("word"))
        )
        fallback_brackets = pc.ascii_ltrim(pc.binary_join(nodes, ""), " ")
        brackets = pc.replace_with_mask(brackets, tree_idx.is_null(), fallback_brackets)
    unknown = np.asarray(leaves.flatten().field("unknown"), int)
    return unit_idx, {
        "parsed": tree_idx.is_valid(),
        "cost": pc.take(trees["cost"], tree_idx),
        "bracket": brackets,
        "n_unknown": np.add.reduceat(unknown, leaves.offsets[:-1]),
    }


def tree_or_tags(chart: Chart, units: pa.RecordBatch) -> tuple[np.ndarray, dict]:
    """Return one row per unit: its best tree or, as a fallback, each word's lowest-cost tag."""
    return _with_tag_fallback(units, *best_trees(chart, units))


def span_costs(chart: Chart, units: pa.RecordBatch) -> tuple[np.ndarray, dict]:
    """Return the minimum cost of every label over every span.

    Rows are sorted by unit so that the long, repeated unit id compresses well.
    """
    parts = []
    for symbol in np.flatnonzero(chart.grammar.is_label):
        plane = chart.plane(symbol)
        widths, starts = np.indices(plane.shape[:2])
        widths, starts = np.nonzero((widths > 0) & (starts + widths <= chart.n_words))
        costs = plane[widths, starts]
        span, unit = np.nonzero(costs < chart.never)
        start = starts[span] - chart.padding[unit]
        parts.append(
            (unit, start, widths[span], np.full(len(unit), symbol), costs[span, unit])
        )
    columns = list(map(np.concatenate, zip(*parts)))
    order = np.argsort(
        columns[0].astype(np.min_scalar_type(chart.n_units)), stable=True
    )
    unit, start, width, symbol, cost = (column[order] for column in columns)
    return unit, {
        "start": pa.array(start, pa.int32()),
        "stop": pa.array(start + width, pa.int32()),
        "label": pa.array(chart.grammar.symbols).take(symbol),
        "cost": pa.array(cost, pa.int64()),
    }
