"""A thesaurus: for each content word, the words that are used in the most similar contexts.

Similarity is the weighted Jaccard index of two words' context counts. Each word class is sorted
several times, by frequency band and then by weighted min-hashes, and cut into blocks. Within a
block, similarities are exact, and a word's last neighbour there sets a floor. The word then visits
every other block whose totals leave room for a neighbour at or above that floor, so none is missed.

Nearly all words share some context, so the visits near the square of a class. They are therefore
never shuffled: each block is stored once, as one row, and tasks read the pairs that they compare.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    dense_rank,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    inline,
    lit,
    log,
    lower,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from syntaxmill.chart.table import expand_ranges, select
from syntaxmill.functions.binding import let, make_struct
from syntaxmill.model import DependencyRules, Grammar
from syntaxmill.operators import corpus, parsing
from syntaxmill.operators.skew import never_broadcast
from syntaxmill.scratch import stage
from syntaxmill.session import get_parallelism, register_modules_by_value

register_modules_by_value(sys.modules[__name__])

WORD_CLASSES = ("NN", "VB", "JJ", "RB")
ENTRY_KEY = ["word", "word_class"]
# Words whose frequencies differ by this factor are at most its inverse alike.
BAND_FACTOR = 4.0
HASHES_PER_ORDER = 3
PAIRS_PER_BATCH = 2**20
# A word takes a further seat in its block for so many contexts, which bounds a block's bytes.
CONTEXTS_PER_SLOT = 256
# A context that one in so many of a block's words have is added row by row, not pair by pair,
# unless it has too few pairs to be worth a step of its own.
COMMON_ONE_IN, MIN_COMMON_PAIRS = 16, 1024

NEIGHBOURS_SCHEMA = (
    "word string, word_class string, neighbour string, similarity double"
)
# For rows of megabytes, so that a reader holds only a few at a time.
BLOCK_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def count_contexts(
    places: DataFrame, grammar: Grammar, rules: DependencyRules
) -> DataFrame:
    """The number `n` of uses of each `word` and `word_class` in each hashed `context`."""

    def both_ends(edges: Column) -> Column:
        def use(edge: Column, own: str, tag: Column, other: str) -> Column:
            context = xxhash64(edge.relation, lit(other), lower(edge[other]))
            return make_struct(
                word=lower(edge[own]), word_class=tag.substr(1, 2), context=context
            )

        def ends(edge: Column) -> Column:
            gov_tag = element_at(edges, edge.gov_idx).tag
            return array(
                use(edge, "dep", edge.tag, "gov"), use(edge, "gov", gov_tag, "dep")
            )

        return flatten(
            transform(F.filter(edges, lambda edge: edge.relation != "root"), ends)
        )

    parses = parsing.parse(corpus.distinct_units(places), grammar).filter("parsed")
    return (
        parses.select("n_places", inline(let(rules.collapsed("bracket"), both_ends)))
        .filter(col("word_class").isin(*WORD_CLASSES))
        .groupBy(*ENTRY_KEY, "context")
        .agg(F.sum("n_places").alias("n"))
    )


def _build_entries(uses: DataFrame, min_uses: int, n_orders: int) -> DataFrame:
    """Per entry its `total`, its min-`hashes`, and its `contexts` with their `counts`."""

    def min_hash(seed: int) -> Column:
        uniform = (shiftrightunsigned(xxhash64(lit(seed), "context"), 12) + 0.5) / 2**52
        return min_by("context", -log(uniform) / col("n"))

    hashes = array(*map(min_hash, range(n_orders * HASHES_PER_ORDER))).alias("hashes")
    listed = collect_list(struct("context", "n")).alias("uses")
    return (
        uses.repartition(*ENTRY_KEY)
        .groupBy(*ENTRY_KEY)
        .agg(F.sum("n").alias("total"), hashes, listed)
        .filter(col("total") >= min_uses)
        .selectExpr(
            *ENTRY_KEY,
            "total",
            "hashes",
            "uses.context AS contexts",
            "uses.n AS counts",
        )
    )


def _assign_blocks(entries: DataFrame, n_orders: int, block_size: int) -> DataFrame:
    """The block that each entry is in under each order."""
    order_no = col("order_no")
    ordering = ["word_class", "order_no"]
    width = col("width")
    entries = stage(
        entries.withColumn("width", 1 + floor(size("counts") / CONTEXTS_PER_SLOT))
        .drop("contexts", "counts")
        .withColumn("order_no", explode(sequence(lit(0), lit(n_orders - 1))))
        .withColumn(
            "hashes",
            F.slice("hashes", order_no * HASHES_PER_ORDER + 1, HASHES_PER_ORDER),
        )
        .withColumn("band", floor(log(BAND_FACTOR, "total") + order_no / n_orders))
        .withColumn(
            "run", make_struct(band=col("band"), lead=pmod(col("hashes")[0], 2**12))
        )
    )
    # Positions are counted within runs and then offset, so no window sees a whole class.
    before = F.sum("size").over(Window.partitionBy(*ordering).orderBy("run")) - col(
        "size"
    )
    runs = entries.groupBy(*ordering, "run").agg(F.sum(width).alias("size"))
    within = F.sum(width).over(
        Window.partitionBy(*ordering, "run").orderBy("hashes", "word")
    )
    block = floor((col("before") + within - width) / block_size).alias("block")
    placed = entries.join(runs.withColumn("before", before), [*ordering, "run"])
    return placed.select(*ENTRY_KEY, "order_no", block)


class _Block(NamedTuple):
    """Entries in code point order, and per context the `seats` and `counts` of its `n_users`."""

    words: np.ndarray
    totals: np.ndarray
    floors: np.ndarray
    contexts: np.ndarray
    n_users: np.ndarray
    seats: np.ndarray
    counts: np.ndarray


def _build_block(entries: pa.Table) -> _Block:
    rows = entries.sort_by("word").combine_chunks().to_batches()[0]
    uses, counts = (np.asarray(rows[name].flatten()) for name in ("contexts", "counts"))
    seats = np.arange(len(rows)).repeat(rows["contexts"].value_lengths())
    order, (contexts, n_users) = np.argsort(uses), np.unique(uses, return_counts=True)
    small = (
        x.astype(np.min_scalar_type(x.max()))
        for x in (n_users, seats[order], counts[order])
    )
    return _Block(
        *(np.asarray(rows[x]) for x in ("word", "total", "floor")), contexts, *small
    )


def _serialize_block(entries: pa.Table) -> pa.Table:
    lists = [
        pa.ListArray.from_arrays([0, len(x)], pa.array(x))
        for x in _build_block(entries)
    ]
    row = pa.record_batch(lists, _Block._fields)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema) as writer:
        writer.write_batch(row)
    packed = pa.array([sink.getvalue().to_pybytes()])
    return (
        entries.select(["word_class", "block"])
        .slice(0, 1)
        .append_column("packed", packed)
    )


def _deserialize_block(packed: pa.BinaryScalar) -> _Block:
    row = pa.ipc.open_stream(packed.as_py()).read_next_batch()
    return _Block(*(np.asarray(column.flatten()) for column in row.columns))


def _iter_pair_batches(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What `ranges` gives, in portions of about `PAIRS_AT_ONCE`."""
    cuts = np.flatnonzero(np.diff((stops - starts).cumsum() // PAIRS_PER_BATCH))
    for some in np.split(np.arange(len(starts)), cuts):
        a, b = expand_ranges(starts[some], stops[some])
        yield some[a], b


def _posting_ranges(
    block: _Block, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the uses of some of a block's contexts start and stop."""
    stops = block.n_users.cumsum(dtype=np.int64)[contexts]
    return stops - block.n_users[contexts], stops


def _compute_overlaps(
    guests: _Block, visiting: np.ndarray, hosts: _Block
) -> np.ndarray:
    """Per `visiting` guest and host, the sum over all contexts of the smaller count."""
    at = hosts.contexts.searchsorted(guests.contexts).clip(max=len(hosts.contexts) - 1)
    shared = np.flatnonzero(hosts.contexts[at] == guests.contexts)
    (context, use), (starts, stops) = expand_ranges(
        *_posting_ranges(guests, shared)
    ), _posting_ranges(hosts, at[shared])
    context, use = select(visiting[guests.seats[use]], context, use)
    dtype = np.min_scalar_type(max(guests.totals.max(), hosts.totals.max()))
    row = (visiting.cumsum() - 1)[guests.seats[use]]
    n = guests.counts[use].astype(dtype)
    width = len(hosts.words)
    overlap = np.zeros((visiting.sum(), width), dtype)
    host_n = hosts.counts.astype(dtype)

    bounds = context.searchsorted(np.arange(len(shared) + 1))
    n_users = stops - starts
    is_common = (n_users * COMMON_ONE_IN >= width) & (
        n_users * np.diff(bounds) >= MIN_COMMON_PAIRS
    )
    for common in np.flatnonzero(is_common):
        own = slice(*bounds[common : common + 2])
        theirs = slice(starts[common], stops[common])
        counts = np.zeros(width, dtype)
        counts[hosts.seats[theirs]] = host_n[theirs]
        overlap[row[own]] += np.minimum(n[own, None], counts)
    context, first, n = select(~is_common[context], context, row * width, n)
    for a, b in _iter_pair_batches(starts[context], stops[context]):
        np.add.at(
            overlap.reshape(-1), first[a] + hosts.seats[b], np.minimum(n[a], host_n[b])
        )
    return overlap


def _nearest_neighbours(
    guests: _Block, floors: np.ndarray, hosts: _Block, word_class: pa.Scalar, top: int
) -> pa.RecordBatch:
    """Each guest's best hosts at or above its floor. A guest that finds `top` has it raised."""
    closest = guests.totals.clip(hosts.totals.min(), hosts.totals.max())
    visiting = (
        np.minimum(closest, guests.totals) / np.maximum(closest, guests.totals)
        >= floors
    )
    overlap = (
        _compute_overlaps(guests, visiting, hosts)
        if visiting.any()
        else np.zeros((0, 1))
    )
    visitors = np.flatnonzero(visiting)
    if guests is hosts:
        overlap[np.arange(len(visitors)), visitors] = 0
    similarity = overlap / (guests.totals[visitors, None] + hosts.totals - overlap)
    least = floors[visitors]
    unknown = floors[visitors] == 0
    if len(hosts.words) > top:
        least[unknown] = np.partition(similarity[unknown], -top)[:, -top]
    row, host = np.nonzero(similarity >= least.clip(np.finfo(float).tiny)[:, None])
    order = np.lexsort((-similarity[row, host], row))
    row, host = row[order], host[order]
    rank = np.arange(len(row)) - row.searchsorted(row) + 1
    guest, host, found, rank = select(
        rank <= top, visitors[row], host, similarity[row, host], rank
    )
    floors[guest[rank == top]] = found[rank == top]
    return pa.record_batch(
        {
            "word": pa.array(guests.words[guest], pa.string()),
            "word_class": pa.repeat(word_class, len(guest)),
            "neighbour": pa.array(hosts.words[host], pa.string()),
            "similarity": found,
        }
    )


def _nearest_in_block(entries: pa.Table, top: int) -> pa.Table:
    block = _build_block(entries)
    word_class = entries["word_class"][0]
    return pa.table(
        _nearest_neighbours(block, block.floors.copy(), block, word_class, top)
    )


def _nearest_across_blocks(
    meetings: Iterator[pa.RecordBatch], top: int
) -> Iterator[pa.RecordBatch]:
    """While the same guests go from host to host, they keep the floors that they have reached."""
    current = None
    for batch in meetings:
        for word_class, block, packed, hosts in zip(*batch.columns):
            if current != (key := (word_class.as_py(), block.as_py())):
                current, guests = key, _deserialize_block(packed)
                floors = guests.floors.copy()
            yield _nearest_neighbours(
                guests, floors, _deserialize_block(hosts), word_class, top
            )


def _pair_blocks(blocks: DataFrame) -> DataFrame:
    """Each stored block with the `hosts` of every other of its class, straight from their files."""
    others = blocks.toDF("host_class", "host", "hosts").hint("shuffle_replicate_nl")
    pairs = blocks.join(others, expr("word_class = host_class AND block != host"))
    return pairs.select(*blocks.columns, "hosts")


def similar_words(
    uses: DataFrame,
    top: int = 10,
    min_uses: int = 10,
    n_orders: int = 8,
    block_size: int = 1024,
) -> DataFrame:
    """The `top` best neighbours, ranked, of each entry with `min_uses` among those of its class.

    The result is exact for a class of any size; `n_orders` and `block_size` change only the cost.
    Computing nears the square of a class, but a task compares only two blocks at a time, and a
    word's contexts are shuffled equally often however many blocks there are.
    """

    def ranked(found: DataFrame) -> DataFrame:
        by_similarity = Window.partitionBy(*ENTRY_KEY).orderBy(
            desc("similarity"), "neighbour"
        )
        rank = dense_rank().over(by_similarity)
        return found.withColumn("rank", rank).filter(col("rank") <= top).distinct()

    def in_blocks(seated: DataFrame) -> GroupedData:
        block = ["word_class", "order_no", "block"]
        members = entries.drop("hashes").join(never_broadcast(seated), ENTRY_KEY)
        return members.repartition(get_parallelism(uses.sparkSession), *block).groupBy(
            *block
        )

    entries = stage(_build_entries(uses, min_uses, n_orders))
    seats = stage(_assign_blocks(entries, n_orders, block_size))
    nearby = in_blocks(seats.withColumn("floor", lit(0.0))).applyInArrow(
        lambda members: _nearest_in_block(members, top), NEIGHBOURS_SCHEMA
    )
    nearby = stage(ranked(nearby))
    floors = nearby.filter(col("rank") == top).select(
        *ENTRY_KEY, col("similarity").alias("floor")
    )
    homes = seats.filter("order_no = 0").join(
        never_broadcast(floors), ENTRY_KEY, "left"
    )
    blocks = in_blocks(homes.fillna(0.0, "floor")).applyInArrow(
        lambda members: _serialize_block(members),
        "word_class string, block bigint, packed binary",
    )
    further = _pair_blocks(stage(blocks, BLOCK_WRITE_OPTIONS)).mapInArrow(
        lambda meetings: _nearest_across_blocks(meetings, top), NEIGHBOURS_SCHEMA
    )
    return ranked(nearby.drop("rank").unionByName(further))
