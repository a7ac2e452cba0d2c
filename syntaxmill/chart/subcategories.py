"""Inside-outside algorithm over observed trees whose labels have latent subcategories.

Each of a tree's `nodes` has an `id`, the `name` of a binary step or lexical entry, and a
`stand_in` used as a fallback when the name is not in the model. Steps also have the ids of their
`left` and `right` children; a missing child has only subcategory 0.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit on (trees x probabilities per step) in one batch slice. Bounds a task's memory usage.
SLICE_BUDGET = 2**17
# Pseudo-count and relative weight used to smooth a subcategory toward its label's distribution.
PRIOR_USES, PRIOR_SHARE = 2.0, 0.01

# Values of the `kind` column returned by `compute_shard_expectations`.
STEPS, RARE_WORDS, LOSSES, ALL_OWN_WORDS, OWN_WORD = range(5)


class Parameters(NamedTuple):
    """Probabilities by subcategory: `steps[step, parent, left, right]`, `entries[entry, parent]`.

    `names` lists the steps followed by the entries, and `symbols` holds the parent symbol of each.
    `sizes[symbol, subcategory]` is the expected count of that subcategory.
    """

    names: pa.Array
    symbols: np.ndarray
    steps: np.ndarray
    entries: np.ndarray
    sizes: np.ndarray


def smooth_counts(counts: np.ndarray, parent_counts: np.ndarray) -> np.ndarray:
    """Return smoothed relative frequencies, given the total count of each parent subcategory."""
    marginal = counts.sum(axis=1, keepdims=True) / parent_counts.sum(
        axis=1, keepdims=True
    )
    prior = PRIOR_USES + PRIOR_SHARE * parent_counts
    return (counts + prior * marginal) / (parent_counts + prior) * (parent_counts > 0)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    width = table[0].size
    np.add.at(
        table.reshape(-1),
        (rows[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )


def _normalize_scores(scores: np.ndarray) -> np.ndarray:
    return scores / scores.sum(axis=tuple(range(1, scores.ndim)), keepdims=True)


def _get_child_indices(nodes: pa.StructArray, tree_idx: np.ndarray) -> list[np.ndarray]:
    """Return the row indices of each node's children, or -1 (a sentinel last row) if missing."""
    keys = pa.array((tree_idx << 32) + nodes.field("id").to_numpy())
    child_keys = (
        pc.add(tree_idx << 32, nodes.field(side)) for side in ("left", "right")
    )
    return [
        pc.index_in(side_keys, keys).fill_null(-1).to_numpy()
        for side_keys in child_keys
    ]


def pack_trees(trees: pa.Table) -> bytes:
    """Serialize trees compactly, using dictionary-encoded names and narrow integer types."""
    node_lists = trees["nodes"].combine_chunks()
    nodes = node_lists.flatten()
    tree_idx = pc.list_parent_indices(node_lists).to_numpy()
    codes = nodes.field("name").dictionary_encode().indices.to_numpy()
    first_rows = np.unique(codes, return_index=True)[1]
    rows = np.arange(len(codes))
    left, right = (
        np.where(child < 0, 0, child - rows)
        for child in _get_child_indices(nodes, tree_idx)
    )
    int_columns = {
        "code": codes,
        "left": left,
        "right": right,
        "size": np.bincount(tree_idx),
    }
    columns = {
        key: x.astype(np.min_scalar_type(-1 - abs(x).max()))
        for key, x in int_columns.items()
    }
    columns |= {key: nodes.field(key).take(first_rows) for key in ("name", "stand_in")}
    columns["n"] = trees["n"].combine_chunks()
    row = pa.record_batch(
        {k: pa.ListArray.from_arrays([0, len(x)], x) for k, x in columns.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()


def unpack_trees(packed: bytes) -> pa.Table:
    """Deserialize the output of `pack_trees` into `n` and `nodes`. Node ids are reassigned."""
    row = pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    columns = {key: row[key][0].values for key in row.column_names}
    ids = np.arange(len(columns["code"]))
    fields = {"id": ids} | {
        key: columns[key].take(columns["code"]) for key in ("name", "stand_in")
    }
    for side in "left", "right":
        child_offset = columns[side].to_numpy()
        fields[side] = pa.array(ids + child_offset, mask=child_offset == 0)
    offsets = np.append(0, columns["size"].to_numpy().cumsum())
    nodes = pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
    return pa.table({"n": columns["n"], "nodes": nodes})


def _merge_losses(
    inside: np.ndarray, outside: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood loss of merging sibling subcategories at each node in isolation."""
    inside, outside, sizes = (
        x.reshape(len(x), -1, 2) for x in (inside, outside, sizes + 1e-12)
    )
    unmerged = (inside * outside).sum(axis=2)
    merged = np.average(inside, axis=2, weights=sizes) * outside.sum(axis=2)
    return -np.log(
        np.maximum(1 + (merged - unmerged) / unmerged.sum(axis=1, keepdims=True), 1e-12)
    )


def _count(trees: pa.RecordBatch, model: Parameters, totals: list[np.ndarray]) -> None:
    nodes = trees["nodes"].flatten()
    tree_idx = pc.list_parent_indices(trees["nodes"]).to_numpy()
    matches = (
        pc.index_in(nodes.field(key), model.names) for key in ("name", "stand_in")
    )
    name_idx = pc.coalesce(*matches).to_numpy()
    weight = trees["n"].to_numpy()[tree_idx]
    (left, right), is_leaf = _get_child_indices(nodes, tree_idx), name_idx >= len(
        model.steps
    )
    inside, outside = np.zeros((2, len(name_idx) + 1, model.sizes.shape[1]))
    inside[-1, 0] = outside[:, 0] = 1
    leaves = is_leaf.nonzero()[0]
    entry_idx = name_idx[is_leaf] - len(model.steps)
    inside[leaves] = model.entries[entry_idx]

    levels = []
    pending = (~is_leaf).nonzero()[0]
    done = np.append(is_leaf, True)
    while len(pending):
        ready = done[left[pending]] & done[right[pending]]
        rows, pending = pending[ready], pending[~ready]
        child_scores = inside[left[rows], :, None] * inside[right[rows], None, :]
        step_scores = model.steps[name_idx[rows]] * child_scores[:, None]
        inside[rows], done[rows] = _normalize_scores(step_scores.sum(axis=(2, 3))), True
        levels.append((rows, step_scores))
    step_counts, entry_counts, losses = totals
    for rows, step_scores in reversed(levels):
        posteriors = _normalize_scores(step_scores * outside[rows, :, None, None])
        _scatter_add_rows(
            step_counts, name_idx[rows], posteriors * weight[rows, None, None, None]
        )
        for child, subscripts in ((left[rows], "nplr->nl"), (right[rows], "nplr->nr")):
            outside[child] = np.einsum(subscripts, posteriors) / np.maximum(
                inside[child], 1e-300
            )
    _scatter_add_rows(
        entry_counts,
        entry_idx,
        _normalize_scores(inside[leaves] * outside[leaves]) * weight[leaves, None],
    )
    symbol = model.symbols[name_idx]
    node_losses = _merge_losses(inside[:-1], outside[:-1], model.sizes[symbol])
    _scatter_add_rows(losses, symbol, node_losses * weight[:, None])


def compute_expectations(
    model: Parameters, batches: Iterator[pa.RecordBatch]
) -> list[np.ndarray]:
    """Compute expected step counts, entry counts and merge losses, weighting each tree by `n`."""
    totals = [
        np.zeros(table.shape)
        for table in (model.steps, model.entries, model.sizes[:, ::2])
    ]
    slice_size = max(SLICE_BUDGET // model.steps[0].size, 1)
    for batch in batches:
        for offset in range(0, batch.num_rows, slice_size):
            _count(batch.slice(offset, slice_size), model, totals)
    return totals


def compute_shard_expectations(
    model: Parameters, trees: pa.Table, words: pa.Table
) -> pa.Table:
    """Run `compute_expectations` on a shard, given the `name`, `row` and `counts` of its words.

    The model has one rare-word entry per tag, and a word's `row` is the row of its tag. The result
    has `counts` by subcategory, keyed by `kind` and `row`, and also by `name` for words.
    """
    k = model.sizes.shape[1]
    tags = words["row"].to_numpy()
    symbols = model.symbols[len(model.steps) + tags]
    names = words["name"].combine_chunks()
    word_entries = smooth_counts(
        pc.list_flatten(words["counts"]).to_numpy().reshape(-1, k), model.sizes[symbols]
    )
    shard_model = model._replace(
        names=pa.concat_arrays([model.names, names]),
        symbols=np.concatenate([model.symbols, symbols]),
        entries=np.concatenate([model.entries, word_entries]),
    )
    steps, entries, losses = compute_expectations(shard_model, trees.to_batches())
    (rare_entries, word_entries), tag_totals = np.split(
        entries, [len(model.entries)]
    ), np.zeros(model.entries.shape)
    np.add.at(tag_totals, tags, word_entries)
    tables = [
        steps.reshape(-1, k),
        rare_entries,
        losses.repeat(2, axis=1),
        tag_totals,
        word_entries,
    ]
    rows = [np.arange(len(table)) for table in tables[:OWN_WORD]]
    counts = np.concatenate(tables)
    columns = {
        "kind": np.arange(len(tables)).repeat([len(table) for table in tables]),
        "row": np.concatenate([*rows, tags]),
        "name": pa.concat_arrays(
            [pa.nulls(len(counts) - len(word_entries), pa.string()), names]
        ),
        "counts": pa.ListArray.from_arrays(
            np.arange(0, counts.size + 1, k), counts.ravel()
        ),
    }
    return pa.table(columns).filter(counts.any(axis=1))


def entry_lifts(batches: Iterator[pa.RecordBatch], sizes: np.ndarray) -> Iterator:
    """Yield each entry's lift: its probability per subcategory relative to the tag's average."""
    for batch in batches:
        tag_counts = sizes[batch["row"].to_numpy()]
        probs = smooth_counts(
            batch["counts"].flatten().to_numpy().reshape(tag_counts.shape), tag_counts
        )
        marginal = np.average(probs, axis=1, weights=tag_counts, keepdims=True)
        lifts = np.divide(
            probs, marginal, out=np.ones(tag_counts.shape), where=marginal > 0
        ) * (tag_counts > 0)
        yield pa.record_batch({"name": batch["name"], "lifts": list(lifts)})
