"""Build a prefix trie of conversation turns to measure the potential savings from prefix caching.

Text is hashed before the shuffle, which reduces each conversation to 20 bytes per turn.
Conversations are sorted by these digests and split into shards of bounded size, so a very frequent
first turn or conversation spans more shards instead of causing skew. Each shard maps its distinct
prefixes to slots with a minimal perfect hash, scatters their counts into flat arrays and aggregates
them bottom-up using an array of parent slots.

Sorting makes the conversations under each node contiguous. Only the prefixes of a shard's first and
last conversation can therefore appear in other shards, and only these *boundary* nodes are merged.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    substring,
    unhex,
    zeroifnull,
)

from syntaxmill.functions.binding import make_struct
from syntaxmill.llm import arrays, perfect_hash
from syntaxmill.llm.tables import broadcast_if_small, stage
from syntaxmill.session import get_parallelism

PREFIXES_PER_SHARD = 500_000
DIGEST_BYTES = 16
DIGEST = np.dtype(f"V{DIGEST_BYTES}")
ROOT = bytes(DIGEST_BYTES)

SUBTREE_SUM_COLUMNS = ["n_leaves", "saved_bytes"]
NODE_COLUMNS = [
    *(
        "node",
        "parent",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_bytes",
        "n_convs",
        "n_children",
    ),
    *SUBTREE_SUM_COLUMNS,
    "ends_sha256",
]
_SHARD_NODES_SCHEMA = (
    "shard bigint, on_border boolean, node binary, parent binary, conv_id bigint, depth bigint, "
    "parent_conv_id bigint, n_bytes bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_bytes bigint, ends array<bigint>"
)

Batches = Iterator[pa.RecordBatch]


class Trie(NamedTuple):
    """A trie with one `nodes` row per distinct prefix. `ends` maps `conv_id` to its terminal `node`.

    `node` and `parent` are digests. `n_convs` counts the conversations that start with the prefix,
    and `conv_id` is their minimum ID. `n_bytes` is the text size of the prefix's last turn.
    `n_leaves` and `saved_bytes` cover the node's subtree, including itself: the number of leaf
    nodes and the bytes of text that would be resent without the trie. `ends_sha256` is the digest
    of the comma-separated IDs, in ascending order, of the conversations that end at the node.
    """

    nodes: DataFrame
    ends: DataFrame


class NodeTable:
    """Map n distinct digests to slots 0 to n - 1. Each slot stores its digest to verify lookups."""

    def __init__(self, digests: np.ndarray):
        unique_digests = np.unique(digests)
        for self._seed in count():
            keys = self._keys(unique_digests)
            if len(arrays.sorted_distinct(keys.copy())) == len(keys):
                break
        dummy_entries = np.zeros(len(keys), bool)
        reader = pa.BufferReader(perfect_hash.build(keys, dummy_entries))
        self._function = perfect_hash.PerfectHashFile(reader, dummy_entries.dtype)
        self.digests = np.empty_like(unique_digests)
        self.digests[self._function.slots(keys)] = unique_digests

    def __len__(self) -> int:
        return len(self.digests)

    def _keys(self, digests: np.ndarray) -> np.ndarray:
        high, low = digests.view(np.uint64).reshape(-1, 2).T
        return arrays.mix64(high + np.uint64(self._seed)) ^ low

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest. Raise `KeyError` if any digest is not in the table."""
        slots = self._function.slots(self._keys(digests))
        if not np.array_equal(self.digests[slots], digests):
            raise KeyError("a digest is not in the node table")
        return slots

    def scatter(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return one value per slot. Raise `ValueError` on conflicting values (a digest collision)."""
        by_slot = np.empty(len(self), values.dtype)
        by_slot[slots] = values
        if not np.array_equal(by_slot[slots], values):
            raise ValueError("different prefixes have the same digest")
        return by_slot


def _sum_subtrees(
    node_values: np.ndarray, parents: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Sum the rows of `node_values` over each slot's subtree."""
    sums = node_values.astype(np.int64)
    deepest_first = np.argsort(-depths)
    for level in np.split(deepest_first, arrays.run_starts(depths[deepest_first]))[
        1:-1
    ]:
        np.add.at(sums, parents[level], sums[level])
    return sums


def _extend_prefix_digest(prefix: bytes, turn: bytes) -> bytes:
    return hashlib.sha256(prefix + turn).digest()[:DIGEST_BYTES]


def _to_digest_array(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), DIGEST)


def _build_shard_nodes(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build the trie for one sorted shard. Subtree sums exclude the boundary nodes' own values."""
    conv_ids = shard["conv_id"].to_numpy()
    sizes = shard["sizes"]
    lengths = sizes.value_lengths().to_numpy()
    bounds = arrays.lengths_to_offsets(lengths)
    turns = _to_digest_array(shard["path"].to_pylist())
    hash_chains = (
        accumulate(turns[start:stop].tolist(), _extend_prefix_digest)
        for start, stop in pairwise(bounds)
    )
    prefixes = _to_digest_array([prefix for chain in hash_chains for prefix in chain])

    table = NodeTable(prefixes)
    slots, n_nodes = table.slots(prefixes), len(table)
    depths = table.scatter(slots, arrays.concat_ranges(0, lengths))
    parents = table.scatter(
        slots, np.where(depths[slots] > 0, np.roll(slots, 1), slots)
    )
    n_bytes = table.scatter(slots, sizes.flatten().to_numpy().astype(np.int64))
    table.scatter(slots, turns)

    n_convs = np.bincount(slots)
    min_conv_ids = np.full(n_nodes, conv_ids.max())
    np.minimum.at(min_conv_ids, slots, conv_ids.repeat(lengths))
    is_local = np.ones(n_nodes, bool)
    is_local[slots[: bounds[1]]] = is_local[slots[bounds[-2] :]] = False
    n_children = np.bincount(parents[is_local], minlength=n_nodes)
    node_values = (
        np.column_stack([n_children == 0, (n_convs - 1) * n_bytes]) * is_local[:, None]
    )
    terminal_slots = slots[bounds[1:] - 1]
    end_conv_ids = conv_ids[np.argsort(terminal_slots, stable=True)]
    return pa.record_batch(
        {
            "shard": np.full(n_nodes, conv_ids[0]),
            "on_border": ~is_local,
            "node": table.digests.tolist(),
            "parent": pa.array(
                table.digests[parents].tolist(), pa.binary(), mask=depths == 0
            ),
            "conv_id": min_conv_ids,
            "depth": depths,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=~is_local[parents]),
            "n_bytes": n_bytes,
            "n_convs": n_convs,
            "n_children": n_children,
            **dict(
                zip(SUBTREE_SUM_COLUMNS, _sum_subtrees(node_values, parents, depths).T)
            ),
            "ends": arrays.to_list_array(
                end_conv_ids, np.bincount(terminal_slots, minlength=n_nodes)
            ),
        }
    )


def _build_shards(batches: Batches, n_prefixes: int) -> Batches:
    for batch in filter(len, batches):
        offsets = arrays.lengths_to_offsets(batch["sizes"].value_lengths().to_numpy())[
            :-1
        ]
        for start, stop in pairwise(
            [*arrays.run_starts(offsets // n_prefixes), len(batch)]
        ):
            yield _build_shard_nodes(batch.slice(start, stop - start))


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each `conv_id` with its `path` (concatenated root and turn digests) and text `sizes`."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    digest = sha2(concat_ws(":", octet_length(role), role, text), 256)
    digest = substring(digest, 1, 2 * DIGEST_BYTES)
    step = make_struct(turn=col("turn"), digest=digest, size=octet_length(text))
    conv_id = col("conv_id").cast("bigint")
    steps = turns.select(conv_id, step.alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    return (
        steps.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            concat(lit(ROOT), unhex(array_join("steps.digest", ""))).alias("path"),
            array_prepend("steps.size", 0).alias("sizes"),
        )
    )


def _sum_boundary_subtrees(border: pa.Table) -> pa.Table:
    nodes, parents = (
        _to_digest_array(border[x].fill_null(ROOT).to_pylist())
        for x in ("node", "parent")
    )
    table = NodeTable(nodes)
    slots = table.slots(nodes)
    depths, *node_values = (
        table.scatter(slots, border[x].to_numpy())
        for x in ("depth", *SUBTREE_SUM_COLUMNS)
    )
    sums = _sum_subtrees(
        np.column_stack(node_values), table.scatter(slots, table.slots(parents)), depths
    )
    return pa.table(
        {"node": table.digests.tolist(), **dict(zip(SUBTREE_SUM_COLUMNS, sums.T))}
    )


def _hash_id_lists(batches: Batches) -> Batches:
    rows = (
        row for batch in batches for row in zip(batch["node"].to_pylist(), batch["ids"])
    )
    for node, node_rows in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for i, (_, ids) in enumerate(node_rows):
            digest.update(b"," * (i > 0) + ids.as_py().encode())
        yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _concat_end_ids() -> Column:
    return array_join(col("ends").cast("array<string>"), ",")


def _hash_boundary_ends(border: DataFrame) -> DataFrame:
    """Compute `ends_sha256` for terminal boundary nodes, hashing the shards' ID lists in order."""
    return (
        border.filter(size("ends") > 0)
        .select("node", col("ends")[0].alias("first"), _concat_end_ids().alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "first")
        .mapInArrow(_hash_id_lists, "node binary, ends_sha256 string")
    )


def _merge_boundary_nodes(border: DataFrame) -> DataFrame:
    """Merge boundary nodes into one row each, with every node column except `parent_conv_id`.

    Each merged node's own contribution to the subtree sums is joined back to one of its shards.
    That shard contains all of the node's ancestors and propagates the contribution up to them.
    """
    n_children = col("n_children")
    sum_exprs = [F.sum(name).alias(name) for name in SUBTREE_SUM_COLUMNS]
    nodes = border.groupBy("node", "parent", "depth", "n_bytes").agg(
        *(F.min(name).alias(name) for name in ("shard", "conv_id")),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children")),
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).count()
    nodes = nodes.join(child_counts, "node", "left")
    nodes = stage(nodes.withColumn("n_children", n_children + zeroifnull("count")))

    value_exprs = (
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * n_bytes AS saved_bytes",
    )
    partial_sums = (
        border.select("node", "shard", "parent", "depth")
        .join(
            nodes.selectExpr("node", "shard", *value_exprs), ["node", "shard"], "left"
        )
        .fillna(0)
        .groupBy("shard")
        .applyInArrow(
            _sum_boundary_subtrees, "node binary, n_leaves bigint, saved_bytes bigint"
        )
    )
    subtree_sums = (
        partial_sums.union(border.select(partial_sums.columns))
        .groupBy("node")
        .agg(*sum_exprs)
    )
    return (
        nodes.join(subtree_sums, "node")
        .join(_hash_boundary_ends(border), "node", "left")
        .fillna({"ends_sha256": hashlib.sha256().hexdigest()})
    )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    shard_size: int = PREFIXES_PER_SHARD,
) -> Trie:
    """Build a trie from rows with `conv_id`, `turn`, `role` and `text`. The root has no text.

    `conv_ids` may list additional conversations; those without turns end at the root. A shard
    exceeds `shard_size` prefixes by at most one conversation, and its size does not affect results.

    A null role or text is treated as empty, and text is never truncated. Null `turn` values sort
    first, ties are broken by digest, and a duplicate row counts as an additional turn. Rows with a
    null `conv_id` are dropped, and extra columns are ignored. If there are no conversations, the
    trie has no nodes, not even a root.
    """
    sort_columns = ["path", "conv_id"]
    build_fn = partial(_build_shards, n_prefixes=shard_size)
    paths = stage(_build_paths(turns, conv_ids))
    shard_nodes = stage(
        paths.repartitionByRange(get_parallelism(turns.sparkSession), *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(build_fn, _SHARD_NODES_SCHEMA)
    )
    base_columns = [name for name in NODE_COLUMNS if name != "parent_conv_id"]
    boundary_nodes = stage(
        _merge_boundary_nodes(shard_nodes.filter("on_border")).select(base_columns)
    )
    local_nodes = shard_nodes.filter("NOT on_border").withColumn(
        "ends_sha256", sha2(_concat_end_ids(), 256)
    )

    unresolved_nodes = (
        local_nodes.filter("parent_conv_id IS NULL")
        .select(base_columns)
        .union(boundary_nodes)
    )
    parents = broadcast_if_small(
        boundary_nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    )
    nodes = unresolved_nodes.join(parents, "parent", "left").select(NODE_COLUMNS)
    return Trie(
        nodes.union(
            local_nodes.filter("parent_conv_id IS NOT NULL").select(NODE_COLUMNS)
        ),
        shard_nodes.select(explode("ends").alias("conv_id"), "node"),
    )
