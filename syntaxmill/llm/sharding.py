"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child of the current node gets an exponentially distributed score derived from
a hash of the key and the child's name, with the child's weight as the rate. The child with the
lowest score is selected, so children receive keys in proportion to their weights. Sibling scores
are independent, so a key only moves into a subtree that gained weight or out of one that lost it.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    inline,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from syntaxmill.functions.binding import nested_literal, let
from syntaxmill.llm.tables import broadcast_if_small, stage
from syntaxmill.session import get_parallelism

LEVELS = ("region", "rack", "shard")
RANGES_PER_TASK = 8


class Shard(NamedTuple):
    """A leaf of the tree. The weight of a rack or region is the sum of its shard weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_layout(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions sequentially.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    increases the region's weight, so some rows also move to the other shards in that region.
    """
    racks = (shard_id // shards_per_rack for shard_id in range(n_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def _select_child(
    key_hash: Column, parent: Column, layout: Sequence[Shard], depth: int
) -> Column:
    """Return the lowest-scoring child of `parent`. Node ids follow sort order within each level."""
    child_weights = defaultdict(lambda: defaultdict(float))
    for shard in sorted(layout):
        child_weights[shard[:depth]][shard[: depth + 1]] += shard.weight
    node_ids = {
        path: n
        for n, path in enumerate(sorted({shard[: depth + 1] for shard in layout}))
    }
    children_by_parent = [
        [
            {"node": node_ids[path], "name": "/".join(map(str, path)), "weight": weight}
            for path, weight in siblings.items()
        ]
        for siblings in child_weights.values()
    ]

    def score_child(child: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(key_hash, child["name"]), 12)
        score = -log((hash_bits + 0.5) / 2**52) / child["weight"]
        return struct(score.alias("wait"), child["node"].alias("node"))

    candidates = nested_literal(
        children_by_parent, "array<array<struct<node int, name string, weight double>>>"
    )
    return array_min(transform(candidates[parent], score_child))["node"]


def place(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the `region`, `rack` and `shard` for a key. Zero-weight shards receive no keys."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be distinct")
    if (
        not any(shard.weight for shard in layout)
        or min(shard.weight for shard in layout) < 0
    ):
        raise ValueError("no weight may be negative, and one must be positive")
    active_shards = sorted(shard for shard in layout if shard.weight)
    leaves = [dict(zip(LEVELS, shard)) for shard in active_shards]

    def select_leaf(key_hash: Column) -> Column:
        node = lit(0)
        for depth in range(len(LEVELS)):
            node = _select_child(key_hash, node, active_shards, depth)
        return nested_literal(
            leaves, "array<struct<region string, rack string, shard int>>"
        )[node]

    return let(xxhash64(key), select_leaf)


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`, a contiguous zero-based row index per shard.

    Slots are ordered by a hash of the key, which randomizes each shard for training. Rows are
    numbered within hash ranges and then offset, so no task has to hold an entire shard.

    Assignment depends only on the key, and null keys are valid. Rows with equal keys get the same
    shard and consecutive slots. Existing columns with any of the four output names are
    overwritten, and empty input produces empty output.
    """
    sort_key = xxhash64(lit("slot"), key)
    range_bits = (
        RANGES_PER_TASK * get_parallelism(df.sparkSession) // len(layout) + 1
    ).bit_length()
    assigned = df.select(
        struct("*").alias("row"),
        inline(array(place(col(key), layout))),
        shiftright(sort_key, 64 - range_bits).alias("range"),
        sort_key.alias("order"),
    )
    cumulative_window = (
        Window.partitionBy("shard")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_offsets = stage(
        assigned.groupBy("shard", "range")
        .count()
        .select(
            "shard",
            "range",
            (F.sum("count").over(cumulative_window) - col("count")).alias("first"),
        )
    )
    index_in_range = (
        row_number().over(Window.partitionBy("shard", "range").orderBy("order")) - 1
    )
    output_row = col("row")
    for name in (*LEVELS, "slot"):
        output_row = output_row.withField(name, col(name))
    return (
        assigned.join(broadcast_if_small(range_offsets), ["shard", "range"])
        .withColumn("slot", col("first") + index_in_range)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write `assign_shards` output, partitioned by region, rack and shard and sorted by slot.

    All rows and columns are written, including null, empty, long and duplicate values; slots are
    unique within a shard. Empty input creates a directory with no shards. Fails if `folder` exists.
    """
    sorted_df = assigned.repartitionByRange(*LEVELS, "slot").sortWithinPartitions(
        *LEVELS, "slot"
    )
    sorted_df.write.partitionBy(*LEVELS).parquet(folder)
