"""Build a Merkle tree over a dataset, generate per-document inclusion proofs and audit later copies.

All digests are lowercase hex SHA-256, and each node hashes the concatenated hex digests of its
children. Documents are grouped into parts (e.g. by language) and form each part's leaves, ordered
by `doc_id`. Each group of `arity` nodes, including a trailing group of one, is hashed into a parent
until a single node remains: the part's subroot. Subroots are combined into the root the same way.

A *superblock* is an aligned subtree of `arity ** height` leaves, and a task only needs one at a
time. The tree above the superblocks is built bottom-up, then sibling paths are propagated top-down
one level at a time to avoid skewed join keys. A single cogroup of the leaves and these outer nodes
rebuilds each superblock's inner levels, concatenates both halves of each proof and recomputes the
root from it. Proofs are larger than most documents, so they are never persisted.
"""

import hashlib
from collections.abc import Iterable
from itertools import batched
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from syntaxmill.functions.binding import prepend
from syntaxmill.llm.files import create_output_folder
from syntaxmill.llm.tables import stage
from syntaxmill.operators.ranking import with_group_rank
from syntaxmill.operators.skew import look_up, never_broadcast
from syntaxmill.scratch import staging_scope
from syntaxmill.session import get_parallelism

SUPERBLOCK_KEYS = ["part", "superblock"]
SUMMARY_SCHEMA = "fields array<string>, by string, arity int, height int, root string"
LEAVES_SCHEMA = (
    "doc_id bigint, part string, superblock bigint, position bigint, leaf string"
)
OUTER_NODES_SCHEMA = (
    "part string, superblock bigint, n_inner_levels int, subroot string, "
    "lefts array<string>, rights array<string>"
)
# Pass IDs through pandas as strings, because a null would coerce an integer column to float.
_PROOFS_SCHEMA = (
    "doc_id string, part string, position bigint, leaf string, presented string, subroot string, "
    "left array<string>, right array<string>, folded_root string"
)


class Layout(NamedTuple):
    """Tree configuration: the `fields` hashed into each leaf, the grouping column and the shape.

    `height` only controls the superblock size and does not affect any digest.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    by: str = "lang"
    arity: int = 8
    height: int = 3


class Manifest(NamedTuple):
    """A persisted Merkle tree. `root` is None if the tree has no leaves."""

    layout: Layout
    root: str | None
    leaves: DataFrame
    outer_nodes: DataFrame


def leaf_digest(fields: Iterable[str]) -> Column:
    """Hash the given columns, serializing each as `<bytes>:<value>`, or as `-` if null."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(x).cast("string"), lit(":"), x) for x in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(leaf: str, proof: Iterable[tuple[str, str]]) -> str:
    """Compute the root from a leaf and its proof, which lists left and right siblings per level."""
    for left, right in proof:
        leaf = _digest(left + leaf + right)
    return leaf


def _concat_digests(
    digests: Column, start: Column | int, length: Column | int
) -> Column:
    return array_join(F.slice(digests, start, length), "")


def _compute_superblock_roots(leaves: DataFrame, layout: Layout) -> DataFrame:
    """Compute each superblock's root node and the number of levels below it."""
    arity = layout.arity
    block_size = layout.arity**layout.height

    def hash_level(nodes: Column, _: Column) -> Column:
        starts = sequence(lit(1), size(nodes), lit(arity))
        return transform(
            starts, lambda start: sha2(_concat_digests(nodes, start, arity), 256)
        )

    spans = lit([arity**level for level in range(layout.height)])
    levels = F.filter(spans, lambda span: span < col("group_size"))
    sorted_leaves = sort_array(collect_list(struct("position", "leaf")))["leaf"]
    return (
        leaves.groupBy(*SUPERBLOCK_KEYS, "group_size")
        .agg(sorted_leaves.alias("leaves"))
        .select(
            struct("part", col("superblock").alias("position")).alias("node"),
            "part",
            col("superblock").alias("position"),
            expr(f"(group_size + {block_size - 1}) div {block_size}").alias("width"),
            aggregate(levels, "leaves", hash_level)[0].alias("digest"),
            size(levels).alias("n_inner_levels"),
        )
    )


def _build_upper_levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """Return the input level and all levels above it, ending with one node per `part`.

    A part already reduced to a single node (`width` of 1) passes through later levels unchanged.
    """
    levels = [nodes]
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    children = sort_array(collect_list(struct("position", "node", "digest")))
    digests = col("children.digest")
    is_hashed = col("width") > 1
    digest = when(is_hashed, sha2(array_join(digests, ""), 256)).otherwise(digests[0])
    while max_width > arity ** (len(levels) - 1):
        grouped = levels[-1].groupBy(
            "part", "width", expr(f"position div {arity} AS position")
        )
        parents = grouped.agg(children.alias("children")).select(
            struct("part", "position").alias("node"),
            "part",
            "position",
            expr(f"(width + {arity - 1}) div {arity}").alias("width"),
            digest.alias("digest"),
            is_hashed.alias("is_hashed"),
            "children",
        )
        levels.append(stage(parents))
    return levels


def _propagate_proof_paths(
    paths: DataFrame, levels: list[DataFrame], arity: int
) -> DataFrame:
    """Propagate the `lefts` and `rights` sibling paths from the last level down to the first."""
    digests = col("children.digest")
    child_index = col("child_no")
    siblings = {
        "lefts": _concat_digests(digests, 1, child_index),
        "rights": _concat_digests(digests, child_index + 2, arity),
    }
    child_columns = {name: col("child")[name] for name in ("node", "digest")}
    path_columns = {
        side: when(col("is_hashed"), prepend(step, col(side))).otherwise(col(side))
        for side, step in siblings.items()
    }
    for level in reversed(levels[1:]):
        paths = (
            paths.join(level.select("node", "is_hashed", "children"), "node")
            .select("*", posexplode("children").alias("child_no", "child"))
            .withColumns(child_columns | path_columns)
            .select(paths.columns)
        )
    return paths


def _build_outer_tree(
    block_roots: DataFrame, arity: int
) -> tuple[str | None, DataFrame]:
    """Return the root digest and one `OUTER_NODES_SCHEMA` row per superblock."""
    part_levels = _build_upper_levels(block_roots, arity)
    subroots = with_group_rank(
        part_levels[-1].select("node", "part", "digest"), [], ["part"]
    )
    global_exprs = "string(NULL) AS part", "rank AS position", "group_size AS width"
    global_levels = _build_upper_levels(
        subroots.selectExpr("node", "digest", *global_exprs), arity
    )

    root = global_levels[-1].select("node", "digest")
    no_siblings = array().cast("array<string>")
    paths = root.withColumns({"lefts": no_siblings, "rights": no_siblings})
    paths = _propagate_proof_paths(paths, global_levels, arity).withColumn(
        "subroot", col("digest")
    )
    paths = _propagate_proof_paths(paths, part_levels, arity).join(
        block_roots.drop("digest"), "node"
    )
    outer_nodes = paths.selectExpr(
        "part", "position AS superblock", "n_inner_levels", "subroot", "lefts", "rights"
    )
    return next((row.digest for row in root.take(1)), None), outer_nodes


def _hash_documents(documents: DataFrame, layout: Layout) -> DataFrame:
    return documents.select(
        col("doc_id").cast("bigint"),
        col(layout.by).cast("string").alias("part"),
        leaf_digest(layout.fields).alias("leaf"),
    )


def write_manifest(
    documents: DataFrame, folder: str, layout: Layout = Layout()
) -> Manifest:
    """Hash all documents and write their tree to a new or empty folder, without shuffling text.

    Null and empty fields hash differently, and text is never truncated. Parts are sorted by their
    UTF-8 bytes; null parts and null IDs sort first. Ties on ID are broken by digest, and each
    duplicate row gets its own leaf. Columns not named in the layout are ignored. Empty input
    produces a manifest with no root.
    """
    if layout.arity < 2 or layout.height < 1 or "doc_id" not in layout.fields:
        raise ValueError(
            "a layout needs an arity from 2, a height from 1 and the field doc_id"
        )
    spark = documents.sparkSession
    create_output_folder(spark, folder)
    with staging_scope(spark):
        leaves = (
            with_group_rank(
                stage(_hash_documents(documents, layout)), ["part"], ["doc_id", "leaf"]
            )
            .withColumnRenamed("rank", "position")
            .withColumn(
                "superblock", expr(f"position div {layout.arity**layout.height}")
            )
        )
        leaves.drop("group_size").write.parquet(f"{folder}/leaves")
        root, outer_nodes = _build_outer_tree(
            stage(_compute_superblock_roots(leaves, layout)), layout.arity
        )
        outer_nodes.write.parquet(f"{folder}/outer_nodes")
    summary = pa.Table.from_pylist([layout._asdict() | {"root": root}])
    spark.createDataFrame(summary, SUMMARY_SCHEMA).write.parquet(f"{folder}/summary")
    return load_manifest(spark, folder)


def load_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a tree written by `write_manifest`. Callers should check `root` against a trusted one."""
    fields, *shape, root = (
        spark.read.schema(SUMMARY_SCHEMA).parquet(f"{folder}/summary").first()
    )
    return Manifest(
        Layout(tuple(fields), *shape),
        root,
        spark.read.schema(LEAVES_SCHEMA).parquet(f"{folder}/leaves"),
        spark.read.schema(OUTER_NODES_SCHEMA).parquet(f"{folder}/outer_nodes"),
    )


def _build_superblock_proofs(
    leaves: pd.DataFrame, outer_nodes: pd.DataFrame, arity: int
) -> pd.DataFrame:
    leaves = leaves.sort_values("position").drop(columns="superblock")
    (outer_node,) = outer_nodes.itertuples()
    nodes, levels = list(leaves["leaf"]), []
    for _ in range(outer_node.n_inner_levels):
        groups = list(batched(nodes, arity))
        siblings = (
            (group[:i], group[i + 1 :]) for group in groups for i in range(len(group))
        )
        levels.append([("".join(left), "".join(right)) for left, right in siblings])
        nodes = [_digest("".join(group)) for group in groups]

    outer_proof = list(zip(outer_node.lefts, outer_node.rights))
    proofs = [
        [steps[i // arity**level] for level, steps in enumerate(levels)] + outer_proof
        for i in range(len(leaves))
    ]
    return leaves.assign(
        subroot=outer_node.subroot,
        left=[[left for left, _ in proof] for proof in proofs],
        right=[[right for _, right in proof] for proof in proofs],
        folded_root=[
            fold(leaf, proof) if isinstance(leaf, str) else None
            for leaf, proof in zip(leaves["presented"], proofs)
        ],
    )


def _evaluate_proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """Build each manifest leaf's proof and verify its `presented` digest against the root."""
    arity = manifest.layout.arity
    n_partitions = get_parallelism(leaves.sparkSession)
    grouped_leaves, grouped_outer_nodes = (
        df.repartition(n_partitions, *SUPERBLOCK_KEYS).groupBy(*SUPERBLOCK_KEYS)
        for df in (
            leaves.withColumn("doc_id", expr("string(doc_id)")),
            manifest.outer_nodes,
        )
    )
    proofs = grouped_leaves.cogroup(grouped_outer_nodes).applyInPandas(
        lambda leaf_pdf, outer_pdf: _build_superblock_proofs(
            leaf_pdf, outer_pdf, arity
        ),
        _PROOFS_SCHEMA,
    )
    root = lit(manifest.root).cast("string")
    return proofs.select(
        col("doc_id").cast("bigint"),
        "part",
        "position",
        "leaf",
        "subroot",
        root.alias("root"),
        arrays_zip("left", "right").alias("proof"),
        "presented",
        "folded_root",
        col("folded_root").eqNullSafe(root).alias("verified"),
    )


def build_proofs(manifest: Manifest) -> DataFrame:
    """Build an inclusion proof for every leaf in the manifest.

    Each row has `doc_id`, `part`, `position`, `leaf`, `subroot`, `root` and a `proof` to pass to
    `fold`. `verified` is false only if the manifest's own tables are corrupted.
    """
    leaves = manifest.leaves.withColumn("presented", col("leaf"))
    return _evaluate_proofs(leaves, manifest).drop("presented", "folded_root")


def audit(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a copy of the dataset, returning the `build_proofs` rows with the copy's digests.

    `presented` is the document's digest in the copy, `folded_root` is the root computed from it and
    the manifest's siblings, and `verified` is whether that matches the manifest's root. The first
    two are null for documents missing from the copy. See `find_unlisted_documents` for additions.

    IDs may be null or duplicated. If any row matches a leaf's digest, `presented` is that digest,
    regardless of how many leaves share it. Otherwise it is the smallest digest with the same ID
    that is not in the manifest. Null, empty and long texts and extra columns are handled as in
    `write_manifest`. An empty manifest produces an empty result.
    """
    digests = stage(
        _hash_documents(documents, manifest.layout).select("doc_id", "leaf").distinct()
    )
    join_key = struct("doc_id").alias("id")
    altered = (
        digests.join(
            never_broadcast(manifest.leaves.select("leaf")), "leaf", "left_anti"
        )
        .groupBy(join_key)
        .agg(F.min("leaf").alias("altered"))
    )
    intact = never_broadcast(digests.selectExpr("leaf", "leaf AS intact"))
    leaves = manifest.leaves.join(intact, "leaf", "left").select("*", join_key)
    presented = look_up(leaves, never_broadcast(altered), ["id"], "left").select(
        *manifest.leaves.columns, coalesce("intact", "altered").alias("presented")
    )
    return _evaluate_proofs(presented, manifest)


def find_unlisted_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Return `doc_id`, `part` and `leaf` for rows added or modified since the manifest was built."""
    manifest_digests = never_broadcast(manifest.leaves.select("leaf"))
    digests = _hash_documents(documents, manifest.layout)
    return digests.join(manifest_digests, "leaf", "left_anti").select(digests.columns)
