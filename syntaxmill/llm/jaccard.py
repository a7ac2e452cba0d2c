"""Group near-duplicates using an exact, vertically partitioned Jaccard join on word shingles.

All shingles in the corpus are globally ordered, rarest first, and the ordering is partitioned into
fragments. Each document's shingle set is split into one segment per fragment. The overlap of two
documents is computed per fragment and then summed per pair (Rong et al., 2017).

Nothing is sampled or estimated, and none of the pruning steps introduces false negatives:

- Shingles unique to one document cannot contribute to an overlap, so only their count is kept.
- Identical sets are deduplicated before the join.
- Similar sets must share a shingle in their prefixes, so only such pairs are verified.
- Each set is first compared with the most representative set (the hub) of each prefix shingle.
  Pairs already connected by the resulting edges are skipped, so the cost of a large near-duplicate
  group is linear rather than quadratic. All remaining pairs are then verified. If there are many,
  they are processed in growing batches, so that the edges from each batch prune the next.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)

from syntaxmill.llm import arrays
from syntaxmill.llm.components import connected_components, relabel
from syntaxmill.llm.tables import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    document_key,
    to_keyed_rows,
    stage,
    stage_result,
    exclude_documents,
)
from syntaxmill.llm.word_blocks import (
    Block,
    KeyedArrays,
    process_requests,
    receive_responses,
    plan_aggregation_tree,
    send_requests,
    store_blocks,
)
from syntaxmill.operators.skew import look_up, never_broadcast

# A shingle's rank packs its frequency tier (truncated log2) in the high bits, followed by its hash.
HASH_BITS, MAX_TIER = 58, 31
# A fragment is a range of ranks covering half of one frequency tier.
FRAGMENT_SHIFT = HASH_BITS - 1
# Initial batch size for the remaining pairs (per set and shingle), and its growth factor.
FIRST_PORTION, PORTION_GROWTH = 32, 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words, and the Jaccard threshold `min_percent` at which texts match."""

    width: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("width must be at least 1, and min_percent from 1 to 100")

    def reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        return 100 * overlap >= self.min_percent * (size_a + size_b - overlap)


def _extract_shingles(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes and distinct (text index, shingle index) pairs."""
    words_remaining = -arrays.concat_ranges(-block.lengths, block.lengths)
    hashes = block.words.copy()
    for offset in range(1, width):
        extended_hashes = arrays.mix64(hashes[:-offset]) + block.words[offset:]
        np.copyto(
            hashes[:-offset], extended_hashes, where=words_remaining[:-offset] > offset
        )
    text_idx = arrays.parent_indices(block.lengths)
    is_complete = words_remaining >= np.minimum(block.lengths, width)[text_idx]
    keys, shingle_idx = arrays.factorize(hashes[is_complete])
    pairs = arrays.sorted_distinct(
        text_idx[is_complete].astype(np.int64) << 32 | shingle_idx
    )
    return keys, (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _count_local_frequencies(block: Block, width: int) -> KeyedArrays:
    keys, _, shingle_idx = _extract_shingles(block, width)
    return keys, arrays.narrowed(np.bincount(shingle_idx))


def _compute_frequency_tiers(
    shard: int, keys: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray]:
    """Return the truncated log2 of each shingle's document frequency, capped at `MAX_TIER`."""
    return (np.minimum(np.log2(frequencies, dtype=float), MAX_TIER).astype(np.uint8),)


def _profile_block(
    block: Block, tiers: np.ndarray, similarity: SimilarityConfig
) -> pa.Table:
    """Compute each text's `size`, plus `digest` and `segments` if it has enough shared shingles."""
    keys, text_idx, shingle_idx = _extract_shingles(block, similarity.width)
    count_per_text = partial(np.bincount, minlength=len(block.rows))
    sizes = count_per_text(text_idx)
    is_shared = tiers[shingle_idx] > 0
    can_match = (
        100 * count_per_text(text_idx[is_shared]) >= similarity.min_percent * sizes
    ) & (sizes > 0)

    keep_mask = can_match[text_idx]
    text_idx = text_idx[keep_mask]
    shingle_idx = shingle_idx[keep_mask]
    is_shared = is_shared[keep_mask]
    digests = np.zeros((2, len(sizes)), np.uint64)
    for salt, digest_half in enumerate(digests):
        np.add.at(
            digest_half,
            text_idx,
            arrays.mix64(arrays.mix64(keys[shingle_idx]) + np.uint64(salt)),
        )

    text_idx = text_idx[is_shared]
    shingle_idx = shingle_idx[is_shared]
    ranks = tiers[shingle_idx].astype(np.uint64) << HASH_BITS | keys[shingle_idx] >> (
        64 - HASH_BITS
    )
    ranks = ranks[np.lexsort((tiers[shingle_idx], text_idx))].view(np.int64)
    starts = arrays.run_starts(text_idx, ranks >> FRAGMENT_SHIFT)
    segments = arrays.to_list_array(ranks, np.diff(starts, append=len(ranks)))
    profiles = arrays.append_columns(
        block.rows,
        size=sizes,
        digest=pa.array(
            [pair.tobytes() for pair in digests.T], pa.binary(), mask=~can_match
        ),
        segments=arrays.to_list_array(segments, count_per_text(text_idx[starts])),
    )
    return pa.table(profiles)


def _profile_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = documents.select(document_key().alias("key"), "text")
    blocks = store_blocks(texts)
    tree = plan_aggregation_tree(blocks)
    requests = send_requests(
        blocks, tree, partial(_count_local_frequencies, width=similarity.width)
    )
    responses = process_requests(requests, tree, _compute_frequency_tiers)
    key_ddl = texts.select("key").schema.toDDL()
    schema = f"{key_ddl}, size bigint, digest binary, segments array<array<bigint>>"
    return receive_responses(
        blocks, responses, partial(_profile_block, similarity=similarity), schema
    )


def _prefix_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode each set's prefix into one row per `rank`, with the set as `member`.

    The prefix holds every rank that could be the first one shared with a similar set. `member.rest`
    counts the set's shingles from that rank onward, which is an upper bound on the overlap.
    """
    ranks = col("ranks")
    min_overlap = expr(f"(size * {similarity.min_percent} + 99) DIV 100")
    prefix = F.slice(ranks, 1, (F.size(ranks) - min_overlap + 1).cast("int"))
    member = struct("node", "size", (col("n") - col("at")).cast("bigint").alias("rest"))
    return (
        sets.select("node", "size", flatten("segments").alias("ranks"))
        .select("node", "size", F.size(ranks).alias("n"), prefix.alias("early"))
        .select("node", "size", "n", posexplode("early").alias("at", "rank"))
        .select("rank", member.alias("member"))
    )


def _candidates(
    prefix_matches: DataFrame, other: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct (`member`, `other`) pairs whose overlap bound meets the threshold."""
    a, b = col("member"), col(other)
    can_match = similarity.reached(least(a["rest"], b["rest"]), a["size"], b["size"])
    nodes = a["node"], b["node"]
    return (
        prefix_matches.filter(can_match & (a["node"] != b["node"]))
        .select(least(*nodes).alias("a"), greatest(*nodes).alias("b"))
        .distinct()
    )


def _links(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose overlap, summed across fragments, meets the similarity threshold."""

    def explode_segments(side: str) -> DataFrame:
        exploded = sets.select("node", "size", explode("segments").alias("ranks"))
        return never_broadcast(
            exploded.select(
                col("node").alias(side),
                shiftright(col("ranks")[0], FRAGMENT_SHIFT).alias("fragment"),
                col("size").alias(f"size_{side}"),
                col("ranks").alias(f"ranks_{side}"),
            )
        )

    return (
        look_up(pairs, explode_segments("a"), ["a"])
        .join(explode_segments("b"), ["b", "fragment"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum(F.size(array_intersect("ranks_a", "ranks_b"))).alias("overlap"))
        .filter(similarity.reached(col("overlap"), col("size_a"), col("size_b")))
        .select("a", "b")
    )


def _filter_multi_component_ranks(members: DataFrame) -> DataFrame:
    """Keep the members of ranks that span multiple components.

    Adds each rank's `largest` component and `n_outside`, the number of members outside it.
    """
    n_outside = (F.sum("count") - F.max("count")).alias("n_outside")
    ranks = stage(
        members.groupBy("rank", "component")
        .count()
        .groupBy("rank")
        .agg(max_by("component", "count").alias("largest"), n_outside)
        .filter("n_outside > 0")
    )
    return stage(members.join(broadcast_if_small(ranks), "rank"))


def _build_candidate_batch(members: DataFrame, size: int) -> DataFrame:
    """Pair each `member` outside its rank's largest component with `other` sets of other components.

    Every cross-component pair has at least one set outside the largest component, so the join never
    enumerates the pairs within it. A rank with at most `size` members outside it produces all its
    pairs and is then complete. Any other rank produces about `size` pairs per member and carries
    over to the next batch.
    """
    hash_fraction = pmod(xxhash64("member.node"), 2**30) / 2**30
    sampled_members = members.filter(
        hash_fraction * col("n_outside") < size
    ).selectExpr("rank", "member AS other", "component AS other_component")
    outside_largest = members.filter("component != largest")
    return outside_largest.join(never_broadcast(sampled_members), "rank").filter(
        "component != other_component"
    )


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's `digest`, `first` document and connected `component`."""
    prefixes = _prefix_shingles(sets, similarity)
    hub_score = struct(col("member.rest") / col("member.size"), "member.node")
    hubs = stage(
        prefixes.groupBy("rank")
        .agg(max_by("member", hub_score).alias("hub"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    prefix_matches = stage(prefixes.join(broadcast_if_small(hubs), "rank"))
    members = prefix_matches.selectExpr("rank", "member", "member.node AS component")
    components = sets.selectExpr("digest", "first", "node", "node AS component")
    pairs = seen_pairs = stage(_candidates(prefix_matches, "hub", similarity))
    batch_size = FIRST_PORTION
    while True:
        edges = pairs if pairs.isEmpty() else stage(_links(pairs, sets, similarity))
        if not edges.isEmpty():
            if batch_size > FIRST_PORTION:
                current_labels = components.selectExpr("node", "component AS label")
                edges = stage(relabel(edges, current_labels, "a", "b"))
            labels = connected_components(edges)
            components = stage(relabel(components, labels, "component"))
            members = relabel(members, labels, "component")
        elif batch_size > FIRST_PORTION:
            # A batch with no edges prunes nothing, so make the next one much larger.
            batch_size *= PORTION_GROWTH**2
        if members.isEmpty():
            return components
        unresolved = _filter_multi_component_ranks(members)
        pairs = _candidates(
            _build_candidate_batch(unresolved, batch_size), "other", similarity
        )
        pairs = stage(pairs.join(never_broadcast(seen_pairs), ["a", "b"], "left_anti"))
        members = unresolved.filter(col("n_outside") > batch_size).select(
            members.columns
        )
        seen_pairs = seen_pairs.union(pairs)
        batch_size = batch_size * PORTION_GROWTH


def _assign_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's `key`, its `size`, and the smallest key in its group as `leader`."""
    profiles = stage_result(
        documents.sparkSession, lambda: _profile_documents(documents, similarity)
    )
    sets = stage(
        profiles.filter(col("digest").isNotNull())
        .groupBy("digest", "size")
        .agg(F.min("key").alias("first"), first("segments").alias("segments"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(sets, similarity)
    leaders = components.groupBy("component").agg(F.min("first").alias("leader"))
    leader_by_digest = stage(
        look_up(components, leaders, ["component"]).select("digest", "leader")
    )
    singletons = profiles.filter(col("digest").isNull()).selectExpr(
        "key", "size", "key AS leader"
    )
    with_leaders = profiles.join(
        broadcast_if_small(leader_by_digest, 2 * NARROW_ROW_BYTES), "digest"
    )
    return with_leaders.select("key", "size", "leader").unionByName(singletons)


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its component.

    Texts are split on ASCII whitespace and A-Z is lowercased. Shingles are compared by 58-bit hash.
    A text shorter than the shingle width forms a single shingle, and long texts are not truncated.
    Null and empty texts have no shingles and never match. The threshold is inclusive. Each row is a
    separate document, so repeated rows count as duplicates. A group with only null ids has a null
    `component_id`. Other columns are ignored, and empty input produces empty output.
    """
    groups = stage_result(
        documents.sparkSession, lambda: _assign_duplicate_groups(documents, similarity)
    )
    return groups.selectExpr(
        "key.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Ties between rows with the same id and text are broken arbitrarily.
    Rows whose text has no words are always kept.
    """
    duplicate_keys = stage_result(
        documents.sparkSession,
        lambda: _assign_duplicate_groups(documents, similarity)
        .filter("size > 0")
        .groupBy("key", (col("key") == col("leader")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1"),
    )
    unaffected = exclude_documents(documents, document_key(), duplicate_keys)
    repeated_leaders = duplicate_keys.filter("leads")
    if repeated_leaders.isEmpty():
        return unaffected
    leader_rows = to_keyed_rows(documents, document_key()).join(
        broadcast_if_small(repeated_leaders), "key", "left_semi"
    )
    return unaffected.union(leader_rows.dropDuplicates(["key"]).select("row.*"))
