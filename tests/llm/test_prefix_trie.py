"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from syntaxmill.llm import arrays, prefix_trie
from tests.llm.corpus import CONFLICTING_COLUMNS, sort_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPARED_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes ends_sha256"
)


def brute_force_nodes(conversations):
    """Compute `COMPARED_COLUMNS` for every prefix, given `(role, text)` lists keyed by conv_id."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows = {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_rows = ids_by_prefix[prefix], [
            rows[child] for child in children[prefix]
        ]
        terminal_ids = ",".join(
            str(i) for i in conv_ids if len(conversations[i]) == len(prefix)
        )
        saved_bytes = (len(conv_ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        rows[prefix] = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids),
            len(child_rows),
            sum(row[5] for row in child_rows) or 1,
            sum(row[6] for row in child_rows) + saved_bytes,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        children[prefix[:-1]].append(prefix)
    return sort_rows(rows.values())


def make_turns_df(spark, rows):
    extra_columns = {
        name: lit("extra")
        for name in [*CONFLICTING_COLUMNS, "path", "step", "node", "depth"]
    }
    return (
        spark.createDataFrame(rows, TURNS_SCHEMA)
        .repartition(3)
        .withColumns(extra_columns)
    )


def collect_nodes(trie):
    return sort_rows(trie.nodes.select(COMPARED_COLUMNS.split()).collect())


@pytest.mark.parametrize("shard_size", [1, 40, prefix_trie.PREFIXES_PER_SHARD])
def test_nodes_match_brute_force_regardless_of_hot_prefix_sharding(spark, shard_size):
    rng = random.Random(3)
    choices = [("user", "hi"), ("user", "é"), ("bot", "hi"), ("", "")]
    conversations = {
        conv_id: (
            choices[:3]
            if conv_id % 3 == 0
            else rng.choices(choices, k=rng.randint(0, 5))
        )
        for conv_id in range(-50, 400)
    }
    conversations |= {2**63 - 1: rng.choices(choices, k=700), -(2**63): choices[:2]}
    rows = [
        (i, n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids_df = spark.createDataFrame(list(conversations), "bigint").toDF("conv_id")
    trie = prefix_trie.build_trie(make_turns_df(spark, rows), conv_ids_df, shard_size)
    assert collect_nodes(trie) == brute_force_nodes(conversations)

    depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert sort_rows(depths_df.collect()) == sort_rows(
        (i, len(x)) for i, x in conversations.items()
    )


def test_edge_case_rows(spark):
    long_text = "w" * 300_000
    rows = [
        *[
            (1, 7, "a", long_text),
            (1, None, None, None),
            (2, -1, "", ""),
            (2, 0, "a", long_text),
        ],
        *[
            (3, 0, "", None),
            (3, 1, "a", long_text + "!"),
            (4, 0, "a", "b"),
            (4, 0, "a", "b"),
        ],
        *[(5, 0, "a:", "b"), (6, 0, "a", ":b"), (None, 0, "a", "b")],
        *[(7, 0, "x", "1"), (7, 0, "y", "2"), (8, 5, "y", "2"), (8, 5, "x", "1")],
    ]
    expected = {
        **dict.fromkeys([1, 2], [("", ""), ("a", long_text)]),
        3: [("", ""), ("a", long_text + "!")],
        4: [("a", "b"), ("a", "b")],
        5: [("a:", "b")],
        6: [("a", ":b")],
        **dict.fromkeys([7, 8], [("x", "1"), ("y", "2")]),
    }
    trie = prefix_trie.build_trie(make_turns_df(spark, rows))
    assert collect_nodes(trie) == brute_force_nodes(expected)


def test_empty_input(spark):
    trie = prefix_trie.build_trie(make_turns_df(spark, []))
    assert trie.nodes.isEmpty() and trie.ends.isEmpty()


def test_node_table_is_minimal_and_rejects_unknown_or_colliding_digests():
    high_bits = np.arange(1000, dtype=np.uint64)
    # With the first seed, all of these digests hash to the same key.
    digests = (
        np.column_stack([high_bits, arrays.mix64(high_bits)])
        .view(prefix_trie.DIGEST)
        .ravel()
    )
    table = prefix_trie.NodeTable(np.tile(digests[1:], 2))
    assert sorted(table.slots(digests[1:])) == list(range(999))
    with pytest.raises(KeyError):
        table.slots(digests[:1])
    with pytest.raises(ValueError, match="same digest"):
        table.scatter(np.array([0, 0]), np.array([1, 2]))
