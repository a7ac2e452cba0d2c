"""Tests for tree expressions on synthetic random, malformed and very large trees."""

import random
from dataclasses import astuple

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from syntaxmill.functions import render
from syntaxmill.functions.dependencies import drop_punctuation
from syntaxmill.model import DependencyRules
from syntaxmill.operators import treebank
from tests import odd_tables
from tests.brute_force import trees
from tests.compare import assert_same_rows

LEAVES = "NN a|NNS b|NNP Kim|POS 's|VBN done|VBD was|RB not|CC and|CC Or|IN of|IN In|DT the|. ."


def _create_trees_df(spark, brackets):
    return spark.createDataFrame(
        list(enumerate(brackets)), "tree_id int, bracket string"
    )


def _random_node(rng, depth):
    if depth == 0 or rng.random() < 0.4:
        return f"({rng.choice(LEAVES.split('|'))})"
    children = (_random_node(rng, depth - 1) for _ in range(rng.randint(1, 4)))
    return (
        f"({rng.choice(['S', 'NP', 'NP', 'VP', 'VP', 'PP', 'X'])} {' '.join(children)})"
    )


def _random_trees(n, depth):
    rng = random.Random(1)
    return [f"(ROOT {_random_node(rng, depth)})" for _ in range(n)]


def test_renders_tagged_text_indented_tree_and_edge_list(spark, odd):
    tree_col = col("bracket")
    rules = DependencyRules.load(spark, odd.folder)
    rendered_df = _create_trees_df(spark, odd_tables.TREES[:1]).select(
        render.render_tagged_text(tree_col),
        render.render_indented_tree(tree_col),
        render.render_edge_list(drop_punctuation(rules.collapsed("bracket"))).alias(
            "edges"
        ),
    )
    assert tuple(rendered_df.first()) == (
        "The/DT cat/NN sat/VBD on/IN the/DT mat/NN ./.",
        "(ROOT\n  (S\n    (NP (DT The) (NN cat))\n    (VP (VBD sat)\n      (PP (IN on)\n"
        "        (NP (DT the) (NN mat))))\n    (. .)))\n",
        "[det(cat-2, The-1), nsubj(sat-3, cat-2), root(ROOT-0, sat-3), case(mat-6, on-4), "
        "det(mat-6, the-5), nmod:on(sat-3, mat-6)]",
    )


def test_validation_matches_reference_on_mutated_trees(spark):
    rng, brackets = random.Random(2), []
    for tree in _random_trees(4_000, 2):
        for char in rng.choice([")(", "()", "x", " \n", "\t"]):
            idx = rng.randint(0, len(tree))
            tree = tree[:idx] + char + tree[idx:]
        brackets.append(tree)
    status_df = treebank.validate_trees(_create_trees_df(spark, brackets)).select(
        "tree_id", "status", "canonical"
    )
    expected = enumerate(map(trees.read, brackets))
    assert_same_rows(
        status_df, [(n, status, tree and str(tree)) for n, (status, tree) in expected]
    )


def test_dependencies_match_reference_on_random_trees(spark, odd):
    brackets = _random_trees(2_000, 4)
    rules = DependencyRules.load(spark, odd.folder)
    expected = [
        (tree_id, *astuple(edge))
        for tree_id, bracket in enumerate(brackets)
        for edge in odd.collapsed(trees.read(bracket)[1])
    ]
    assert {"neg", "auxpass", "nmod:poss", "iobj", "conj:or"} <= {
        row[3] for row in expected
    }
    assert_same_rows(
        treebank.collapsed_dependencies(_create_trees_df(spark, brackets), rules),
        expected,
    )


def test_indented_tree_round_trips(spark):
    trees_df = _create_trees_df(spark, _random_trees(500, 4))
    indented_df = trees_df.withColumn(
        "bracket", render.render_indented_tree(col("bracket"))
    )
    assert_same_rows(treebank.valid_trees(indented_df), trees_df)


def test_handles_very_deep_and_very_wide_trees(spark, odd):
    n = 20_000
    deep_tree = "(ROOT " + "(VP (VBD did) " * n + "(VP (VB run))" + ")" * (n + 1)
    wide_tree = "(ROOT (X" + " (NP (NN a))" * n + "))"
    valid_df = treebank.valid_trees(_create_trees_df(spark, [deep_tree, wide_tree]))
    nodes_df = treebank.nodes(valid_df)
    sizes_df = nodes_df.groupBy("tree_id").agg(
        count("*"), F.max("depth"), F.max("stop")
    )
    assert_same_rows(sizes_df, [(0, 2 * n + 3, n + 2, n + 1), (1, 2 * n + 2, 3, n)])
    edges_df = treebank.collapsed_dependencies(
        valid_df, DependencyRules.load(spark, odd.folder)
    )
    expected = [
        (0, "root", 0, 1),
        (0, "aux", n + 1, n),
        (1, "root", 0, 1),
        (1, "dep", 1, n - 1),
    ]
    assert_same_rows(
        edges_df.groupBy("tree_id", "relation", "gov_idx").count(), expected
    )
