"""Hidden subcategories: the expectations against a sum over all assignments, and the accuracy."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, flatten, length, transform

from syntaxmill.chart.subcategories import (
    Parameters,
    compute_expectations,
    pack_trees,
    unpack_trees,
)
from syntaxmill.functions.trees import phrases
from syntaxmill.model import Grammar
from syntaxmill.operators import evaluation, latent, parsing, treebank
from syntaxmill.plans import training
from syntaxmill.queries import models
from syntaxmill.queries.inputs import read_valid_trees
from syntaxmill.scratch import stage
from tests.traffic import measure_shuffle_write_bytes


def test_expectations_sum_over_all_assignments_of_subcategories():
    random = np.random.default_rng(1)
    names = ["ROOT\tS\t", "S\tT\tT", "T", "T\tknown"]
    steps = random.random((2, 2, 2, 2))
    entries = random.random((2, 2))
    model = Parameters(
        pa.array(names), np.array([0, 1, 2, 2]), steps, entries, np.ones((3, 2))
    )
    nodes = [
        {"id": 0, "name": names[0], "stand_in": "", "left": 2, "right": None},
        {"id": 2, "name": names[1], "stand_in": "", "left": 4, "right": 6},
        {"id": 4, "name": "T\trare", "stand_in": "T"},
        {"id": 6, "name": "T\tknown", "stand_in": "T"},
    ]
    expected = np.zeros(steps.shape), np.zeros(entries.shape)
    for s, a, b in product(range(2), repeat=3):
        uses = [(0, (0, 0, s, 0)), (0, (1, s, a, b)), (1, (0, a)), (1, (1, b))]
        weight = math.prod((steps, entries)[table][cell] for table, cell in uses)
        for table, cell in uses:
            expected[table][cell] += weight

    found = compute_expectations(
        model, [pa.record_batch({"n": [2, 3], "nodes": [nodes, nodes[::-1]]})]
    )
    for counts, total in zip(expected, found):
        assert total == pytest.approx(5 * counts / expected[0][0].sum())


@pytest.mark.parametrize("min_word_count", [1, 3])
def test_every_qualifying_word_gets_weights_of_its_own(spark, sample, min_word_count):
    grammar = latent.LatentGrammar(
        read_valid_trees(spark, sample.folder), min_word_count
    )
    grammar.refine(n_passes=1)
    uses = Counter(
        f"{x.label}\t{x.word.lower()}" for t in sample.gold.values() for x in t.leaves
    )
    found = {row.name: sum(row.counts) for row in grammar.words.collect()}
    assert found == pytest.approx(
        {name: n for name, n in uses.items() if n >= min_word_count}
    )


def test_subcategories_parse_unseen_sentences_better(spark, larger_sample, tmp_path):
    gold = stage(treebank.with_folds(read_valid_trees(spark, larger_sample.folder)))

    def held_out_f1(train):
        folder = f"{tmp_path}/{train.__name__}"
        train(gold.filter("fold > 0"), folder)

        def parse(units):
            parses = parsing.parse(units, Grammar.load(spark, folder))
            return parses.withColumn(
                "bracket", latent.strip_subcategories(col("bracket"))
            )

        return (
            evaluation.bracket_scores(gold.filter("fold = 0"), parse, "fold").first().f1
        )

    assert held_out_f1(training.train_latent) > held_out_f1(training.train) + 0.02


def test_probabilities_sum_to_one_on_odd_rows(spark, odd):
    rules = models.latent_grammar_training(spark, odd.folder)
    totals = dict(rules.groupBy("lhs").sum("probability").collect())
    assert {"ROOT", "NP^0"} <= set(totals)
    assert list(totals.values()) == pytest.approx([1] * len(totals))


def test_packed_trees_give_the_same_expectations(spark, tables):
    nodes = flatten(transform(phrases("bracket"), latent._two_child_nodes)).alias(
        "nodes"
    )
    trees = read_valid_trees(spark, tables.folder).select(
        length("bracket").alias("n"), nodes
    )
    trees = trees.toArrow().combine_chunks()
    every = trees["nodes"].chunk(0).flatten().to_pylist()
    steps = sorted({node["name"] for node in every if node["left"] is not None})
    leaves = [node for node in every if node["left"] is None]
    entries = sorted({x["stand_in"] for x in leaves} | {x["name"] for x in leaves[::3]})
    random = np.random.default_rng(0)
    names = steps + entries
    weights = random.random((len(steps), 2, 2, 2)), random.random((len(entries), 2))
    model = Parameters(
        pa.array(names), np.arange(len(names)) % 5, *weights, np.ones((5, 2))
    )
    packed = compute_expectations(model, unpack_trees(pack_trees(trees)).to_batches())
    for found, expected in zip(packed, compute_expectations(model, trees.to_batches())):
        assert np.array_equal(found, expected)


def test_a_pass_shuffles_a_few_bytes_per_node(spark):
    leaves = (
        "transform(sequence(1, 12), i -> concat('(A (T w', pmod(hash(id, i), 9), '))'))"
    )
    bracket = f"concat('(ROOT ', array_join({leaves}, ' '), ')') AS bracket"
    grammar = latent.LatentGrammar(
        spark.range(2000).selectExpr("id AS tree_id", bracket)
    )
    grammar._split()
    assert (
        0
        < measure_shuffle_write_bytes(spark, lambda: grammar._refit(1))
        < 2000 * 35 * 3
    )
