"""Test the Markovized grammar, which builds phrases child by child, as loaded by parsing jobs."""

import math
from itertools import pairwise

import pytest

from syntaxmill.model import Grammar
from syntaxmill.operators import parsing
from syntaxmill.plans import training
from syntaxmill.queries.inputs import read_valid_trees
from syntaxmill.sources.versions import Versions
from tests.brute_force import trees
from tests.brute_force.compiling import collect_rules
from tests.brute_force.parsing import Parser, estimate_steps, min_markov_cost
from tests.brute_force.tables import group_by


@pytest.fixture(scope="module")
def folder(spark, sample, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("markov"))
    training.train_markov(read_valid_trees(spark, sample.folder), path)
    return path


@pytest.fixture(scope="module")
def grammar(spark, folder):
    return Grammar.load(spark, folder)


def test_rule_probabilities_sum_to_one_per_symbol(grammar):
    for rules in group_by(collect_rules(grammar), lambda rule: rule.lhs).values():
        assert min(rule.cost for rule in rules) >= 0
        assert sum(math.exp(-rule.cost / 1e6) for rule in rules) == pytest.approx(
            1, abs=1e-5
        )


def test_markov_grammar_has_higher_held_out_coverage_than_plain_grammar(spark, folder):
    coverage_df = Versions(spark, folder).open().table("coverage")
    counts = {row.grammar: row for row in coverage_df.collect()}
    assert counts["markov"].n_sentences == counts["plain"].n_sentences
    assert counts["markov"].n_parsed > counts["plain"].n_parsed


def test_best_trees_have_min_markov_cost_and_only_treebank_labels(
    spark, sample, grammar
):
    plain_parser = Parser.estimated_from(sample.gold.values())
    steps = estimate_steps(sample.gold.values())
    short_units = {
        " ".join(words): words for words in sample.distinct.values() if len(words) <= 8
    }
    units_df = spark.createDataFrame(
        [(x, x) for x in short_units], "unit_id string, words string"
    )
    n_with_unseen_rules = 0
    for row in parsing.parse(units_df.coalesce(2), grammar).collect():
        tags = plain_parser.tags_of(short_units[row.unit_id])
        assert row.cost == min_markov_cost(steps, tags)
        if row.parsed:
            tree = trees.read(row.bracket)[1]
            used_steps = (
                (x.label, *step)
                for x in tree.phrases
                for step in pairwise(["", *x.rhs, ""])
            )
            leaves = zip(tags, tree.leaves)
            tag_costs = (
                cost
                for candidates, leaf in leaves
                for cost, tag in candidates
                if tag == leaf.label
            )
            assert row.cost == sum(steps[step][2] for step in used_steps) + sum(
                tag_costs
            )
            n_with_unseen_rules += any(
                phrase.rhs not in plain_parser.by_rhs for phrase in tree.phrases
            )
    assert n_with_unseen_rules
