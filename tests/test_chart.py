"""Check the per-task chart parser against exhaustive tree enumeration on random grammars."""

import math
from functools import cache
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from syntaxmill.chart import readout
from syntaxmill.chart.weights import probabilities, rule_uses
from tests.brute_force.compiling import Rule, build_chart_grammar
from tests.brute_force.parsing import Parser

LABELS = ["ROOT", "A", "A-B"]
TAGS = ["T", "T$", "U"]
WORDS = {"a": ["T"], "b": ["T", "T$"], "é": ["U", "T$"]}
SENTENCES = st.lists(st.text("abé", min_size=1, max_size=5), min_size=1, max_size=4)


def _grammar_strategy(costs):
    rhs = st.lists(st.sampled_from(LABELS + TAGS), min_size=1, max_size=3).map(tuple)
    rules = st.dictionaries(
        st.tuples(st.sampled_from(LABELS), rhs), costs, min_size=8, max_size=16
    )
    return rules.map(
        lambda rule_costs: [
            Rule(lhs, rhs, cost) for (lhs, rhs), cost in rule_costs.items()
        ]
    )


def _lexicon_entries(cost):
    return [(word, tag, cost) for word, tags in WORDS.items() for tag in tags]


def _read(reader, rules, sentences, tag_cost, k=1, **options):
    leaves = [
        [
            {"word": w, "tags": [{"cost": tag_cost, "tag": t} for t in WORDS[w]]}
            for w in sentence
        ]
        for sentence in sentences
    ]
    batch = pa.record_batch({"n_places": range(1, len(leaves) + 1), "leaves": leaves})
    grammar = build_chart_grammar(rules, TAGS, "ROOT", k)
    results = []
    for max_dense_symbols in (0, math.inf):
        with patch.object(readout, "MAX_DENSE_SYMBOLS", max_dense_symbols):
            batches = readout.read_charts([batch], grammar, reader, **options)
            results.append([row for batch in batches for row in batch.to_pylist()])
    assert results[0] == results[1], "the sparse and the dense fill disagree"
    return results[0]


def _best(rules, sentences, tag_cost, k, **options):
    rows = _read(readout.best_trees, rules, sentences, tag_cost, k, **options)
    return [
        [(row["cost"], row["bracket"]) for row in rows if row["n_places"] == n]
        for n in range(1, len(sentences) + 1)
    ]


def _enumerate_trees(rules, sentence, max_cost):
    """Return sorted (cost, bracket) pairs for all trees with total rule cost up to `max_cost`."""

    @cache
    def expand_sequence(labels, words, budget):
        if not labels or not words:
            return [] if labels or words else [(0, "")]
        return [
            (cost + rest_cost, f" {tree}{rest}")
            for split in range(1, len(words) - len(labels) + 2)
            for cost, tree in expand_label(labels[0], words[:split], budget)
            for rest_cost, rest in expand_sequence(
                labels[1:], words[split:], budget - cost
            )
        ]

    def expand_label(label, words, budget):
        if label in WORDS.get(words, []):
            yield 0, f"({label} {words})"
        for rule in (
            rule for rule in rules if rule.lhs == label and rule.cost <= budget
        ):
            for cost, children in expand_sequence(rule.rhs, words, budget - rule.cost):
                yield rule.cost + cost, f"({label}{children})"

    return sorted(expand_label("ROOT", sentence, max_cost))


@settings(max_examples=150, deadline=None, derandomize=True)
@given(_grammar_strategy(st.integers(1, 2)), SENTENCES, st.sampled_from([1, 3]))
def test_k_best_trees_match_exhaustive_enumeration(rules, sentences, k):
    for sentence, actual in zip(sentences, _best(rules, sentences, 0, k)):
        assert [tree for tree in actual if tree[0] <= 7] == _enumerate_trees(
            rules, sentence, 7
        )[:k]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    _grammar_strategy(st.sampled_from([1, 2, 10**8, 10**10])),
    SENTENCES,
    st.sampled_from([0, 10**9]),
    st.sampled_from([1, readout.MAX_CELLS]),
)
def test_matches_reference_with_large_costs_and_small_blocks(
    rules, sentences, tag_cost, max_cells
):
    expected = [
        Parser(rules, _lexicon_entries(tag_cost)).best(sentence, 3)
        for sentence in sentences
    ]
    assert _best(rules, sentences, tag_cost, 3, max_cells=max_cells) == expected


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    _grammar_strategy(st.sampled_from([1_500_000, 2_000_000, 300_000_000])), SENTENCES
)
def test_probabilities_and_expected_rule_counts_do_not_underflow(rules, sentences):
    tag_cost = 400_000_000
    expected_counts = np.zeros(len(rules))
    for row in _read(probabilities, rules, sentences, tag_cost):
        weights = Parser(rules, _lexicon_entries(tag_cost)).weights(
            sentences[row["n_places"] - 1]
        )
        if weights is None:
            assert row["log_prob"] is None and row["best_share"] is None
        else:
            assert math.isclose(row["log_prob"], np.log(weights[0]), rel_tol=1e-12)
            assert 0 < row["best_share"] <= 1
            expected_counts += row["n_places"] * (weights[1:] / weights[0]).astype(
                float
            )
    rows = _read(rule_uses, rules, sentences, tag_cost)
    actual = np.bincount(
        [row["rule_id"] for row in rows], [row["expected"] for row in rows]
    )
    assert actual == pytest.approx(expected_counts, rel=1e-8)


def test_zero_cost_cycle_yields_best_tree_but_probabilities_raise():
    rules = [Rule("ROOT", ("A",), 0), Rule("A", ("ROOT",), 0), Rule("A", ("T",), 0)]
    assert _best(rules, ["a"], 0, 1) == [[(0, "(ROOT (A (T a)))")]]
    with pytest.raises(ValueError, match="cycle"):
        _read(probabilities, rules, ["a"], 0)


@settings(max_examples=100, deadline=None, derandomize=True)
@given(_grammar_strategy(st.sampled_from([1, 10**5, 4 * 10**8, 10**10])), SENTENCES)
def test_pruning_does_not_drop_low_probability_units(rules, sentences):
    exact, pruned = (
        _best(rules, sentences, 7, 1, rough=prune) for prune in (False, True)
    )
    assert list(map(len, pruned)) == list(map(len, exact))
    assert all(actual >= best for actual, best in zip(pruned, exact))


def test_span_rows_are_contiguous_per_unit():
    rules = [Rule("ROOT", ("A", "A"), 1), Rule("A", ("T",), 2)]
    units = [
        row["n_places"]
        for row in _read(readout.span_costs, rules, ["aa", "aa", "aa"], 0)
    ]
    assert units == [1] * 5 + [2] * 5 + [3] * 5
