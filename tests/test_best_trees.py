"""Check that the best-tree search optimizations save work without changing any tree."""

import math
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from syntaxmill.chart import readout
from tests.brute_force.compiling import Rule, build_chart_grammar
from tests.brute_force.parsing import Parser

LABELS = ["ROOT", "A", "A-B"]
TAGS = ["T", "T$", "U"]
WORDS = {"a": ["T"], "b": ["T", "T$"], "é": ["T$", "U"]}


def _parse(rules, sentences):
    leaves = [
        [
            {
                "word": w,
                "tags": [{"cost": 1, "tag": tag} for tag in WORDS[w]],
                "unknown": False,
            }
            for w in sentence
        ]
        for sentence in sentences
    ]
    units = pa.record_batch({"unit": range(len(leaves)), "leaves": leaves})
    batches = readout.read_best_trees(
        [units], build_chart_grammar(rules, TAGS, "ROOT", 1)
    )
    rows = pa.Table.from_batches(list(batches)).sort_by("unit").to_pylist()
    return [(row["cost"], row["bracket"]) for row in rows]


def _expected_best_trees(rules, sentences):
    parser = Parser(
        rules, [(word, tag, 1) for word, tags in WORDS.items() for tag in tags]
    )
    fallbacks = (
        (None, " ".join(f"({WORDS[w][0]} {w})" for w in sentence))
        for sentence in sentences
    )
    return [
        [*parser.best(sentence, 1), fallback][0]
        for sentence, fallback in zip(sentences, fallbacks)
    ]


@pytest.fixture
def cost_charts(monkeypatch):
    """Record every chart passed to `readout.best_trees`."""
    charts = []
    original_best_trees = readout.best_trees

    def record_chart(chart, units):
        charts.append(chart)
        return original_best_trees(chart, units)

    monkeypatch.setattr(readout, "best_trees", record_chart)
    return charts


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(
            st.sampled_from([*LABELS, "U"]),
            st.lists(
                st.sampled_from(["A", *LABELS, *TAGS]), min_size=1, max_size=4
            ).map(tuple),
        ),
        st.sampled_from([1, 2, 3, 3 * 10**8]),
        min_size=8,
        max_size=30,
    ),
    st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=12),
    st.sampled_from([0, math.inf]),
)
def test_best_trees_match_reference_parser_on_random_grammars(
    rule_costs, sentences, max_dense_symbols
):
    rule_costs = {("ROOT", ("A",)): 1, ("A", ("T",)): 1} | rule_costs
    rules = [Rule(lhs, rhs, cost) for (lhs, rhs), cost in rule_costs.items()]
    with patch.object(readout, "MAX_DENSE_SYMBOLS", max_dense_symbols):
        assert _parse(rules, sentences) == _expected_best_trees(rules, sentences)


def test_rule_variants_and_overlong_rules_do_not_increase_chart_size(cost_charts):
    base_rules = [
        Rule("A", ("T",), 1),
        Rule("A", ("A", "A"), 1),
        Rule("ROOT", ("A",) * 4, 9),
    ]
    variants = [Rule("ROOT", ("A", "A", "A", tag), n) for n, tag in enumerate(TAGS, 1)]
    overlong = [Rule("A", ("A",) * 9 + suffix, 5) for suffix in product(TAGS, TAGS)]
    for rules in (base_rules, base_rules + variants + overlong):
        assert _parse(rules, ["ababab"]) == _expected_best_trees(rules, ["ababab"])
    base_chart, extended_chart = cost_charts
    assert len(extended_chart.cells) == len(base_chart.cells)


def test_only_overflowing_units_use_int64_costs(cost_charts):
    rules = [
        Rule("ROOT", ("T",), 1),
        Rule("ROOT", ("T", "ROOT"), 1),
        Rule("ROOT", ("U", "ROOT"), 3 * 10**8),
    ]
    sentences = ["a" * 12, "é" * 11 + "a", "é" + "a" * 11]
    assert _parse(rules, sentences) == _expected_best_trees(rules, sentences)
    sizes = [(chart.cells.dtype, chart.n_units) for chart in cost_charts]
    assert sizes == [(np.uint32, 3), (np.int64, 1)]


def test_skips_cost_chart_for_unparseable_units(cost_charts):
    rules = [Rule("ROOT", ("T", "U"), 1), Rule("ROOT", ("T", "ROOT", "U"), 2)]
    sentences = [
        "".join(words) for n in range(1, 7) for words in product("aé", repeat=n)
    ]
    assert _parse(rules, sentences) == _expected_best_trees(rules, sentences)
    assert sum(chart.n_units for chart in cost_charts) == 3
