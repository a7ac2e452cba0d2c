"""Check that task memory scales with chart size rather than the number of grammar steps."""

import math
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest

from syntaxmill.chart import readout, sparse, table
from tests.brute_force.compiling import Rule, build_chart_grammar


def _make_dense_grammar(n_labels):
    """Build a grammar in which every label can expand to any pair of labels."""
    labels = ["ROOT", *(f"L{n}" for n in range(1, n_labels))]
    productions = [(label, ("T",)) for label in labels] + list(
        product(labels, product(labels, labels))
    )
    rules = [
        Rule(lhs, rhs, 1 + n * n * 7919 % 100_003)
        for n, (lhs, rhs) in enumerate(productions)
    ]
    return build_chart_grammar(rules, ["T"], "ROOT", 1)


def _parse(grammar, n_units):
    leaves = [
        [{"word": f"w{n}", "tags": [{"cost": n, "tag": "T"}]}] * 6
        for n in range(n_units)
    ]
    units = pa.record_batch({"unit": range(n_units), "leaves": leaves})
    batches = readout.read_charts([units], grammar, readout.best_trees)
    return pa.Table.from_batches(list(batches)).sort_by("unit")


def test_peak_memory_is_bounded_with_many_steps_per_symbol(monkeypatch):
    grammar = _make_dense_grammar(12)
    expected = _parse(grammar, 500)
    monkeypatch.setattr(readout, "MAX_DENSE_SYMBOLS", 0)
    tracemalloc.start()
    try:
        actual = _parse(grammar, 500)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == expected and len(actual) == 500
    assert peak_bytes < 400e6


@pytest.mark.parametrize("max_dense_symbols", [0, math.inf])
def test_chunking_and_block_splitting_do_not_change_trees(
    monkeypatch, max_dense_symbols
):
    grammar = _make_dense_grammar(4)
    expected = _parse(grammar, 7)
    monkeypatch.setattr(readout, "MAX_DENSE_SYMBOLS", max_dense_symbols)
    monkeypatch.setattr(table, "WAYS_AT_ONCE", 5)
    monkeypatch.setattr(sparse, "MAX_WAITING", 1)
    assert _parse(grammar, 7) == expected
