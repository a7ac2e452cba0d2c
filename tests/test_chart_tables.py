"""Check the parser tables compiled by Spark against a pure-Python reference compiler."""

import random
from functools import cache
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from syntaxmill import model
from syntaxmill.chart import readout
from syntaxmill.chart.grammar import ChartGrammar
from syntaxmill.model import Grammar, ModelError
from syntaxmill.operators import chart_tables, compilation
from tests.brute_force import compiling
from tests.brute_force.parsing import Parser
from tests.compare import assert_same_rows

RULES_SCHEMA = "lhs string, rhs array<string>, cost bigint"
LABELS = ["ROOT", "A", "A-B", "C"]
TAGS = ["T", "T$", "U"]
WORDS = {"a": ["T"], "b": ["T$", "U"]}
SENTENCES = [
    "".join(letters) for n in (1, 2, 4) for letters in product(WORDS, repeat=n)
]
PREFIXES = [f"g{n:02d}" for n in range(60)]


def _random_rules(prefix):
    """Generate rules with cycles, ties and undefined symbols, prefixed so grammars can share a table."""
    rng, rule_costs = random.Random(prefix), {}
    for lhs in ["ROOT", *rng.choices(LABELS, k=rng.randint(4, 16))]:
        rhs = rng.choices([*LABELS, *TAGS * 2, "NONE"], k=rng.choice([1, 1, 2, 3, 4]))
        rule_costs[prefix + lhs, tuple(prefix + child for child in rhs)] = rng.randint(
            1, 2
        )
    return [compiling.Rule(*rule, cost) for rule, cost in rule_costs.items()]


ALL_RULES = [rule for prefix in PREFIXES for rule in _random_rules(prefix)]
ALL_TAGS = [prefix + tag for prefix in PREFIXES for tag in TAGS]


def _create_grammar_dfs(spark, rules, tags):
    rules = pa.table(list(map(list, zip(*rules))), ["lhs", "rhs", "cost"])
    return spark.createDataFrame(rules), spark.createDataFrame(pa.table({"tag": tags}))


@cache
def _two_best_trees(prefix):
    unprefixed_rules = [
        (
            lhs.removeprefix(prefix),
            tuple(child.removeprefix(prefix) for child in rhs),
            cost,
        )
        for lhs, rhs, cost in _random_rules(prefix)
    ]
    parser = Parser(
        unprefixed_rules, [(word, tag, 0) for word in WORDS for tag in WORDS[word]]
    )
    return sorted((text, *tree) for text in SENTENCES for tree in parser.best(text, 2))


@pytest.mark.parametrize("k", [1, 3])
def test_steps_match_reference_compiler(spark, k):
    rules = [
        *ALL_RULES,
        ("a helper", ("g00A",), 1),
        ("a helper", ("g00T", "a helper"), 2),
    ]
    tags = [*ALL_TAGS, "g01A"]
    actual_df = chart_tables.steps(*_create_grammar_dfs(spark, rules, tags), k)
    expected = compiling.steps(rules, tags, k)
    assert_same_rows(
        actual_df.withColumn("rule_id", col("rule_id").isNotNull()),
        [tuple(step._replace(rule_id=step.rule_id is not None)) for step in expected],
    )


@pytest.fixture(scope="module")
def steps(spark):
    return chart_tables.steps(
        *_create_grammar_dfs(spark, ALL_RULES, ALL_TAGS), k=2
    ).toArrow()


@pytest.mark.parametrize("n_passes", [0, chart_tables.WIDTH_PASSES])
def test_width_bounds_and_best_trees_are_correct_for_any_pass_count(
    spark, monkeypatch, steps, n_passes
):
    symbols = chart_tables.symbols(
        *_create_grammar_dfs(spark, ALL_RULES, ALL_TAGS), n_passes
    ).toArrow()
    min_widths, max_widths = compiling.compute_width_bounds(
        compiling.steps(ALL_RULES, ALL_TAGS, 1), ALL_TAGS
    )
    for row in symbols.to_pylist():
        assert row["shortest"] <= min_widths[row["symbol"]]
        assert row["longest"] >= max_widths[row["symbol"]]

    for prefix, max_dense_symbols in product(PREFIXES, (0, 10**6)):
        monkeypatch.setattr(readout, "MAX_DENSE_SYMBOLS", max_dense_symbols)
        grammar_symbols = symbols.filter(pc.match_substring(symbols["symbol"], prefix))
        grammar_steps = steps.filter(pc.match_substring(steps["parent"], prefix))
        grammar = ChartGrammar(grammar_symbols, grammar_steps, f"{prefix}ROOT", k=2)
        leaves = [
            [
                {"word": w, "tags": [{"cost": 0, "tag": prefix + t} for t in WORDS[w]]}
                for w in text
            ]
            for text in SENTENCES
        ]
        batch = pa.record_batch({"sentence": SENTENCES, "leaves": leaves})
        actual = pa.Table.from_batches(
            readout.read_charts([batch], grammar, readout.best_trees)
        )
        assert _two_best_trees(prefix) == sorted(
            (row["sentence"], row["cost"], row["bracket"].replace(prefix, ""))
            for row in actual.to_pylist()
        )


def test_k_best_chain_search_terminates_on_zero_cost_cycle(spark):
    rules_df = spark.createDataFrame([("A", ["A"], 0), ("A", ["T"], 1)], RULES_SCHEMA)
    chains = compilation.best_chains(rules_df, k=2, prefer_short=False).collect()
    assert sorted("".join(row.labels) for row in chains) == ["AA", "AAT", "AT"]


def test_compiled_grammar_is_cached_until_rules_change(spark, odd, monkeypatch):
    grammar = Grammar.load(spark, odd.folder)
    cached_files = grammar.compiled()[1].inputFiles()
    monkeypatch.delattr(chart_tables, "steps")
    assert (
        Grammar(grammar.rules.repartition(3), grammar.lexicon)
        .compiled()[1]
        .inputFiles()
        == cached_files
    )
    updated_rules_df = grammar.rules.withColumn("cost", col("cost") + 1)
    with pytest.raises(AttributeError):
        Grammar(updated_rules_df, grammar.lexicon).compiled()
    monkeypatch.undo()
    _, recompiled_df = Grammar(updated_rules_df, grammar.lexicon).compiled()
    assert_same_rows(
        recompiled_df.filter("rule_id IS NOT NULL").select("cost"),
        updated_rules_df.select("cost"),
    )


def test_rejects_grammar_exceeding_compiled_row_limit(spark, odd, monkeypatch):
    monkeypatch.setattr(model, "MAX_COMPILED_ROWS", 5)
    with pytest.raises(ModelError, match="more than 5"):
        Grammar.load(spark, odd.folder).steps()
