"""Tests for model validation, publishing and joins."""

import random
from functools import partial

import pyarrow as pa
import pytest

from syntaxmill import sharing
from syntaxmill.chart import readout
from syntaxmill.model import Grammar, Lexicon, ModelError
from syntaxmill.operators import compilation, corpus, parsing, tagging, treebank
from syntaxmill.operators.tagger import Tagger
from syntaxmill.plans import training
from syntaxmill.queries import jobs, models
from syntaxmill.queries.inputs import read_valid_trees, read_web_documents
from syntaxmill.sources.tables import read_table
from syntaxmill.sources.versions import Versions
from tests import odd_tables
from tests.brute_force import tree_answers
from tests.brute_force.compiling import collect_rules
from tests.brute_force.parsing import Parser
from tests.brute_force.tables import group_by
from tests.compare import assert_same_rows

RULES_SCHEMA = "lhs string, rhs array<string>, cost bigint"


@pytest.mark.parametrize("query", [jobs.run_job, models.model_load])
@pytest.mark.parametrize(
    "table, needed", [("grammar_rules", "ROOT"), ("lexicon", "UNK")]
)
def test_rejects_incomplete_model(spark, tmp_path, query, table, needed):
    rows = [row for row in odd_tables.ROWS_BY_TABLE[table] if row[1] != needed]
    with pytest.raises(ModelError, match=needed):
        query(spark, odd_tables.write_all_tables(tmp_path, **{table: rows}))


@pytest.mark.parametrize(
    "query", [models.train_and_parse, models.grammar_cross_validation]
)
def test_rejects_treebank_without_rare_words(spark, tmp_path, query):
    duplicated_trees = odd_tables.add_row_numbers(
        (None, tree) for tree in odd_tables.TREES[:6] * 2
    )
    with pytest.raises(ModelError, match="UNK"):
        query(spark, odd_tables.write_all_tables(tmp_path, treebank=duplicated_trees))


@pytest.mark.parametrize(
    "job",
    [
        parsing.parse,
        partial(parsing.parse, rough=True),
        partial(parsing.best_k, k=3),
        parsing.chart,
        parsing.cover_with_phrases,
        parsing.probabilities,
        parsing.expected_rule_uses,
    ],
)
def test_results_are_unchanged_when_model_exceeds_size_thresholds(
    spark, odd, monkeypatch, job
):
    units_df = corpus.distinct_units(
        corpus.units(read_web_documents(spark, odd.folder))
    )
    small_grammar = Grammar.load(spark, odd.folder)
    expected = job(units_df, small_grammar).toArrow()
    monkeypatch.setattr(sharing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(readout, "MAX_DENSE_SYMBOLS", 0)
    large_grammar = Grammar(
        small_grammar.rules, Lexicon(small_grammar.lexicon.entries, max_shipped=3)
    )
    assert_same_rows(job(units_df, large_grammar), expected)


@pytest.mark.parametrize("max_shipped", [3, 10**6])
def test_recent_unicode_letters_are_parsed_with_candidate_tags(
    spark, sample, max_shipped
):
    sentences = ["The \ua7c0 .", "The \U0001e290 .", "\ua7c0x \ua7c1 \U0001e290ing"]
    units_df = spark.createDataFrame(
        zip(sentences, sentences), "unit_id string, words string"
    )
    lexicon = Lexicon(read_table(spark, sample.folder, "lexicon"), max_shipped)
    parses_df = parsing.parse(
        units_df, Grammar(read_table(spark, sample.folder, "grammar_rules"), lexicon)
    )
    assigned_tags, candidate_tags = (
        set(df.select("unit_id", "idx", "tag").collect())
        for df in (treebank.tags(parses_df), tagging.tag_candidates(units_df, lexicon))
    )
    assert len(assigned_tags) == 9 and assigned_tags <= candidate_tags


def _generate_flattened_rules(rules, n_rules):
    """Generate a synthetic treebank-sized grammar by inlining random child nonterminals."""
    rng, rules = random.Random(0), list(rules)
    rules_by_lhs = group_by(rules, lambda rule: rule[0])
    seen = {rule[:2] for rule in rules}
    while len(rules) < n_rules:
        lhs, rhs, cost = rng.choice(rules)
        if child_rules := rules_by_lhs.get(rhs[idx := rng.randrange(len(rhs))]):
            _, child_rhs, child_cost = rng.choice(child_rules)
            if (
                len(rhs := rhs[:idx] + child_rhs + rhs[idx + 1 :]) <= 7
                and (lhs, rhs) not in seen
            ):
                seen.add((lhs, rhs))
                rules.append(
                    (lhs, rhs, int((cost + child_cost) * rng.uniform(0.9, 1.2)))
                )
    return rules


def test_large_grammar_matches_brute_force_parser(spark, sample):
    base_grammar = Grammar.load(spark, sample.folder)
    rules = _generate_flattened_rules(collect_rules(base_grammar), 15_000)
    rules_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*rules))), ["lhs", "rhs", "cost"])
    )
    units_df = corpus.distinct_units(
        corpus.units(read_web_documents(spark, sample.folder))
    )
    parses = parsing.parse(units_df, Grammar(rules_df, base_grammar.lexicon)).collect()
    assert len(parses) == len(sample.distinct)
    reference_parser = Parser(
        rules, [(e.word_key, e.tag, e.cost) for e in sample.rows("lexicon")]
    )
    for row in [row for row in parses if 3 <= len(sample.distinct[row.unit_id]) <= 5][
        :12
    ]:
        assert (row.cost, row.bracket) == reference_parser.parse(
            sample.distinct[row.unit_id]
        )


def test_lexicon_join_fallback_matches_in_memory_lookup(spark, tables):
    in_memory = Grammar.load(spark, tables.folder)
    join_based = Grammar(
        in_memory.rules, Lexicon(in_memory.lexicon.entries, max_shipped=3)
    )
    units_df = corpus.distinct_units(
        corpus.units(read_web_documents(spark, tables.folder))
    )
    assert in_memory.lexicon.shipped and not join_based.lexicon.shipped
    assert_same_rows(
        parsing.parse(units_df, join_based), parsing.parse(units_df, in_memory)
    )


def test_unary_closure_handles_long_chains_ties_and_zero_cost_cycles(spark):
    long_chain = [(f"L{i}", [f"L{i + 1}"], 1) for i in range(37)]
    ties = [
        ("A", ["C"], 1),
        ("C", ["D"], 1),
        ("A", ["B"], 1),
        ("B", ["D"], 1),
        ("A", ["E"], 2),
    ]
    cycles = [("D", ["E"], 0), ("E", ["D"], 0), ("E", ["E"], 0)]
    rules_df = spark.createDataFrame(long_chain + ties + cycles, RULES_SCHEMA)
    chains = {
        (row.top, row.foot): row.chain
        for row in compilation.unary_closure(rules_df).collect()
    }
    assert len(chains) == 37 * 38 // 2 + 10
    assert chains["L0", "L37"] == " ".join(f"L{i}" for i in range(38))
    assert (chains["A", "D"], chains["A", "E"], chains["E", "D"]) == (
        "A B D",
        "A E",
        "E D",
    )


def test_training_publishes_model_and_quarantines_invalid_trees(spark, odd, tmp_path):
    for _ in range(2):
        training.train(read_table(spark, odd.folder, "treebank"), str(tmp_path))
    rules = collect_rules(Grammar.load(spark, str(tmp_path)))
    assert_same_rows(
        [(lhs, " ".join(rhs), cost) for lhs, rhs, cost in rules],
        [
            (lhs, rhs, cost)
            for lhs, rhs, _, _, cost in tree_answers.grammar_estimate(odd)
        ],
    )
    invalid_df = (
        Versions(spark, str(tmp_path))
        .open()
        .table("invalid_trees")["tree_id", "status"]
    )
    statuses = (row[:2] for row in tree_answers.treebank_validate(odd))
    assert_same_rows(invalid_df, [row for row in statuses if row[1] != "valid"])


def test_self_trained_model_can_replace_initial_model(spark, tmp_path):
    folder = odd_tables.write_all_tables(tmp_path)
    documents_df = read_web_documents(spark, folder)
    old_grammar = Grammar.load(spark, folder)
    training.self_train(documents_df, old_grammar, folder, n_passes=1)
    new_grammar = Grammar.load(spark, folder)
    old_rules = collect_rules(old_grammar)
    new_rules = collect_rules(new_grammar)
    assert [rule[:2] for rule in new_rules] == [rule[:2] for rule in old_rules]
    assert new_rules != old_rules
    assert_same_rows(new_grammar.lexicon.entries, odd_tables.ROWS_BY_TABLE["lexicon"])


def test_failed_or_rejected_training_preserves_previous_model(spark, odd, tmp_path):
    original = Grammar.load(spark, odd.folder)
    folder = str(tmp_path)
    training.publish_model(original.rules, original.lexicon.entries, folder)
    failing_df = original.rules.filter("assert_true(cost < 0, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        training.publish_model(
            failing_df, original.lexicon.entries.filter("word_key = 'UNK'"), folder
        )
    with pytest.raises(ModelError, match="UNK"):
        training.train(read_table(spark, odd.folder, "treebank").limit(0), folder)
    reloaded = Grammar.load(spark, folder)
    assert collect_rules(reloaded) == collect_rules(original)
    assert_same_rows(reloaded.lexicon.entries, original.lexicon.entries)


def test_compiled_lexicon_includes_unary_chains(spark):
    rules_df = spark.createDataFrame(
        [("S", ["VP"], 1), ("VP", ["VB"], 2)], RULES_SCHEMA
    )
    entries_df = spark.createDataFrame(
        [("run", "VB", 4)], "word_key string, tag string, cost long"
    )
    assert_same_rows(
        compilation.compile_lexicon(entries_df, compilation.unary_closure(rules_df)),
        [
            ("run", "VB", "VB", "(VB ", ")", 4),
            ("run", "VB", "VP", "(VP (VB ", "))", 6),
            ("run", "VB", "S", "(S (VP (VB ", ")))", 7),
        ],
    )


def test_saved_tagger_tags_unseen_text(spark, odd, tmp_path):
    training.train_tagger(read_valid_trees(spark, odd.folder), str(tmp_path))
    sentences_df = spark.createDataFrame(
        [(1, "The zorp sat .")], "sentence int, words string"
    )
    tagged_df = Tagger.load(spark, str(tmp_path)).tag(sentences_df)
    assert [row.tag for row in tagged_df.sort("idx").collect()] == [
        "DT",
        "NN",
        "VBD",
        ".",
    ]
