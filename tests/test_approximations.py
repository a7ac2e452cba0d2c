"""Check approximate queries against exact results or held-out labels."""

import random
from collections import Counter

import pytest

from syntaxmill.model import DependencyRules, Grammar
from syntaxmill.operators import corpus as corpus_steps
from syntaxmill.operators import parsing, thesaurus
from syntaxmill.operators.heavy_hitters import frequent_keys
from syntaxmill.queries import corpus, models
from syntaxmill.sources.tables import read_table
from tests.brute_force import corpus_answers, text, tree_answers, trees
from tests.traffic import measure_shuffle_write_bytes
from tests.brute_force.tables import most_common, group_by
from tests.compare import assert_same_rows, collect_rows


def _cost_of_tree(parser, tree):
    rule_costs = {(lhs, tuple(rhs)): cost for lhs, rhs, cost in parser.rules}
    tag_costs = [
        {t: cost for cost, t in parser.tags[parser.key(x.word)]}[x.label]
        for x in tree.leaves
    ]
    return sum(tag_costs) + sum(
        rule_costs[phrase.label, phrase.rhs] for phrase in tree.phrases
    )


def test_pruned_parses_are_valid_and_mostly_optimal(spark, larger_sample):
    folder = larger_sample.folder
    exact = {
        row.unit_id: row for row in corpus.constituency_parse(spark, folder).collect()
    }
    pruned = corpus.pruned_parse(spark, folder).collect()
    parseable = [row for row in pruned if exact[row.unit_id].parsed]
    assert len(pruned) == len(exact)
    assert sum(row.parsed for row in parseable) >= 0.98 * len(parseable)
    assert sum(row.cost == exact[row.unit_id].cost for row in parseable) >= 0.95 * len(
        parseable
    )
    for row in pruned:
        tree = trees.read(row.bracket)[1]
        assert tuple(tree.words) == larger_sample.distinct[row.unit_id]
        if row.parsed:
            assert (
                row.cost
                == _cost_of_tree(larger_sample.parser, tree)
                >= exact[row.unit_id].cost
            )
        else:
            assert row.cost is None and tree.rhs == ("X",)


@pytest.mark.parametrize(
    "name, allowed_share", [("sample", 1.0), ("larger_sample", 0.8)]
)
def test_tagger_beats_most_frequent_tag_baseline_on_held_out_folds(
    spark, request, name, allowed_share
):
    tables = request.getfixturevalue(name)
    rows = models.fast_tagger(spark, tables.folder).collect()
    assert_same_rows(
        [(*row[:3], row.gold_tag) for row in rows], tree_answers.pos_tags(tables)
    )
    n_baseline_errors = 0
    for fold, test_rows in group_by(rows, lambda row: row.fold).items():
        train_rows = [row for row in rows if row.fold != fold]
        by_word = group_by(train_rows, lambda row: row.word.lower())
        baseline = {
            word: most_common(row.gold_tag for row in group)
            for word, group in by_word.items()
        }
        n_baseline_errors += sum(
            baseline.get(row.word.lower(), "NN") != row.gold_tag for row in test_rows
        )
        assert {
            tree_answers.fold_of(tables.gold[row.tree_id]) for row in test_rows
        } == {fold}
        assert {row.predicted_tag for row in test_rows} <= {
            row.gold_tag for row in train_rows
        }
    n_errors = sum(row.predicted_tag != row.gold_tag for row in rows)
    assert n_errors <= allowed_share * n_baseline_errors


def test_tagger_is_deterministic_on_edge_cases(spark, odd):
    first_run = collect_rows(models.fast_tagger(spark, odd.folder))
    assert len(first_run) == len(tree_answers.pos_tags(odd)) and all(
        row[-1] for row in first_run
    )
    assert_same_rows(models.fast_tagger(spark, odd.folder), first_run)


@pytest.mark.parametrize("name", ["odd", "larger_sample"])
def test_approx_corpus_size_is_within_tolerance(spark, request, name):
    tables = request.getfixturevalue(name)
    units_by_host = {
        **group_by(tables.places, lambda unit: text.host(unit.url)),
        "*": tables.places,
    }
    rows = corpus.approx_corpus_size(spark, tables.folder).collect()
    assert sorted(row.host for row in rows) == sorted(units_by_host)
    for row in rows:
        words = [
            word.lower() for unit in units_by_host[row.host] for word in unit.words
        ]
        assert (row.n_units, row.n_words) == (len(units_by_host[row.host]), len(words))
        assert row.distinct_units == pytest.approx(
            len({u.id for u in units_by_host[row.host]}), 0.05, 2
        )
        assert row.distinct_words == pytest.approx(len(set(words)), 0.05, 2)


def test_approx_line_length_quantiles_are_within_tolerance(spark, tables):
    lines = (
        (d.lang or "", x)
        for d in tables.rows("documents")
        for x in text.split_lines(d.text)
    )
    lengths = ((lang, n) for lang, line in lines if (n := len(text.tokenize(line))))
    by_language = group_by(lengths, lambda pair: pair[0])
    rows = corpus.approx_line_lengths(spark, tables.folder).collect()
    assert sorted(row.lang for row in rows) == sorted(by_language)
    for row in rows:
        values = [n for _, n in by_language[row.lang]]
        assert row[1:4] == (len(values), sum(n > 40 for n in values), max(values))
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:]):
            assert value in values
            assert sum(n < value for n in values) / len(values) <= quantile + 0.005
            assert sum(n <= value for n in values) / len(values) >= quantile - 0.005


@pytest.mark.parametrize("source", ["long web units", "documents"])
def test_pruning_stays_within_error_bounds_on_long_units(
    spark, sample, larger_sample, source
):
    if source == "documents":
        occurrences_df = corpus_steps.units(
            read_table(spark, sample.folder, "documents")
        )
    else:
        occurrences_df = corpus.parse_units(spark, larger_sample.folder).filter(
            "n_words > 20"
        )
    units_df = corpus_steps.distinct_units(occurrences_df)
    grammar = Grammar.load(spark, sample.folder)
    exact, pruned = (
        dict(
            parsing.parse(units_df, grammar, prune)
            .filter("parsed")
            .select("unit_id", "cost")
            .collect()
        )
        for prune in (False, True)
    )
    assert pruned.keys() == exact.keys()
    assert len(pruned.items() & exact.items()) >= 0.95 * len(exact) > 50


def _assert_frequent(actual, exact_counts, one_in):
    total = exact_counts.total()
    estimates = {row[:-2]: row[-2] for row in collect_rows(actual)}
    assert {row[-1] for row in collect_rows(actual)} == {total}
    assert {key for key, n in exact_counts.items() if one_in * n >= total} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert (
            0
            <= exact_counts[key] - estimate
            <= total / (2 * one_in)
            <= exact_counts[key]
        )


def test_frequent_dependencies_are_within_error_bounds(spark, tables):
    actual = corpus.approx_frequent_dependencies(spark, tables.folder).toArrow()
    _assert_frequent(actual, corpus_answers.edge_counts(tables), 1000)


def test_frequent_keys_when_cardinality_far_exceeds_sketch_capacity(spark):
    key_expr = "if(id % 2 = 0, id, floor(1e5 / (1 + pmod(hash(id), 100000)))) AS key"
    df = spark.range(100_000, numPartitions=3).selectExpr(key_expr, "1 + id % 3 AS n")
    exact_counts = Counter(
        {(key,): n for key, n in df.groupBy("key").sum("n").collect()}
    )
    _assert_frequent(frequent_keys(df, ["key"], one_in=50).toArrow(), exact_counts, 50)


@pytest.mark.parametrize("block_size", [1024, 48])
def test_similar_words_have_exact_scores_and_are_near_optimal(
    spark, larger_sample, block_size
):
    folder = larger_sample.folder
    exact = corpus_answers.word_similarities(larger_sample)
    model = Grammar.load(spark, folder), DependencyRules.load(spark, folder)
    context_counts_df = thesaurus.count_contexts(
        corpus.parse_units(spark, folder), *model
    )
    rows = (
        thesaurus.similar_words(context_counts_df, block_size=block_size)
        .orderBy("rank")
        .collect()
    )
    for entry, group in group_by(rows, lambda row: row[:2]).items():
        assert [row.rank for row in group] == list(range(1, len(group) + 1)) and len(
            group
        ) <= 10
        assert [(-row.similarity, row.neighbour) for row in group] == sorted(
            (-exact[entry][row.neighbour], row.neighbour) for row in group
        )
    for word_class, entries in group_by(exact, lambda entry: entry[1]).items():
        optimum = sum(sum(sorted(exact[entry].values())[-10:]) for entry in entries)
        assert (
            sum(row.similarity for row in rows if row.word_class == word_class)
            >= 0.95 * optimum
        )


def test_similar_words_match_brute_force_across_forty_blocks(spark):
    # Synthetic nouns with skewed contexts, including ties, an isolated pair and an isolated word.
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 301)]
    contexts = {
        f"w{i}": Counter(
            rng.choices(range(300), weights, k=int(10 * 30 ** rng.random()))
        )
        for i in range(450)
    }
    contexts |= {f"twin{i}": Counter({0: 6, 1: 6}) for i in range(27)}
    contexts |= {
        "few": Counter({-1: 10}),
        "many": Counter({-1: 9000}),
        "alone": Counter({-2: 10}),
    }
    rows = [
        (word, "NN", context, n)
        for word, counts in contexts.items()
        for context, n in counts.items()
    ]
    context_counts_df = spark.createDataFrame(
        rows, "word string, word_class string, context long, n long"
    )

    def find_top_neighbours(word):
        counts = contexts[word]
        overlaps = {
            other: (counts & contexts[other]).total()
            for other in contexts
            if other != word
        }
        scored = [
            (-n / (counts.total() + contexts[w].total() - n), w)
            for w, n in overlaps.items()
            if n
        ]
        return [
            (word, "NN", w, -s, rank)
            for rank, (s, w) in enumerate(sorted(scored)[:10], 1)
        ]

    actual = thesaurus.similar_words(context_counts_df, block_size=12).collect()
    assert sorted(map(tuple, actual)) == sorted(
        row for word in contexts for row in find_top_neighbours(word)
    )


def test_shuffle_size_stays_bounded_as_block_count_grows(spark):
    # Every word shares every context, so no filter can prune any candidate.
    context_counts_df = spark.range(400 * 100).selectExpr(
        "string(id div 100) AS word",
        "'NN' AS word_class",
        "xxhash64(id % 100) AS context",
        "1 + pmod(xxhash64(id), 9) AS n",
    )
    results = []

    def run(block_size):
        results.append(
            sorted(
                thesaurus.similar_words(
                    context_counts_df, 2, 10, 1, block_size
                ).collect()
            )
        )

    few_blocks_bytes, many_blocks_bytes = (
        measure_shuffle_write_bytes(spark, lambda: run(size)) for size in (200, 10)
    )
    assert results[0] == results[1] and len(results[0]) == 800
    assert 0 < many_blocks_bytes < 1.5 * few_blocks_bytes
