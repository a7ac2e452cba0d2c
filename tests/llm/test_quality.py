import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from syntaxmill.llm import quality, queries, robust, tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    split_words,
)


def base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )
    return *counts, len(words) < 20 or 100 * len(repeat_positions) > 30 * len(words)


def test_statistics_of_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "b# ", "\t", "\r\n"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    actual = quality.compute_statistics(table(spark, rows), id=col("doc_id")).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        (n, *base_statistics(text)[:5]) for n, text in rows
    )


def test_chi_square_quantiles_match_reference_values():
    assert robust.chi_square_quantile(0.975, 6) == pytest.approx(14.4494, abs=1e-4)
    assert robust.chi_square_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-4)


def brute_force_distances(points, support_fraction):
    """Return Mahalanobis distances from the exact reweighted minimum covariance determinant fit."""
    p = points.shape[1]

    def fit(subset, fraction):
        scale = fraction / robust.chi_square_cdf(
            robust.chi_square_quantile(fraction, p), p + 2
        )
        return subset.mean(axis=0), scale * np.cov(subset.T, bias=True) + np.eye(p)

    def squared_mahalanobis(mean, covariance):
        return np.einsum(
            "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
        )

    subsets = combinations(points, round(support_fraction * len(points)))
    best_fit = min(
        (fit(np.array(s), support_fraction) for s in subsets),
        key=lambda e: np.linalg.det(e[1]),
    )
    inliers = points[
        squared_mahalanobis(*best_fit) <= robust.chi_square_quantile(0.975, p)
    ]
    return np.sqrt(squared_mahalanobis(*fit(inliers, 0.975)))


def test_estimates_match_brute_force_and_tolerate_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = [[400, 360], [360, 400]]
    small = np.vstack(
        [rng.multivariate_normal([0, 0], covariance, 13), [[60, -60]] * 3]
    ).round(1)
    inliers = rng.multivariate_normal([100, 0], covariance, 1600)
    large = np.vstack([inliers, rng.normal([140, -40], 2, (400, 2))]).round(1)
    groups = {"small": small, "large": large, "tiny": small[:3]}
    rows = [
        (name, i, x) for name, xs in groups.items() for i, x in enumerate(xs.tolist())
    ]
    points_df = tables.stage(
        spark.createDataFrame(rows, "group string, i int, x array<double>")
    )

    estimates_df = robust.estimate_robust_covariance(
        points_df, 2, 0.75, min_group_size=4
    )
    actual = robust.with_distance(points_df, estimates_df, 2).orderBy("i").collect()
    distances = {
        name: [row.distance for row in actual if row.group == name] for name in groups
    }
    assert distances["small"] == pytest.approx(brute_force_distances(small, 0.75))
    assert max(distances["large"][:1600]) < 5 < min(distances["large"][1600:])
    assert distances["tiny"] == [None] * 3
    inverse = np.reshape(estimates_df.filter("group = 'large'").first().inverse, (2, 2))
    assert np.linalg.inv(inverse) == pytest.approx(np.array(covariance), rel=0.15)


def test_text_distances_and_filter_results_match_brute_force(spark):
    def extract_features(text):
        n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words, _ = base_statistics(
            text
        )
        lexical_diversity = np.log1p(len(set(split_words(text)))) / np.log1p(n_words)
        counts = sum(map(str.islower, text)), n_symbols, n_dup_lines, n_repeat_words
        ratios = np.divide(counts, (n_chars, n_chars, text.count("\n") + 1, n_words))
        features = np.array(
            [np.log(n_chars / n_words), lexical_diversity, *np.arcsin(np.sqrt(ratios))]
        )
        return np.rint(features / list(quality.FEATURES.values()) * 64) / 64

    # The last three texts are synthetic low-quality examples.
    texts = [generate_text(n, 40 + 25 * n) for n in range(13)]
    texts += [
        generate_text(20, 99).upper(),
        generate_text(21, 99).replace(" ", " | "),
        generate_text(22, 99).title(),
    ]
    expected = brute_force_distances(np.array(list(map(extract_features, texts))), 0.75)
    actual = sorted(
        quality.assess_quality(table(spark, list(enumerate(texts)))).collect()
    )
    assert [row.distance for row in actual] == pytest.approx(expected)
    assert [row.kept for row in actual] == list(
        expected <= quality.QualityRules().max_distance
    )
    assert sum(row.kept for row in actual) == 13


def test_outliers_are_detected_per_group(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)

    def generate_listing(seed):
        return " | ".join(generate_text(seed, 150).upper().split())

    rows = [(n, generate_text(n, 100 + n), "en", "essays") for n in range(60)]
    rows += [(n, generate_listing(n), "en", None) for n in range(60, 90)]
    outliers = [(n, generate_listing(n), "en", "essays") for n in range(90, 100)]
    documents_df = table(spark, rows + outliers + [(100, "too short", "en", "essays")])
    filtered_df = quality.drop_rejected(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert sort_rows(row[:4] for row in filtered_df.collect()) == sort_rows(rows)


def test_small_groups_fall_back_to_language_then_corpus_estimates(spark):
    # Synthetic texts: listings are typical for one language but outliers in the overall corpus.
    def generate_listing(seed):
        return " | ".join(generate_text(seed, 150).upper().split())

    rows = [(n, generate_text(n, 100 + n), "en", "essays") for n in range(80)]
    rows += [(n, generate_listing(n), None, f"shop {n % 3}") for n in range(80, 95)]
    rows += [
        (95, generate_text(95, 150), "en", None),
        (96, generate_text(96, 150), "rare", "essays"),
    ]
    outliers = [
        (97, generate_listing(97), "en", None),
        (98, generate_text(98, 150), None, None),
        (99, generate_listing(99), "rare", "essays"),
    ]
    actual = quality.assess_quality(table(spark, rows + outliers)).collect()
    assert len(actual) == 100 and all(row.distance is not None for row in actual)
    assert {row.doc_id for row in actual if not row.kept} == {97, 98, 99}
    expected_levels = (
        ["source"] * 80
        + ["language"] * 16
        + ["corpus", "language", "language", "corpus"]
    )
    assert [row.judged_by for row in sorted(actual)] == expected_levels


def test_edge_case_rows_and_group_of_identical_texts(spark):
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(7, 50), None, None) for n in range(20, 40)
    ]
    actual = quality.assess_quality(table(spark, rows)).collect()
    expected = [(doc_id, *base_statistics(text)) for doc_id, text, *_ in rows]
    assert sort_rows((*row[:6], row.base_failed) for row in actual) == sort_rows(
        expected
    )
    assert all(row.kept != row.base_failed for row in actual)
    assert all((row.distance is None) == row.base_failed for row in actual)
    assert [
        row.distance for row in actual if row.doc_id in range(20, 40)
    ] == pytest.approx([0] * 20)


def test_empty_input(spark):
    assert quality.assess_quality(table(spark, [])).collect() == []


def test_query_rejects_low_quality_text_and_keeps_prose(spark, folder, generated):
    actual = queries.quality_verdicts(spark, folder).collect()
    expected = [(doc_id, *base_statistics(text)) for doc_id, text, *_ in generated]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    scored_rows = [row for row in actual if row.distance is not None]
    assert len(scored_rows) == sum(not row.base_failed for row in actual)
    low_quality_kept = [row.kept for row in scored_rows if row.n_symbols > row.n_words]
    prose_kept = [
        row.kept for row in scored_rows if row.n_symbols == row.n_repeat_words == 0
    ]
    assert np.mean(low_quality_kept) < 0.05 and np.mean(prose_kept) > 0.97
    assert not any(row.kept for row in actual if row.base_failed)
