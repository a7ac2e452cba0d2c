import random

import pytest

from syntaxmill.llm import jaccard, queries, tables, word_blocks
from syntaxmill.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_lowercase_words,
    sort_rows,
    generate_text,
    table,
)


def brute_force(rows, width, min_percent):
    shingle_sets = []
    for _, text, *_ in rows:
        words = split_lowercase_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({" ".join(words[i : i + width]) for i in starts})
    groups = [{i} for i in range(len(rows))]
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if a and 100 * min(len(a), len(b)) >= min_percent * max(len(a), len(b)):
                if j not in groups[i] and 100 * len(a & b) >= min_percent * len(a | b):
                    for member in (merged := groups[i] | groups[j]):
                        groups[member] = merged
    group_doc_ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return sort_rows(
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(rows, shingle_sets, group_doc_ids)
    )


def collect_duplicate_groups(spark, rows, *similarity):
    return sort_rows(
        find_near_duplicate_groups(
            table(spark, rows), SimilarityConfig(*similarity)
        ).collect()
    )


@pytest.fixture
def counted(monkeypatch):
    """Record the number of candidate pairs compared in each call to `jaccard._links`."""
    pair_counts, original_links = [], jaccard._links
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_links(pairs, *args),
    )
    return pair_counts


def perturb_words(text, n_words, rng):
    words = text.split()
    for _ in range(n_words):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("width, min_percent", [(1, 70), (2, 100), (4, 85)])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, width, min_percent):
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(word_blocks, "MAX_FAN_OUT", 2 * width)
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("abcdefghijklmnopqrstuv", k=rng.randint(1, 12)))
        for _ in range(250)
    ]
    near_duplicates = [generate_text(n, 100) for n in range(5)]
    for _ in range(120):
        near_duplicates.append(
            perturb_words(rng.choice(near_duplicates), rng.randint(0, 3), rng)
        )
    rows = list(zip(rng.sample(range(1000), 375), texts + near_duplicates))
    assert collect_duplicate_groups(spark, rows, width, min_percent) == brute_force(
        rows, width, min_percent
    )


def test_similarity_threshold_is_inclusive(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    doc_specs = ("a", 20), ("a", 17), ("b", 20), ("b", 16)
    rows = [
        (i, " ".join(f"{prefix}{k}" for k in range(n)))
        for i, (prefix, n) in enumerate(doc_specs)
    ]
    assert collect_duplicate_groups(spark, rows, 1, 85) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_large_duplicate_group_avoids_all_pairs_comparison(spark, counted):
    rng = random.Random(0)
    original = generate_text(0, 200)
    rows = [(n, perturb_words(original, 1, rng)) for n in range(1500)]
    assert {component for *_, component in collect_duplicate_groups(spark, rows)} == {0}
    assert 1499 <= sum(counted) < 5 * len(rows)


def test_near_duplicates_without_original_are_compared_in_batches(
    spark, monkeypatch, counted
):
    monkeypatch.setattr(jaccard, "FIRST_PORTION", 8)
    rng = random.Random(0)
    halves = (generate_text(0, 68), generate_text(1, 68))
    template = "a b c d e {} f g h i j {} k l m n o"
    rows = [
        (n, template.format(*(perturb_words(half, 1, rng) for half in halves)))
        for n in range(600)
    ]
    assert collect_duplicate_groups(spark, rows) == brute_force(rows, 5, 80)
    assert len(counted) > 2 and sum(counted) < len(rows) ** 2 / 10


def test_edge_case_rows(spark):
    assert collect_duplicate_groups(spark, EDGE_CASE_ROWS) == brute_force(
        EDGE_CASE_ROWS, 5, 80
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    documents = table(spark, EDGE_CASE_ROWS)
    expected = list(EDGE_CASE_ROWS)
    for doc_id, text in (
        (5, "ONE"),
        (9, generate_text(2, 60)),
        (None, generate_text(2, 60)),
        EDGE_CASE_ROWS[-1][:2],
    ):
        expected.remove(next(row for row in expected if row[:2] == (doc_id, text)))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sort_rows(row[:4] for row in deduplicated.collect()) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_or_empty_texts(spark, rows):
    assert collect_duplicate_groups(spark, rows) == brute_force(rows, 5, 80)


def test_query_matches_brute_force(spark, folder, generated):
    actual = queries.similar_document_groups(spark, folder).collect()
    assert sort_rows(actual) == brute_force(generated, 4, 85)
