import random
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from syntaxmill.llm import decontamination, queries
from syntaxmill.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edit_distance,
    apply_random_edits,
    sort_rows,
    generate_text,
    table,
)


def make_benchmark(spark, items):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force(rows, items, matching):
    for doc_id, text in rows:
        for item_id, item in items:
            width = min(len(item), matching.window)
            max_edits = min(
                width * matching.max_edits // matching.window, width // matching.q - 1
            )
            windows = (item[i : i + width] for i in range(len(item) - width + 1))
            edits = min(
                edit_distance(window, text, anywhere=True) for window in windows
            )
            if len(item) >= matching.min_item_chars and edits <= max_edits:
                yield doc_id, item_id, edits


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(20, 3, 3, 8), MatchConfig(16, 0, 5, 5), MatchConfig(18, 5, 2, 12)],
)
def test_find_leaks_matches_brute_force(spark, monkeypatch, matching):
    for name, size in (
        ("HITS_AT_ONCE", 50),
        ("WINDOWS_AT_ONCE", 64),
        ("BENCHMARK_BYTES", 400),
    ):
        monkeypatch.setattr(decontamination, name, size)
    rng = random.Random(matching.q)

    def generate_noise(n):
        return "".join(rng.choices("abcé😀", k=n))

    def make_contaminated_text(item):
        passage = apply_random_edits(
            item[rng.randrange(3) :], rng.randint(0, len(item) // 5), rng, "ab"
        )
        return (
            generate_noise(rng.choice([0, 1, 17, 30]))
            + passage
            + generate_noise(rng.choice([0, 2, 20]))
        )

    items = list(enumerate([*map(generate_noise, (7, 10, 15, 20, 26, 33)), "a" * 24]))
    rows = [(n, make_contaminated_text(rng.choice(items)[1])) for n in range(120)]
    actual = find_leaks(
        table(spark, rows), make_benchmark(spark, items), matching
    ).collect()
    leaks = [
        (row.doc_id, leak.item_id, leak.edits) for row in actual for leak in row.leaks
    ]
    assert sort_rows(leaks) == sort_rows(brute_force(rows, items, matching)) != []


def test_locates_leak_despite_case_and_whitespace_differences(spark):
    item = generate_text(0, 40)
    prefix = "😀  \n\n" + generate_text(1, 200_000) + " "
    passage = item.upper().replace(" ", " \t ")
    rows = [(1, prefix + passage + "  after"), (2, item[:60]), (3, item[60:120])]
    actual = find_leaks(
        table(spark, rows, 1), make_benchmark(spark, [(7, f" {item}\n")])
    ).collect()
    expected_leak = 7, 0, len(prefix), len(prefix + passage)
    assert sorted(actual) == [(1, [expected_leak]), (2, []), (3, [])]


def test_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(5, 60)),
        *[(4, generate_text(3, 60))] * 2,
    ]
    documents = table(spark, EDGE_CASE_ROWS)
    items = make_benchmark(spark, items)
    leaked_ids_by_text = {generate_text(5, 60): [None], generate_text(3, 60): [4]}
    actual = find_leaks(documents, items).select("doc_id", "leaks.item_id").collect()
    assert sort_rows(actual) == sort_rows(
        (row[0], leaked_ids_by_text.get(row[1], [])) for row in EDGE_CASE_ROWS
    )
    decontaminated = drop_contaminated(documents, items)
    assert decontaminated.columns == documents.columns
    assert sort_rows(row[:4] for row in decontaminated.collect()) == sort_rows(
        row for row in EDGE_CASE_ROWS if row[1] not in leaked_ids_by_text
    )


def test_short_items_are_reported_and_support_exact_matching(spark):
    items = make_benchmark(
        spark, [(1, None), (2, " a\t\t b " + " " * 30), (3, "x" * 19), (4, "x" * 20)]
    )
    short_items = decontamination.unchecked_items(items)
    assert sorted(row.item_id for row in short_items.collect()) == [1, 2, 3]
    exact_config = MatchConfig(max_edits=0, q=3, min_item_chars=3)
    actual = find_leaks(
        table(spark, [(1, "So A B"), (2, "a c")]), short_items, exact_config
    )
    assert sort_rows(actual.select("doc_id", "leaks.item_id").collect()) == [
        (1, [2]),
        (2, []),
    ]


def test_multi_block_search_matches_single_block_and_normalizes_once(
    spark, monkeypatch, caplog
):
    items = make_benchmark(
        spark, [*((n, generate_text(n, 30)) for n in range(12)), (12, "short")]
    )
    texts = [
        f"{generate_text(n, 30)} {generate_text(99, 50)} {generate_text(n + 5, 30)}"
        for n in range(15)
    ]
    batch = pa.record_batch({"text": texts})

    def search(uris):
        with patch.object(
            decontamination._Folded, "of", wraps=decontamination._Folded.of
        ) as normalize_spy:
            (result,) = decontamination._search_batches([batch], uris, MatchConfig())
        assert normalize_spy.call_count == 1
        return [
            sorted(tuple(leak.values()) for leak in row)
            for row in result["leaks"].to_pylist()
        ]

    single_block_index = decontamination._build_index(items, MatchConfig())
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 1000)
    multi_block_index = decontamination._build_index(items, MatchConfig())
    assert (
        len(single_block_index) == 1
        and len(multi_block_index) > decontamination.MAX_CACHED_BLOCKS
    )
    assert search(multi_block_index) == search(single_block_index)
    assert [leak[0] for leak in search(multi_block_index)[0]] == [0, 5]
    assert "1 benchmark items are too short" in caplog.text


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(
            table(spark, []), make_benchmark(spark, [(1, generate_text(0, 30))])
        ).collect()
        == []
    )
    assert drop_contaminated(
        table(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_rejects_max_edits_too_large_for_qgram_filter():
    with pytest.raises(ValueError):
        MatchConfig(window=40, max_edits=4, q=9)


def test_query_flags_copied_items_but_not_unrelated_documents(spark, folder, generated):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, folder).collect()
        if row.contaminated
    }
    substrings = [
        item[i : i + 30].lower() for item in items for i in range(0, len(item) - 30, 10)
    ]
    assert (
        set()
        < {i for i, text, *_ in generated if any(item in text for item in items)}
        <= flagged_ids
    )
    for doc_id, text, *_ in generated:
        assert doc_id not in flagged_ids or any(
            substring in text.lower() for substring in substrings
        )
