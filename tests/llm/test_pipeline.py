import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

BENCHMARK_ITEM = generate_text(999, 30, 30)
# Expected output row count for each stage when run on all of `EDGE_CASE_ROWS`.
N_KEPT = {
    "quality_rules": 9,
    "line_dedup": 15,
    "jaccard_join": 13,
    "decontamination": 17,
}


@pytest.fixture
def tables(spark, tmp_path):
    benchmark_df = table(spark, [(0, BENCHMARK_ITEM)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, tables, ids_of):
    clean = {n: generate_text(n, 240) for n in range(10, 50)}
    footer = "a footer that two of these documents end with"
    rejected = {
        50: " | ".join(generate_text(50, 200).upper().split()),
        51: None,
        52: clean[10],
        53: generate_text(11, 240, words_per_line=7),
        54: f"{generate_text(54, 240)} {BENCHMARK_ITEM}",
        55: f"{clean[14]}\n{generate_text(55, 19, 19)}",
    }
    texts = (
        clean | rejected | {12: f"{clean[12]}\n{footer}", 13: f"{clean[13]}\n{footer}!"}
    )
    rows = [(doc_id, text, "en", "a") for doc_id, text in texts.items()]
    table(spark, rows).write.parquet(f"{tables}/documents.parquet")

    pieces = corpus_pipeline.run(spark, tables).collect()
    expected = {
        doc_id: ids_of(text) for doc_id, text in (clean | {12: texts[12]}).items()
    }
    assert {
        piece.doc_id: memoryview(piece.ids).cast("I").tolist() for piece in pieces
    } == expected


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tables, name, step):
    result_df = step(spark, table(spark, EDGE_CASE_ROWS), tables)
    rows = result_df.collect()
    if name in N_KEPT:
        assert (
            result_df.dtypes == table(spark, []).dtypes[:5]
            and len(rows) == N_KEPT[name]
        )
        assert all(row.text is None or row.n_chars == len(row.text) for row in rows)
    else:
        assert sum(piece.start == 0 for piece in rows) == len(EDGE_CASE_ROWS)
    assert step(spark, table(spark, []), tables).collect() == []
