"""Tests for batch job outputs, including idempotency on reruns."""

import random

import pyarrow.parquet as pq
import pytest
from syntaxmill.model import DependencyRules, Grammar
from syntaxmill.operators import corpus, parsing
from syntaxmill.plans import annotate, publishing
from syntaxmill.queries import jobs
from syntaxmill.queries.inputs import load_http_recording
from syntaxmill.sources.tables import read_table
from tests import odd_tables
from tests.brute_force import text
from tests.compare import assert_same_rows, current_version_path, collect_rows


def _read_output_table(spark, output_dir, name):
    return spark.read.parquet(f"{current_version_path(output_dir)}/{name}.parquet")


def _read_resume_inputs(spark, odd):
    return [
        read_table(spark, odd.folder, x)
        for x in ("manifests", "task_attempts", "web_texts")
    ]


def test_annotation_rerun_replaces_output_tables(spark, odd, tmp_path):
    fetched_df = read_table(spark, odd.folder, "web_texts")
    model = Grammar.load(spark, odd.folder), DependencyRules.load(spark, odd.folder)
    for _ in range(2):
        annotate.annotate_corpus(fetched_df, *model, str(tmp_path))
    n_units = len(odd.places)
    n_parsed = len(odd.parsed_places)
    summary_df = _read_output_table(spark, tmp_path, "summary")
    assert_same_rows(summary_df, [(n_units, n_parsed, n_parsed / n_units)])
    assert _read_output_table(spark, tmp_path, "tags").count() == sum(
        map(len, odd.distinct.values())
    )
    errors = dict(
        collect_rows(_read_output_table(spark, tmp_path, "unreadable_documents"))
    )
    assert set(errors) == {row[0] for row in odd_tables.WEB_TEXTS} - set(odd.texts)
    assert errors["http://c.example/broken"] == "connection reset" and all(
        errors.values()
    )


def test_incremental_refresh_matches_full_run_and_rerun_parses_nothing(
    spark, odd, tmp_path, monkeypatch
):
    model = Grammar.load(spark, odd.folder), DependencyRules.load(spark, odd.folder)
    fetched_df = read_table(spark, odd.folder, "web_texts")
    http_recording = load_http_recording(spark, odd.folder)
    downloads_df = http_recording.fetch(fetched_df).filter(corpus.is_readable())
    upserted_df = fetched_df.join(downloads_df, "url", "left_anti").unionByName(
        downloads_df
    )
    annotate.annotate_corpus(upserted_df, *model, f"{tmp_path}/fresh")
    annotate.annotate_corpus(fetched_df, *model, f"{tmp_path}/kept")

    unit_counts, parse = [], parsing.parse
    monkeypatch.setattr(
        parsing, "parse", lambda df, g: unit_counts.append(df.count()) or parse(df, g)
    )
    for _ in range(2):
        annotate.refresh_corpus(fetched_df, http_recording, *model, f"{tmp_path}/kept")
        for name in (
            "units",
            "trees",
            "tags",
            "dependencies",
            "summary",
            "unreadable_documents",
        ):
            assert_same_rows(
                *(
                    _read_output_table(spark, tmp_path / run, name)
                    for run in ("kept", "fresh")
                )
            )
    downloaded_ids = {
        unit.id for url in odd.fetches for unit in odd.downloaded.units.get(url, [])
    }
    assert unit_counts == [len(downloaded_ids - set(odd.distinct)), 0] != [0, 0]
