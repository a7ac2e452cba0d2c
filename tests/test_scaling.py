"""Tests for query plan properties that matter at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count_if, spark_partition_id

from syntaxmill import sharing
from syntaxmill.model import Grammar, ModelError
from syntaxmill.operators import corpus, skew
from syntaxmill.queries import corpus as corpus_queries
from syntaxmill.queries import jobs, logs, models, trees
from syntaxmill.sources.tables import read_table
from tests.brute_force import corpus_answers, job_answers
from tests.compare import assert_same_rows


def _get_final_plan(df):
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture
def plans_of(spark, odd, monkeypatch):
    """Provide a query runner that returns the final plan and the plan of each Parquet write."""
    write_plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        write_plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return lambda query: [_get_final_plan(query(spark, odd.folder)), *write_plans]


@pytest.fixture
def nothing_is_small(configure):
    """Disable automatic broadcast joins and lower the AQE skew thresholds to test data sizes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew.salted_left_join(skewed_df, lookup_df, ["key"], rows_per_salt=100)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count_if(col("value") == 0))
        .collect()
    )
    assert max(n_hot_rows for _, n_hot_rows in counts) < 10_000 / 3


@pytest.mark.parametrize(
    "query, answer",
    [
        (jobs.run_job, job_answers.run_job),
        (corpus_queries.parse_coverage, corpus_answers.parse_coverage),
        (logs.lost_tasks, job_answers.lost_tasks),
    ],
)
def test_results_do_not_depend_on_broadcasts(
    spark, odd, nothing_is_small, query, answer
):
    assert_same_rows(query(spark, odd.folder), answer(odd))


@pytest.mark.parametrize(
    "query",
    [
        corpus_queries.word_tag_counts,
        corpus_queries.syntactic_complexity,
        jobs.job_output_concat,
        models.attachment_scores,
    ],
)
def test_corpus_is_parsed_once(plans_of, query):
    plan = "".join(plans_of(query))
    assert plan.count("MapInArrow") == 1
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "query", [trees.tree_nodes, trees.dependency_render, trees.penn_render]
)
def test_tree_conversion_avoids_hash_shuffles_windows_and_joins(spark, odd, query):
    assert not re.search(
        "hashpartitioning|Window|Join", _get_final_plan(query(spark, odd.folder))
    )


@pytest.mark.parametrize(
    "query", [jobs.pending_tasks, jobs.job_progress, logs.job_reconcile]
)
def test_progress_queries_prune_output_columns(spark, odd, query):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", _get_final_plan(query(spark, odd.folder))
    )
    assert scans and not any("output" in columns for columns in scans)


@pytest.mark.parametrize(
    "query",
    [
        corpus_queries.parse_coverage,
        corpus_queries.unknown_words,
        corpus_queries.word_tag_counts,
        corpus_queries.noun_phrase_index,
        corpus_queries.subject_verb_object,
        corpus_queries.syntactic_complexity,
        corpus_queries.tag_document_table,
        corpus_queries.annotate_corpus,
    ],
)
def test_texts_are_tokenized_once_without_token_level_joins(plans_of, query):
    plans = plans_of(query)
    token_plans = [
        plan for plan in plans if "regexp_extract_all" in plan or "MapInArrow" in plan
    ]
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*\b(?:content|text)#", "".join(token_plans)
            )
        )
        == 1
    )
    assert not re.search(r"Join \[[^]]*idx#", "".join(plans))


def test_units_are_shuffled_once_before_parsing(spark, odd):
    plan = _get_final_plan(corpus_queries.constituency_parse(spark, odd.folder))
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "n_listed, n_broadcast, step",
    [(9, 9, r"PushedFilters: \[In"), (0, 9, "BroadcastHashJoin"), (0, 0, "")],
)
def test_small_batch_prefilters_documents_without_shuffle(
    spark, odd, monkeypatch, nothing_is_small, n_listed, n_broadcast, step
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", n_listed)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", n_broadcast)
    fetched_df = read_table(spark, odd.folder, "web_texts")
    urls = sorted(odd.texts)[:2]
    filtered_df = skew.prefilter_by_keys(
        fetched_df, fetched_df.filter(col("url").isin(urls)), "url"
    )
    assert sorted(row.url for row in filtered_df.collect()) == (
        urls if step else sorted(odd.fetches)
    )
    assert (
        re.search(step, plan := _get_final_plan(filtered_df))
        and "SortMergeJoin" not in plan
    )


def test_rejects_model_too_large_for_task_memory(spark, odd, monkeypatch):
    grammar = Grammar.load(spark, odd.folder)
    with pytest.raises(ModelError, match="more than 5 phrase rules"):
        Grammar(grammar.rules, grammar.lexicon, max_rules=5)
    monkeypatch.setattr(sharing, "MAX_SHARED_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        grammar.steps()
