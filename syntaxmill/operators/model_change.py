"""Identify the requested analyses whose output would change under a candidate model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    struct,
    when,
)

from syntaxmill.functions.binding import make_struct
from syntaxmill.operators import corpus, parsing
from syntaxmill.operators.analysis import Analyzer, asked_for, of_own_analysis
from syntaxmill.operators.tasks import ANALYSES, CONSTITUENCY, TASK_KEY, is_runnable
from syntaxmill.scratch import stage
from syntaxmill.session import run_concurrently


def _comparable_analyses(model: Analyzer) -> Column:
    """Return a struct of the analyses of a unit's `bracket` for comparison.

    Constituency trees stay on one line, since indentation does not affect equality.
    """
    return make_struct(
        **model.printed | {CONSTITUENCY: when(col(CONSTITUENCY), col("bracket"))}
    )


def _indent_trees(changes: DataFrame, column: str, model: Analyzer) -> DataFrame:
    """Pretty-print the single-line trees from `_comparable_analyses` in `column`."""
    is_tree = (col("analysis") == CONSTITUENCY) & col(column).isNotNull()
    trees = changes.withColumns({"bracket": col(column), CONSTITUENCY: is_tree})
    formatted = trees.withColumn(column, coalesce(model.printed[CONSTITUENCY], column))
    return formatted.select(changes.columns)


def _differing_units(
    occurrences: DataFrame, current: Analyzer, candidate: Analyzer
) -> DataFrame:
    """Compare both models on each distinct unit whose output may differ.

    Each analysis has a struct column of `old` and `new` text, which is null unless they differ.
    """
    units = corpus.with_short_ids(corpus.distinct_units(occurrences, *asked_for()))
    units = units.withColumn("sentence", col("words"))
    current_parses = parsing.parse(units, current.grammar).selectExpr(
        "unit_id",
        *ANALYSES,
        "sentence AS words",
        "parsed AS was_parsed",
        "bracket AS old_bracket",
    )
    paired_parses = parsing.parse(current_parses, candidate.grammar).drop(
        "cost", "n_unknown"
    )
    if current.rules is candidate.rules:
        paired_parses = paired_parses.filter(
            "bracket != old_bracket OR parsed != was_parsed"
        )
    base_cols = ["unit_id", "was_parsed", "parsed"]
    old = col("old")
    new = col("new")
    outputs = stage(
        stage(paired_parses)
        .withColumn("new", _comparable_analyses(candidate))
        .withColumn("bracket", col("old_bracket"))
        .select(*base_cols, _comparable_analyses(current).alias("old"), new)
    )

    def diff_analysis(name: str) -> Column:
        return when(
            old[name] != new[name], make_struct(old=old[name], new=new[name])
        ).alias(name)

    return outputs.select(*base_cols, *map(diff_analysis, ANALYSES))


def compare_outputs(
    tasks: DataFrame, fetched: DataFrame, current: Analyzer, candidate: Analyzer
) -> DataFrame:
    """Summarize output changes per `url` and `analysis` for runnable tasks with a document.

    Units are counted per occurrence: `n_changed` have different output, `n_gained` parse only
    with the candidate, and `n_lost` only with the current model. Both models' output is included
    for the first changed unit. Only units whose trees differ are formatted or joined back.
    """
    task_counts = (
        tasks.filter(is_runnable())
        .groupBy("url", "analysis")
        .agg(count("*").alias("n_tasks"))
    )
    analyses_by_url = task_counts.groupBy("url").agg(
        collect_set("analysis").alias("analyses")
    )
    documents = (
        corpus.readable_documents(fetched)
        .select("url", "text")
        .join(analyses_by_url, "url")
    )
    units = corpus.units(documents, keep_empty=True).drop("n_words", "segmented")
    occurrences, *_ = run_concurrently(
        lambda: stage(corpus.with_short_ids(units)),
        lambda: (current.printed, candidate.printed),
        *(grammar.steps for grammar in {current.grammar, candidate.grammar}),
    )
    texts = of_own_analysis(col)
    change = when(
        texts.isNotNull(), make_struct(at=struct(*corpus.DOCUMENT_ORDER), texts=texts)
    )
    first_change = F.min("change")["texts"]
    changes = (
        corpus.join_to_occurrences(
            occurrences, _differing_units(occurrences, current, candidate)
        )
        .withColumn("analysis", explode("analyses"))
        .select(
            "url", "analysis", "unit_no", "was_parsed", "parsed", change.alias("change")
        )
        .groupBy("url", "analysis")
        .agg(
            count("unit_no").alias("n_units"),
            count("change").alias("n_changed"),
            count_if(col("parsed") & ~col("was_parsed")).alias("n_gained"),
            count_if(col("was_parsed") & ~col("parsed")).alias("n_lost"),
            first_change["old"].alias("current_text"),
            first_change["new"].alias("candidate_text"),
        )
    )
    changes = _indent_trees(
        _indent_trees(changes, "current_text", current), "candidate_text", candidate
    )
    return task_counts.join(changes, ["url", "analysis"])


def tasks_to_rerun(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the tasks with at least one changed unit."""
    affected = tasks.join(
        changes.filter("n_changed > 0"), ["url", "analysis"], "left_semi"
    )
    return affected.select(*TASK_KEY, "analysis", "url")
