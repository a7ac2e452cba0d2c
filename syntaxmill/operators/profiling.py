"""Corpus profiling: expected parsing workload, parse coverage and syntactic complexity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exists,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    percentile_approx,
    posexplode,
    size,
    split,
    try_divide,
    when,
    xxhash64,
)

from syntaxmill.functions import tokens, trees
from syntaxmill.functions.binding import let, evaluate_once, make_struct
from syntaxmill.functions.text import url_host
from syntaxmill.model import DependencyRules, Grammar
from syntaxmill.operators import corpus
from syntaxmill.operators.annotation import annotate

CLAUSE_LABELS = ["S", "SQ", "SINV"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ALL_HOSTS = "*"
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def coverage(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """Compute parse coverage per `url`, counting segmented units, parsed units and unknown words."""
    occurrences = corpus.units(documents.select("url", "text"), keep_empty=True)
    parse_columns = {name: col(name) for name in ("parsed", "cost", "n_unknown")}
    n_units = count("unit_no")
    n_parsed = count_if("parsed")
    parsed_words = F.sum(when(col("parsed"), col("n_words")))
    return (
        annotate(occurrences, grammar, **parse_columns)
        .groupBy("url")
        .agg(
            coalesce(F.max("line_no").cast("bigint") + 1, lit(0)).alias("n_lines"),
            n_units.alias("n_units"),
            count_if("segmented").alias("n_segmented"),
            n_parsed.alias("n_parsed"),
            coalesce(F.sum("n_words"), lit(0)).alias("n_words"),
            coalesce(F.sum("n_unknown"), lit(0)).alias("n_unknown"),
            try_divide(n_parsed, n_units).alias("parsed_share"),
            try_divide(F.sum("cost"), parsed_words).alias("cost_per_word"),
        )
    )


def _tree_metrics(phrases: Column) -> Column:
    clauses = F.filter(phrases, lambda phrase: phrase.label.isin(CLAUSE_LABELS))
    return make_struct(height=array_max(phrases.depth) + 1, n_clauses=size(clauses))


def _edge_metrics(edges: Column) -> Column:
    non_root = F.filter(edges, lambda edge: edge.relation != "root")
    return make_struct(
        n_edges=size(non_root),
        distance=aggregate(
            non_root, lit(0), lambda acc, e: acc + F.abs(e.gov_idx - e.dep_idx)
        ),
        passive=exists(non_root, lambda edge: edge.relation == "auxpass"),
    )


def complexity(
    occurrences: DataFrame, grammar: Grammar, rules: DependencyRules
) -> DataFrame:
    """Compute syntactic complexity per `url` over its parsed units.

    Reports mean length, tree height, clause count and dependency distance, and the passive share.
    """
    parsed = col("parsed")
    unit_metrics = annotate(
        occurrences,
        grammar,
        parsed=parsed,
        tree=when(parsed, let(trees.phrases("bracket"), _tree_metrics)),
        edges=when(parsed, let(rules.collapsed("bracket"), _edge_metrics)),
    )
    return (
        unit_metrics.filter(parsed)
        .groupBy("url")
        .agg(
            count("*").alias("n_units"),
            avg("n_words").alias("mean_words"),
            avg("tree.height").alias("mean_height"),
            avg("tree.n_clauses").alias("clauses_per_unit"),
            try_divide(F.sum("edges.distance"), F.sum("edges.n_edges")).alias(
                "mean_distance"
            ),
            avg(col("edges.passive").cast("int")).alias("passive_share"),
        )
    )


def corpus_size(occurrences: DataFrame) -> DataFrame:
    """Count units and words per `host` and overall, with approximate distinct counts.

    Each partition shuffles one HyperLogLog sketch per host for each distinct count, and the overall
    row merges the per-host sketches.
    """
    words = occurrences.select(
        url_host(col("url")).alias("host"),
        xxhash64("words").alias("unit"),
        posexplode(split(lower("words"), " ")).alias("pos", "word"),
    )
    unit = when(col("pos") == 0, col("unit"))
    per_host = words.groupBy("host").agg(
        count(unit).alias("n_units"),
        count("*").alias("n_words"),
        hll_sketch_agg(unit, SKETCH_BITS).alias("units"),
        hll_sketch_agg("word", SKETCH_BITS).alias("words"),
    )
    scopes = posexplode(array("host", lit(ALL_HOSTS))).alias("is_overall", "scope")
    return (
        per_host.select("*", scopes)
        .groupBy("is_overall", col("scope").alias("host"))
        .agg(
            F.sum("n_units").alias("n_units"),
            F.sum("n_words").alias("n_words"),
            hll_sketch_estimate(hll_union_agg("units")).alias("distinct_units"),
            hll_sketch_estimate(hll_union_agg("words")).alias("distinct_words"),
        )
        .drop("is_overall")
    )


def line_lengths(documents: DataFrame, group_col: str) -> DataFrame:
    """Summarize tokens per line for each group, and count the lines that need segmenting."""
    length = col("length")
    limit = tokens.MAX_UNIT_WORDS
    quantiles = percentile_approx(length, list(QUANTILES.values()), 10_000)
    return (
        corpus.split_and_repartition_lines(documents.select(group_col, "text"))
        .select(
            group_col, evaluate_once(tokens.raw_tokens(col("line"))).alias("tokens")
        )
        .filter(col("tokens") != "")
        .select(group_col, tokens.word_count(col("tokens")).alias("length"))
        .groupBy(group_col)
        .agg(
            count("*").alias("n_lines"),
            count_if(length > limit).alias(f"n_over_{limit}"),
            F.max(length).alias("max_length"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
