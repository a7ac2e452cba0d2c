"""Error mining: find the unigrams and bigrams most likely to cause parse failures.

An n-gram that is frequent in failed units may simply be frequent overall. To correct for this, each
failed unit distributes a total blame of 1 across its n-grams in proportion to their suspicion
scores. Each score is then updated to the n-gram's mean blame over all units containing it.
Iterating concentrates the blame on the likely causes (Sagot and de La Clergerie, 2006).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat_ws,
    count,
    explode,
    lower,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
    when,
)

from syntaxmill.functions.binding import let
from syntaxmill.functions.tokens import word_count
from syntaxmill.model import Grammar
from syntaxmill.operators import parsing
from syntaxmill.operators.skew import look_up
from syntaxmill.scratch import stage

N_ROUNDS = 10


def extract_ngrams(words: Column) -> Column:
    """Return the distinct lowercase unigrams and bigrams of a unit."""

    def add_bigrams(unigrams: Column) -> Column:
        next_words = F.slice(unigrams, 2, size(unigrams))
        bigrams = transform(
            next_words, lambda word, i: concat_ws(" ", unigrams[i], word)
        )
        return array_union(unigrams, bigrams)

    return let(split(lower(words), " "), add_bigrams)


def _assign_blame(failures: DataFrame, scores: DataFrame) -> DataFrame:
    """Run one iteration of the blame and suspicion update.

    Each window partition holds only one unit's n-grams, and Spark splits the skewed join
    partitions of frequent n-grams.
    """
    suspicion = col("suspicion")
    contributions = look_up(failures, scores, ["form"]).withColumn(
        "share", suspicion / F.sum(suspicion).over(Window.partitionBy("unit"))
    )
    blame_totals = contributions.groupBy("form", "n_units").agg(
        F.sum("share").alias("blame")
    )
    return blame_totals.withColumn("suspicion", col("blame") / col("n_units"))


def score_suspicious_ngrams(
    units: DataFrame, grammar: Grammar, n_rounds: int = N_ROUNDS
) -> DataFrame:
    """Compute `blame` and `suspicion` per n-gram (`form`) in the distinct units that fail to parse.

    `n_units` counts the units containing the n-gram, `n_failed` counts those that fail, and
    `example` is the shortest failing one. Units are parsed once, and the iterations read only the
    failed units. Total blame equals the number of failed units.
    """
    if n_rounds < 1:
        raise ValueError(f"n_rounds must be at least 1, not {n_rounds}")
    text, is_failed = col("text"), ~col("parsed")
    parses = parsing.parse(units.selectExpr("words AS text", "words"), grammar)
    units_with_ids = stage(
        parses.select(monotonically_increasing_id().alias("unit"), text, "parsed")
    )
    example = when(is_failed, struct(word_count(text).alias("n_words"), text))
    ngrams = units_with_ids.withColumn("example", example).withColumn(
        "form", explode(extract_ngrams(text))
    )

    failed_ngrams = ngrams.filter(is_failed)
    shortest_example = F.min("example")["text"].alias("example")
    counts = ngrams.groupBy("form").agg(count("*").alias("n_units"))
    examples = failed_ngrams.groupBy("form").agg(
        count("*").alias("n_failed"), shortest_example
    )
    ngram_stats = stage(counts.join(examples, "form"))
    failures = stage(failed_ngrams.select("unit", "form"))
    scores = ngram_stats.selectExpr("form", "n_units", "1D AS suspicion")
    for _ in range(n_rounds):
        scores = stage(_assign_blame(failures, scores))
    return ngram_stats.join(scores.drop("n_units"), "form").select(
        "form", "n_units", "n_failed", "blame", "suspicion", "example"
    )
