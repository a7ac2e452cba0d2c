"""Split documents into lines, tokens and parse units.

A document table has a `text` column; its other columns are passed through to every derived row.
Splitting needs no grouping or sorting, so rows stream through these steps directly from the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    substring,
    unhex,
)

from syntaxmill.functions import tokens
from syntaxmill.functions.binding import evaluate_once
from syntaxmill.functions.text import decode_utf8, split_lines
from syntaxmill.operators.skew import never_broadcast
from syntaxmill.session import repartition_if_needed

DOCUMENT_ORDER = ["line_no", "unit_no"]


def is_readable() -> Column:
    """Return a predicate matching fetches that produced a complete document."""
    return col("content").isNotNull() & col("error").isNull()


def readable_documents(fetched: DataFrame) -> DataFrame:
    """Return successful fetches, replacing `content` and `error` with the decoded `text`."""
    decoded = fetched.filter(is_readable()).withColumn(
        "text", decode_utf8(col("content"))
    )
    return decoded.drop("content", "error")


def unreadable_documents(fetched: DataFrame) -> DataFrame:
    """Return the `url` and `cause` of each failed fetch."""
    cause = coalesce(nullif("error", lit("")), lit("no complete content was received"))
    return fetched.filter(~is_readable()).select("url", cause.alias("cause"))


def lines(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode documents into `line_no` and `line`.

    With `keep_empty`, a document with no lines yields one row with nulls in both columns.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    exploded = explode_fn(split_lines(col("text"))).alias("line_no", "line")
    return documents.select("*", exploded).drop("text")


def split_and_repartition_lines(
    documents: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return `lines`, repartitioned if needed so even a few large documents use the full cluster."""
    return repartition_if_needed(lines(documents, keep_empty))


def tokenize(documents: DataFrame) -> DataFrame:
    """Return one row per token: `line_no`, 1-based `idx`, `raw` text and treebank form `word`."""
    line = col("line")
    raw_tokens, words = (
        regexp_extract_all(token_string, lit("[^ ]+"), 0)
        for token_string in (tokens.raw_tokens(line), tokens.treebank_words(line))
    )
    pairs = arrays_zip(raw_tokens.alias("raw"), words.alias("word"))
    exploded = split_and_repartition_lines(documents).select(
        "*", posexplode(pairs).alias("pos", "token")
    )
    indexed = exploded.select("*", (col("pos") + 1).alias("idx"), "token.*")
    return indexed.drop("line", "pos", "token")


def units(
    documents: DataFrame,
    max_words: int = tokens.MAX_UNIT_WORDS,
    keep_empty: bool = False,
) -> DataFrame:
    """Split documents into parse units, returning one row per occurrence.

    Adds `line_no`, `unit_no`, `unit_id`, `words`, `n_words` and `segmented`. With `keep_empty`,
    blank lines and empty documents yield a row with a null `unit_id`, so per-document results can
    include them without a second scan of the corpus.
    """
    line_words = col("line_words")
    words = col("words")
    explode_fn = posexplode_outer if keep_empty else posexplode
    passthrough_cols = [name for name in documents.columns if name != "text"]
    return (
        split_and_repartition_lines(documents, keep_empty)
        .withColumn("line_words", evaluate_once(tokens.treebank_words("line")))
        .withColumn("segmented", tokens.word_count(line_words) > max_words)
        .select(
            "*",
            explode_fn(tokens.split_into_units(line_words, max_words)).alias(
                "unit_no", "words"
            ),
        )
        .select(
            *passthrough_cols,
            *DOCUMENT_ORDER,
            tokens.unit_id(words).alias("unit_id"),
            words,
            tokens.word_count(words).alias("n_words"),
            "segmented",
        )
    )


def distinct_units(occurrences: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate to one row per `unit_id` with `words`, the count `n_places` and any `aggregates`.

    Partial aggregation merges duplicates before the shuffle, so a footer that appears in every
    document shuffles only one row per partition.
    """
    return (
        occurrences.filter(col("words").isNotNull())
        .groupBy("words")
        .agg(count("*").alias("n_places"), *aggregates)
        .select(tokens.unit_id(col("words")).alias("unit_id"), "*")
    )


def with_short_ids(df: DataFrame) -> DataFrame:
    """Truncate `unit_id` to a 128-bit binary join key, for joins that do not output the ID.

    The full hex ID is longer than most sentences and, unlike them, does not compress.
    """
    return df.withColumn("unit_id", unhex(substring("unit_id", 1, 32)))


def join_to_occurrences(occurrences: DataFrame, per_unit: DataFrame) -> DataFrame:
    """Left-join materialized occurrences to a table with one row per `unit_id`.

    Blank lines have a null join key and bypass the join. Adaptive query execution handles skew by
    splitting the occurrences of a frequent unit across tasks.
    """
    has_unit = col("unit_id").isNotNull()
    joined = occurrences.filter(has_unit).join(
        never_broadcast(per_unit), "unit_id", "left"
    )
    return joined.unionByName(occurrences.filter(~has_unit), allowMissingColumns=True)
