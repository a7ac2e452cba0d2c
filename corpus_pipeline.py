"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return the `documents`
schema. Every stage processes long texts without truncation, passes null ids through, ignores extra
columns regardless of their names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from syntaxmill.llm import (
    decontamination,
    jaccard,
    line_dedup,
    packing,
    quality,
    queries,
)
from syntaxmill.llm.tables import stage, stage_result

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source.

    Empty texts count as short. A null language or source forms its own group. Duplicate rows and
    rows with identical statistics are kept or dropped together.
    """
    return quality.drop_rejected(docs.select(*COLUMNS))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become too short.

    The minimum length comes from the quality rules. Documents with no removed lines pass through
    unchanged, even if their text is null or empty. Ties on id are broken by a hash, and null ids
    sort last. Duplicate rows are treated as one document and all get the same result.
    """
    was_modified = size("removed_lines") > 0
    min_words = quality.QualityRules().min_words
    return (
        line_dedup.remove_repeated_lines(docs.select(*COLUMNS))
        .filter(~was_modified | col("text").rlike(rf"^(?:\s*+\S++){{{min_words}}}"))
        .withColumn(
            "n_chars", when(was_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and all empty texts.

    Two documents are linked when their five-word shingles have a Jaccard similarity of at least
    80%. Null texts count as empty. Ties on id are broken by a hash, null ids sort last, and
    duplicate rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs.select(*COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table.

    Null and empty texts are kept. Each row is checked independently, regardless of ties or
    duplicates.
    """
    benchmark = queries.read(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*COLUMNS), benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and their position in a packed sequence.

    A null or empty text yields only the end token id. Duplicate rows are packed separately, and
    chunks of equal length are ordered by a hash.
    """
    return packing.pack(docs, queries.word_encoder(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, writing each stage to Parquet in the shared directory."""

    def run_stages() -> DataFrame:
        docs = queries.read(spark, sf_dir, "documents")
        for _, transform in STAGES[:-1]:
            docs = stage(transform(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return stage_result(spark, run_stages)
