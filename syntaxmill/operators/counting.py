"""Group totals, fractions and modes over pre-aggregated counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from syntaxmill.operators.skew import look_up
from syntaxmill.scratch import checkpoint


def with_group_total(
    counts: DataFrame, group_cols: list[str], output_col: str, among: DataFrame
) -> DataFrame:
    """Add a column with the sum of `n` for each row's group, computed over `among`.

    Uses a join instead of a window to avoid skew: one group (e.g. nouns) can be most of the table.
    """
    totals = among.groupBy(*group_cols).agg(F.sum("n").alias(output_col))
    return look_up(counts, totals, group_cols).select(*counts.columns, output_col)


def with_group_fraction(
    counts: DataFrame, group_cols: list[str], output_col: str = "share"
) -> DataFrame:
    """Add a column with each row's `n` as a fraction of its group total.

    The counts are used twice, so they are checkpointed to avoid scanning all trees again.
    """
    counts = checkpoint(counts)
    return with_group_total(counts, group_cols, output_col, counts).withColumn(
        output_col, col("n") / col(output_col)
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), sort_key))["value"]
