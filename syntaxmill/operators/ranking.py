"""Rank rows within arbitrarily large groups. A window would process each group in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from syntaxmill.scratch import stage


def with_group_rank(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Add each row's consecutive, 0-based `rank` within its group, and the `group_size`.

    Rows are range-partitioned, sorted and staged with their position in the partition. The window
    then computes offsets from only one row per group and partition. Null keys form their own group
    and sort first; ties are broken arbitrarily.
    """
    indexed = stage(
        df.sort(*group_cols, *order_cols).select(
            struct("*").alias("row"),
            struct(*group_cols, spark_partition_id().alias("range_no")).alias("run"),
            monotonically_increasing_id().alias("place"),
        )
    )
    runs = indexed.groupBy("run").agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    window = Window.partitionBy(col("run").withField("range_no", lit(0)))
    size = col("size")
    n_preceding = F.sum(size).over(window.orderBy("first")) - size
    offsets = runs.select(
        "run",
        (n_preceding - col("first")).alias("shift"),
        F.sum(size).over(window).alias("group_size"),
    )
    return indexed.join(stage(offsets), "run").select(
        "row.*", (col("place") + col("shift")).alias("rank"), "group_size"
    )
