"""Find the most frequent keys in weighted rows, in a single pass with bounded memory."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from syntaxmill.scratch import stage
from syntaxmill.session import register_modules_by_value

register_modules_by_value(sys.modules[__name__])

# Number of counters a summary allocates per potential heavy hitter.
COUNTERS_PER_KEY = 8


def _misra_gries_summary(
    batches: Iterator[pa.RecordBatch], key: list[str], n_counters: int
) -> Iterator:
    """Build a Misra-Gries summary, decrementing all counters equally when over capacity."""
    summary, total = None, 0
    for batch in batches:
        total += int(batch["n"].to_numpy().sum())
        table = pa.table(batch.columns, names=batch.schema.names)
        table = table if summary is None else pa.concat_tables([summary, table])
        sums = table.group_by(key, use_threads=False).aggregate([("n", "sum")])
        counts = sums["n_sum"].to_numpy()
        if len(counts) > n_counters:
            counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
        # Always retain at least one row to hold the total.
        retained_indices = np.union1d(np.flatnonzero(counts > 0), counts.argmax())
        summary = (
            sums.select(key).append_column("n", pa.array(counts)).take(retained_indices)
        )
    if summary is not None:
        totals = np.where(np.arange(len(summary)) == 0, total, 0)
        yield from summary.append_column("total", pa.array(totals)).to_batches()


def frequent_keys(df: DataFrame, key: list[str], one_in: int = 1000) -> DataFrame:
    """Return each key with at least `1 / one_in` of the `total` weight `n`, and its `estimate`.

    Estimates never overcount, and undercount by at most 1/8 of the threshold, so keys with as
    little as 7/8 of the threshold may also be returned. Only one small summary per partition is
    materialized or shuffled.
    """
    n_counters = COUNTERS_PER_KEY * one_in
    df = df.select(*key, "n")
    schema = f"{df.schema.toNullable().toDDL()}, total bigint"
    summaries = stage(
        df.mapInArrow(
            partial(_misra_gries_summary, key=key, n_counters=n_counters), schema
        )
    )
    total = summaries.agg(F.sum("total")).first()[0] or 0
    return (
        summaries.groupBy(*key)
        .agg(F.sum("n").alias("estimate"))
        .filter(col("estimate") * n_counters >= (COUNTERS_PER_KEY - 1) * total)
        .withColumn("total", lit(total).cast("bigint"))
    )
