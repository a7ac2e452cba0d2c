"""Many-to-one joins for skewed data, where one key may account for a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from syntaxmill.functions.binding import evaluate_once
from syntaxmill.session import get_parallelism

ROWS_PER_SALT = 100
# Caps the broadcast size. Any other key has under 1 / MAX_HOT_KEYS of the rows and is not salted.
MAX_HOT_KEYS = 10_000
# Limits for pushing keys down as a scan filter, and for broadcasting their hashes.
MAX_LISTED_KEYS, MAX_LISTED_KEY_CHARS = 256, 4096
MAX_BROADCAST_KEYS = 2_000_000


def never_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a table that grows with the corpus.

    Spark estimates size from compressed files, which can be 30 times smaller than the decoded trees.
    """
    return table.hint("merge")


def look_up(
    rows: DataFrame, table: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on `key` so that adaptive execution can split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle, but it skips
    that shuffle for an aggregate. Rewriting the join key as a new expression forces the shuffle.
    """
    return rows.join(table.withColumn(key[0], evaluate_once(col(key[0]))), key, how)


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the `key` values in a materialized batch, allowing false positives.

    This avoids decoding and shuffling the whole table for a small batch. Small key sets are pushed
    down to the scan and larger ones are broadcast as hashes; beyond that, no filter is applied.
    """
    keys = batch.select(key).dropna()
    short_keys = keys.select(
        when(length(key) <= MAX_LISTED_KEY_CHARS, col(key))
    ).distinct()
    key_values = [value for (value,) in short_keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS and None not in key_values:
        return table.filter(col(key).isin(key_values))
    if keys.count() > MAX_BROADCAST_KEYS:
        return table
    hashes = broadcast(keys.select(xxhash64(key).alias("wanted_hash")))
    return table.join(hashes, xxhash64(key) == col("wanted_hash"), "left_semi")


def exclude_keys(table: DataFrame, exclusions: DataFrame, key: str) -> DataFrame:
    """Anti-join a large materialized table with another materialized table on `key`.

    If the excluded keys' hashes can be broadcast, only rows with a matching hash are shuffled.
    """
    keys = exclusions.select(key)
    if keys.count() > MAX_BROADCAST_KEYS:
        return table.join(never_broadcast(keys), key, "left_anti").select(table.columns)
    hashes = broadcast(keys.select(xxhash64(key).alias("unwanted_hash")))
    unmatched, hash_matched = (
        table.join(hashes, xxhash64(key) == col("unwanted_hash"), how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched.unionByName(
        hash_matched.join(never_broadcast(keys), key, "left_anti")
    )


def salted_left_join(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    n_partitions: int | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join small rows to large values, salting hot keys to distribute them across tasks.

    Adaptive execution detects skew from a join's input size, but here the skew is in the output.
    Hot keys are therefore counted first, and each one's value is replicated to all of its salts.
    """
    n_partitions = n_partitions or get_parallelism(rows.sparkSession)
    key_hash = xxhash64(*key).alias("key_hash")
    n_salts = least(ceil(col("count") / rows_per_salt), lit(4 * n_partitions))
    hot_keys = (
        rows.groupBy(key_hash)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), "key_hash")
        .limit(MAX_HOT_KEYS)
        .select("key_hash", n_salts.alias("n_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(broadcast(hot_keys), "key_hash", "left")
        return joined.select(*df.columns, salt.alias("salt"))

    salt_count = coalesce("n_salts", lit(1))
    salted = add_salt(rows, pmod(xxhash64(*rows.columns), salt_count))
    replicated = add_salt(table, explode(sequence(lit(0), salt_count - 1)))
    # Set the partition count explicitly, or Spark would coalesce the small salted partitions.
    salted = salted.repartition(n_partitions, *key, "salt")
    return salted.join(never_broadcast(replicated), [*key, "salt"], "left").drop("salt")
