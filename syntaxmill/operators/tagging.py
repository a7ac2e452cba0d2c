"""Look up candidate tags for words. Lookup keys are derived only here, using SQL functions."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline_outer,
    lower,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from syntaxmill.functions.binding import nested_literal, let
from syntaxmill.functions.tokens import SHAPES, UNKNOWN, word_shape
from syntaxmill.model import Lexicon
from syntaxmill.operators.skew import look_up, never_broadcast

MAX_BUFFERED_BATCHES = 4

Batches = Iterator[pa.RecordBatch]


def _fallback_key(word: Column, lexicon: Lexicon) -> Column:
    """Return the key for an out-of-vocabulary word: its shape if in the lexicon, else `UNK`."""
    keys = sorted({key for key, _, _ in lexicon.unseen})
    return let(
        word_shape(word), lambda shape: when(shape.isin(keys), shape).otherwise(UNKNOWN)
    )


def _unseen_entry(word: Column, lexicon: Lexicon) -> Column:
    by_key = {}
    for key, cost, tag in lexicon.unseen:
        entry = by_key.setdefault(key, {"word_key": key, "tags": []})
        entry["tags"].append({"cost": cost, "tag": tag})
    entry_type = (
        "struct<word_key: string, tags: array<struct<cost: bigint, tag: string>>>"
    )
    return nested_literal(by_key, f"map<string, {entry_type}>")[
        _fallback_key(word, lexicon)
    ]


def look_up_words(units: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Explode `words` into rows of 1-based `idx`, `word`, `word_key` and `tags`, lowest cost first.

    The key is the lowercased word if it is in the lexicon. Otherwise the word is `unknown`, and the
    key falls back to its shape, then to `UNK`. A lexicon known to be small is broadcast. Any other
    is shuffled, and Spark splits the skewed partitions of the most frequent words.
    """
    tags = sort_array(collect_list(struct("cost", "tag"))).alias("tags")
    entries = lexicon.entries.groupBy("word_key").agg(
        struct("word_key", tags).alias("known")
    )
    entries = broadcast(entries) if lexicon.shipped else never_broadcast(entries)
    words = units.select(
        "*", posexplode(split("words", " ")).alias("word_offset", "word")
    )
    return (
        look_up(
            words.withColumn("word_key", lower("word")), entries, ["word_key"], "left"
        )
        .withColumn("entry", coalesce("known", _unseen_entry(col("word"), lexicon)))
        .select(
            *units.columns, (col("word_offset") + 1).alias("idx"), "word", "entry.*"
        )
        .withColumn("unknown", col("word_key").isin(UNKNOWN, *SHAPES))
        .drop("words")
    )


def tag_candidates(units: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per word and candidate `tag`, with its `cost`."""
    return look_up_words(units, lexicon).select("*", inline_outer("tags")).drop("tags")


def map_with_leaves(
    units: DataFrame,
    lexicon: Lexicon,
    kernel: Callable[[Batches], Batches],
    columns: str,
) -> DataFrame:
    """Apply an Arrow kernel to distinct rows, replacing `words` with the `columns` it returns.

    The kernel's last input column is `leaves`, holding each `word`, its `tags` and an `unknown`
    flag. A small lexicon is applied inside the task; a large one is joined beforehand.
    """
    passthrough = units.drop("words").schema
    get_local_lexicon = lexicon.shipped
    schema = StructType([*passthrough, *StructType.fromDDL(columns)])
    if not get_local_lexicon:
        leaves = sort_array(collect_list(struct("idx", "word", "tags", "unknown")))
        joined = (
            look_up_words(units, lexicon)
            .groupBy(*passthrough.names)
            .agg(leaves.alias("leaves"))
        )
        return joined.mapInArrow(kernel, schema)

    def run_with_lexicon(batches: Batches) -> Batches:
        merged_batches = map(pa.concat_batches, batched(batches, MAX_BUFFERED_BATCHES))
        return kernel(map(get_local_lexicon().with_leaves, merged_batches))

    fallbacks = transform(
        split("words", " "), lambda word: _fallback_key(word, lexicon)
    )
    keys = {"own_keys": lower("words"), "fallback_keys": array_join(fallbacks, " ")}
    return units.withColumns(keys).mapInArrow(run_with_lexicon, schema)
