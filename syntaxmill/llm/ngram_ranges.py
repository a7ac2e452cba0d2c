"""Sorted, range-partitioned n-gram tables and the shuffles that route data to their shards.

Within a task, n-grams are a 2D array of word IDs with one row per position and one column per
n-gram. IDs identify n-grams without collisions, and sorted n-grams compress to about three bytes
each. A task merges its duplicates locally and sends each range its slice as a single *message*.
Ranges are balanced by token count and may split anywhere, even between n-grams that share a
context, so frequent words and phrases do not become hot keys.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData, SparkSession

from syntaxmill.llm import arrays
from syntaxmill.llm.files import create_file, open_file

MESSAGE_SCHEMA = "order bigint, sender bigint, shard bigint, content binary"
GROUPS_PER_TASK = 2


def _to_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode each n-gram as an order-preserving integer key."""
    keys = np.zeros(ngrams.shape[1], np.uint64)
    key_range = 1
    for ids in ngrams if len(keys) else ():
        offsets = ids - ids.min()
        radix = int(offsets.max()) + 1
        if key_range * radix > 2**64:
            prefixes, codes = arrays.factorize(keys, in_sorted_runs=True)
            keys = codes.astype(np.uint64)
            key_range = len(prefixes)
        keys *= np.uint64(radix)
        keys += offsets
        key_range *= radix
    return keys


def _sort_with_indices(
    keys: np.ndarray, in_sorted_runs: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When they fit, the key and index are packed into one integer, which sorts several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (64 - index_bits):
        sort_indices = np.argsort(keys, stable=in_sorted_runs)
        return keys.take(sort_indices), sort_indices
    packed = keys << index_bits
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    return packed >> index_bits, (packed & (1 << index_bits) - 1).view(np.int64)


def distinct(
    ngrams: np.ndarray, in_sorted_runs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    keys, sort_indices = _sort_with_indices(_to_sort_keys(ngrams), in_sorted_runs)
    is_run_start = np.ones(len(keys), bool)
    inverse_indices = np.empty(len(keys), np.int32)
    is_run_start[1:] = keys[1:] != keys[:-1]
    inverse_indices[sort_indices] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return ngrams.take(sort_indices[is_run_start], axis=1), inverse_indices


def look_up_values(
    queries: np.ndarray, stored: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Return each query n-gram's column values, or zero if not found. `stored` must be sorted."""
    if not stored.shape[1]:
        return [np.zeros(queries.shape[1], column.dtype) for column in columns]
    stored_keys, query_keys = np.split(
        _to_sort_keys(np.hstack([stored, queries])), [stored.shape[1]]
    )
    indices = np.minimum(stored_keys.searchsorted(query_keys), len(stored_keys) - 1)
    is_found = stored_keys[indices] == query_keys
    return [column[indices] * is_found for column in columns]


def write_part(uri: str, ngrams: np.ndarray, **columns: np.ndarray) -> None:
    """Write sorted n-grams to Parquet as columns `id_0`, `id_1`, etc., plus their value columns."""
    id_columns = {
        f"id_{position}": row.astype(np.int64) for position, row in enumerate(ngrams)
    }
    with create_file(uri) as stream:
        pq.write_table(
            pa.table(id_columns | columns),
            stream,
            compression="zstd",
            use_dictionary=list(columns),
            dictionary_pagesize_limit=2**23,
            column_encoding=dict.fromkeys(id_columns, "DELTA_BINARY_PACKED"),
            write_statistics=False,
        )


def read_part(uri: str, width: int, *columns: str) -> list[np.ndarray]:
    """Read a `write_part` file, returning its n-grams of `width` IDs, then the requested columns."""
    id_columns = [f"id_{position}" for position in range(width)]
    with open_file(uri) as source:
        table = pq.ParquetFile(source).read([*id_columns, *columns], use_threads=False)
    ngrams = np.stack([arrays.narrowed(table[name].to_numpy()) for name in id_columns])
    return [ngrams, *(table[name].to_numpy() for name in columns)]


def parcels(
    sender: int, splitters: np.ndarray, ngrams: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Partition sorted n-grams and their values into one `MESSAGE_SCHEMA` row per non-empty shard.

    Splitter s is the inclusive lower bound of shard s + 1.
    """
    keys, splitter_keys = np.split(
        _to_sort_keys(np.hstack([ngrams, splitters])), [ngrams.shape[1]]
    )
    bounds = np.concatenate([[0], keys.searchsorted(splitter_keys), [len(keys)]])
    shards = np.flatnonzero(np.diff(bounds))
    slices = (
        [row[bounds[shard] : bounds[shard + 1]] for row in (*ngrams, *values)]
        for shard in shards
    )
    payloads = [arrays.pack(*map(arrays.narrowed, rows)) for rows in slices]
    order, senders = (np.full(len(shards), value) for value in (len(ngrams), sender))
    return pa.table(
        {"order": order, "sender": senders, "shard": shards, "content": payloads}
    )


class ShardMessages:
    """One shard's incoming messages, merged into distinct `grams` and the `sums` of their values."""

    def __init__(self, messages: pa.Table):
        self.order, self.shard = (
            messages[name][0].as_py() for name in ("order", "shard")
        )
        rows = list(
            zip(*(arrays.unpack(payload.as_py()) for payload in messages["content"]))
        )
        self._addresses = messages.drop_columns("content")
        self._bounds = arrays.lengths_to_offsets([len(row) for row in rows[0]])
        rows = list(map(np.concatenate, rows))
        self.grams, self._places = distinct(
            np.stack(rows[: self.order]), in_sorted_runs=True
        )
        self.sums = [
            np.bincount(self._places, row).astype(np.int64)
            for row in rows[self.order :]
        ]

    def replies(self, *columns: np.ndarray) -> pa.Table:
        """Build one reply per message, containing the column values for that message's n-grams."""
        expanded = [column[self._places] for column in columns]
        payloads = [
            arrays.pack(*(col[a:b] for col in expanded))
            for a, b in pairwise(self._bounds)
        ]
        return self._addresses.append_column("content", pa.array(payloads, pa.binary()))


def answers(replies: pa.Table) -> list[np.ndarray]:
    """Concatenate the replies for one sender and n-gram order, aligned with the n-grams it sent."""
    unpacked = (
        arrays.unpack(payload.as_py())
        for payload in replies.sort_by("shard")["content"]
    )
    return list(map(np.concatenate, zip(*unpacked)))


def repartition_and_group(df: DataFrame, n_groups: int, key: str) -> GroupedData:
    """Repartition and group by `key`, scaling the partition count with the number of groups."""
    return df.repartition(n_groups // GROUPS_PER_TASK + 1, key).groupBy(key)


def map_shards(
    spark: SparkSession, n_shards: int, func: Callable[[int], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each shard ID and return the combined rows as a DataFrame."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield from func(shard).to_batches()

    shard_ids = spark.range(n_shards, numPartitions=n_shards // GROUPS_PER_TASK + 1)
    return shard_ids.mapInArrow(map_batches, schema)
