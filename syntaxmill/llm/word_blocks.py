"""Corpus-wide n-gram lookups that shuffle packed arrays instead of a row per n-gram.

The corpus is stored as blocks of about a million hashed words. Each block sends its distinct keys
to the shards that own their key ranges, the shards respond in the same key order, and the responses
are cogrouped with the block. Keys are deduplicated within each block, so frequent n-grams do not
become hot keys. Each key adds about six bytes of shuffle data.

A sender partitions its keys into at most `MAX_FAN_OUT` messages. With more shards than that, values
are summed by key in an aggregation tree, so the message count stays linear in the corpus size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from syntaxmill.llm import arrays
from syntaxmill.llm.tables import LARGE_ROW_WRITE_OPTIONS, stage
from syntaxmill.session import get_parallelism

BLOCK_BYTES = 8 * 2**20
KEYS_PER_SHARD = 2_000_000
MAX_FAN_OUT = 1024
MESSAGE_SCHEMA = "sender bigint, receiver bigint, content binary"

# Distinct keys in ascending order, followed by zero or more aligned value arrays.
KeyedArrays = tuple[np.ndarray, ...]


class Block(NamedTuple):
    """A batch of documents: their non-text columns, word counts and word hashes."""

    rows: pa.RecordBatch
    lengths: np.ndarray
    words: np.ndarray


def _encode(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    for rows in arrays.slice_batches_by_bytes(batches, n_bytes):
        vocabulary, codes, lengths = arrays.split_words(pc.ascii_lower(rows["text"]))
        hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, vocabulary))
        hashes = np.fromiter(hashes, np.uint64, len(vocabulary))
        # Assign the smallest dictionary codes to frequent words to improve compression.
        frequency_order = np.argsort(
            -np.bincount(codes, minlength=len(hashes)), stable=True
        )
        codes = arrays.narrowed(np.argsort(frequency_order))[codes]
        yield pa.record_batch(
            {
                "rows": [arrays.pack_rows(rows.drop_columns("text"))],
                "words": [arrays.pack(lengths, hashes[frequency_order], codes)],
                "n_tokens": [len(codes) + len(rows)],
            }
        )


def _decode_block(stored: pa.Table | pa.RecordBatch, i: int) -> Block:
    lengths, hashes, codes = arrays.unpack(stored["words"][i].as_py())
    rows = arrays.unpack_rows(stored["rows"][i].as_py())
    return Block(rows, lengths, hashes[codes])


def store_blocks(documents: DataFrame) -> DataFrame:
    """Stage documents as blocks, lowercasing A-Z and splitting words on ASCII whitespace."""
    encode = partial(_encode, n_bytes=BLOCK_BYTES)
    blocks = documents.mapInArrow(encode, "rows binary, words binary, n_tokens bigint")
    return stage(
        blocks.withColumn("block_id", monotonically_increasing_id()),
        LARGE_ROW_WRITE_OPTIONS,
    )


class AggregationTree(NamedTuple):
    """An aggregation tree of `depth` levels, each splitting a key range `fan_out` ways.

    Every level has as many groups as there are shards. After `hop` levels, group g holds keys from
    a subset of the senders for the range of `span(hop)` shards that contains shard g.
    """

    fan_out: int
    depth: int

    @property
    def n_shards(self) -> int:
        return self.span(0)

    def span(self, hop: int) -> int:
        return self.fan_out ** (self.depth - hop)

    def parcels(
        self, sender: int, hop: int, keys: np.ndarray, *values: np.ndarray
    ) -> pa.Table:
        """Range-partition the keys of a block or intermediate group into `MESSAGE_SCHEMA` rows."""
        group = (
            sender
            if hop
            else xxhash.xxh3_64_intdigest(str(sender).encode()) % self.n_shards
        )
        shards = (
            group
            - group % self.span(hop)
            + np.arange(self.fan_out) * self.span(hop + 1)
        )
        lower_bounds = shards.astype(np.uint64) * np.uint64(
            (2**64 - 1) // self.n_shards
        )
        payloads = [
            arrays.pack(
                np.diff(keys[start:end], prepend=np.uint64(0)),
                *(value[start:end] for value in values),
            )
            for start, end in pairwise(
                [*np.searchsorted(keys, lower_bounds), len(keys)]
            )
        ]
        senders = np.full(self.fan_out, sender)
        receivers = shards + group % self.span(hop + 1)
        return pa.table({"sender": senders, "receiver": receivers, "content": payloads})


def plan_aggregation_tree(blocks: DataFrame, keys_per_word: int = 1) -> AggregationTree:
    """Size the tree to use the whole cluster, with at most about `KEYS_PER_SHARD` keys per shard."""
    n_keys = keys_per_word * (blocks.agg(F.sum("n_tokens")).first()[0] or 0)
    n_shards = max(
        get_parallelism(blocks.sparkSession), math.ceil(n_keys / KEYS_PER_SHARD)
    )
    depth = max(1, math.ceil(math.log(n_shards, MAX_FAN_OUT)))
    return AggregationTree(math.ceil(n_shards ** (1 / depth)), depth)


class _MergedRequests:
    """One receiver's requests, merged into distinct `keys` and the `sums` of their values."""

    def __init__(self, requests: pa.Table):
        key_deltas, *values = zip(
            *(arrays.unpack(payload.as_py()) for payload in requests["content"])
        )
        keys = np.concatenate([np.cumsum(deltas) for deltas in key_deltas])
        self.number = requests["receiver"][0].as_py()
        self.keys, self._places = arrays.factorize(keys, in_sorted_runs=True)
        self.sums = [self._summed(np.concatenate(value)) for value in values]
        self._addresses = requests.drop_columns("content")
        self._bounds = arrays.lengths_to_offsets([len(deltas) for deltas in key_deltas])

    def _summed(self, values: np.ndarray) -> np.ndarray:
        sums = np.bincount(self._places, values).astype(float)
        return sums if values.dtype.kind == "f" else arrays.narrowed(sums)

    def replies(self, results: Iterable[np.ndarray]) -> pa.Table:
        """Build one response per request, containing the results for that request's keys."""
        expanded = [result[self._places] for result in results]
        payloads = [
            arrays.pack(*(array[start:end] for array in expanded))
            for start, end in pairwise(self._bounds)
        ]
        return self._addresses.append_column("content", pa.array(payloads, pa.binary()))


def _unpack_responses(responses: pa.Table) -> list[np.ndarray]:
    """Unpack one sender's responses into result arrays aligned with its keys."""
    payloads = (
        arrays.unpack(payload.as_py())
        for payload in responses.sort_by("receiver")["content"]
    )
    return list(map(np.concatenate, zip(*payloads)))


def _repartition_and_group(rows: DataFrame, key: str) -> GroupedData:
    return rows.repartition(get_parallelism(rows.sparkSession), key).groupBy(key)


def _forward_requests(
    requests: DataFrame, routes: AggregationTree, hop: int
) -> DataFrame:
    def merge(messages: pa.Table) -> pa.Table:
        merged = _MergedRequests(messages)
        return routes.parcels(merged.number, hop, merged.keys, *merged.sums)

    return _repartition_and_group(requests, "receiver").applyInArrow(
        merge, MESSAGE_SCHEMA
    )


def _route_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    cogrouped = _repartition_and_group(requests, "receiver").cogroup(
        _repartition_and_group(responses, "sender")
    )
    return cogrouped.applyInArrow(
        lambda reqs, resps: _MergedRequests(reqs).replies(_unpack_responses(resps)),
        MESSAGE_SCHEMA,
    )


def send_requests(
    blocks: DataFrame,
    routes: AggregationTree,
    request_fn: Callable[[Block], KeyedArrays],
) -> DataFrame:
    """Build request messages from the keys and values that `request_fn` returns for each block."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block_id in enumerate(batch["block_id"].to_pylist()):
                yield from routes.parcels(
                    block_id, 0, *request_fn(_decode_block(batch, i))
                ).to_batches()

    return blocks.mapInArrow(build_requests, MESSAGE_SCHEMA)


def process_requests(
    requests: DataFrame, routes: AggregationTree, response_fn: Callable[..., Iterable]
) -> DataFrame:
    """Call `response_fn(shard, keys, *sums)` once per shard and stage the responses to the blocks.

    `response_fn` may return any number of arrays, each with one value per key.
    """

    def build_responses(messages: pa.Table) -> pa.Table:
        merged = _MergedRequests(messages)
        return merged.replies(response_fn(merged.number, merged.keys, *merged.sums))

    staged_requests = []
    for hop in range(1, routes.depth):
        staged_requests.append(stage(requests, LARGE_ROW_WRITE_OPTIONS))
        requests = _forward_requests(staged_requests[-1], routes, hop)
    responses = stage(
        _repartition_and_group(requests, "receiver").applyInArrow(
            build_responses, MESSAGE_SCHEMA
        ),
        LARGE_ROW_WRITE_OPTIONS,
    )
    for hop_requests in reversed(staged_requests):
        responses = stage(
            _route_responses(hop_requests, responses), LARGE_ROW_WRITE_OPTIONS
        )
    return responses


def _map_with_responses(
    blocks: DataFrame, responses: DataFrame, map_fn: Callable, schema: str
) -> DataFrame:
    def process_block(stored: pa.Table, block_responses: pa.Table) -> pa.Table:
        return map_fn(
            stored["block_id"][0].as_py(),
            _decode_block(stored, 0),
            *_unpack_responses(block_responses),
        )

    cogrouped = _repartition_and_group(blocks, "block_id").cogroup(
        _repartition_and_group(responses, "sender")
    )
    return cogrouped.applyInArrow(process_block, schema)


def receive_responses(
    blocks: DataFrame,
    responses: DataFrame,
    map_fn: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `map_fn(block, *results)` to each block, with results aligned to the block's keys."""
    return _map_with_responses(
        blocks, responses, lambda _, *args: map_fn(*args), schema
    )


def send_follow_up_requests(
    blocks: DataFrame,
    responses: DataFrame,
    routes: AggregationTree,
    request_fn: Callable[..., KeyedArrays],
) -> DataFrame:
    """Like `send_requests`, but call `request_fn(block, *results)` with earlier responses."""

    def build_requests(block_id: int, *args) -> pa.Table:
        return routes.parcels(block_id, 0, *request_fn(*args))

    return _map_with_responses(blocks, responses, build_requests, MESSAGE_SCHEMA)
