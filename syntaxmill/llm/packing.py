"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

The packer counts the open sequences at each fill level and assigns each incoming piece to the level
that minimizes the sum of squared counts. This keeps a sequence available at every level, so later
pieces can fill sequences exactly.

Pieces are hash-partitioned into streams that are packed independently. Each stream is sorted by
length bucket, longest first, so that few sequences remain open at the end, and by hash within a
bucket. The result is independent of input partitioning and deterministic across task retries.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from syntaxmill.llm import arrays
from syntaxmill.llm.encoding import ID_TYPE, Encoder, ids_column, broadcast_encoder

# Large enough that only a small fraction of sequences are still open when a stream ends.
DOCUMENTS_PER_STREAM = 10_000
LENGTH_CLASSES = 8
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class SumOfSquaresPacker:
    """Online bin packer for fixed-capacity sequences, numbered in the order they are opened."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_sequences = 0
        self._open_at = defaultdict(list)
        # Change in the sum of squares when a sequence leaves or reaches each fill level. Empty and
        # full sequences are not counted, and leaving a level with no sequences has infinite cost.
        self._leaving = np.full(capacity + 1, np.inf)
        self._reaching = np.ones(capacity + 1)
        self._leaving[0] = self._reaching[capacity] = 0

    def _recount(self, level: int) -> None:
        n_open = len(self._open_at[level])
        self._leaving[level] = 1 - 2 * n_open if n_open else np.inf
        self._reaching[level] = 2 * n_open + 1

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece and return its sequence ID and offset. Ties go to the highest fill level."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit into {self.capacity}"
            )
        max_level = self.capacity - length
        costs = self._leaving[: max_level + 1] + self._reaching[length:]
        level = max_level - int(costs[::-1].argmin())
        if level:
            sequence_id = self._open_at[level].pop()
            self._recount(level)
        else:
            sequence_id, self.n_sequences = self.n_sequences, self.n_sequences + 1
        if level < max_level:
            self._open_at[level + length].append(sequence_id)
            self._recount(level + length)
        return sequence_id, level


def _split_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, capacity: int
) -> Iterator:
    for batch, token_ids, offsets in encoder.value.encode_batches(batches):
        doc_tokens = np.diff(offsets)
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = arrays.parent_indices(n_pieces)
        starts = arrays.concat_ranges(0, n_pieces) * capacity
        bounds = np.append(offsets[doc_indices] + starts, len(token_ids))
        yield arrays.append_columns(
            batch.select(["doc_id"]).take(doc_indices),
            start=starts,
            length=np.diff(bounds),
            doc_tokens=doc_tokens[doc_indices],
            ids=ids_column(token_ids, bounds),
        )


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Tokenize documents into `PIECES_SCHEMA` rows: pieces of `capacity` tokens plus any remainder."""
    split_fn = partial(
        _split_batches,
        encoder=broadcast_encoder(documents.sparkSession, encoder),
        capacity=capacity,
    )
    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        split_fn, PIECES_SCHEMA
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], capacity: int, n_streams: int
) -> Iterator:
    current_stream = packer = None
    for batch in batches:
        assignments = np.empty((2, len(batch)), np.int64)
        pieces = zip(batch["stream"].to_pylist(), batch["length"].to_pylist())
        for i, (stream, length) in enumerate(pieces):
            if stream != current_stream:
                current_stream = stream
                packer = SumOfSquaresPacker(capacity)
            local_sequence_id, offset = packer.place(length)
            assignments[:, i] = local_sequence_id * n_streams + stream, offset
        yield arrays.append_columns(
            batch.drop_columns("stream"),
            sequence_id=assignments[0],
            offset=assignments[1],
        )


def compute_stream_count(documents: DataFrame) -> int:
    """Return the stream count that limits each stream to about `DOCUMENTS_PER_STREAM` documents."""
    return max(1, math.ceil(documents.count() / DOCUMENTS_PER_STREAM))


def assign_to_sequences(pieces: DataFrame, capacity: int, n_streams: int) -> DataFrame:
    """Add `sequence_id` and `offset` columns to `pieces`. The `ids` column is optional."""
    schema = pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset").schema
    piece_hash = xxhash64("doc_id", "start", "doc_tokens")
    length_bucket = floor(col("length") * LENGTH_CLASSES / capacity)
    return (
        pieces.withColumn("stream", pmod(piece_hash, lit(n_streams)).cast("int"))
        .repartitionById(n_streams, "stream")
        .sortWithinPartitions(
            "stream", length_bucket.desc(), piece_hash, *pieces.columns
        )
        .mapInArrow(
            partial(_pack_batches, capacity=capacity, n_streams=n_streams),
            schema.toNullable(),
        )
    )


def pack(documents: DataFrame, encoder: Encoder, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack documents, returning `PIECES_SCHEMA` rows with `sequence_id` and `offset`.

    Each token belongs to exactly one piece, and only documents longer than `capacity` are split.
    Null or empty text encodes to just the end token. Null document IDs are preserved, and duplicate
    rows are packed separately. Pieces of equal length are ordered by a hash of their document ID
    and start. Extra columns are ignored, and empty input produces an empty result.
    """
    return assign_to_sequences(
        split_into_pieces(documents, encoder, capacity),
        capacity,
        compute_stream_count(documents),
    )


def build_sequences(
    packed: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with padded `ids` and its pieces' `doc_ids` and `lengths`.

    Pieces are ordered by `offset`, which is unique within a sequence. Null IDs are preserved in
    `doc_ids`, empty text is a single-token piece, long text spans multiple sequences, and duplicate
    documents each keep their own pieces. Extra columns are ignored, and empty input produces an
    empty result.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = call_function(
        "rpad", concatenated, lit(capacity * ID_TYPE.itemsize), padding
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
