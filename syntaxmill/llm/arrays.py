"""Array helpers for the code that runs inside tasks."""

import struct
from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# What a row weighs besides its text, so that empty texts fill a slice too.
ROW_BYTES = 128
_ARRAY_HEADER = "<cQ"


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into even runs of whole rows, each with at most about `n_bytes` of `text`."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        bounds = lengths_to_offsets(sizes)
        targets = np.linspace(0, bounds[-1], -(-bounds[-1] // n_bytes) + 1)
        for start, stop in pairwise(np.unique(np.searchsorted(bounds, targets))):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the vocabulary, each word's place in it, and words per text."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pieces.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    lengths = np.diff(lengths_to_offsets(is_word)[pieces.offsets.to_numpy()])
    return encoded.dictionary.to_numpy(zero_copy_only=False), codes[is_word], lengths


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one stops."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each member of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position, and every position at which any of the columns changes."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. The argument is sorted in place."""
    values.sort()
    return values[run_starts(values)]


def factorize(
    keys: np.ndarray, in_sorted_runs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and each key's place among them."""
    order = np.argsort(keys, stable=in_sorted_runs)
    ordered = keys[order]
    is_new = np.ones(len(keys), bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(len(keys), np.int32)
    places[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return ordered[is_new], places


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit keys one to one. The constants are those of SplitMix64."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys ^= keys >> np.uint64(shift)
        keys *= np.uint64(factor)
    keys ^= keys >> np.uint64(31)
    return keys


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Whole numbers that are not negative, in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _byte_planes(array: np.ndarray) -> np.ndarray:
    return array.view(np.uint8).reshape(-1, array.itemsize).T


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one value. Bytes of equal significance are compressed together.

    Fractions hardly compress, so only those that are not zero are stored, followed by a mask.
    """
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = []
    stored = ((x[x != 0], x != 0) if x.dtype.kind == "f" else (x,) for x in arrays)
    for array in map(np.ascontiguousarray, chain.from_iterable(stored)):
        header = struct.pack(_ARRAY_HEADER, array.dtype.char.encode(), len(array))
        parts.append(stream.compress(header))
        for plane in _byte_planes(array):
            parts.append(stream.compress(plane.copy()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """The arrays that `pack` was given."""
    stream = BytesIO(zstandard.ZstdDecompressor().decompressobj().decompress(packed))
    arrays = []

    def read_array() -> np.ndarray:
        kind, length = struct.unpack(
            _ARRAY_HEADER, stream.read(struct.calcsize(_ARRAY_HEADER))
        )
        array = np.empty(length, kind.decode())
        for plane in _byte_planes(array):
            plane[:] = np.frombuffer(stream.read(length), np.uint8)
        return array

    while stream.tell() < len(stream.getvalue()):
        array = read_array()
        if array.dtype.kind == "f":
            values, mask = array, read_array()
            array = np.zeros(len(mask), values.dtype)
            array[mask] = values
        arrays.append(array)
    return arrays


def pack_rows(rows: pa.RecordBatch) -> bytes:
    """Rows of any schema as one compressed value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: bytes) -> pa.RecordBatch:
    """The rows that `pack_rows` was given."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed, options=options).read_next_batch()


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as a column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def append_columns(
    rows: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """The rows with more columns at their end."""
    return pa.record_batch({**dict(zip(rows.schema.names, rows.columns)), **columns})
