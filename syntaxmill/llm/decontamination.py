"""Detect benchmark contamination in documents by approximate matching with the q-gram lemma.

A window of w characters that matches a text with at most e edits shares at least w + 1 - q(e + 1)
q-grams with it, on at most e + 1 adjacent diagonals. Shared q-grams are therefore counted in
overlapping diagonal bands, and only windows that reach this threshold are verified by banded
alignment (Rasmussen, Stoye and Myers, 2006). The filter has no false negatives.

Documents are never shuffled. The benchmark is indexed once and written to shared storage in blocks.
Each task normalizes and hashes each text once, then probes one block at a time, so the benchmark
does not need to fit in memory.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    length,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    trim,
    zeroifnull,
)

from syntaxmill.llm import arrays
from syntaxmill.llm.files import create_output_folder, create_file, open_file
from syntaxmill.llm.tables import document_key, stage_result, exclude_documents
from syntaxmill.scratch import new_scoped_path

log = logging.getLogger(__name__)

TEXT_BYTES = 2**19
BENCHMARK_BYTES = 2**21
# Number of normalized text slices held in memory during each scan of the index blocks.
SLICES_AT_ONCE = 8
# Each task caches an index of up to this many blocks. Larger indexes are re-read on every scan.
MAX_CACHED_BLOCKS = 2
HITS_AT_ONCE = 500_000
WINDOWS_AT_ONCE = 4096
# Stride between bands, in diagonals. Each band overlaps the next by the maximum number of edits.
BAND_STEP = 16
SPACE, NO_CHARACTER = 0x20, 0x110000
LEAKS_TYPE = "array<struct<item_id bigint, edits bigint, start bigint, stop bigint>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for approximate matching of benchmark items.

    An item leaks if any `window` consecutive characters of it match a text within `max_edits` edits.
    Shorter items must match in full, with a proportional edit budget capped so that at least one
    q-gram stays intact. Items shorter than `min_item_chars` are skipped because they would match by
    chance. Every search logs how many were skipped, and `unchecked_items` lists them.
    """

    window: int = 80
    max_edits: int = 6
    q: int = 9
    min_item_chars: int = 20

    def __post_init__(self):
        if (
            not 0 < self.q <= self.min_item_chars
            or not 0 <= self.max_edits < self.window // self.q
        ):
            raise ValueError(
                "every window must keep a whole q-gram, whatever its edits"
            )

    @property
    def band_step(self) -> int:
        return max(BAND_STEP, self.max_edits)

    @property
    def band_width(self) -> int:
        return self.band_step + self.max_edits

    @property
    def reach(self) -> int:
        """Maximum number of text characters spanned by a window and its band."""
        return self.window + self.band_width


class _Folded(NamedTuple):
    """Normalized texts concatenated into one array of code points, separated by padding.

    Texts are lowercased and runs of spaces are collapsed. `origins` holds the position of each code
    point before collapsing, and `margins` holds the start offset of each text before collapsing.
    """

    codes: np.ndarray
    origins: np.ndarray
    margins: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, gap: int) -> "_Folded":
        lowercased = pc.utf8_lower(texts.fill_null("")).to_numpy(zero_copy_only=False)
        raw_starts = (
            arrays.lengths_to_offsets([len(text) + gap for text in lowercased]) + gap
        )
        joined = (" " * gap).join(["", *lowercased, ""]).encode("utf-32-le")
        codes = np.maximum(np.frombuffer(joined, "<u4"), SPACE)
        codes[arrays.concat_ranges(raw_starts - gap, np.full(len(raw_starts), gap))] = (
            NO_CHARACTER
        )
        is_space = codes == SPACE
        raw_positions = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        starts = np.searchsorted(raw_positions, raw_starts)
        return cls(
            codes[raw_positions],
            raw_positions,
            raw_starts[:-1],
            starts[:-1],
            np.diff(starts) - gap,
        )

    def gram_hashes(self, q: int) -> np.ndarray:
        n_grams = len(self.codes) - q + 1
        hashes = np.zeros(n_grams, np.uint32)
        for offset in range(q):
            hashes += self.codes[offset : offset + n_grams]
            hashes *= np.uint32(0x9E3779B1)
        return hashes


class _CandidateWindows(NamedTuple):
    """Item windows to verify, each with the first diagonal of its candidate band."""

    item: np.ndarray
    offset: np.ndarray
    diagonal: np.ndarray


def _index_block(items: pa.RecordBatch, matching: MatchConfig) -> dict[str, np.ndarray]:
    """Normalize items and index their q-grams by hash, returning the arrays for `_ItemIndex`."""
    trimmed = pc.ascii_trim(items["text"], "".join(map(chr, range(SPACE + 1))))
    normalized = _Folded.of(trimmed, matching.reach)
    q = matching.q
    n_grams = np.where(
        normalized.lengths >= matching.min_item_chars, normalized.lengths - q + 1, 0
    )
    item = arrays.parent_indices(n_grams)
    offset = arrays.concat_ranges(0, n_grams)
    hashes = normalized.gram_hashes(q)[normalized.starts[item] + offset]
    order = np.argsort(hashes)
    bucket_bits = min(22, len(hashes).bit_length() + 5)
    bucket_sizes = np.bincount(hashes >> (32 - bucket_bits), minlength=2**bucket_bits)
    return {
        "item_ids": items["item_id"].fill_null(0).to_numpy(),
        "unnamed": items["item_id"].is_null().to_numpy(zero_copy_only=False),
        "codes": normalized.codes,
        "starts": normalized.starts,
        "lengths": normalized.lengths,
        "hashes": hashes[order],
        "item": item[order].astype(np.int32),
        "offset": offset[order].astype(np.int32),
        "occupied": bucket_sizes > 0,
        "bucket_starts": arrays.lengths_to_offsets(bucket_sizes).astype(np.int32),
    }


class _ItemIndex:
    """Inverted q-gram index over a block of items. Hash collisions only add extra candidates."""

    def __init__(self, block: Mapping[str, np.ndarray], matching: MatchConfig):
        self.matching = matching
        self.item_ids = pa.array(block["item_ids"], mask=block["unnamed"])
        self.codes = block["codes"]
        self.starts = block["starts"]
        self.lengths = block["lengths"]
        self.hashes = block["hashes"]
        self.item = block["item"]
        self.offset = block["offset"]
        self.occupied = block["occupied"]
        self.bucket_starts = block["bucket_starts"]
        self.shift = 32 - (len(self.occupied) - 1).bit_length()
        self.window = np.minimum(self.lengths, matching.window)
        scaled_edits = self.window * matching.max_edits // matching.window
        self.budget = np.minimum(scaled_edits, self.window // matching.q - 1)
        self.bound = self.window + 1 - matching.q * (self.budget + 1)

    @classmethod
    def read(cls, uri: str, matching: MatchConfig) -> "_ItemIndex":
        with open_file(uri) as file, np.load(file) as block:
            return cls(block, matching)

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and index rows of matching q-grams, in overlapping text chunks."""
        positions = np.flatnonzero(self.occupied.take(hashes >> self.shift))
        buckets = hashes[positions] >> self.shift
        bucket_starts = self.bucket_starts[buckets]
        bucket_sizes = self.bucket_starts[buckets + 1] - bucket_starts
        chunk_starts = arrays.run_starts(
            arrays.lengths_to_offsets(bucket_sizes)[:-1] // HITS_AT_ONCE
        )
        for start, stop in pairwise([*chunk_starts, len(positions)]):
            chunk = slice(
                start,
                np.searchsorted(positions, positions[stop - 1] + self.matching.reach),
            )
            hit_positions = np.repeat(positions[chunk], bucket_sizes[chunk])
            rows = arrays.concat_ranges(bucket_starts[chunk], bucket_sizes[chunk])
            is_match = hashes[hit_positions] == self.hashes[rows]
            yield hit_positions[is_match], rows[is_match]

    def _candidates(self, at: np.ndarray, rows: np.ndarray) -> _CandidateWindows:
        """Return the windows whose hit count in one band meets the q-gram lemma threshold."""
        step = self.matching.band_step
        span = len(self.codes)
        offset = self.offset[rows]
        position = self.starts[self.item[rows]] + offset
        band, band_offset = np.divmod(at - offset, step)
        cells = band * span + position
        prev_band_cells = cells[band_offset < self.matching.max_edits] - span
        cells = arrays.sorted_distinct(np.concatenate([cells, prev_band_cells]))

        # Items are more than a window apart, so nearby cells belong to the same band and item.
        min_hits = int(self.bound[self.item[rows]].min(initial=self.matching.window))
        spread = cells[min_hits - 1 :] - cells[: max(0, len(cells) - min_hits + 1)]
        first = np.flatnonzero(spread <= self.matching.window - self.matching.q)
        item = np.searchsorted(self.starts, cells[first] % span, "right") - 1
        last = first + self.bound[item] - 1
        first, last, item = (
            column[last < len(cells)] for column in (first, last, item)
        )
        item_start = cells[first] - cells[first] % span + self.starts[item]
        min_start = np.maximum(
            cells[last] + self.matching.q - self.window[item], item_start
        )
        max_start = np.minimum(
            cells[first], item_start + (self.lengths - self.window)[item]
        )
        min_start[1:] = np.maximum(min_start[1:], max_start[:-1] + 1)
        band, position = np.divmod(
            arrays.concat_ranges(min_start, np.maximum(max_start - min_start + 1, 0)),
            span,
        )
        item = np.searchsorted(self.starts, position, "right") - 1
        return _CandidateWindows(item, position - self.starts[item], band * step)

    def _align(
        self, text: _Folded, windows: _CandidateWindows
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum banded edit distance and the end position of that match."""
        width = self.matching.band_width
        lengths = self.window[windows.item]
        text_start = windows.diagonal + windows.offset
        offsets = np.arange(self.matching.reach)[:, None]
        text_codes = text.codes.take(text_start + offsets, mode="clip")
        pattern_codes = self.codes[self.starts[windows.item] + windows.offset + offsets]
        costs = np.zeros(
            (width, len(text_start)), np.min_scalar_type(self.matching.reach)
        )
        final_costs = np.empty_like(costs)
        for row in range(lengths.max()):
            deletion_costs = costs[1:] + 1
            costs += text_codes[row : row + width] != pattern_codes[row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for n_inserts in (
                2**n for n in range(self.matching.max_edits.bit_length())
            ):
                np.minimum(
                    costs[n_inserts:],
                    costs[:-n_inserts] + n_inserts,
                    out=costs[n_inserts:],
                )
            finished = np.flatnonzero(lengths == row + 1)
            final_costs[:, finished] = costs[:, finished]
        return final_costs.min(axis=0).astype(
            np.int64
        ), text_start + lengths + final_costs.argmin(axis=0)

    def _matches(self, text: _Folded, hashes: np.ndarray) -> Iterator[pa.Table]:
        for hits in self._hits(hashes):
            candidates = self._candidates(*hits)
            for i in range(0, len(candidates.item), WINDOWS_AT_ONCE):
                windows = _CandidateWindows(
                    *(column[i : i + WINDOWS_AT_ONCE] for column in candidates)
                )
                edits, stop = self._align(text, windows)
                within_budget = edits <= self.budget[windows.item]
                item, edits, stop = (
                    windows.item[within_budget],
                    edits[within_budget],
                    stop[within_budget],
                )
                row = np.searchsorted(text.starts, stop) - 1
                start = np.maximum(stop - self.window[item] - edits, text.starts[row])
                stop = np.minimum(stop, (text.starts + text.lengths)[row])
                start, stop = (
                    text.origins[position] - text.margins[row]
                    for position in (start, stop)
                )
                matches = {
                    "row": row,
                    "item": item,
                    "edits": edits,
                    "start": start,
                    "stop": stop,
                }
                yield _merge_matches(pa.table(matches))

    def leaks(self, text: _Folded, hashes: np.ndarray) -> Iterator[tuple[int, dict]]:
        """Yield the text's row index and a `LEAKS_TYPE` element for each item found in a text."""
        if matches := list(self._matches(text, hashes)):
            for leak in _merge_matches(pa.concat_tables(matches)).to_pylist():
                yield leak["row"], {
                    **leak,
                    "item_id": self.item_ids[leak["item"]].as_py(),
                }


def _merge_matches(matches: pa.Table) -> pa.Table:
    """Merge matches per text and item, keeping the minimum edit count and the overall span."""
    aggregations = [("edits", "min"), ("start", "min"), ("stop", "max")]
    merged = matches.group_by(["row", "item"], use_threads=False).aggregate(
        aggregations
    )
    return merged.rename_columns({f"{name}_{agg}": name for name, agg in aggregations})


def _write_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, matching: MatchConfig
) -> Iterator:
    for items in arrays.slice_batches_by_bytes(batches, BENCHMARK_BYTES):
        uri = f"{folder}/{uuid.uuid4().hex}.npz"
        with create_file(uri) as file:
            np.savez(file, **_index_block(items, matching))
        yield pa.record_batch({"uri": [uri]})


def _build_index(benchmark: DataFrame, matching: MatchConfig) -> list[str]:
    """Write the index to shared storage in blocks of a few megabytes and return their URIs."""
    spark = benchmark.sparkSession
    items = benchmark.select(col("item_id").cast("bigint"), "text").distinct()
    row_bytes = zeroifnull(octet_length("text")) + arrays.ROW_BYTES
    n_bytes, n_short = items.agg(
        F.sum(row_bytes), count_if(_is_too_short(matching))
    ).first()
    if n_short:
        log.warning(
            "%d benchmark items are too short to look for; see unchecked_items", n_short
        )
    folder = create_output_folder(spark, new_scoped_path(spark, "benchmark-index"))
    # Make partitions slightly smaller than a block so that uneven ones still fit in a single block.
    repartitioned = items.repartition(1 + int(1.1 * (n_bytes or 0) / BENCHMARK_BYTES))
    write = partial(_write_blocks, folder=folder, matching=matching)
    return [uri for (uri,) in repartitioned.mapInArrow(write, "uri string").collect()]


def _search_batches(
    batches: Iterator[pa.RecordBatch], uris: list[str], matching: MatchConfig
) -> Iterator:
    leak_type = pa.struct(
        dict.fromkeys(("item_id", "edits", "start", "stop"), pa.int64())
    )
    read_block = lru_cache(MAX_CACHED_BLOCKS)(_ItemIndex.read)
    for slices in batched(
        arrays.slice_batches_by_bytes(batches, TEXT_BYTES), SLICES_AT_ONCE
    ):
        texts = [_Folded.of(batch["text"], matching.reach) for batch in slices]
        hashes = [text.gram_hashes(matching.q) for text in texts]
        leaks = [[[] for _ in range(len(batch))] for batch in slices]
        for uri in uris:
            index = read_block(uri, matching)
            for text, gram_hashes, leaks_by_row in zip(texts, hashes, leaks):
                for row, leak in index.leaks(text, gram_hashes):
                    leaks_by_row[row].append(leak)
        for batch, leaks_by_row in zip(slices, leaks):
            leak = pa.array(leaks_by_row, pa.list_(leak_type))
            yield arrays.append_columns(batch.drop_columns("text"), leaks=leak)


def _with_leaks(
    texts: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    search = partial(
        _search_batches, uris=_build_index(benchmark, matching), matching=matching
    )
    return texts.mapInArrow(
        search, f"{texts.drop('text').schema.toDDL()}, leaks {LEAKS_TYPE}"
    )


def _is_too_short(matching: MatchConfig) -> Column:
    normalized = trim(regexp_replace("text", r"[\x00-\x20]+", " "))
    return zeroifnull(length(normalized)) < matching.min_item_chars


def unchecked_items(
    benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the benchmark rows that are too short to search for, including null and empty texts.

    To find exact matches for short items, search again with `MatchConfig(max_edits=0, q=n,
    min_item_chars=n)`, where n is the length of the shortest item of interest.
    """
    return benchmark.filter(_is_too_short(matching))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `leaks`, with one leak per matching item `(item_id, text)`.

    A leak reports the minimum `edits` over the item's matching windows, and the code point range
    [`start`, `stop`) that covers all of them. Matching is case-insensitive and treats any run of
    spaces and control characters as a single space.

    Null and empty texts never match, and long texts are not truncated. Null ids are preserved.
    Duplicate documents each produce a row, while duplicate items count once. Other columns are
    ignored. All items that match the same passage are listed, sorted by id. Empty `documents`
    produce no rows, and an empty `benchmark` produces no leaks.
    """
    leaks_df = _with_leaks(documents.select("doc_id", "text"), benchmark, matching)
    return leaks_df.withColumn("leaks", sort_array("leaks"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents in which `find_leaks` detects a leak, preserving all columns."""
    texts = documents.select(document_key().alias("key"), "text")
    contaminated = stage_result(
        documents.sparkSession,
        lambda: _with_leaks(texts, benchmark, matching).filter(size("leaks") > 0),
    )
    return exclude_documents(documents, document_key(), contaminated)
