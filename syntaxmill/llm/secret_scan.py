"""Credential scanning with a trigram inverted index.

The index is a table of segments. Each segment holds a few megabytes of documents and a posting
list for every trigram they contain. Each rule's regex is compiled to a Boolean trigram query, the
posting lists are intersected, and the regex runs only on the resulting candidates. Rules with no
required trigrams fall back to a full scan.

Posting lists are local to a segment, so common trigrams do not create hot keys, and neither
indexing nor scanning requires a shuffle. Write the index to Parquet to reuse it with new rules.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from syntaxmill.llm import arrays
from syntaxmill.llm.tables import LARGE_ROW_WRITE_OPTIONS, stage, stage_result
from syntaxmill.llm.trigram_query import AllOf, AnyOf, Query, build_trigram_query

SEGMENT_BYTES = 2 * 2**20
INDEX_SCHEMA = "doc_ids array<bigint>, postings binary, texts binary"
FINDINGS_SCHEMA = (
    "doc_id bigint, spans array<struct<kind string, start bigint, stop bigint>>"
)


class Rule(NamedTuple):
    """A detection rule that reports the span of `group` in each leftmost non-overlapping match.

    The minimum length `min_chars` applies to `measured_group` if set, and to `group` otherwise.
    Patterns use Python regex syntax with ASCII character classes and ASCII case folding.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0
    measured_group: int | None = None

    def accepts(self, match: re.Match) -> bool:
        start, stop = match.span(
            self.group if self.measured_group is None else self.measured_group
        )
        return stop - start >= self.min_chars


# Password assignments, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
        r"""["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=8,
        measured_group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus the published formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    Rule(
        "bearer",
        r"(?i)authorization:\x20*bearer\x20+([\w.~+/=-]+)",
        min_chars=16,
        group=1,
    ),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1),
)


def _encode_postings(texts: pa.Array) -> bytes:
    """Serialize the distinct trigrams, their document frequencies and delta-encoded postings."""
    encoded = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(encoded).lower(), np.uint8).astype(np.uint32)
    row_ids = arrays.parent_indices(np.fromiter(map(len, encoded), int))
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    pairs = (trigrams.astype(np.int64) << 32 | row_ids[2:])[row_ids[:-2] == row_ids[2:]]
    pairs = arrays.sorted_distinct(pairs)
    trigrams = (pairs >> 32).astype(np.uint32)
    row_ids = pairs.astype(np.int32)
    starts = arrays.run_starts(trigrams)
    deltas = np.diff(row_ids, prepend=0)
    deltas[starts] = row_ids[starts]
    doc_freqs = np.diff(starts, append=len(row_ids))
    return arrays.pack(trigrams[starts], doc_freqs, arrays.narrowed(deltas))


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches_by_bytes(batches, SEGMENT_BYTES):
        yield pa.record_batch(
            {
                "doc_ids": arrays.to_list_array(batch["doc_id"], [len(batch)]),
                "postings": [_encode_postings(batch["text"])],
                "texts": [arrays.pack_rows(batch.select(["text"]))],
            }
        )


def build_index(documents: DataFrame) -> DataFrame:
    """Build a trigram index over the full texts, with one `INDEX_SCHEMA` row per segment."""
    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        _index_batches, INDEX_SCHEMA
    )


class Postings:
    """Posting lists for one segment of `n_texts` documents."""

    def __init__(self, packed: bytes, n_texts: int):
        self._trigrams, doc_freqs, self._steps = arrays.unpack(packed)
        self._bounds = arrays.lengths_to_offsets(doc_freqs)
        self._all = np.arange(n_texts)

    def candidates(self, query: Query) -> np.ndarray:
        """Return the row indices of the texts that match `query`, in ascending order."""
        if isinstance(query, AnyOf):
            return reduce(np.union1d, map(self.candidates, query))
        if isinstance(query, AllOf):
            row_ids = self._all
            for subquery in query:
                row_ids = np.intersect1d(
                    row_ids, self.candidates(subquery), assume_unique=True
                )
                if not len(row_ids):
                    break
            return row_ids
        trigram = int.from_bytes(query)
        start, stop = self._bounds[
            np.searchsorted(self._trigrams, np.uint32([trigram, trigram + 1]))
        ]
        return np.cumsum(self._steps[start:stop], dtype=np.int64)


def _scan_segment(
    segment: pa.RecordBatch, rules: Sequence[Rule], queries: list
) -> pa.RecordBatch:
    doc_ids = segment["doc_ids"].flatten()
    postings = Postings(segment["postings"][0].as_py(), len(doc_ids))
    candidates = [postings.candidates(query).tolist() for query in queries]
    spans = [[] for _ in range(len(doc_ids))]
    if any(candidates):
        texts = arrays.unpack_rows(segment["texts"][0].as_py())["text"].fill_null("")
        texts = texts.to_numpy(zero_copy_only=False)
        for rule, row_ids in zip(rules, candidates):
            find_matches = re.compile(rule.pattern, re.ASCII).finditer
            for row_id in row_ids:
                matches = filter(rule.accepts, find_matches(texts[row_id]))
                spans[row_id] += [
                    (rule.kind, *match.span(rule.group)) for match in matches
                ]
    span_type = pa.struct(
        {"kind": pa.string(), "start": pa.int64(), "stop": pa.int64()}
    )
    sorted_spans = [sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans]
    return pa.record_batch(
        {"doc_id": doc_ids, "spans": pa.array(sorted_spans, pa.list_(span_type))}
    )


def scan_index(index: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Scan the index and return one `FINDINGS_SCHEMA` row per document.

    Spans use code point offsets and are sorted by start offset, then by rule order.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _scan_segment(batch.slice(i, 1), rules, queries)
                for i in range(len(batch))
            )

    return index.mapInArrow(scan_batches, FINDINGS_SCHEMA)


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Index and scan documents, returning one `FINDINGS_SCHEMA` row per input row.

    Null and empty texts have no spans, and long texts are not truncated. Spans from different
    rules may overlap; ties on start offset follow rule order. Null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    return stage_result(
        documents.sparkSession,
        lambda: scan_index(
            stage(build_index(documents), LARGE_ROW_WRITE_OPTIONS), rules
        ),
    )
