"""A WARC reader that recovers every valid record from a corrupt archive.

A record is valid only if its gzip member decompresses with the correct checksum, its header is well
formed, its block has the declared length and digest, and it is properly terminated. After a failed
check, the reader resynchronizes at the next valid gzip member or version line and logs the skipped
bytes as a gap. Together, records and gaps cover every byte of every file.

A member may contain any number of records and is never fully loaded into memory. One that is
truncated or fails its checksum is a gap, but earlier records in it are kept if their digests match.
"""

import base64
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_element_at
from pyspark.sql.pandas.types import from_arrow_schema

from syntaxmill.llm.files import open_file
from syntaxmill.llm.tables import stage

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = rb"WARC/1\.[01]\r\n"
RECORD_START = re.compile(GZIP_MAGIC + b"|" + VERSION_LINE)
HEADER = re.compile(
    VERSION_LINE + rb"((?:[!-9;-~]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+)\r\n"
)
TERMINATOR = b"\r\n\r\n"
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

WINDOW_BYTES = 2**20
CHUNK_BYTES = 2**13
BATCH_BYTES = 8 * 2**20
SEGMENT_BYTES = 16 * 2**20

ENTRIES_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset fail validation. `rescued` holds any recovered records."""

    def __init__(self, reason: str, rescued: Iterable[dict] = ()):
        super().__init__(reason)
        self.reason, self.rescued = reason, rescued


class _BufferedFile:
    """A random-access file reader that buffers one window in memory."""

    def __init__(self, file: "pa.NativeFile | _Member"):
        self._file, self.size = file, file.size()
        self._start, self._held = 0, b""

    def read(self, start: int, n_bytes: int) -> bytes:
        stop = min(start + n_bytes, self.size)
        if start < stop and not self._start <= start <= stop <= self._start + len(
            self._held
        ):
            read_size = min(max(n_bytes, WINDOW_BYTES), self.size - start)
            self._start, self._held = start, self._file.read_at(read_size, start)
        return self._held[start - self._start : stop - self._start]

    def next_record_start(self, start: int) -> int:
        for offset in range(start, self.size, CHUNK_BYTES):
            if match := RECORD_START.search(
                self.read(offset, CHUNK_BYTES + len(VERSION_LINE))
            ):
                return offset + match.start()
        return self.size


def _fields(lines: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name. Repeated fields are comma-joined."""
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace")).split(
        "\r\n"
    )[:-1]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if name in fields and name in MANDATORY_FIELDS:
            raise CorruptRecordError("repeated field")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not all(map(fields.get, MANDATORY_FIELDS)):
        raise CorruptRecordError("missing field")
    return fields


def _has_digest_mismatch(digest_header: str, content: bytes) -> bool:
    """Return whether a base16/32/64 digest with a known algorithm does not match the content."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content, usedforsecurity=False).digest()
    encodings = (
        encode(actual)
        for encode in (base64.b16encode, base64.b32encode, base64.b64encode)
    )
    return all(
        expected.rstrip("=") != encoded.decode().lower().rstrip("=")
        for encoded in encodings
    )


def _payload_digest(fields: dict[str, str]) -> str:
    """Return the expected payload digest, or '' if it is missing or the payload is incomplete."""
    has_full_payload = (
        fields.get("warc-type") != "revisit" and "warc-truncated" not in fields
    )
    return fields.get("warc-payload-digest", "") if has_full_payload else ""


def _read_plain_record(
    source: _BufferedFile, start: int, max_bytes: int
) -> tuple[list[dict], int]:
    header_matches = (
        HEADER.match(source.read(start, n)) for n in (CHUNK_BYTES, WINDOW_BYTES)
    )
    if not (header := next(filter(None, header_matches), None)):
        raise CorruptRecordError("malformed header")
    fields = _fields(header[1])
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed length")
    length = int(fields["content-length"])
    block_stop = start + header.end() + length
    if block_stop + len(TERMINATOR) > source.size:
        raise CorruptRecordError("truncated record")
    if length > max_bytes:
        raise CorruptRecordError("oversized record")
    if source.read(block_stop, len(TERMINATOR)) != TERMINATOR:
        raise CorruptRecordError("wrong length")
    block = source.read(block_stop - length, length)
    http_header, payload = None, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(TERMINATOR)
    if "warc-block-digest" in fields:
        if _has_digest_mismatch(fields["warc-block-digest"], block):
            raise CorruptRecordError("wrong block digest")
    elif _has_digest_mismatch(_payload_digest(fields), payload):
        raise CorruptRecordError("wrong payload digest")
    record = {"fields": fields, "http_header": http_header, "payload": payload}
    return [record], block_stop + len(TERMINATOR)


class _GzipMember:
    """A random-access view of a gzip member's decompressed bytes, up to any error (`damage`).

    A first pass finds the end of the member and checkpoints the decompressor at the start of every
    segment. Only the last used segment is cached; others are decompressed again from a checkpoint.
    """

    def __init__(self, source: _BufferedFile, start: int):
        self._source = source
        self.stop = start
        self.damage = None
        self._bounds, self._states = [0], []
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not decompressor.eof and not self.damage:
            self._states.append((decompressor.copy(), self.stop))
            content, self.stop, self.damage = self._inflate(decompressor, self.stop)
            self._bounds.append(self._bounds[-1] + len(content))
        self._held = len(self._states) - 1, content

    def _inflate(self, decompressor, at: int) -> tuple[bytes, int, str | None]:
        content = bytearray()
        while not decompressor.eof and len(content) < SEGMENT_BYTES:
            if not (compressed := self._source.read(at, CHUNK_BYTES)):
                return bytes(content), at, "truncated member"
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return bytes(content), at, "corrupt member"
            at += len(compressed) - len(decompressor.unused_data)
        return bytes(content), at, None

    def size(self) -> int:
        return self._bounds[-1]

    def read_at(self, n_bytes: int, start: int) -> bytes:
        chunks = []
        stop = start + n_bytes
        bounds = self._bounds
        for segment in range(
            bisect_right(bounds, start) - 1, bisect_left(bounds, stop)
        ):
            (decompressor, source_offset), segment_start = (
                self._states[segment],
                bounds[segment],
            )
            if self._held[0] != segment:
                self._held = (
                    segment,
                    self._inflate(decompressor.copy(), source_offset)[0],
                )
            chunks.append(
                self._held[1][max(start - segment_start, 0) : stop - segment_start]
            )
        return b"".join(chunks)


def _has_known_digest(entry: dict) -> bool:
    fields = entry.get("fields", {})
    digest_header = fields.get("warc-block-digest") or _payload_digest(fields)
    return digest_header.partition(":")[0].lower() in DIGEST_ALGORITHMS


def _read_gzip_member(
    source: _BufferedFile, start: int, max_bytes: int
) -> tuple[Iterator[dict], int]:
    member = _GzipMember(source, start)
    content = _BufferedFile(member)
    entries = _scan_entries(content, max_bytes, inflate=False)
    if member.size() and not member.damage:
        return entries, member.stop
    if not re.match(VERSION_LINE, content.read(0, CHUNK_BYTES)):
        raise CorruptRecordError(member.damage or "empty member")
    if member.damage == "corrupt member":
        # Digests do not cover headers, so the last entry before the failure cannot be trusted.
        entries = (entry for entry, _ in pairwise(entries))
    raise CorruptRecordError(member.damage, filter(_has_known_digest, entries))


def _scan_entries(
    source: _BufferedFile, max_bytes: int, inflate: bool = True
) -> Iterator[dict]:
    def with_byte_range(
        entries: Iterable[dict], start: int, stop: int
    ) -> Iterator[dict]:
        return ({**entry, "start": start, "stop": stop} for entry in entries)

    offset, gap_entries, gap_start = 0, (), 0
    while offset < source.size:
        is_gzip = inflate and source.read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC
        try:
            parsed_entries, stop = (
                _read_gzip_member if is_gzip else _read_plain_record
            )(source, offset, max_bytes)
        except CorruptRecordError as error:
            if error.rescued or not gap_entries:
                yield from with_byte_range(gap_entries, gap_start, offset)
                gap_entries, gap_start = (
                    chain(error.rescued, [{"damage": error.reason}]),
                    offset,
                )
            offset = source.next_record_start(offset + 1)
            continue
        yield from with_byte_range(gap_entries, gap_start, offset)
        yield from with_byte_range(parsed_entries, offset, stop)
        offset, gap_entries = stop, ()
    yield from with_byte_range(gap_entries, gap_start, offset)


def read_file(file: pa.NativeFile, max_record_bytes: int = 2**30) -> Iterator[dict]:
    """Iterate over the records and gaps of an open archive in file order."""
    return _scan_entries(_BufferedFile(file), max_record_bytes)


def _read_files(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        with open_file(uri) as file:
            for entry in read_file(file, max_bytes):
                buffer.append({"file": uri, **entry})
                n_bytes += CHUNK_BYTES + len(entry.get("payload", b""))
                if n_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, ENTRIES_SCHEMA)
                    buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, ENTRIES_SCHEMA)


def read_entries(
    spark: SparkSession, folder: str, max_record_bytes: int = 2**30
) -> DataFrame:
    """Recursively read all `.warc` and `.warc.gz` files in a folder as `ENTRIES_SCHEMA` rows.

    Each task streams one file at a time. Records have `fields`, and gaps have their first
    validation error in `damage`. Both span the byte range [`start`, `stop`) of their file; entries
    inside a gzip member share that member's range. Members may be any size, but a record is stored
    as a single value, so one larger than `max_record_bytes` is reported as a gap. If a corrupt
    record's payload is itself an archive, the nested records may be recovered instead. Empty files
    and folders produce no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read_partition = partial(_read_files, max_bytes=max_record_bytes)
    uris = reader.load(folder).select("_metadata.file_path")
    return uris.mapInArrow(read_partition, from_arrow_schema(ENTRIES_SCHEMA))


def field(name: str) -> Column:
    """Return the named header field of a record, or null if it is missing."""
    return try_element_at("fields", lit(name.lower()))


class SalvageResult(NamedTuple):
    """Valid records recovered from the archives, and a log of the quarantined byte ranges."""

    records: DataFrame
    gaps: DataFrame


def salvage_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = 2**30, **wanted: Column
) -> SalvageResult:
    """Read the archives once and split the output of `read_entries` into records and gaps.

    If given, the `wanted` columns replace the default record columns, so payloads need not be staged.
    """
    entries = read_entries(spark, folder, max_record_bytes)
    if wanted:
        entries = entries.withColumns(wanted).select(
            "file", "start", "stop", "damage", *wanted
        )
    entries = stage(entries)
    is_gap = col("damage").isNotNull()
    gaps = entries.where(is_gap).select("file", "start", "stop", "damage")
    return SalvageResult(entries.where(~is_gap).drop("damage"), gaps)
