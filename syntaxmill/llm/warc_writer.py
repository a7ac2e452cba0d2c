"""Write pages as WARC 1.1 archives, one gzip member per record, deduplicating large payloads."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)

from syntaxmill.functions.binding import evaluate_once
from syntaxmill.functions.text import replace_each
from syntaxmill.llm.files import create_output_folder, create_file
from syntaxmill.llm.tables import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    releasing_shuffles,
    stage,
)
from syntaxmill.scratch import staging_scope

COMPRESSION_LEVEL = 3
# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension headers that preserve metadata from the source table.
PAGE_ID = "WARC-Page-ID"
ORIGINAL_PAGE_ID = "WARC-Refers-To-Page-ID"
PAYLOAD_LENGTH_HEADER = "WARC-Payload-Length"


def _prepare_payloads(pages: DataFrame) -> DataFrame:
    """Return a `page` struct (id and header-safe URL), `payload` and `digest` for each page."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    url = replace_each(url, {char: f"%{ord(char):02X}" for char in " \t\r\n"})
    page = struct(col("page_id").alias("id"), url.alias("url"))
    payloads = pages.select(page.alias("page"), payload.alias("payload"))
    return payloads.select("*", evaluate_once(sha1("payload")).alias("digest"))


def _record_id(page: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive the id of the response it refers to."""
    name_hash = sha1(concat(to_json(page), col("digest")))
    return regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _build_record(date: str) -> Column:
    """Serialize a row as a revisit if its `original` is another page, or else as a response."""
    page = col("page")
    original = col("original")
    payload = col("payload")
    is_revisit = coalesce(original != page, lit(False))
    payload_length = length(payload)
    http_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    body = when(is_revisit, lit(b"")).otherwise(payload)
    block = concat(format_string(http_template, payload_length).cast("binary"), body)
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": lit(date),
        ORIGINAL_PAGE_ID: original["id"],
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": lit(date),
        "WARC-Target-URI": page["url"],
        PAGE_ID: page["id"],
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        PAYLOAD_LENGTH_HEADER: payload_length,
        "WARC-Block-Digest": concat(lit("sha1:"), sha1(block)),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))
    return concat(header.cast("binary"), block, lit(b"\r\n\r\n"))


def _write_archive(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    with create_file(f"{uri}/{TaskContext.get().partitionId():06d}.warc.gz") as stream:
        for batch in chain([first_batch], batches):
            for record in batch[0]:
                stream.write(gzip.compress(record.as_py(), COMPRESSION_LEVEL, mtime=0))
            yield pa.record_batch({"n_records": [len(batch)]})


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> int:
    """Write one record per `(page_id, url, html)` row to a new or empty folder; return the count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response and the rest become revisits of it. All other pages are responses. Each
    task writes one archive atomically. Records are timestamped with `date`, which defaults to now.

    Null HTML becomes an empty payload, and long pages are not truncated. A null or empty URL is
    written as `about:blank`, and whitespace in URLs is percent-encoded. A null id is omitted from
    the header and sorts first. Ties on id are broken by URL, and identical rows produce identical
    records. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    uri = create_output_folder(spark, folder)
    record = _build_record(
        f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payloads = _prepare_payloads(pages)
    with staging_scope(spark), releasing_shuffles(spark):
        originals = stage(
            payloads.filter(length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page").alias("original"), count("*").alias("n"))
            .filter("n > 1")
        )
        row_bytes = 2 * NARROW_ROW_BYTES + octet_length("original.url")
        record_counts = (
            payloads.join(broadcast_if_small(originals, row_bytes), "digest", "left")
            .select(record.alias("record"))
            .mapInArrow(partial(_write_archive, uri=uri), "n_records bigint")
        )
        return record_counts.agg(F.sum("n_records")).first()[0] or 0
