import base64
import gzip
import hashlib
from datetime import UTC, datetime
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from syntaxmill.llm import queries, queries_sql, warc_salvage
from syntaxmill.llm.warc_salvage import (
    CHUNK_BYTES,
    WINDOW_BYTES,
    read_file,
    salvage_archives,
)
from syntaxmill.llm.warc_writer import write_archives
from tests.compare import assert_equals_sql
from tests.llm.corpus import sort_rows, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block, digest_field="WARC-Block-Digest", more=""):
    """Build a synthetic WARC record as other tools write it. All corruption below is deliberate."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020\r\n"
        f"{more}{digest_field}: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def entries(archive, **limits):
    parsed_entries = list(read_file(pa.BufferReader(archive), **limits))
    ranges = sorted({(entry["start"], entry["stop"]) for entry in parsed_entries})
    assert [0, *(stop for _, stop in ranges)] == [
        *(start for start, _ in ranges),
        len(archive),
    ]
    return parsed_entries


def read_outcomes(archive, **limits):
    return [
        entry.get("damage") or entry["payload"] for entry in entries(archive, **limits)
    ]


@pytest.mark.parametrize(
    "broken, damage",
    [
        (b"stray bytes", "malformed header"),
        (b"WARC/1.0\r\n" * 50 + b"\x1f\x8b\x08" * 50, "malformed header"),
        (record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (
            record(b"abc", "WARC-Payload-Digest").replace(b"abc", b"abd"),
            "wrong payload digest",
        ),
        (record(b"abc").replace(b"Length: 3", b"Length: 9"), "wrong length"),
        (record(b"abc").replace(b"Length: 3", b"Length: -3"), "malformed length"),
        (record(b"abc").replace(b"Length: 3", b"Length: 9999"), "truncated record"),
        (record(b"abc").replace(b"WARC-Date", b"Other"), "missing field"),
        (record(b"abc")[:25], "repeated field"),
        (gzip.compress(record(b"abc"))[:-8] + bytes(8), "corrupt member"),
        (gzip.compress(b"no record"), "malformed header"),
        (gzip.compress(b""), "empty member"),
        (gzip.compress(record(bytes(10**6))), "oversized record"),
    ],
)
def test_recovers_adjacent_records_for_each_corruption_type(broken, damage):
    archive = record(b"first") + broken + record(b"last")
    assert read_outcomes(archive, max_record_bytes=10**5) == [b"first", damage, b"last"]


def test_truncated_archive_reports_trailing_gap():
    archive = gzip.compress(record(b"a")) + gzip.compress(record(b"b"))
    assert read_outcomes(archive[:-30]) == [b"a", "truncated member"]
    assert read_outcomes(archive[:-3]) == [b"a", b"b", "truncated member"]
    assert read_outcomes(b"") == []


@pytest.mark.parametrize("segment_bytes", [1, 50_000, warc_salvage.SEGMENT_BYTES])
def test_reads_valid_records_from_intact_and_corrupt_members_of_any_size(
    monkeypatch, segment_bytes
):
    monkeypatch.setattr(warc_salvage, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(warc_salvage, "WINDOW_BYTES", 10_000)
    blocks = [generate_text(n, 30 * n).encode() for n in range(100)]
    next_member = gzip.compress(record(b"next"))
    member = gzip.compress(b"".join(map(record, blocks)))
    assert read_outcomes(member + next_member, max_record_bytes=20_000) == [
        *blocks,
        b"next",
    ]
    assert read_outcomes(member[:-4]) == [*blocks, "truncated member"]

    *recovered, error, next_payload = read_outcomes(member[:-4] + next_member)
    assert (error, next_payload) == ("corrupt member", b"next")
    assert len(recovered) > 95 and recovered == blocks[: len(recovered)]
    *recovered, error = read_outcomes(member[: len(member) // 2])
    assert (
        error == "truncated member"
        and len(recovered) > 60
        and recovered == blocks[: len(recovered)]
    )


def test_truncated_member_drops_records_without_digest():
    records = record(b"a", "Other") + record(b"b") + record(b"c", "WARC-Payload-Digest")
    assert read_outcomes(gzip.compress(records)[:-1]) == [
        b"b",
        b"c",
        "truncated member",
    ]


@pytest.mark.parametrize("boundary", [CHUNK_BYTES, WINDOW_BYTES])
def test_finds_version_line_spanning_read_boundary(boundary):
    for n_zeros in range(boundary - 10, boundary + 3):
        assert read_outcomes(bytes(n_zeros) + record(b"x")) == [
            "malformed header",
            b"x",
        ]


def test_ignores_nested_records_and_reads_multi_record_members():
    blocks = [
        record(b"inner"),
        gzip.compress(record(b"inner")),
        b"",
        b"x" * 3 * WINDOW_BYTES,
    ]
    uncompressed = b"".join(
        record(block, more="Note: a\r\n  b\r\nNote: c\r\n") for block in blocks
    )
    assert (
        read_outcomes(uncompressed)
        == read_outcomes(gzip.compress(uncompressed))
        == blocks
    )
    assert entries(uncompressed)[0]["fields"]["note"] == "a b, c"


@given(st.booleans(), st.integers(0, 1500), st.integers(0, 400), st.binary(max_size=40))
@settings(deadline=None, max_examples=300)
def test_recovers_intact_records_after_arbitrary_corruption(
    compressed, start, n_deleted, inserted
):
    blocks = [generate_text(n, 20).encode() for n in range(8)]
    records = [
        gzip.compress(record(b), mtime=0) if compressed else record(b) for b in blocks
    ]
    archive = b"".join(records)
    stop = start + n_deleted
    outcomes = read_outcomes(archive[:start] + inserted + archive[stop:])
    byte_ranges = pairwise(accumulate(map(len, records), initial=0))
    intact = {
        block for block, (a, b) in zip(blocks, byte_ranges) if b <= start or a >= stop
    }
    assert (
        intact
        <= {outcome for outcome in outcomes if isinstance(outcome, bytes)}
        <= set(blocks)
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    threshold_html = "é" * 500
    short_html = "x" * 999
    long_html = "\r\n\r\nWARC/1.1\r\n%s" * 200_000
    rows = [
        (1, "http://a/1", threshold_html),
        (3, "http://a/3 b\r\nWARC-Type: forged", threshold_html),
        (3, "http://a/3 b\r\nWARC-Type: forged", threshold_html),
        (None, None, threshold_html),
        (4, "", short_html),
        (5, "http://a/5", short_html),
        (6, "http://a/6", None),
        (7, "http://a/7", ""),
        (8, "http://a/" + "8" * 20_000, long_html),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"digest": lit(1), "page": lit(1)}
    )
    archive_dir = str(tmp_path / "with space")
    assert write_archives(
        pages_df, archive_dir, date=datetime(2020, 1, 2, tzinfo=UTC)
    ) == len(rows)
    records, gaps = (df.collect() for df in salvage_archives(spark, archive_dir))
    assert gaps == []
    actual = [
        (r.fields.get("warc-page-id"), r.fields["warc-type"], r.payload.decode())
        for r in records
    ]
    revisits = [("1", "revisit", ""), (None, "revisit", "")]
    responses = [
        (str(i), "response", html or "") for i, _, html in rows if i not in (1, None)
    ]
    assert sort_rows(actual) == sort_rows(revisits + responses)
    fields = {row.fields.get("warc-page-id"): row.fields for row in records}
    assert fields["1"]["warc-refers-to"] == fields["3"]["warc-record-id"]
    assert fields["1"]["warc-date"] == "2020-01-02T00:00:00Z"
    assert fields[None]["warc-target-uri"] == "about:blank"


def test_skips_only_corrupt_record_and_reports_its_byte_range(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "http://a/", generate_text(n, 300)) for n in range(20)], PAGES_SCHEMA
    )
    write_archives(pages_df.coalesce(1), str(tmp_path))
    target = (
        salvage_archives(spark, str(tmp_path)).records.orderBy("start").collect()[7]
    )
    (archive,) = tmp_path.iterdir()
    content = bytearray(archive.read_bytes())
    content[target.start + 100] ^= 0xFF
    archive.write_bytes(content)
    records_df, gaps_df = salvage_archives(spark, str(tmp_path))
    assert records_df.count() == 19
    assert sort_rows(gaps_df.collect()) == [
        (target.file, target.start, target.stop, "corrupt member")
    ]


def test_reads_pages_from_corrupt_archive_and_persists_gap(spark, tmp_path):
    html_by_id = {n: generate_text(n % 4, 300 if n % 2 else 20) for n in range(12)}
    pages_df = spark.createDataFrame(
        [(n, "http://a/", html) for n, html in html_by_id.items()], PAGES_SCHEMA
    )
    write_archives(pages_df.coalesce(1), f"{tmp_path}/archives")
    (archive,) = (tmp_path / "archives").iterdir()
    archive.write_bytes(b"made-up damage" + archive.read_bytes())

    def build_expected_row(page_id, html):
        latest_id = max(
            other_id for other_id in html_by_id if html_by_id[other_id] == html
        )
        is_revisit = len(html) >= 1000 and page_id != latest_id
        type_and_reference = (
            ("revisit", latest_id) if is_revisit else ("response", None)
        )
        return (
            page_id,
            len(html),
            hashlib.sha1(html.encode()).hexdigest(),
            *type_and_reference,
        )

    result_df = queries.read_archive_records(
        spark, f"{tmp_path}/archives", f"{tmp_path}/gaps"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        build_expected_row(*page) for page in html_by_id.items()
    )
    gaps_df = spark.read.parquet(f"{tmp_path}/gaps").drop("file")
    assert gaps_df.collect() == [(0, 14, "malformed header")]


def test_empty_input(spark, tmp_path):
    assert write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)) == 0
    assert [df.count() for df in salvage_archives(spark, str(tmp_path))] == [0, 0]


def test_query_matches_reference_sql(spark, folder, tmp_path):
    rows = [(n, "http://a/", "x" * (998 + n % 4)) for n in range(12)] + [
        (12, None, None)
    ]
    spark.createDataFrame(rows, PAGES_SCHEMA).toPandas().to_parquet(
        tmp_path / "pages.parquet"
    )
    for data_dir in (folder, str(tmp_path)):
        result = queries.archived_pages(spark, data_dir).toArrow()
        assert_equals_sql(result, queries_sql.ARCHIVED_PAGES, data_dir)
