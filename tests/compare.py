"""Helpers for comparing tables regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as tuples, using Arrow so that timestamps keep their time zone."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(row) for row in table]


def current_version_path(output_dir: Path) -> Path:
    """Return the latest committed version's directory, or `output_dir` if it is unversioned."""
    commit_markers = sorted(Path(output_dir).glob("commits/[0-9]*/[0-9]*"))
    return (
        Path(output_dir, "versions", commit_markers[-1].name)
        if commit_markers
        else Path(output_dir)
    )


def read_report_pages(output_dir: Path) -> list[tuple]:
    """Return the job ID and page content of each report file in an output directory."""
    files = (current_version_path(output_dir) / "reports").iterdir()
    return [
        (unquote(file.stem.lstrip("~")), file.read_bytes().decode()) for file in files
    ]


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_row_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\nis not\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_equals_sql(actual: pa.Table, sql: str, folder: str) -> None:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
