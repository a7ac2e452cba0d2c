"""Test helper that verifies a job skips certain files by making any read of them fail."""

from contextlib import contextmanager
from pathlib import Path


@contextmanager
def unreadable(*folders):
    """Corrupt the existing Parquet files under the given folders and restore them on exit."""
    parquet_paths = (
        path for folder in folders for path in Path(folder).rglob("*.parquet")
    )
    original_contents = {
        path: path.read_bytes() for path in parquet_paths if path.is_file()
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
