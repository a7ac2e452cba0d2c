"""Versioned outputs that publish multiple tables and files atomically.

    <output>/versions/<number>-<id>/     the output of one run; never moved or modified
    <output>/commits/<number>/<name>     an empty marker file, named after that version's folder

The highest number under `commits` is the current version. A run commits by creating a marker under
a temporary name and renaming it, which makes all of its output visible at once. A rename never
overwrites a non-empty folder, so when two runs race for the same version number, exactly one
succeeds. This requires a file system with atomic renames, such as HDFS or a local file system.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from syntaxmill.filesystem import exists, make_empty_file, list_folder, rename_if_absent
from syntaxmill.sources.tables import table_path

log = logging.getLogger(__name__)


class VersionConflict(RuntimeError):
    """A concurrent run committed first, so this run's result may be based on stale data."""


class Version(NamedTuple):
    """A snapshot of tables in one folder, immutable for as long as it is retained."""

    history: "Versions"
    number: int
    name: str

    @property
    def folder(self) -> str:
        return f"{self.history.output}/versions/{self.name}"

    @property
    def previous(self) -> "Version | None":
        """The preceding version, or None for the first version."""
        return self.history.open(self.number - 1) if self.number > 1 else None

    def has(self, table: str) -> bool:
        return exists(self.history.spark, table_path(self.folder, table))

    def table(self, name: str) -> DataFrame:
        return self.history.spark.read.parquet(table_path(self.folder, name))


class Versions:
    """Version history of one output folder, numbered from 1. Never deletes a version."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output.rstrip("/")

    def _marker(self, number: int) -> str:
        return f"{self.output}/commits/{number:010d}"

    def _numbered_in(self, folder: str) -> list[str]:
        return [name for name in list_folder(self.spark, folder) if name[0].isdigit()]

    def current_number(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        return max(map(int, self._numbered_in(f"{self.output}/commits")), default=0)

    def open(self, number: int | None = None) -> Version:
        """Open the current or given version. Reuse it across tables for consistent reads."""
        number = self.current_number() if number is None else number
        for name in self._numbered_in(self._marker(number)):
            return Version(self, number, name)
        raise FileNotFoundError(f"{self.output} has no version {number or 'yet'}")

    def current_folder(self) -> str:
        """Return the current version's folder, or the output folder if there are no versions."""
        number = self.current_number()
        return self.open(number).folder if number else self.output

    def draft(self) -> Version:
        """Return a draft of the next version, invisible to readers until committed."""
        number = self.current_number() + 1
        return Version(self, number, f"{number:010d}-{uuid.uuid4().hex[:12]}")

    def commit(self, draft: Version) -> None:
        """Commit a fully written draft as the current version. This is idempotent."""
        temp_marker = f"{self.output}/commits/_{uuid.uuid4().hex}"
        make_empty_file(self.spark, f"{temp_marker}/{draft.name}")
        rename_if_absent(self.spark, temp_marker, self._marker(draft.number))
        if self.open(draft.number).name != draft.name:
            raise VersionConflict(
                f"another run published version {draft.number} of {self.output}"
            )
        log.info("version %d is in %s", draft.number, draft.folder)

    @contextmanager
    def publishing(self) -> Iterator[Version]:
        """Yield a draft to write to, and commit it if the block succeeds."""
        draft = self.draft()
        yield draft
        self.commit(draft)

    def restore(self, number: int) -> Version:
        """Roll back to an earlier version by committing it under a new version number."""
        restored = self.open(number)._replace(number=self.current_number() + 1)
        self.commit(restored)
        return restored

    def _committed(self) -> list[Version]:
        return [self.open(number) for number in range(1, self.current_number() + 1)]

    def superseded(self) -> list[Version]:
        """Return superseded versions, whose folders can be expired once they have no readers."""
        committed = self._committed()
        return [version for version in committed if version.name != committed[-1].name]

    def abandoned_folders(self) -> list[str]:
        """Return orphaned draft folders, whose version number was committed by another run."""
        names = [version.name for version in self._committed()]
        root = f"{self.output}/versions"
        drafts = sorted(set(self._numbered_in(root)).difference(names))
        return [
            f"{root}/{name}"
            for name in drafts
            if int(name.partition("-")[0]) <= len(names)
        ]
