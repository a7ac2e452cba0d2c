"""Tests that readers see one complete version despite failed or concurrent publishing runs."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from syntaxmill.plans import publishing
from syntaxmill.sources.versions import VersionConflict, Versions
from tests.brute_force import text
from tests.compare import assert_same_rows, read_report_pages


def _assert_job_outputs(version, **outputs):
    expected_pages = [
        (job_id, text.render_page(output)) for job_id, output in outputs.items()
    ]
    assert_same_rows(read_report_pages(version.folder), expected_pages)
    assert_same_rows(
        version.table("job_results").select("job_id", "output"), outputs.items()
    )


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    barrier = threading.Barrier(6)

    def try_commit(draft):
        barrier.wait()
        try:
            versions.commit(draft)
        except VersionConflict:
            return None
        return draft

    with ThreadPoolExecutor(barrier.parties) as pool:
        for version_number in range(1, 11):
            drafts = [versions.draft() for _ in range(barrier.parties)]
            (committed,) = filter(None, list(pool.map(try_commit, drafts)))
            assert versions.open() == committed and committed.number == version_number


def test_restores_earlier_version(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no version yet"):
        versions.open()
    for _ in range(2):
        versions.commit(draft := versions.draft())
        versions.commit(draft)
    restored = versions.restore(1)
    assert (restored.number, restored.folder) == (3, versions.open(1).folder)
    assert versions.open() == restored and versions.superseded() == [draft]
