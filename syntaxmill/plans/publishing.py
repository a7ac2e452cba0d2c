"""Publish merged job outputs and their HTML pages atomically as a single version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from syntaxmill.functions.render import Style
from syntaxmill.operators import reports
from syntaxmill.scratch import staging_scope
from syntaxmill.sources.pages import read_pages, written_pages
from syntaxmill.sources.tables import TEXT_WRITE_OPTIONS, write_table
from syntaxmill.sources.versions import Version, Versions


def _with_changes(pages: DataFrame, previous: Version | None) -> DataFrame:
    if previous is None or not previous.has("pages"):
        return pages.withColumn("change", lit("added"))
    old_pages = previous.table("pages").selectExpr("job_id", "sha256 AS was")
    old_hash = col("was")
    change = when(old_hash.isNull(), "added").when(old_hash == col("sha256"), "kept")
    joined = pages.join(old_pages, "job_id", "left")
    return joined.select(*pages.columns, change.otherwise("changed").alias("change"))


def write_reports(
    parts: DataFrame, draft: Version, style: Style = Style.COMPAT
) -> DataFrame:
    """Write job output parts to a draft version and return the stored parts.

    Writes the `job_results` table, the `reports` folder, and the `pages` table with each file's
    size and digest. Its `change` column marks each page as `added`, `changed` or `kept` relative
    to the previous version, so that clients can fetch incrementally.
    """
    stored = write_table(parts, draft.folder, "job_results", TEXT_WRITE_OPTIONS)
    with staging_scope(parts.sparkSession):
        pages = written_pages(stored, f"{draft.folder}/reports", style)
        write_table(_with_changes(pages, draft.previous), draft.folder, "pages")
    return stored


def publish_reports(
    parts: DataFrame, output: str, style: Style = Style.COMPAT
) -> Version:
    """Publish a new version in `output` containing only these jobs' outputs and pages."""
    with Versions(parts.sparkSession, output).publishing() as draft:
        write_reports(parts, draft, style)
    return draft


def read_reports(version: Version) -> DataFrame:
    """Return one row per job in a version: `version_no`, `change`, counts and the page's `html`."""
    counts = reports.whole(version.table("job_results")).drop("output")
    pages = read_pages(
        version.table("pages").join(counts, "job_id"), f"{version.folder}/reports"
    )
    version_no = lit(version.number).alias("version_no")
    return pages.select(version_no, "job_id", "change", *counts.columns[1:], "html")
