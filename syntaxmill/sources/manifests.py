"""Read and write manifest files, one `<job_id>.txt` per job."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from syntaxmill.functions.text import decode_utf8
from syntaxmill.operators.tasks import task_count
from syntaxmill.scratch import stage
from syntaxmill.sources.files import key_of_file, list_files, read_ranges, write_files

EXTENSION = "txt"
SPLIT_BYTES = 8 * 2**20
WHOLE_FILE_BYTES = 2**62


def write_manifest_files(manifests: DataFrame, folder: str) -> int:
    """Write each manifest unchanged, as UTF-8."""
    return write_files(manifests, folder, "job_id", EXTENSION, "manifest")


def _read(spark: SparkSession, path: str, piece_bytes: int) -> DataFrame:
    """Read the lines starting in each `piece_bytes` file split. An empty file has one split."""
    (folder, files), name = list_files(spark, path), col("name")
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(piece_bytes))
    ranges = files.filter(name.endswith(f".{EXTENSION}")).withColumn(
        "start", explode(starts)
    )
    return read_ranges(
        ranges.withColumn("stop", col("start") + piece_bytes), folder
    ).select(
        *ranges.columns,
        key_of_file(name, EXTENSION).alias("job_id"),
        decode_utf8(col("content")).alias("manifest"),
    )


def read_manifest_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `job_id` and full `manifest` of a single file, or of each file under a folder."""
    return _read(spark, path, WHOLE_FILE_BYTES).select("job_id", "manifest")


def read_manifest_pieces(
    spark: SparkSession, path: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read manifest files as line-aligned splits with `job_id`, `first_task` and `manifest`.

    Large files are read in parallel. Task offsets come from a running sum of per-split line counts,
    so task numbering is independent of `piece_bytes`. The steps that convert manifests into tasks
    also accept splits.
    """
    n_tasks = col("n_tasks")
    is_first = col("start") == 0
    splits = _read(spark, path, piece_bytes).withColumn(
        "n_tasks", task_count(col("manifest"))
    )
    splits = stage(splits)
    offset = F.sum(n_tasks).over(Window.partitionBy("name").orderBy("start")) - n_tasks
    offsets = splits.filter(col("size") > piece_bytes).select(
        "name", "start", offset.alias("n")
    )
    later_splits = splits.filter(~is_first & (n_tasks > 0)).join(
        offsets, ["name", "start"]
    )
    first_splits = splits.filter(is_first).selectExpr(
        "job_id", "0 AS first_task", "manifest"
    )
    return first_splits.union(later_splits.selectExpr("job_id", "int(n)", "manifest"))
