"""Read and write Parquet tables, each stored as a file or folder named `<table>.parquet`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from syntaxmill.filesystem import replace_folder
from syntaxmill.schemas import INPUT_SCHEMAS
from syntaxmill.session import run_concurrently

MAX_BYTES_PER_BATCH = 256 * 2**30
# For tables of rendered analyses, whose labels are highly repetitive.
TEXT_WRITE_OPTIONS = {"compression": "zstd"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read an input table as a file stream, limited to `max_bytes` per micro-batch."""
    # The file stream source rejects a single-file path, but accepts a glob that matches one.
    pattern = table_path(folder, f"{{{name}}}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(pattern)


def write_table(
    rows: DataFrame, folder: str, name: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written files."""
    path = table_path(folder, name)
    replace_folder(rows.sparkSession, path, rows.write.options(**options or {}).parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> tuple[DataFrame, ...]:
    """Run `write_table` for several tables concurrently, using each keyword as the table name."""
    writes = (partial(write_table, df, folder, name) for name, df in tables.items())
    return run_concurrently(*writes)


def append_table(rows: DataFrame, folder: str, name: str) -> None:
    """Append rows to a table. New files become visible only after all are fully written."""
    rows.write.mode("append").parquet(table_path(folder, name))
