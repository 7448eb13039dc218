"""Batch and streaming readers for the input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.schemas import INPUT_TABLES

# By default Spark silently skips files more than seven days older than the newest, which would drop backfills.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream an input table's existing files, followed by new files as they arrive.

    By default a micro-batch reads all pending files, so it does not matter how a backlog is split across
    files. With ``max_files``, it reads at most that many, oldest first.
    """
    # File streams require a directory or a glob. Using a glob also supports single-file tables.
    return stream_files(
        spark, f"{data_dir}/{{{name}}}.parquet", INPUT_TABLES[name], max_files
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream each existing and new Parquet file under ``path`` once, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)
