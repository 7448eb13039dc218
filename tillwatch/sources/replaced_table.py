"""Small tables that are fully overwritten on each write, such as the dashboard snapshots."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_ENTRY
from tillwatch.sources.commits import Commits, new_commit_label, label_of

# Number of versions kept on disk so that an overwrite does not break in-flight reads.
RETAINED_VERSIONS = 3


class OverwriteTable:
    """Atomically overwritten table. Readers see the latest committed version, or no rows if there is none."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._commits = Commits(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._commits.names())

    def label(self) -> str | None:
        """Return the commit label of the current version, if any."""
        return next(map(label_of, self._commits.names()[-1:]), None)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Commit a new version. A write that repeats the latest ``label`` is skipped as a retry."""
        existing_commits = self._commits.names()
        if not existing_commits or label_of(existing_commits[-1]) != label:
            self._commits.add(
                self._commits.next_name(label or new_commit_label()), self._writer(rows)
            )
            self._commits.discard(existing_commits[: 1 - RETAINED_VERSIONS])

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._reader().load(
            [self._commits.folder(name) for name in self._commits.names()[-1:]]
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.to(self.schema).write.format("parquet")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema).format("parquet")


class SnapshotStore(OverwriteTable):
    """Dashboard snapshots stored as JSON with null fields omitted, partitioned by snapshot name.

    Each refresh commits all snapshots atomically. A corrupt snapshot fails on read instead of appearing empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SNAPSHOT_ENTRY)

    def serve(self, name: str) -> DataFrame:
        """Return the named snapshot in display order, with only the columns that apply to it."""
        entries = self.read().where(F.col("snapshot_name") == name)
        return entries.orderBy("row_no", "status").select(*SNAPSHOT_COLUMNS[name])

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.write.format("json")
            .option("ignoreNullFields", True)
            .partitionBy("snapshot_name")
        )

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.schema(self.schema)
            .format("json")
            .option("mode", "FAILFAST")
        )
