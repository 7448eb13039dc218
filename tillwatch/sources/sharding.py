"""Native Spark bucketing for plain directories, to avoid a shuffle when joining on the bucket key.

Spark only supports bucketing through the catalog, so a directory is temporarily registered as an external table
while writing or planning a read. Dropping an external table does not delete its files. Spark's buckets are called
*shards* here to distinguish them from a keyed table's own bucket directories.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillwatch.runtime.folders import Folder

# The shard count is stored in the name of an empty marker directory. Data readers skip underscore-prefixed names.
_SHARD_MARKER_PREFIX = "_shards-"


class ShardedWriter:
    """Wraps ``writer`` to bucket its output into ``num_shards`` by ``keys``, sorting each file by those keys."""

    def __init__(
        self,
        spark: SparkSession,
        writer: DataFrameWriter,
        keys: Sequence[str],
        num_shards: int,
    ):
        self._spark = spark
        self._writer = writer.bucketBy(num_shards, *keys).sortBy(*keys)
        self._shards = num_shards

    def option(self, key: str, value: object) -> ShardedWriter:
        """Set an option on the underlying writer."""
        self._writer.option(key, value)
        return self

    def save(self, path: str) -> None:
        """Write to a new directory at ``path``."""
        with _temporary_table(self._spark) as table_name:
            self._writer.saveAsTable(
                table_name, path=Folder(self._spark, path).full_path()
            )
        Folder(self._spark, f"{path}/{_SHARD_MARKER_PREFIX}{self._shards}").make()


def read_shard_count(spark: SparkSession, path: str) -> int | None:
    """Return the directory's shard count, or None if it was not written by ``ShardedWriter``."""
    markers = [
        entry
        for entry in Folder(spark, path).entries()
        if entry.startswith(_SHARD_MARKER_PREFIX)
    ]
    return int(markers[0].removeprefix(_SHARD_MARKER_PREFIX)) if markers else None


def read_sharded(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_shards: int,
) -> DataFrame:
    """Read ``path`` recursively, telling the planner that it is bucketed into ``num_shards`` by ``keys``."""
    columns = ", ".join(f"`{key}`" for key in keys)
    location = Folder(spark, path).full_path()
    with _temporary_table(spark) as table_name:
        layout = f"clustered by ({columns}) into {num_shards} buckets options (recursiveFileLookup true)"
        spark.sql(
            f"create table {table_name} ({schema.toDDL()}) using parquet {layout} location :path",
            {"path": location},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillwatch_shards_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
