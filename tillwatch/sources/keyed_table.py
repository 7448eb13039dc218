"""Parquet tables with one current row per key, providing upserts where no table format supports ``MERGE``."""

import operator
import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillwatch.runtime.sizes import fits_broadcast, get_shuffle_partitions
from tillwatch.schemas import INT, LONG, TEXT, build_schema
from tillwatch.skew.hot_keys import is_small
from tillwatch.skew.versions import VERSIONS_REMOVED, latest_per_key, upsert_changes
from tillwatch.sources.commits import (
    COMMIT,
    Commits,
    new_commit_label,
    label_of,
    number_of,
    numbered,
)
from tillwatch.sources.sharding import ShardedWriter, read_sharded, read_shard_count

BUCKET = "bucket_no"

# A merged commit takes the number of the last commit it supersedes, and its label identifies the first.
_BASE = "base"
_MERGED_FROM = "merged-from-"

# Maximum keys to push down in a scan filter. Files are sorted by key, so each key reads one page of _PAGE_ROWS rows.
_MAX_FILTER_KEYS = 1_000
_PAGE_ROWS = 2_000


class KeyedTable:
    """A merge-on-read table: a base with unique keys plus the batches upserted since.

    An upsert writes only its own rows. A key's current row is the one with the highest ``version``
    columns (null is oldest). Ties go to the latest upsert, then to the highest values within a batch.
    Once ``compact_after`` batches accumulate, the newest are compacted; ``None`` keeps every version.
    Superseded commits stay readable for ``reader_seconds``.

    A large base is sharded by key, one shard per shuffle partition, so reads never shuffle it.

    Only one job may upsert at a time. Others may read or compact concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        version: Sequence[str] = (),
        required: Sequence[str] = (),
        buckets: int = 1,
        compact_after: int | None = 24,
        reader_seconds: float = 3600,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.buckets = buckets
        self._version = version
        self._newest = [*version, COMMIT]
        self._required = required
        self._compact_after = compact_after
        self._reader_seconds = reader_seconds
        self._commits = Commits(spark, path)
        self._replaced_at: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return bool(self._commits.names())

    def create(self, df: DataFrame | None = None) -> bool:
        """Create the table, empty or from ``df`` with unique keys. Return False if it already exists."""
        if self.exists():
            return False
        if df is None:
            self._commits.add_empty(numbered(0, _BASE))
        else:
            self._write(df, numbered(0, _BASE))
        if not self.exists():
            raise OSError(
                f"The table at {self.path} cannot be found after its creation."
            )
        return True

    def writes(self) -> int:
        """Return the number of writes, counting creation and upserts but not compactions."""
        return max(map(number_of, self._commits.names()), default=-1) + 1

    def has(self, label: str) -> bool:
        """Return whether a recent upsert used ``label``."""
        return label in map(label_of, self._commits.names())

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df`` by key. A repeat of the last ``label`` is treated as a retry and skipped."""
        self.add(df, label or new_commit_label())
        self.tidy()

    def add(self, df: DataFrame, label: str) -> None:
        """Upsert without compacting, so the batch can still be read on its own."""
        if not self.has(label):
            self._write(df, self._commits.next_name(label))

    def tidy(self) -> None:
        """Compact the newest batches once the ``compact_after`` threshold is reached."""
        base, batches = self._live_commits()
        if self._compact_after and len(batches) >= max(self._compact_after, 2):
            self._merge(self._outweighed(base + batches) or batches)

    def read(self) -> DataFrame:
        """Read the current rows, including ``bucket_no``."""
        base, batches = self._live_commits()
        if not batches:
            return self._scan(base).drop(COMMIT)
        if not base:
            return self._current(self._scan(batches))
        has_version = reduce(
            operator.or_, map(F.isnotnull, self._version), F.lit(False)
        )
        return self._merged(base, batches, has_version).drop(VERSIONS_REMOVED)

    def read_for(
        self, df: DataFrame, recency_filter: Column | None = None
    ) -> DataFrame:
        """Read the current rows that match ``df`` on whichever key columns it contains.

        ``recency_filter`` is pushed down to the scan to skip old files. If it matches one version
        of a key, it must also match all later versions.
        """
        versions_df = (
            self.versions()
            if recency_filter is None
            else self.versions().where(recency_filter)
        )
        join_keys = [key for key in self.keys if key in df.columns]
        return self._current(
            versions_df.join(df.select(*join_keys).distinct(), join_keys, "left_semi")
        ).drop(BUCKET)

    def read_few(self, df: DataFrame) -> DataFrame:
        """Run ``read_for``, skipping most of the table if ``df`` has few distinct values in the first key column."""
        return self.read_for(df, self._named_in(df))

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        Only key columns are read, and only some of their pages if ``df`` is small.
        """
        existing_keys_df = (
            self.versions().where(self._named_in(df)).select(*self.keys).distinct()
        )
        return df.join(existing_keys_df, self.keys, "left_anti")

    def look_up(self, *key: object) -> DataFrame:
        """Return the current row for one key, reading only that key's bucket."""
        values = [
            F.lit(part).cast(self.schema[name].dataType)
            for name, part in zip(self.keys, key, strict=True)
        ]
        df = self.versions().where(F.col(BUCKET) == self._bucket(values))
        for name, value in zip(self.keys, values, strict=True):
            df = df.where(F.col(name) == value)
        return self._current(df)

    def versions(self) -> DataFrame:
        """Read all row versions not yet removed by compaction, including superseded ones, with their ``commit``."""
        base, batches = self._live_commits()
        return self._scan(base + batches)

    def split_off(self, label: str) -> tuple[DataFrame, DataFrame]:
        """Split ``versions`` into the rows just added under ``label`` and all other rows."""
        commits = _get_active_commits(self._commits.names())
        added = [name for name in commits if label_of(name) == label]
        return self._scan(added), self._scan(
            [name for name in commits if name not in added]
        )

    def compact(self) -> bool:
        """Rewrite the table with one row per key. Return False if nothing was upserted since the last compaction."""
        base, batches = self._live_commits()
        if batches:
            self._merge(base + batches)
        return bool(batches)

    def as_last_compacted(self) -> DataFrame:
        """Read the table as of the last compaction, with each key's ``versions_removed`` count."""
        base, _ = self._live_commits()
        return (
            self._scan(base, **{VERSIONS_REMOVED: LONG})
            .drop(COMMIT)
            .fillna({VERSIONS_REMOVED: 0})
        )

    def compact_if_doubled(self) -> bool:
        """Compact if the batches are larger than the base, when a rewrite costs little more than one read."""
        base, batches = self._live_commits()
        return (
            sum(map(self._commits.size, batches)) > sum(map(self._commits.size, base))
            and self.compact()
        )

    def unused_folders(self) -> list[str]:
        """List superseded commit folders. A job deletes only its own; the table owner must clean up the rest."""
        names = self._commits.names()
        return [
            self._commits.folder(name)
            for name in sorted(set(names).difference(_get_active_commits(names)))
        ]

    def _named_in(self, df: DataFrame) -> Column:
        keys = df.select(self.keys[0]).distinct().limit(_MAX_FILTER_KEYS + 1).collect()
        return (
            F.col(self.keys[0]).isin([key for (key,) in keys])
            if len(keys) <= _MAX_FILTER_KEYS
            else F.lit(True)
        )

    def _live_commits(self) -> tuple[list[str], list[str]]:
        return _split_base_and_batches(_get_active_commits(self._commits.names()))

    def _outweighed(self, commits: list[str]) -> list[str]:
        """Select commits to compact, starting at the first that is no larger than all later ones combined.

        This limits write amplification, since large commits are rarely rewritten.
        """
        sizes = [self._commits.size(name) for name in commits]
        return next(
            (
                commits[index:]
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            [],
        )

    def _merge(self, commits: list[str]) -> None:
        first_number = _first_commit_number(commits[0])
        name = numbered(
            number_of(commits[-1]),
            f"{_MERGED_FROM}{first_number}" if first_number else _BASE,
        )
        self._write(
            self._merged(*_split_base_and_batches(commits), F.lit(True)),
            name,
            VERSIONS_REMOVED,
        )
        self._retire(commits)

    def _retire(self, commits: list[str]) -> None:
        now = time.monotonic()
        retained = {
            name: ts
            for name, ts in self._replaced_at.items()
            if now - ts < self._reader_seconds
        }
        self._commits.discard(self._replaced_at.keys() - retained)
        self._replaced_at = retained | dict.fromkeys(commits, now)

    def _merged(
        self, base: list[str], batches: list[str], may_be_newer: Column
    ) -> DataFrame:
        changes_df = self._scan(batches)
        base_df = self._scan(base)
        num_shards = None
        if base and not fits_broadcast(changes_df.select(*self.keys)):
            path = self._commits.folder(base[0])
            if num_shards := read_shard_count(self.spark, path):
                partition_cols = {
                    BUCKET: self._bucket(self.keys),
                    COMMIT: F.lit(base[0]),
                }
                base_df = read_sharded(
                    self.spark, path, self.schema, self.keys, num_shards
                ).withColumns(partition_cols)
        return upsert_changes(
            base_df, changes_df, self.keys, self._newest, may_be_newer, num_shards
        ).drop(COMMIT)

    def _scan(self, commits: Sequence[str], **extra_fields: DataType) -> DataFrame:
        schema = build_schema(
            self.schema, **extra_fields, **{BUCKET: INT, COMMIT: TEXT}
        )
        reader = self.spark.read.schema(schema)
        if not commits:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins against it.
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", self.path)
            .parquet(*map(self._commits.folder, commits))
            .select(*schema.names)
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.keys, self._newest).select(
            *self.schema.names, BUCKET
        )

    def _bucket(self, key_cols: Sequence[Column | str]) -> Column:
        return F.pmod(F.xxhash64(*key_cols), self.buckets).cast("int")

    def _write(self, df: DataFrame, commit_name: str, *extra_cols: str) -> None:
        columns = {
            field.name: F.col(field.name).cast(field.dataType) for field in self.schema
        }
        for column in {*self.keys, *self._required}:
            columns[column] = F.coalesce(
                columns[column], F.raise_error(f"{column} must not be null")
            )
        typed_df = df.select(
            *(value.alias(column) for column, value in columns.items()), *extra_cols
        )
        bucketed_df = typed_df.withColumn(BUCKET, self._bucket(self.keys))
        if label_of(commit_name) == _BASE and not is_small(df):
            num_shards = get_shuffle_partitions(df)
            writer = ShardedWriter(
                self.spark,
                _writer(bucketed_df.repartition(num_shards, *self.keys)),
                self.keys,
                num_shards,
            )
        else:
            writer = _writer(bucketed_df.sortWithinPartitions(BUCKET, *self.keys))
        self._commits.add(commit_name, writer)


def _writer(df: DataFrame) -> DataFrameWriter:
    return (
        df.write.format("parquet")
        .option("parquet.page.row.count.limit", _PAGE_ROWS)
        .partitionBy(BUCKET)
    )


def _is_merged_commit(name: str) -> bool:
    return label_of(name) == _BASE or label_of(name).startswith(_MERGED_FROM)


def _first_commit_number(name: str) -> int:
    """Return the number of the earliest commit whose rows this commit contains."""
    if not _is_merged_commit(name):
        return number_of(name)
    return (
        0 if label_of(name) == _BASE else int(label_of(name).removeprefix(_MERGED_FROM))
    )


def _get_active_commits(names: Sequence[str]) -> list[str]:
    """Return the commits not superseded by a compaction, oldest first."""
    active: list[str] = []
    for name in sorted(
        names,
        key=lambda name: (
            _first_commit_number(name),
            -number_of(name),
            not _is_merged_commit(name),
        ),
    ):
        if not active or number_of(name) > number_of(active[-1]):
            active.append(name)
    return active


def _split_base_and_batches(commits: list[str]) -> tuple[list[str], list[str]]:
    base_count = sum(label_of(name) == _BASE for name in commits[:1])
    return commits[:base_count], commits[base_count:]
