"""Deduplicate versioned records to one row per key.

Versions are selected with plain aggregations. Each task partially aggregates before the shuffle, so
it emits at most one row per key, however many versions that key has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.runtime.sizes import fits_broadcast

VERSIONS_REMOVED = "versions_removed"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key. The remaining columns break ties."""
    return _deduplicate_by_key(df, keys, order, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order`` values for each key. The remaining columns break ties."""
    return _deduplicate_by_key(df, keys, order, F.min)


def upsert_changes(
    base_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    may_be_newer: Column,
    base_shards: int | None = None,
) -> DataFrame:
    """Return the latest row per key across both DataFrames. Keys must be non-null, and unique in ``base_df``.

    The base is not shuffled if the changed keys can be broadcast, or if it is bucketed by ``keys`` into
    ``base_shards`` buckets. ``may_be_newer`` must be true for any base row that could be newer than its change.
    If it is true for all rows, the added ``versions_removed`` column counts the rows dropped for each key.
    """
    keys, version = list(keys), _version(base_df, keys, order)

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.max(version).alias("new"), (F.count("*") - 1).alias(VERSIONS_REMOVED)
        )

    changed_keys_df = changes_df.select(*keys).dropna()
    if fits_broadcast(changed_keys_df):
        candidates_df = (
            base_df.where(may_be_newer)
            .join(changed_keys_df, keys, "left_semi")
            .unionByName(changes_df)
        )
        unchanged_df = base_df.join(changed_keys_df, keys, "left_anti").withColumn(
            VERSIONS_REMOVED, F.lit(0)
        )
        merged_df = (
            deduplicate(candidates_df)
            .select(*keys, "new.*", VERSIONS_REMOVED)
            .unionByName(unchanged_df)
        )
    else:
        deduped_df = (
            deduplicate(changes_df).repartition(base_shards, *keys)
            if base_shards
            else deduplicate(changes_df)
        )
        joined_df = base_df.select(*keys, version.alias("old")).join(
            deduped_df, keys, "full"
        )
        removed_count = F.zeroifnull(
            F.col(VERSIONS_REMOVED) + F.isnotnull("old").cast("int")
        )
        latest_df = joined_df.withColumns(
            {"new": F.greatest("old", "new"), VERSIONS_REMOVED: removed_count}
        )
        merged_df = latest_df.select(*keys, "new.*", VERSIONS_REMOVED)
    return merged_df.select(*base_df.columns, VERSIONS_REMOVED)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    deduped_df = df.groupBy(*keys).agg(
        agg_func(_version(df, keys, order)).alias("picked")
    )
    return deduped_df.select(*keys, "picked.*").select(*df.columns)


def _version(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(
        *order, *(name for name in df.columns if name not in (*keys, *order))
    )
