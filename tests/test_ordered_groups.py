import random

import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN, timestamp_at, frame
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.routes import (
    parametrize_join_strategy,
    parametrize_slicing,
    shuffled,
    sliced,
    no_partition_coalescing,
)
from tillwatch.skew import as_of
from tillwatch.skew.as_of import join_as_of
from tillwatch.skew.cuts import RangeBoundaries
from tillwatch.skew.hot_keys import HotKeys, salted_join
from tillwatch.skew.ordered_groups import SLICE, PrecedingAggregate, OrderedGroups
from tillwatch.skew.versions import earliest_per_key, latest_per_key


@parametrize_slicing
def test_aggregates_cover_exactly_the_preceding_rows(spark, route):
    choice = random.Random(1).choice
    rows = [
        (seq, choice(["hot", "hot", None, f"k{seq % 90}"]), choice([None, -4, 1, seq]))
        for seq in range(300)
    ]
    groups = OrderedGroups.of(
        frame(spark, rows[::-1], "turn long, key string, value long"), ["key"], ["turn"]
    )
    aggregated = (
        groups.with_earlier(
            sum=PrecedingAggregate.sum("value"),
            min=PrecedingAggregate.min("value"),
            max=PrecedingAggregate.max("value"),
        )
        .grouped_by("key", "value")
        .before_each_row(alike=PrecedingAggregate.count())
    )

    def compute_expected(seq, key, value):
        preceding = [row[2] for row in rows[:seq] if row[1] == key]
        non_null = [x for x in preceding if x is not None]
        return (
            sum(non_null),
            min(non_null, default=None),
            max(non_null, default=None),
            preceding.count(value),
        )

    assert get_physical_plan(aggregated).count("hashpartitioning") == 1
    assert_same_rows(aggregated, [(*row, *compute_expected(*row)) for row in rows])


@parametrize_slicing
def test_all_rows_form_one_group_without_keys(spark, route):
    numbered = OrderedGroups.of(spark.range(100), [], ["id"]).numbered("number")
    assert_same_rows(numbered, [(value, value + 1) for value in range(100)])


def build_skewed_df(spark, hot_key):
    """Build 900,000 rows where every third row has ``hot_key`` and the rest have unique keys."""
    return spark.range(900_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(hot_key)
    )


@pytest.mark.parametrize("order", ["id", "same"])
def test_hot_key_is_split_into_slices_even_with_identical_sort_values(spark, order):
    groups = OrderedGroups.of(
        build_skewed_df(spark, None).withColumn("same", F.lit(1)), ["key"], [order]
    )
    slice_stats = (
        groups.rows.groupBy("key", SLICE)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert slice_stats[0] < 15_000
    assert slice_stats[1] == 900_000


@pytest.mark.parametrize("kind", ["double", "string"])
def test_slice_ids_are_monotonic_even_for_unsampled_values(spark, kind):
    sampled = spark.range(500).select(F.col("id").cast(kind).alias("value"))
    boundaries = RangeBoundaries(sampled, F.xxhash64(F.lit("hot")), ["value"], 500)
    unsampled = frame(
        spark, [(None,), (-INF,), (-1e300,), (1e300,), (INF,), (NAN,)], "value double"
    )
    bucketized = boundaries.count_passed(
        sampled.union(unsampled.select(F.col("value").cast(kind))), SLICE
    )
    slice_ids = [row[SLICE] for row in bucketized.orderBy("value").collect()]
    assert ("bucketizer" in get_physical_plan(bucketized)) == (kind == "double")
    assert slice_ids == sorted(slice_ids) and set(slice_ids) == set(
        range(boundaries.count + 1)
    )


def test_only_high_frequency_keys_are_hot(spark):
    assert list(HotKeys(build_skewed_df(spark, 0), ["key"]).sizes.values()) == [
        pytest.approx(300_000, rel=0.25)
    ]
    assert not HotKeys(build_skewed_df(spark, 0), ["id"]).sizes


@shuffled
@no_partition_coalescing
def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = build_skewed_df(spark, 0)
    joined = salted_join(df, df.groupBy("key").count(), ["key"], spread_by="id")
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 200_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@sliced
@parametrize_join_strategy
def test_salted_join_matches_unsalted_join(spark, join, how):
    keys = ["hot"] * 30 + ["lonely"] * 20 + [None] * 20 + ["cold", "absent"]
    left = frame(spark, list(enumerate(keys)), "id long, key string")
    right = frame(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)],
        "key string, value long",
    )
    assert_same_rows(
        salted_join(left, right, ["key"], spread_by="id", how=how),
        collect_rows(left.join(right, "key", how)),
    )


def test_unskewed_groups_require_one_shuffle(spark):
    groups = OrderedGroups.of(
        spark.range(1000).withColumn("key", F.col("id") % 7), ["key"], ["id"]
    )
    assert get_physical_plan(groups.numbered("number")).count("hashpartitioning") == 1


def test_deduplication_by_key_treats_null_version_as_oldest(spark):
    versions = [("a", None, "z"), ("a", 2, "x"), ("a", 2, "y"), (None, 1, "n")]
    df = frame(spark, versions, "key string, version long, value string")
    assert_same_rows(
        latest_per_key(df, ["key"], ["version"]), [("a", 2, "y"), (None, 1, "n")]
    )
    assert_same_rows(
        earliest_per_key(df, ["key"], ["version"]), [("a", None, "z"), (None, 1, "n")]
    )


@pytest.mark.parametrize("short_history", [0, 100])
@parametrize_slicing
def test_as_of_join_returns_same_rows_for_short_and_long_histories(
    spark, route, monkeypatch, short_history
):
    monkeypatch.setattr(as_of, "SHORT_HISTORY", short_history)
    history_rows = [
        ("a", None, None, "first"),
        ("a", timestamp_at(10), 2, "winner"),
        ("a", timestamp_at(10), 1, "loser"),
        ("a", timestamp_at(20), 0, "last"),
        ("b", timestamp_at(5), 3, "only"),
    ]
    lookups = [
        ("a", -99, "first"),
        ("a", 9.999999, "first"),
        ("a", 10, "winner"),
        ("a", 10, "winner"),
        ("a", 20, "last"),
        ("b", 4, None),
        ("b", 5, "only"),
        ("c", 5, None),
    ]
    history = frame(
        spark, history_rows, "key string, since timestamp, number long, value string"
    )
    df = frame(
        spark,
        [(key, timestamp_at(seconds)) for key, seconds, _ in lookups],
        "key string, time timestamp",
    )

    joined = join_as_of(df, history, "key", at="time", since="since", ties=["number"])
    assert ("Broadcast" in get_physical_plan(joined)) == bool(short_history)
    assert_same_rows(
        joined.drop("number"),
        [(key, timestamp_at(seconds), value) for key, seconds, value in lookups],
    )
