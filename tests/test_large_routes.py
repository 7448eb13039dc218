"""Tests for the code paths above the size thresholds: identical results, temp file cleanup and minimal shuffling."""

import re
from statistics import stdev

import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at, event, frame, stored, write_tables
from tests.compare import assert_same_rows, collect_rows, count_scanned_rows
from tests.routes import shuffled, sliced, no_partition_coalescing
from tillwatch.operators.latency import join_orders_to_verdicts
from tillwatch.operators.snapshots import recent_entries
from tillwatch.plans.detection import price_band_clipping
from tillwatch.runtime.workspace import materialize
from tillwatch.schemas import BY_STATUS, RECENT_ORDERS, STORED_ORDER
from tillwatch.skew.anchored_windows import (
    ROUTES_PER_TASK,
    _select_reachable_transitions,
)
from tillwatch.skew.hot_keys import HOT_ROWS_SETTING, HotKeys
from tillwatch.skew.ordered_groups import SLICE
from tillwatch.skew.window_kernels import AT, LENGTH, OPENED, WEIGHT, WEIGHT_BEFORE
from tillwatch.sources.order_store import OrderStore
from tillwatch.sources.replaced_table import SnapshotStore
from tillwatch.streaming.refresh import SnapshotRefresher

aqe_disabled = pytest.mark.settings({"spark.sql.adaptive.enabled": "false"})


def build_store_with_updates(spark, base_dir, size=200):
    """Build a store of ``size`` approved orders, then upsert the latest 120 as blocked and backdated."""
    store = OrderStore(spark, str(base_dir / "the owner's shop"))
    numbered = frame(spark, [stored("")], STORED_ORDER).withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(size)))
    )
    orders = numbered.withColumns(
        {name: F.format_string("%07d", "n") for name in ("order_id", "timestamp_text")}
    )
    store.set_up(materialize(orders))
    updates = {
        "status": F.lit("BLOCKED"),
        "timestamp_text": F.lit(""),
        "message_id": F.col("n"),
    }
    store.upsert(orders.where(F.col("n") > size - 120).withColumns(updates))
    return store


def test_both_clipping_paths_agree_on_amounts_near_max_double(spark, tmp_path):
    amounts = [*map(float, range(10, 30)), 1e308, 1.5e308]
    data_dir = write_tables(
        tmp_path,
        order_events=[event(seq, amount=amount) for seq, amount in enumerate(amounts)],
    )
    margin = 3 * stdev(amounts[:20]) + 0.005
    for hot_key_threshold in (15, 200_000):
        spark.conf.set(HOT_ROWS_SETTING, hot_key_threshold)
        assert_same_rows(
            price_band_clipping(spark, data_dir),
            [("Lamp", 2, 20, 2, 19.5, 19.5 - margin, 19.5 + margin)],
        )


def test_detects_hot_key_despite_small_file_size(spark):
    (size,) = HotKeys(
        materialize(spark.range(5_000_000).select(F.lit("same").alias("key"))), ["key"]
    ).sizes.values()
    assert size == pytest.approx(5_000_000, rel=0.1)


@sliced
@shuffled
@aqe_disabled
def test_reading_orders_does_not_shuffle_base_table(spark, tmp_path):
    store = build_store_with_updates(spark, tmp_path)
    spark.conf.set("spark.sql.shuffle.partitions", 11)
    plan = store.orders()._jdf.queryExecution().executedPlan().toString()
    plan_above_base_scan, _ = re.split("FileScan .*Bucketed: true", plan)
    assert "FullOuter" in plan_above_base_scan and not re.search(
        "Exchange|FileScan", plan_above_base_scan
    )
    assert_same_rows(
        store.orders().groupBy("status").count(), [("APPROVED", 80), ("BLOCKED", 120)]
    )
    buckets = collect_rows(store.read().select("order_id", "bucket_no"))
    store.compact()
    assert_same_rows(store.read().select("order_id", "bucket_no"), buckets)


@sliced
@shuffled
def test_each_refresh_evaluates_table_once_and_removes_temp_dirs(
    spark, tmp_path, monkeypatch
):
    store = build_store_with_updates(spark, tmp_path)
    snapshots = SnapshotStore(spark, str(tmp_path / "snapshots"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        "tillwatch.runtime.workspace.shared_folder", lambda _: str(tmp_path / "work")
    )
    refresher = SnapshotRefresher(
        lambda: store.orders().mapInArrow(count_rows, STORED_ORDER),
        snapshots,
        store.newest,
    )
    for _ in range(5):
        refresher.refresh()
    assert rows_read.value == 5 * 200
    assert [list(work_dir.iterdir()) for work_dir in (tmp_path / "work").iterdir()] == [
        []
    ]
    assert collect_rows(snapshots.serve(BY_STATUS)) == [
        ("APPROVED", 80),
        ("BLOCKED", 120),
    ]
    assert_same_rows(
        snapshots.serve(RECENT_ORDERS),
        collect_rows(recent_entries(store.orders()).drop("snapshot_name")),
    )


@aqe_disabled
def test_point_lookup_scans_small_fraction_of_table(spark, tmp_path):
    store = build_store_with_updates(spark, tmp_path, size=600_000)
    matched = store.read_few(frame(spark, [("0300000",)], "order_id string"))
    assert [row.order_id for row in matched.collect()] == ["0300000"]
    assert count_scanned_rows(matched) < 60_000


@sliced
@shuffled
@no_partition_coalescing
def test_hot_order_id_in_verdicts_is_spread_across_partitions(spark):
    orders = frame(
        spark,
        [(1, timestamp_at(0), "busy"), (2, timestamp_at(0), "2")],
        "seq long, queued_at timestamp, order_id string",
    )
    order_id = F.when(F.col("id") % 2 == 1, "busy").otherwise(
        F.col("id").cast("string")
    )
    verdicts = (
        spark.range(2_000)
        .select("id", F.lit(timestamp_at(1)), order_id)
        .toDF("message_id", "sent_at", "order_id")
    )
    partition_sizes = collect_rows(
        join_orders_to_verdicts(orders, verdicts)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert sum(count for _, count in partition_sizes) == 1_001
    assert max(count for _, count in partition_sizes) < 500


def test_hot_account_transitions_are_not_broadcast_despite_small_file_size(spark):
    time = F.col("id")
    columns = {
        SLICE: F.floor(time / 1_000),
        "user_id": F.lit("guest"),
        AT: time,
        OPENED: time,
        WEIGHT_BEFORE: time,
    }
    constants = dict.fromkeys([WEIGHT, LENGTH], F.lit(1_001).cast("long"))
    transitions = materialize(
        spark.range(4_000).withColumns(columns | constants).drop("id")
    )
    # The broadcast hint simulates a size estimate that makes the transitions the smaller side of the join.
    reachable = _select_reachable_transitions(
        F.broadcast(transitions), ROUTES_PER_TASK + 1, ["user_id"], slices=4
    )
    assert "BuildLeft" not in reachable._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        reachable.select(SLICE, AT), [(0, 0), (1, 1_001), (2, 2_002), (3, 3_003)]
    )
