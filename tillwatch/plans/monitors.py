"""Streaming monitoring jobs. Each job processes the available input as a stream and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.few_rows import with_global_aggregate
from tillwatch.operators.snapshots import entry_item
from tillwatch.plans._inputs import create_seeded_store
from tillwatch.runtime.workspace import new_scratch_path
from tillwatch.schemas import RECENT_ORDERS, STORED_ORDER
from tillwatch.sources.logs import AppendLog
from tillwatch.sources.replaced_table import SnapshotStore
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.streaming.account_watch import (
    BurstMonitor,
    ExpiringRateLimiter,
    LimitAlerts,
)
from tillwatch.streaming.drain import LiveTotalsDrain
from tillwatch.streaming.latency_watch import LatencyMonitor
from tillwatch.streaming.monitors import (
    StreamDeduplicator,
    filter_approved_sales,
    track_minute_traffic,
    track_sliding_revenue,
)


def stream_live_snapshots(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Maintain the revenue and status snapshots as verdicts are upserted into the order store."""
    totals = (
        _build_live_snapshots(spark, data_dir, max_files)
        .read()
        .where(F.col("snapshot_name") != RECENT_ORDERS)
    )
    return totals.select(
        "snapshot_name", entry_item().alias("item"), "total_orders", "total_revenue"
    )


def stream_recent_orders(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Maintain the ten latest orders and their average amount as verdicts are upserted into the order store."""
    recent_orders = _build_live_snapshots(spark, data_dir, max_files).serve(
        RECENT_ORDERS
    )
    return with_global_aggregate(
        recent_orders.select("row_no", *STORED_ORDER.names),
        "average_ticket",
        F.avg("amount"),
    )


def stream_order_dedup(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Deduplicate by order ID, keeping the first row, so retries do not count toward a user's velocity limit."""
    orders = stream_table(spark, data_dir, "order_events", max_files).drop("queued_at")
    return _deduplicate_by_order_id(orders, "seq").read()


def stream_minute_traffic(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Aggregate order counts, amounts and late arrivals per country and minute."""
    stage = track_minute_traffic(
        stream_table(spark, data_dir, "order_events", max_files),
        new_scratch_path(spark, "traffic"),
    )
    stage.catch_up()
    return stage.read()


def stream_last_hour_revenue(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Aggregate revenue per country over a one-hour sliding window, using each order's first approval."""
    sales = filter_approved_sales(
        stream_table(spark, data_dir, "verdict_messages", max_files)
    )
    stage = track_sliding_revenue(
        _deduplicate_by_order_id(sales, "message_id").stream(),
        new_scratch_path(spark, "revenue"),
    )
    stage.catch_up()
    return stage.read()


def stream_verdict_latency(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Join the order and verdict streams to measure screening latency."""
    orders = stream_table(spark, data_dir, "order_events", max_files)
    verdicts = stream_table(spark, data_dir, "verdict_messages", max_files)
    stage = LatencyMonitor(orders, verdicts, new_scratch_path(spark, "latency"))
    stage.catch_up()
    return stage.pairs.read()


def stream_minute_limit_alerts(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Emit an alert for the first order that exceeds a user's velocity limit in each calendar minute."""
    orders = stream_table(spark, data_dir, "order_events", max_files)
    stage = LimitAlerts(
        orders,
        read_table(spark, data_dir, "risk_countries"),
        new_scratch_path(spark, "alerts"),
    )
    stage.catch_up()
    return stage.alerts.read()


def stream_bot_bursts(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Detect likely bot activity: user sessions of four or more orders with gaps of under one minute."""
    stage = BurstMonitor(
        stream_table(spark, data_dir, "order_events", max_files),
        new_scratch_path(spark, "bursts"),
    )
    stage.catch_up()
    return stage.bursts()


def stream_velocity_state_expiry(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Enforce the velocity limit by arrival time, evicting each counter's state when its window expires."""
    orders = stream_table(spark, data_dir, "order_events", max_files)
    stage = ExpiringRateLimiter(
        orders,
        read_table(spark, data_dir, "risk_countries"),
        new_scratch_path(spark, "limit"),
    )
    stage.catch_up()
    return stage.account_totals()


def _build_live_snapshots(
    spark: SparkSession, data_dir: str, max_files: int | None
) -> SnapshotStore:
    snapshots = SnapshotStore(spark, new_scratch_path(spark, "snapshots"))
    messages = stream_table(spark, data_dir, "verdict_messages", max_files)
    LiveTotalsDrain(
        messages,
        create_seeded_store(spark, data_dir),
        snapshots,
        new_scratch_path(spark, "drain"),
    ).catch_up()
    return snapshots


def _deduplicate_by_order_id(stream: DataFrame, sort_col: str) -> AppendLog:
    stage = StreamDeduplicator(
        stream,
        "order_id",
        sort_col,
        new_scratch_path(stream.sparkSession, "first-arrivals"),
    )
    stage.catch_up()
    return stage.rows
