"""Jobs that feed the live dashboard."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.dashboard import (
    compute_kpis,
    live_table,
    panel_documents,
    range_totals,
    filter_orders,
    selection_totals,
)
from tillwatch.operators.snapshots import entry_item, recent_entries, snapshot_entries
from tillwatch.runtime.workspace import new_scratch_path
from tillwatch.schemas import APPROVED, BY_STATUS
from tillwatch.sources.replaced_table import SnapshotStore
from tillwatch.sources.tables import read_table
from tillwatch.streaming.refresh import SnapshotRefresher

# Default as-of timestamp for the saved dashboard view.
SAVED_VIEW_TIME = datetime(2026, 3, 24, 21, tzinfo=UTC)


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four snapshots from the order table and return the published entries."""
    snapshot_store = SnapshotStore(spark, new_scratch_path(spark, "snapshots"))
    SnapshotRefresher(
        lambda: read_table(spark, data_dir, "stored_orders"), snapshot_store
    ).refresh()
    return snapshot_store.read().select(
        "snapshot_name",
        entry_item().alias("item"),
        "row_no",
        F.coalesce("total_revenue", "amount").alias("amount"),
        F.when(F.col("snapshot_name") == BY_STATUS, F.col("total_orders")).alias(
            "total_orders"
        ),
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs and their threshold colours."""
    return compute_kpis(
        snapshot_entries(read_table(spark, data_dir, "stored_orders"), numbered=False)
    )


def dashboard_panel_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each panel's rows as JSON objects for the front end."""
    return panel_documents(
        snapshot_entries(read_table(spark, data_dir, "stored_orders"))
    )


def recent_orders_panel(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, Sequence[object]] | None = None,
) -> DataFrame:
    """Return the ten most recent orders formatted for the live table, with optional column filters."""
    return live_table(
        recent_entries(read_table(spark, data_dir, "stored_orders")), filters
    )


def dashboard_filtered_orders(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] | str = ("BR", "MX", "US"),
    status: str = APPROVED,
    time_range: str = "1h",
    as_of: datetime = SAVED_VIEW_TIME,
) -> DataFrame:
    """Return the orders matching the country, status and time range filters. ``"All"`` disables a filter."""
    orders = read_table(spark, data_dir, "stored_orders")
    filtered_orders = filter_orders(
        orders, countries=countries, status=status, time_range=time_range, as_of=as_of
    )
    return filtered_orders.drop("timestamp_text")


def revenue_by_time_range(
    spark: SparkSession, data_dir: str, as_of: datetime = SAVED_VIEW_TIME
) -> DataFrame:
    """Compute approved revenue per country for each dashboard time range."""
    return range_totals(read_table(spark, data_dir, "stored_orders"), as_of)


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute totals for every combination of the country, status and product filters."""
    return selection_totals(read_table(spark, data_dir, "stored_orders"))
