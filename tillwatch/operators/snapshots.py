"""Build the four dashboard snapshots as a single DataFrame with a ``snapshot_name`` column.

The three aggregate snapshots share a pre-aggregation by country, product and status, so they need
only one scan of the orders. ``ledger`` maintains the same pre-aggregation incrementally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import total
from tillwatch.operators.few_rows import top_n_rows
from tillwatch.operators.revenue import with_revenue_rank
from tillwatch.schemas import (
    APPROVED,
    BY_COUNTRY,
    BY_PRODUCT,
    BY_STATUS,
    RECENT_ORDERS,
    STORED_ORDER,
)
from tillwatch.skew.hot_keys import is_small

RECENT_COUNT = 10
TALLY_KEYS = ("country_code", "status", "product")


def sales_tally(orders: DataFrame) -> DataFrame:
    """Aggregate the order count and total ``amount`` by country, status and product."""
    return orders.groupBy(*TALLY_KEYS).agg(
        F.count("*").alias("orders"), F.sum("amount").alias("amount")
    )


def total_entries(tally: DataFrame) -> DataFrame:
    """Roll up the sales tally into approved revenue by country and by product, and order counts by status."""
    name = F.col("snapshot_name")
    group_keys = {
        BY_COUNTRY: "country_code",
        BY_STATUS: "status",
        BY_PRODUCT: "product",
    }
    target_snapshots = F.when(
        F.col("status") == APPROVED, F.lit(list(group_keys))
    ).otherwise(F.lit([BY_STATUS]))
    return (
        tally.withColumn("snapshot_name", F.explode(target_snapshots))
        .groupBy(
            name,
            *(
                F.when(name == snapshot, F.col(key)).alias(key)
                for snapshot, key in group_keys.items()
            )
        )
        .agg(
            F.sum("orders").alias("total_orders"),
            total(F.when(name != BY_STATUS, F.col("amount"))).alias("total_revenue"),
        )
    )


def with_row_numbers(totals: DataFrame) -> DataFrame:
    """Add ``row_no``, ranking the entries of each revenue snapshot by descending revenue."""
    ranked = with_revenue_rank(
        totals, F.coalesce(*TALLY_KEYS), within=["snapshot_name"]
    )
    row_no = F.when(F.col("snapshot_name") != BY_STATUS, F.col("revenue_rank"))
    return ranked.withColumn("row_no", row_no).drop("revenue_rank")


def recency_sort_key() -> Column:
    """Return the sort key for order recency: ``timestamp_text``, with ``order_id`` as the tiebreaker."""
    return F.struct("timestamp_text", "order_id")


def recent_entries(orders: DataFrame, limit: int = RECENT_COUNT) -> DataFrame:
    """Return the latest ``limit`` orders by ``timestamp_text``, numbered newest first."""
    candidates = _prefilter_recent_orders(orders, limit).select(*STORED_ORDER.names)
    recent_orders = top_n_rows(
        candidates, recency_sort_key(), limit, "row_no", ascending=False
    )
    return recent_orders.withColumn("snapshot_name", F.lit(RECENT_ORDERS))


def _prefilter_recent_orders(orders: DataFrame, limit: int) -> DataFrame:
    """Filter on a lower bound computed from ``timestamp_text`` alone, so the full-row scan can skip most files."""
    if is_small(orders):
        return orders
    latest_timestamps = (
        orders.select("timestamp_text").orderBy(F.desc("timestamp_text")).limit(limit)
    )
    non_null_count, lower_bound = latest_timestamps.agg(
        F.count("timestamp_text"), F.min("timestamp_text")
    ).first()
    return (
        orders.where(F.col("timestamp_text") >= lower_bound)
        if non_null_count == limit
        else orders
    )


def snapshot_entries(
    orders: DataFrame, numbered: bool = True, newest: DataFrame | None = None
) -> DataFrame:
    """Return the entries of all four snapshots. Set ``numbered=False`` to skip ranking the totals.

    Pass ``newest``, a subset that includes the most recent orders, to scan ``orders`` only once.
    """
    totals = total_entries(sales_tally(orders))
    totals = with_row_numbers(totals) if numbered else totals
    return totals.unionByName(
        recent_entries(orders if newest is None else newest), allowMissingColumns=True
    )


def entry_item() -> Column:
    """Return a snapshot entry's key: its order ID, country code, status or product."""
    return F.coalesce("order_id", *TALLY_KEYS)
