"""Sales metrics computed from the order table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.evaluation import pushdown_barrier
from tillwatch.functions.labels import CHART_STATUS_NAMES, amount_band, label, zone
from tillwatch.functions.money import is_finite, round_to_cents, total, sum_where
from tillwatch.functions.times import HOUR, parse_iso_timestamp, utc_date, utc_floor
from tillwatch.operators.few_rows import top_n_rows
from tillwatch.schemas import APPROVED, BLOCKED
from tillwatch.skew.hot_keys import materialize_unless_small
from tillwatch.skew.ordered_groups import OrderedGroups


def approved(orders: DataFrame) -> DataFrame:
    """Return the approved orders, which count as revenue."""
    return orders.where(F.col("status") == APPROVED)


def with_decision_time(orders: DataFrame) -> DataFrame:
    """Parse ``timestamp_text`` into ``decided_at``, dropping orders whose timestamp cannot be parsed."""
    parsed = orders.withColumn(
        "decided_at", pushdown_barrier(parse_iso_timestamp(F.col("timestamp_text")))
    )
    return parsed.where(F.col("decided_at").isNotNull())


def revenue_by(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``total_orders`` and ``total_revenue`` per group."""
    return orders.groupBy(*keys).agg(
        F.count("*").alias("total_orders"), total("amount").alias("total_revenue")
    )


def revenue_sort_key(item_col: Column | str) -> Column:
    """Build an ascending sort key that orders by revenue descending, with NaN first and nulls last.

    Ties are broken by ``item_col``, with nulls last.
    """
    revenue = F.col("total_revenue")
    return F.struct(
        revenue.isNull(), ~F.isnan(revenue), -revenue, F.isnull(item_col), item_col
    )


def with_revenue_rank(
    totals: DataFrame, item_col: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``revenue_rank`` to every row of ``totals``. Scales to any number of items."""
    keyed = materialize_unless_small(
        totals.withColumn("standing", revenue_sort_key(item_col))
    )
    return (
        OrderedGroups.of(keyed, within, ["standing"])
        .numbered("revenue_rank")
        .drop("standing")
    )


def best(
    totals: DataFrame, item_col: str, n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` items by revenue, with their rank. Each task emits only its local top ``n``."""
    if not within:
        return top_n_rows(totals, revenue_sort_key(item_col), n, "revenue_rank")
    rank = F.row_number().over(
        Window.partitionBy(*within).orderBy(revenue_sort_key(item_col))
    )
    top_items = totals.withColumn("revenue_rank", rank).where(
        F.col("revenue_rank") <= n
    )
    return top_items.withColumn("revenue_rank", F.col("revenue_rank").cast("long"))


def status_shares(orders: DataFrame) -> DataFrame:
    """Count orders per status, adding the status label and its percentage of all orders."""
    counts = orders.groupBy("status").agg(F.count("*").alias("total_orders"))
    grand_total = counts.select(F.sum("total_orders")).scalar()
    return counts.select(
        "status",
        label(F.col("status"), CHART_STATUS_NAMES).alias("status_label"),
        "total_orders",
        (100 * F.col("total_orders") / grand_total).alias("share_percent"),
    )


def zone_band_totals(orders: DataFrame) -> DataFrame:
    """Compute total orders, blocked orders and approved revenue per sales zone and price band."""
    status = F.col("status")
    return orders.groupBy(
        zone(F.col("country_code")).alias("zone_name"),
        F.coalesce(amount_band(F.col("amount")), F.lit("none")).alias("amount_band"),
    ).agg(
        F.count("*").alias("total_orders"),
        F.count_if(status == BLOCKED).alias("blocked_orders"),
        sum_where((status == APPROVED) & is_finite("amount")).alias("approved_revenue"),
    )


def running_revenue(orders: DataFrame) -> DataFrame:
    """Compute daily and cumulative approved revenue per country and UTC day."""
    daily = (
        with_decision_time(approved(orders))
        .groupBy("country_code", utc_date("decided_at").alias("order_day"))
        .agg(
            F.count("*").alias("total_orders"),
            F.sum(F.when(is_finite("amount"), F.col("amount")).otherwise(0.0)).alias(
                "day_revenue"
            ),
        )
    )
    running_total = F.sum("day_revenue").over(
        Window.partitionBy("country_code").orderBy("order_day")
    )
    return daily.withColumns(
        {
            "day_revenue": round_to_cents("day_revenue"),
            "running_revenue": round_to_cents(running_total),
        }
    )


def hourly_block_rates(orders: DataFrame) -> DataFrame:
    """Compute the block rate among approved and blocked orders, per country and UTC hour."""
    is_blocked = F.col("status") == BLOCKED
    approved_count = F.count_if(F.col("status") == APPROVED)
    blocked_count = F.count_if(is_blocked)
    return (
        with_decision_time(orders)
        .groupBy("country_code", utc_floor("decided_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("total_orders"),
            approved_count.alias("approved_orders"),
            blocked_count.alias("blocked_orders"),
            F.try_divide(blocked_count, approved_count + blocked_count).alias(
                "block_rate"
            ),
            sum_where(is_blocked & is_finite("amount")).alias("blocked_amount"),
        )
    )
