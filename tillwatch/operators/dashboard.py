"""Dashboard queries for KPIs, panels and filters."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import labels
from tillwatch.functions.labels import amount_band, threshold_colour, label
from tillwatch.functions.money import total
from tillwatch.operators.few_rows import with_global_aggregate
from tillwatch.operators.revenue import with_decision_time
from tillwatch.operators.snapshots import TALLY_KEYS, entry_item, sales_tally
from tillwatch.schemas import (
    APPROVED,
    BY_COUNTRY,
    BY_PRODUCT,
    BY_STATUS,
    RECENT_ORDERS,
    STORED_ORDER,
)

ALL = "All"

# Options for the time range filter.
TIME_RANGES = {
    "5m": timedelta(minutes=5),
    "15m": timedelta(minutes=15),
    "1h": timedelta(hours=1),
    "6h": timedelta(hours=6),
    "12h": timedelta(hours=12),
    "24h": timedelta(hours=24),
    "2d": timedelta(days=2),
    "7d": timedelta(days=7),
}

# The columns that each snapshot's panel shows, with their headings.
PANEL_HEADINGS = {
    BY_COUNTRY: {"country_code": "País", "total_revenue": "Revenue"},
    BY_STATUS: {"status": "Estado", "total_orders": "Total Órdenes"},
    BY_PRODUCT: {"product": "Producto", "total_revenue": "Revenue"},
    RECENT_ORDERS: {
        "timestamp_text": "Fecha/Hora",
        "order_id": "ID Pedido",
        "user_id": "ID Usuario",
        "country_code": "País",
        "product": "Producto",
        "amount": "Monto",
        "status": "Estado",
    },
}
PANEL_LABELS = {
    BY_COUNTRY: {"country_code": labels.COUNTRY_NAMES},
    BY_STATUS: {"status": labels.CHART_STATUS_NAMES},
    RECENT_ORDERS: {"status": labels.TABLE_STATUS_NAMES},
}


def compute_kpis(entries: DataFrame) -> DataFrame:
    """Aggregate the entries of the four snapshots into one row of KPIs and their threshold colours."""
    is_country, is_product, is_status, is_recent_order = (
        F.col("snapshot_name") == name
        for name in (BY_COUNTRY, BY_PRODUCT, BY_STATUS, RECENT_ORDERS)
    )
    kpis = entries.agg(
        total(F.when(is_country, F.col("total_revenue"))).alias("total_revenue"),
        F.zeroifnull(F.sum(F.when(is_status, F.col("total_orders")))).alias(
            "total_orders"
        ),
        F.count_if(is_country).alias("countries"),
        F.count_if(is_product).alias("products"),
        F.count_if(is_recent_order).alias("recent_count"),
        F.avg(F.when(is_recent_order, F.col("amount"))).alias("average_ticket"),
    )
    return kpis.withColumns(
        {
            "revenue_colour": threshold_colour(
                F.col("total_revenue"), labels.REVENUE_THRESHOLDS
            ),
            "orders_colour": threshold_colour(
                F.col("total_orders"), labels.ORDER_COUNT_THRESHOLDS
            ),
            "ticket_colour": threshold_colour(
                F.col("average_ticket"), labels.TICKET_THRESHOLDS
            ),
        }
    )


def format_panel(entries: DataFrame, snapshot_name: str) -> DataFrame:
    """Format one snapshot for its panel by sorting the rows and applying display labels and headings."""
    sorted_entries = entries.where(F.col("snapshot_name") == snapshot_name).orderBy(
        "row_no", "status"
    )
    return sorted_entries.select(*_panel_columns(snapshot_name))


def panel_documents(entries: DataFrame) -> DataFrame:
    """Serialize each snapshot entry as a JSON object for its panel, omitting null fields."""
    name_col = F.col("snapshot_name")
    documents = (
        F.when(name_col == name, F.to_json(F.struct(*_panel_columns(name))))
        for name in PANEL_HEADINGS
    )
    return entries.select(
        name_col,
        entry_item().alias("item"),
        "row_no",
        F.coalesce(*documents).alias("document"),
    )


def _panel_columns(snapshot_name: str) -> list[Column]:
    label_maps = PANEL_LABELS.get(snapshot_name, {})
    return [
        (
            label(F.col(column), label_maps[column])
            if column in label_maps
            else F.col(column)
        ).alias(heading)
        for column, heading in PANEL_HEADINGS[snapshot_name].items()
    ]


def live_table(
    recent_orders: DataFrame, filters: Mapping[str, Sequence[object]] | None = None
) -> DataFrame:
    """Return the recent orders with status labels, amount colours and the footer's row count.

    ``filters`` maps any of the table's columns to the values to keep.
    """
    table = recent_orders.select(
        "row_no",
        *STORED_ORDER.names,
        label(F.col("status"), labels.TABLE_STATUS_NAMES).alias("status_label"),
        amount_band(F.col("amount")).alias("amount_band"),
    )
    for column, values in (filters or {}).items():
        table = table.where(
            F.col(column).isin(list(values))
            | (F.col(column).isNull() & F.lit(None in values))
        )
    return with_global_aggregate(table, "rows_shown", F.count("*"))


def filter_orders(
    orders: DataFrame,
    *,
    countries: Sequence[str] | str = ALL,
    status: str = ALL,
    time_range: str | timedelta = "1h",
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the orders that match the filters, with ``decided_at`` added. ``ALL`` disables a filter.

    The time range is inclusive and ends at ``as_of``, which defaults to now.
    """
    end = (as_of or datetime.now(UTC)).astimezone(UTC)
    start = end - (
        TIME_RANGES[time_range] if isinstance(time_range, str) else time_range
    )
    countries = [countries] if isinstance(countries, str) else list(countries)
    if ALL not in countries:
        orders = orders.where(F.col("country_code").isin(countries))
    if status != ALL:
        orders = orders.where(F.col("status") == status)
    # The raw date string is within a day of the UTC date. Unlike the exact predicate, this one is pushed down.
    start_date = (start - timedelta(days=1)).date()
    end_date = (end + timedelta(days=2)).date()
    prefiltered = orders.where(
        F.col("timestamp_text").between(start_date.isoformat(), end_date.isoformat())
    )
    return with_decision_time(prefiltered).where(
        F.col("decided_at").between(start, end)
    )


def range_totals(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute approved order counts and revenue per country for every time range option."""
    approved_orders = filter_orders(
        orders, status=APPROVED, time_range=max(TIME_RANGES.values()), as_of=as_of
    )
    sorted_ranges = sorted(TIME_RANGES, key=TIME_RANGES.get)
    age_bucket = sum(
        (F.col("decided_at") < as_of - TIME_RANGES[name]).cast("int")
        for name in sorted_ranges
    )
    bucket_totals = approved_orders.groupBy(
        "country_code", age_bucket.alias("too_short")
    ).agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    matching_ranges = F.slice(
        F.lit(sorted_ranges), F.col("too_short") + 1, len(sorted_ranges)
    )
    return (
        bucket_totals.withColumn("time_range", F.explode(matching_ranges))
        .groupBy("time_range", "country_code")
        .agg(
            F.sum("orders").alias("total_orders"),
            total("amount").alias("total_revenue"),
        )
    )


def selection_totals(orders: DataFrame) -> DataFrame:
    """Compute order counts and revenue for every combination of country, status and product, including 'All'."""
    flags = dict(zip(("all_countries", "all_statuses", "all_products"), TALLY_KEYS))
    totals = (
        sales_tally(orders)
        .cube(*TALLY_KEYS)
        .agg(
            *((F.grouping(key) == 1).alias(flag) for flag, key in flags.items()),
            F.sum("orders").alias("total_orders"),
            total("amount").alias("total_revenue"),
        )
    )
    return totals.select(*flags, *TALLY_KEYS, "total_orders", "total_revenue")
