"""Fraud screening rules, in priority order: risk country, velocity limit, optional price ceiling.

Input orders must have an ``is_risk`` column (see ``risk``). All input columns are shuffled and passed
through, so prune unused columns first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import sum_where
from tillwatch.functions.times import MINUTE, utc_floor
from tillwatch.schemas import (
    APPROVED,
    BLOCKED,
    HIGH_VELOCITY,
    OK,
    RISK_COUNTRY,
    SUSPICIOUS_PRICE,
)
from tillwatch.skew.anchored_windows import WindowRule, with_anchored_windows
from tillwatch.skew.ordered_groups import PrecedingAggregate, OrderedGroups
from tillwatch.skew.versions import latest_per_key

PLACEMENT_SORT_KEYS = ("ordered_at", "seq")


@dataclass(frozen=True)
class Rules:
    """Screening thresholds: an account may place ``order_limit`` orders within ``window_seconds`` of the first."""

    order_limit: int = 3
    window_seconds: int = 60
    price_ceiling: float | None = None

    def __post_init__(self):
        if self.order_limit < 1 or self.window_seconds <= 0:
            raise ValueError("The order limit and the window length must be positive.")


def with_verdict(
    orders: DataFrame, rules: Rules = Rules(), position_col: str = "place"
) -> DataFrame:
    """Add ``status`` and ``reason`` columns. The first matching rule determines the reason."""
    reason = F.when(F.col("is_risk"), RISK_COUNTRY).when(
        F.col(position_col) > rules.order_limit, HIGH_VELOCITY
    )
    if rules.price_ceiling is not None:
        reason = reason.when(F.col("amount") > rules.price_ceiling, SUSPICIOUS_PRICE)
    status = F.when(reason.isNull(), APPROVED).otherwise(BLOCKED)
    return orders.withColumns({"status": status, "reason": reason.otherwise(OK)})


def null_if_risky(time_col: str) -> Column:
    """Return ``time_col``, or null for risk-country orders so they do not count toward the velocity limit."""
    return F.when(~F.col("is_risk"), F.col(time_col))


def classify(flagged_orders: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Classify an order history, adding the verdict and its velocity window columns (``opened_at``, ``place``)."""
    return classify_accounts(
        OrderedGroups.of(flagged_orders, ["user_id"], PLACEMENT_SORT_KEYS), rules
    )


def classify_accounts(
    account_groups: OrderedGroups, rules: Rules = Rules()
) -> DataFrame:
    """Classify orders that are already grouped by account and sorted in placement order. See ``classify``."""
    window_rule = WindowRule(
        null_if_risky("ordered_at"), rules.window_seconds, in_order=True
    )
    return with_verdict(with_anchored_windows(account_groups, window_rule), rules)


def final_verdicts(flagged_orders: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Classify all orders, then deduplicate to the latest row per order ID, as the order table does."""
    return latest_per_key(
        classify(flagged_orders, rules).drop("opened_at", "place"),
        ["order_id"],
        ["seq"],
    )


def classify_by_calendar_minute(
    flagged_orders: DataFrame, order_limit: int = Rules.order_limit
) -> DataFrame:
    """Classify orders using tumbling UTC-minute windows. ``place_in_minute`` is null for risk-country orders."""
    is_allowed = ~F.col("is_risk")
    orders = flagged_orders.withColumn("minute_start", utc_floor("ordered_at", MINUTE))
    minute_groups = OrderedGroups.of(
        orders, ["user_id", "minute_start"], PLACEMENT_SORT_KEYS
    )
    running_counts = minute_groups.before_each_row(
        earlier=PrecedingAggregate.sum(is_allowed.cast("int"))
    )
    ranked = running_counts.withColumn(
        "place_in_minute", F.when(is_allowed, F.col("earlier") + 1)
    ).drop("earlier")
    return with_verdict(ranked, Rules(order_limit), "place_in_minute")


def purchase_windows(allowed_orders: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Aggregate approved and blocked orders per account and velocity window."""
    orders = allowed_orders.select("user_id", "amount", *PLACEMENT_SORT_KEYS)
    account_groups = OrderedGroups.of(orders, ["user_id"], PLACEMENT_SORT_KEYS)
    windowed = with_anchored_windows(
        account_groups, WindowRule("ordered_at", rules.window_seconds, in_order=True)
    )
    is_blocked = F.col("place") > rules.order_limit
    windows = windowed.groupBy("user_id", "opened_at").agg(
        F.max(F.when(F.col("place") == 1, F.col("seq"))).alias("opening_seq"),
        F.max("ordered_at").alias("last_order_at"),
        F.count_if(~is_blocked).alias("approved_orders"),
        F.count_if(is_blocked).alias("blocked_orders"),
        sum_where(is_blocked).alias("blocked_amount"),
    )
    # An account's windows never overlap, so the time span bounds the partition size even for hot keys.
    window_no = F.row_number().over(Window.partitionBy("user_id").orderBy("opened_at"))
    return windows.withColumn("window_no", window_no.cast("long"))


def revenue_by_verdict(verdicts: DataFrame) -> DataFrame:
    """Aggregate order counts, approved revenue, and risk- and velocity-blocked amounts per country."""
    reason = F.col("reason")
    return verdicts.groupBy("country_code").agg(
        F.count("*").alias("total_orders"),
        F.count_if(reason == OK).alias("approved_orders"),
        sum_where(reason == OK).alias("total_revenue"),
        sum_where(reason == RISK_COUNTRY).alias("risk_blocked_amount"),
        sum_where(reason == HIGH_VELOCITY).alias("velocity_blocked_amount"),
    )
