"""Order velocity per account: trailing window counts, burst sessionization and risk profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import sum_where
from tillwatch.functions.times import MICROS, MINUTE, micros_between, utc_floor
from tillwatch.operators.screening import PLACEMENT_SORT_KEYS, Rules, classify_accounts
from tillwatch.schemas import (
    DOUBLE,
    HIGH_VELOCITY,
    LONG,
    OK,
    RISK_COUNTRY,
    TEXT,
    TIME,
    build_schema,
)
from tillwatch.skew.hot_keys import HotKeys
from tillwatch.skew.ordered_groups import PrecedingAggregate, OrderedGroups

BURST = build_schema(
    user_id=TEXT, started_at=TIME, ended_at=TIME, total_orders=LONG, total_amount=DOUBLE
)

_MICROS = "_micros"
_STEP = "_step"


def with_velocity(orders: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Add ``pace``: the number of the account's preceding orders placed less than ``window_seconds`` earlier."""
    return (
        group_accounts_with_velocity(orders, window_seconds)
        .frame()
        .drop(_MICROS, _STEP)
    )


def group_accounts_with_velocity(
    orders: DataFrame, window_seconds: int = MINUTE, **aggregates: PrecedingAggregate
) -> OrderedGroups:
    """Return orders with their ``pace``, grouped by account and sorted by placement, for downstream steps.

    ``pace`` is the number of preceding orders minus the number that have expired. Both are running totals,
    which take linear time where a sliding frame would be quadratic. Hot accounts are split into slices and
    an order may expire in a later slice, so each of their orders gets a marker row at its expiry time.

    Additional ``aggregates`` can share the pass. They must ignore markers, which carry only ``user_id`` and ``seq``.
    """
    hot_keys = HotKeys(orders, ["user_id"])
    window_micros = window_seconds * MICROS
    events = _with_expiry_markers(orders, hot_keys.is_hot, window_micros)
    timeline = OrderedGroups.of(events, ["user_id"], [_MICROS, _STEP, "seq"], hot_keys)
    accounts = timeline.with_earlier(
        pace=PrecedingAggregate.sum(_STEP), **aggregates
    ).where(F.col(_STEP) == 1)
    expired_frame = (
        accounts.in_slice()
        .orderBy(_MICROS)
        .rangeBetween(Window.unboundedPreceding, -window_micros)
    )
    expired_count = F.when(hot_keys.is_hot, 0).otherwise(
        F.count("*").over(expired_frame)
    )
    return accounts.with_rows(
        accounts.rows.withColumn("pace", F.col("pace") - expired_count)
    )


def _with_expiry_markers(
    orders: DataFrame, needs_marker: Column, window_micros: int
) -> DataFrame:
    """Emit a +1 event for each order and, where ``needs_marker`` holds, a -1 marker without payload at its expiry."""
    is_order = F.col(_STEP) == 1
    events = orders.withColumn(
        _STEP, F.explode(F.when(needs_marker, F.lit([1, -1])).otherwise(F.lit([1])))
    )
    payload = {
        name: F.when(is_order, F.col(name))
        for name in orders.columns
        if name not in ("user_id", "seq")
    }
    return events.withColumns(
        payload
        | {
            _MICROS: F.unix_micros("ordered_at")
            + F.when(is_order, 0).otherwise(window_micros)
        }
    )


def aggregate_partial_bursts(orders: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Pre-aggregate orders per account and tumbling window of ``gap_seconds``, which cannot span two bursts."""
    partial_bursts = orders.groupBy(
        "user_id", utc_floor("ordered_at", gap_seconds)
    ).agg(
        F.min("ordered_at").alias("started_at"),
        F.max("ordered_at").alias("ended_at"),
        F.count("*").alias("total_orders"),
        F.sum("amount").alias("total_amount"),
    )
    return partial_bursts.select(*BURST.names)


def with_burst_start(partial_bursts: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Add ``burst_start``, shared by partial bursts that overlap or are less than ``gap_seconds`` apart.

    The number of partial bursts per account is bounded by the time range, regardless of order volume.
    """
    account_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_burst = (
        micros_between(max_previous_end, "started_at") < gap_seconds * MICROS
    )
    marked = partial_bursts.withColumn(
        "burst_start", F.when(continues_burst, None).otherwise(F.col("started_at"))
    )
    return marked.withColumn("burst_start", F.max("burst_start").over(account_window))


def merge_bursts(partial_bursts: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Merge partial bursts, and any previously computed bursts, into sessions at least ``gap_seconds`` apart."""
    bursts = with_burst_start(partial_bursts, gap_seconds).groupBy(
        "user_id", F.col("burst_start").alias("started_at")
    )
    return bursts.agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_amount").alias("total_amount"),
    )


def risk_profiles(flagged_orders: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Summarize each account's orders, blocks by rule, distinct countries, approved spend and peak velocity."""
    orders = flagged_orders.select(
        "user_id", "country_code", "amount", "is_risk", *PLACEMENT_SORT_KEYS
    )
    reason = F.col("reason")
    return (
        classify_accounts(
            group_accounts_with_velocity(orders, rules.window_seconds), rules
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(reason == RISK_COUNTRY).alias("risk_blocked"),
            F.count_if(reason == HIGH_VELOCITY).alias("velocity_blocked"),
            F.count_distinct("country_code").alias("countries"),
            sum_where(reason == OK).alias("approved_amount"),
            (F.max("pace") + 1).alias("peak_orders"),
            F.max("ordered_at").alias("last_order_at"),
        )
    )
