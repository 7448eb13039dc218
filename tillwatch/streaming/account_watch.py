"""Streaming stages that monitor per-account order activity.

State is stored in tables and each micro-batch runs as a regular Spark job, so a hot account's orders
are distributed across tasks. Per-key operator state would send them all to a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import round_to_cents
from tillwatch.functions.times import (
    MICROS,
    MINUTE,
    micros_between,
    add_seconds,
    utc_floor,
)
from tillwatch.operators.counters import (
    COUNTER,
    classify_from_counters,
    get_updated_counters,
    get_latest_counters,
)
from tillwatch.operators.pace import BURST, aggregate_partial_bursts, merge_bursts
from tillwatch.operators.risk import allowed_orders, with_risk_flag
from tillwatch.operators.screening import Rules
from tillwatch.schemas import APPROVED, LONG, RISK_COUNTRY, TEXT, TIME, build_schema
from tillwatch.skew.hot_keys import materialize_unless_small
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.logs import AppendLog
from tillwatch.sources.replaced_table import OverwriteTable
from tillwatch.streaming.stage import Stage

ALERT = build_schema(
    user_id=TEXT,
    minute_start=TIME,
    trigger_seq=LONG,
    trigger_order_id=TEXT,
    alerted_at=TIME,
)
MINUTE_COUNT = build_schema(user_id=TEXT, minute_start=TIME, orders=LONG)
ARRIVAL_DECISION = build_schema(
    seq=LONG,
    order_id=TEXT,
    user_id=TEXT,
    queued_at=TIME,
    opened_at=TIME,
    place=LONG,
    status=TEXT,
    reason=TEXT,
)


class LimitAlerts(Stage):
    """Emits one alert when an account exceeds the order limit in a calendar minute, however late the orders arrive."""

    def __init__(
        self,
        orders: DataFrame,
        risk_list: DataFrame,
        path: str,
        order_limit: int = Rules.order_limit,
    ):
        candidates = orders.select(
            "country_code",
            "user_id",
            utc_floor("ordered_at", MINUTE),
            "seq",
            "order_id",
            "queued_at",
        )
        super().__init__(
            candidates.toDF("country_code", *ALERT.names), f"{path}/checkpoint"
        )
        self._risk_list = risk_list
        self._order_limit = order_limit
        self._counts = KeyedTable(
            orders.sparkSession,
            f"{path}/counts",
            MINUTE_COUNT,
            ["minute_start", "user_id"],
        )
        self.alerts = AppendLog(orders.sparkSession, f"{path}/alerts", ALERT)

    def process(self, batch: DataFrame, label: str) -> None:
        keys = self._counts.keys
        threshold = self._order_limit + 1
        new_orders = allowed_orders(batch, self._risk_list)
        earliest_minute = new_orders.select(F.min("minute_start")).scalar()
        prior_counts = materialize_unless_small(
            self._counts.read_for(new_orders, F.col("minute_start") >= earliest_minute)
        )

        # Spark pushes the row number limit below the shuffle, so only a few rows are shuffled for a hot key.
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy("trigger_seq")
        )
        ranked = (
            new_orders.withColumn("turn", row_number)
            .where(F.col("turn") <= threshold)
            .join(prior_counts, keys, "left")
        )
        self.alerts.append(
            ranked.where(F.zeroifnull("orders") + F.col("turn") == threshold), label
        )

        partial_counts = new_orders.select(*keys, F.lit(1).alias("orders")).unionByName(
            prior_counts
        )
        self._counts.upsert(
            partial_counts.groupBy(*keys).agg(F.sum("orders").alias("orders")), label
        )


class BurstMonitor(Stage):
    """Sessionizes each account's orders into bursts, using an inactivity gap of ``gap_seconds``.

    A late order may extend a burst or merge two, so short bursts are retained too. A burst that is merged
    into another leaves a tombstone row with null values.
    """

    def __init__(self, orders: DataFrame, path: str, gap_seconds: int = MINUTE):
        super().__init__(
            orders.select("user_id", "ordered_at", "amount"), f"{path}/checkpoint"
        )
        self._gap_seconds = gap_seconds
        self._runs = KeyedTable(
            orders.sparkSession, f"{path}/runs", BURST, ["ended_at", "user_id"]
        )

    def bursts(self, min_orders: int = 4) -> DataFrame:
        """Return bursts with at least ``min_orders`` orders, including those still open."""
        long_bursts = self._runs.read().where(F.col("total_orders") >= min_orders)
        return long_bursts.withColumn(
            "total_amount", round_to_cents("total_amount")
        ).select(*BURST.names)

    def process(self, batch: DataFrame, label: str) -> None:
        existing = materialize_unless_small(self._runs_near(batch))
        merged = merge_bursts(
            aggregate_partial_bursts(batch, self._gap_seconds).unionByName(existing),
            self._gap_seconds,
        )
        # If a merged burst shares a key with a tombstone, its values take precedence over the nulls.
        tombstones = existing.select(*self._runs.keys)
        self._runs.upsert(
            merged.unionByName(tombstones, allowMissingColumns=True), label
        )

    def _runs_near(self, orders: DataFrame) -> DataFrame:
        """Return the stored bursts that could merge with the new orders."""
        lower_bound = add_seconds(F.min("ordered_at"), -self._gap_seconds).alias(
            "reach_from"
        )
        upper_bound = add_seconds(F.max("ordered_at"), self._gap_seconds).alias(
            "reach_until"
        )
        bursts = self._runs.read_for(
            orders, F.col("ended_at") > orders.select(lower_bound).scalar()
        )
        user_bounds = orders.groupBy("user_id").agg(lower_bound, upper_bound)
        overlaps = (F.col("ended_at") > F.col("reach_from")) & (
            F.col("started_at") < F.col("reach_until")
        )
        return bursts.join(user_bounds, "user_id").where(overlaps).select(*BURST.names)


class ExpiringRateLimiter(Stage):
    """Enforces the purchase limit by ``queued_at`` and evicts expired counters.

    Orders must arrive in ``queued_at`` order. State size is then bounded by the number of accounts in one window.
    """

    def __init__(
        self, orders: DataFrame, risk_list: DataFrame, path: str, rules: Rules = Rules()
    ):
        projected = orders.select(
            "seq", "order_id", "user_id", "country_code", "amount", "queued_at"
        )
        super().__init__(projected, f"{path}/checkpoint")
        self._risk_list = risk_list
        self._rules = rules
        self.live_counters = OverwriteTable(
            orders.sparkSession, f"{path}/live_counters", COUNTER
        )
        self.decisions = AppendLog(
            orders.sparkSession, f"{path}/decisions", ARRIVAL_DECISION
        )

    def process(self, batch: DataFrame, label: str) -> None:
        active_counters = self.live_counters.read()
        flagged = with_risk_flag(batch, self._risk_list).drop("country_code")
        classified = classify_from_counters(
            flagged,
            active_counters,
            order=["queued_at", "seq"],
            time="queued_at",
            rules=self._rules,
        )
        self.decisions.append(classified, label)

        decisions = self.decisions.read(label)
        watermark = decisions.select(F.max("queued_at")).scalar()
        is_expired = (
            micros_between("opened_at", watermark)
            >= self._rules.window_seconds * MICROS
        )
        counters = get_latest_counters(
            active_counters.unionByName(get_updated_counters(decisions))
        )
        self.live_counters.replace(counters.where(~is_expired.eqNullSafe(True)), label)

    def account_totals(self) -> DataFrame:
        """Return each account's counter and verdict totals, and whether its latest counter is still active."""
        is_approved = F.col("status") == APPROVED
        totals = (
            self.decisions.read()
            .where(F.col("reason") != RISK_COUNTRY)
            .groupBy("user_id")
            .agg(
                F.count_if(F.col("place") == 1).alias("counters_started"),
                F.count_if(is_approved).alias("approved_orders"),
                F.count_if(~is_approved).alias("blocked_orders"),
                F.max("opened_at").alias("last_started_at"),
            )
        )
        active_accounts = self.live_counters.read().select(
            "user_id", F.lit(True).alias("is_live")
        )
        return totals.join(active_accounts, "user_id", "left").fillna(
            {"is_live": False}
        )
