"""Join the order stream to the verdict stream, allowing unbounded lateness on either side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import add_seconds
from tillwatch.operators.latency import (
    LATENCY,
    MAX_LATENCY_SECONDS,
    join_orders_to_verdicts,
    sent_verdicts,
)
from tillwatch.schemas import BOOLEAN, LONG, TEXT, TIME, build_schema
from tillwatch.skew.hot_keys import salted_join, materialize_unless_small
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.logs import AppendLog
from tillwatch.streaming.stage import Stage

# ``number`` and ``time`` hold an order's ``seq`` and ``queued_at``, or a verdict's ``message_id`` and ``sent_at``.
ARRIVAL = build_schema(
    is_verdict=BOOLEAN, number=LONG, time=TIME, order_id=TEXT, status=TEXT
)


class LatencyMonitor(Stage):
    """Appends each matched order and verdict to ``pairs`` in the micro-batch where the second of them arrives.

    A stream-stream join could not evict state without losing late matches. Events are stored in a table
    instead, and each batch reads only the time range that it could match.
    """

    def __init__(
        self,
        orders: DataFrame,
        messages: DataFrame,
        path: str,
        within_seconds: int = MAX_LATENCY_SECONDS,
    ):
        order_events = orders.select(
            F.lit(False), "seq", "queued_at", "order_id", F.lit(None)
        )
        verdict_events = sent_verdicts(messages).select(
            F.lit(True), "message_id", "sent_at", "order_id", "status"
        )
        super().__init__(
            order_events.union(verdict_events).toDF(*ARRIVAL.names),
            f"{path}/checkpoint",
        )
        self._within_seconds = within_seconds
        self._arrivals = KeyedTable(
            orders.sparkSession,
            f"{path}/arrivals",
            ARRIVAL,
            ["time", "is_verdict", "number"],
        )
        self.pairs = AppendLog(orders.sparkSession, f"{path}/pairs", LATENCY)

    def process(self, batch: DataFrame, label: str) -> None:
        self._arrivals.add(batch, label)
        if not self.pairs.has(label):
            self.pairs.append(self._new_pairs(*self._arrivals.split_off(label)), label)
        self._arrivals.tidy()

    def _new_pairs(self, new_events: DataFrame, prior_events: DataFrame) -> DataFrame:
        lower_bound = new_events.select(
            add_seconds(F.min("time"), -self._within_seconds)
        ).scalar()
        recent = prior_events.where(F.col("time") >= lower_bound)
        order_ids = new_events.select("order_id").distinct()
        candidates = materialize_unless_small(
            salted_join(
                recent, order_ids, ["order_id"], spread_by="number", how="left_semi"
            )
        )
        new_orders, prior_orders = (
            df.where(~F.col("is_verdict"))
            .select("number", "time", "order_id")
            .toDF("seq", "queued_at", "order_id")
            for df in (new_events, candidates)
        )
        verdicts = materialize_unless_small(
            new_events.withColumn("is_new", F.lit(True))
            .unionByName(candidates.withColumn("is_new", F.lit(False)))
            .where("is_verdict")
            .groupBy(
                F.col("number").alias("message_id"),
                F.col("time").alias("sent_at"),
                "order_id",
                "status",
            )
            .agg(F.bool_and("is_new").alias("is_first_delivery"))
        )
        late_pairs = join_orders_to_verdicts(
            prior_orders, verdicts.where("is_first_delivery"), self._within_seconds
        )
        return join_orders_to_verdicts(
            new_orders, verdicts, self._within_seconds
        ).unionByName(late_pairs)
