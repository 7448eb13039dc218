"""Streaming metrics that include late data regardless of how late it arrives.

Spark's stateful operators can only bound their state by dropping late rows. These stages store state in keyed tables
instead, and each batch reads only the state it affects, so history uses storage rather than executor memory.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.json_objects import extract_json_fields
from tillwatch.functions.money import is_finite, round_to_cents
from tillwatch.functions.times import HOUR, MICROS, MINUTE, micros_between, utc_floor
from tillwatch.operators.revenue import approved
from tillwatch.runtime.workspace import materialize
from tillwatch.schemas import DOUBLE
from tillwatch.skew.versions import earliest_per_key
from tillwatch.sources.keyed_table import BUCKET, KeyedTable
from tillwatch.sources.logs import AppendLog
from tillwatch.streaming.stage import Stage


class StreamDeduplicator(Stage):
    """Deduplicates a stream by ``key`` and appends the result to the ``rows`` log.

    Keeps the row with the lowest ``order`` from the first batch that contains the key. Only keys are stored as state.
    Duplicates within a batch are reduced before the shuffle, regardless of how many there are.
    """

    def __init__(self, stream: DataFrame, key: str, order: str, path: str):
        super().__init__(stream, f"{path}/checkpoint")
        self._key, self._order = key, order
        self.rows = AppendLog(stream.sparkSession, f"{path}/rows", stream.schema)
        self.seen = KeyedTable(
            stream.sparkSession, f"{path}/seen", stream.select(key).schema, [key]
        )

    def process(self, batch: DataFrame, label: str) -> None:
        if not self.rows.has(label):
            deduplicated = earliest_per_key(batch, [self._key], [self._order])
            if self.seen.exists():
                deduplicated = materialize(deduplicated)
                deduplicated = deduplicated.join(
                    self.seen.read_few(deduplicated), self._key, "left_anti"
                )
            self.rows.append(deduplicated, label)
        self.seen.upsert(self.rows.read(label), label)


class RunningTotals(Stage):
    """Maintains running ``aggregates`` of a stream, grouped by ``keys``. The first key must be a time column.

    Each aggregate function must give the same result when reapplied to its partial results, as sum, min and max do.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, Callable[[str], Column]],
        path: str,
    ):
        super().__init__(stream, f"{path}/checkpoint")
        self._keys, self._aggregates = keys, aggregates
        self._table = KeyedTable(
            stream.sparkSession, f"{path}/totals", stream.schema, keys
        )

    def process(self, batch: DataFrame, label: str) -> None:
        if not self._table.has(label):
            totals = self._totals(batch)
            if self._table.exists():
                batch_totals = materialize(totals)
                time_col = self._keys[0]
                stored_totals = self._table.read_for(
                    batch_totals,
                    F.col(time_col) >= batch_totals.select(F.min(time_col)).scalar(),
                )
                totals = self._totals(stored_totals.unionByName(batch_totals))
            self._table.upsert(totals, label)

    def read(self) -> DataFrame:
        """Return the current totals. Amounts are rounded on read so that batch boundaries do not affect them."""
        rounded_cols = {
            field.name: round_to_cents(field.name)
            for field in self._table.schema
            if field.dataType == DOUBLE
        }
        return self._table.read().drop(BUCKET).withColumns(rounded_cols)

    def _totals(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self._aggregates.items())
        )


def track_minute_traffic(
    orders: DataFrame, path: str, late_after_seconds: int = MINUTE
) -> RunningTotals:
    """Build a stage that tracks order counts, amounts and late arrivals per country and minute of ``ordered_at``."""
    delay = micros_between("ordered_at", "queued_at")
    metrics = orders.select(
        "country_code",
        utc_floor("ordered_at", MINUTE).alias("minute_start"),
        F.lit(1).cast("long").alias("total_orders"),
        F.col("amount").alias("total_amount"),
        (delay > late_after_seconds * MICROS).cast("long").alias("late_orders"),
        delay.alias("max_delay_micros"),
    )
    aggregates = {
        "total_orders": F.sum,
        "total_amount": F.sum,
        "late_orders": F.sum,
        "max_delay_micros": F.max,
    }
    return RunningTotals(metrics, ["minute_start", "country_code"], aggregates, path)


def filter_approved_sales(messages: DataFrame) -> DataFrame:
    """Parse verdict messages and return approved orders that have an order ID, a country and a finite amount."""
    string_cols = ["order_id", "country_code", "status"]
    verdicts = extract_json_fields(
        messages, F.col("msg_value"), strings=string_cols, amounts=["amount"]
    ).dropna(subset=string_cols)
    sales = approved(verdicts).where(is_finite("amount"))
    return sales.select("message_id", "sent_at", "order_id", "country_code", "amount")


def track_sliding_revenue(
    sales: DataFrame,
    path: str,
    window_seconds: int = HOUR,
    slide_seconds: int = 5 * MINUTE,
) -> RunningTotals:
    """Build a stage that tracks order counts and revenue per country over sliding windows of ``sent_at``."""
    metrics = sales.withColumn(
        "window",
        F.window("sent_at", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
    )
    metrics = metrics.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "country_code",
        F.lit(1).cast("long").alias("total_orders"),
        F.col("amount").alias("total_revenue"),
    )
    keys = ["window_start", "window_end", "country_code"]
    return RunningTotals(
        metrics, keys, {"total_orders": F.sum, "total_revenue": F.sum}, path
    )
