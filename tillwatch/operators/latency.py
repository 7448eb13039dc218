"""Screening latency, measured from when an order is enqueued to each verdict for its id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.json_objects import extract_json_fields
from tillwatch.functions.times import (
    MICROS,
    MINUTE,
    micros_between,
    add_seconds,
    utc_floor,
)
from tillwatch.schemas import LONG, TEXT, build_schema
from tillwatch.skew.hot_keys import HotKeys, salted_join

LATENCY = build_schema(
    seq=LONG, message_id=LONG, order_id=TEXT, status=TEXT, latency_micros=LONG
)
MAX_LATENCY_SECONDS = 10 * MINUTE


def sent_verdicts(messages: DataFrame) -> DataFrame:
    """Parse verdict messages, keeping those that have an order id and a status."""
    parsed = extract_json_fields(
        messages, F.col("msg_value"), strings=["order_id", "status"]
    )
    return parsed.select("message_id", "sent_at", "order_id", "status").dropna()


def join_orders_to_verdicts(
    orders: DataFrame, verdicts: DataFrame, within_seconds: int = MAX_LATENCY_SECONDS
) -> DataFrame:
    """Join each order to every verdict for its id sent at most ``within_seconds`` after the order was queued.

    The join key includes a time bucket of that length. This spreads a frequently reused id across tasks
    and compares its orders only with verdicts in the same or the next bucket. Orders or verdicts that
    are skewed within a single bucket are salted across all tasks.
    """
    sent_bucket = utc_floor("sent_at", within_seconds)
    verdicts = verdicts.withColumn(
        "period",
        F.explode(F.array(sent_bucket, add_seconds(sent_bucket, -within_seconds))),
    )
    bucketed_orders = orders.withColumn(
        "period", utc_floor("queued_at", within_seconds)
    )
    join_keys = ["order_id", "period"]
    hot_keys = HotKeys(verdicts, join_keys)
    joined = salted_join(
        bucketed_orders.where(~hot_keys.is_hot),
        verdicts.where(~hot_keys.is_hot),
        join_keys,
        spread_by="seq",
    )
    if hot_keys.sizes:
        hot_verdicts = verdicts.where(hot_keys.is_hot)
        hot_orders = bucketed_orders.where(hot_keys.is_hot)
        joined = joined.unionByName(
            hot_keys.join(hot_verdicts, hot_orders, spread_by="message_id")
        )
    latency = micros_between("queued_at", "sent_at")
    return joined.where(latency.between(0, within_seconds * MICROS)).withColumn(
        "latency_micros", latency
    )
