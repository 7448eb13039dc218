"""Encode and decode orders and verdicts as queue messages: UTF-8 JSON values keyed by country.

Decoding never raises. It adds an ``error_type`` column, which is null for messages that are valid for the stage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.json_objects import (
    NULL,
    STRING,
    to_json_object,
    json_field_type,
    extract_json_fields,
)
from tillwatch.functions.times import parse_iso_timestamp, format_iso_timestamp
from tillwatch.schemas import MESSAGE, ORDER_FIELDS, ORDER_TEXT_FIELDS, UNKNOWN
from tillwatch.skew.ordered_groups import PrecedingAggregate, OrderedGroups

QUEUE_PARTITIONS = 3


def partition_of(key: Column | str, num_partitions: int = QUEUE_PARTITIONS) -> Column:
    """Return a key's queue partition from the CRC-32 of its UTF-8 bytes, which non-Spark producers can reproduce."""
    return F.pmod(F.crc32(F.encode(key, "UTF-8")), num_partitions).cast("int")


def order_json(*extra_fields: Column | str) -> Column:
    """Serialize the five order fields and any ``extra_fields`` to a JSON object, as bytes."""
    return to_json_object(*ORDER_FIELDS, *extra_fields, number="amount").cast("binary")


def verdict_json() -> Column:
    """Serialize a screened order with its ``status`` and ``reason``, using ``sent_at`` as its ``timestamp``."""
    return order_json(
        "status", "reason", format_iso_timestamp("sent_at").alias("timestamp")
    )


def with_message_envelope(
    orders: DataFrame, id_col: str = "message_id", sent_at_col: str = "sent_at"
) -> DataFrame:
    """Add all message columns except the value, taking the ID and send time from the given columns."""
    return orders.withColumns(
        {
            "message_id": F.col(id_col),
            "partition_no": partition_of("country_code"),
            "sent_at": F.col(sent_at_col),
            "msg_key": F.col("country_code"),
        }
    )


def encode_orders(orders: DataFrame, id_col: str, sent_at_col: str) -> DataFrame:
    """Encode each order as a message, taking the ID and send time from the given columns."""
    return (
        with_message_envelope(orders, id_col, sent_at_col)
        .withColumn("msg_value", order_json())
        .select(*MESSAGE.names)
    )


def with_positions(messages: DataFrame) -> DataFrame:
    """Add ``msg_offset`` (0-based per partition) and ``key_position`` (1-based per key).

    Each key belongs to a single partition, so both columns share one shuffle.
    """
    partitions = OrderedGroups.of(
        messages, ["partition_no"], ["message_id"]
    ).with_earlier(msg_offset=PrecedingAggregate.count())
    return partitions.grouped_by("partition_no", "msg_key").numbered("key_position")


def decode_orders(messages: DataFrame) -> DataFrame:
    """Decode orders for screening, which requires all four text fields to be strings and the amount to be numeric."""
    orders = extract_json_fields(
        messages, F.col("msg_value"), strings=ORDER_TEXT_FIELDS, amounts=["amount"]
    )
    error_type = (
        _envelope_error()
        .when(
            json_field_type("order_id").isNull()
            | (json_field_type("order_id") == NULL),
            "no_order_id",
        )
        .when(
            F.col("amount").isNull() | (json_field_type("amount") == STRING),
            "bad_amount",
        )
        .when(F.greatest(*map(F.isnull, ORDER_TEXT_FIELDS)), "bad_field")
    )
    return orders.withColumn("error_type", error_type).drop("kinds", "is_object")


def decode_verdicts(messages: DataFrame) -> DataFrame:
    """Decode verdicts for storage. Only the order ID is required; other missing fields get defaults."""
    text_fields = (*ORDER_TEXT_FIELDS, "status", "reason", "timestamp")
    verdicts = extract_json_fields(
        messages, F.col("msg_value"), amounts=["amount"], as_text=text_fields
    ).withColumns(
        {
            "amount": F.when(json_field_type("amount").isNull(), 0.0).otherwise(
                F.col("amount")
            ),
            "timestamp_text": F.coalesce("timestamp", format_iso_timestamp("sent_at")),
        }
    )
    error_type = (
        _envelope_error()
        .when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("amount").isNull(), "bad_amount")
    )
    filled = verdicts.fillna(
        {"user_id": "", "country_code": "", "product": "", "status": UNKNOWN}
    )
    return filled.withColumn("error_type", error_type).drop(
        "kinds", "is_object", "timestamp"
    )


def _envelope_error() -> Column:
    value = F.col("msg_value")
    error_type = (
        F.when(value.isNull() | (F.length(value) == 0), "empty")
        .when(~F.is_valid_utf8(value.cast("string")), "not_utf8")
        .otherwise("not_object")
    )
    return F.when(~F.col("is_object"), error_type)


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that decoded without an error."""
    return decoded.where(F.col("error_type").isNull()).drop("error_type", "msg_value")


def verdict_log(messages: DataFrame) -> DataFrame:
    """Decode and deduplicate valid verdicts, adding ``decided_at`` (null if the timestamp cannot be parsed)."""
    verdicts = filter_valid_messages(decode_verdicts(messages))
    deduplicated = verdicts.select(
        "message_id", *ORDER_FIELDS, "status", "reason", "timestamp_text"
    ).distinct()
    return deduplicated.withColumn(
        "decided_at", parse_iso_timestamp(F.col("timestamp_text"))
    )
