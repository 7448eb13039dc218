"""Ingestion jobs that validate requests, publish to queues and quarantine malformed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.messages import (
    decode_orders,
    decode_verdicts,
    encode_orders,
    verdict_log,
    with_positions,
)
from tillwatch.operators.validation import validate_orders, field_errors
from tillwatch.runtime.workspace import new_scratch_path
from tillwatch.schemas import FIELD_ERROR, LONG, MESSAGE, build_schema
from tillwatch.sources.logs import AppendLog, Quarantine, FileQueue
from tillwatch.sources.shop import ORDER_TOPIC
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.sources.topics import OrderTopic, ReplayArchive
from tillwatch.streaming import drain, worker
from tillwatch.streaming.intake import Gateway, Intake


def order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw requests, enqueue accepted orders keyed by country, and return a response for each request."""
    scratch_dir = new_scratch_path(spark, "intake")
    gateway = Gateway(
        FileQueue(spark, f"{scratch_dir}/order_queue"), f"{scratch_dir}/rejects"
    )
    gateway.admit(read_table(spark, data_dir, "order_requests"))
    return gateway.answers()


def intake_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client-facing validation errors for each rejected request, one row per invalid field."""
    validated = validate_orders(read_table(spark, data_dir, "order_requests"))
    return field_errors(validated).select("request_id", *FIELD_ERROR.names)


def order_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order history to a partitioned message log with contiguous offsets, and read it back."""
    messages = encode_orders(
        read_table(spark, data_dir, "order_events"), "seq", "queued_at"
    )
    schema = build_schema(MESSAGE, msg_offset=LONG, key_position=LONG)
    log = AppendLog(
        spark,
        new_scratch_path(spark, "order-log"),
        schema,
        partition_by=["partition_no"],
    )
    log.append(
        with_positions(messages).sortWithinPartitions("partition_no", "message_id")
    )
    return log.read().select(
        F.col("message_id").alias("seq"),
        "msg_key",
        F.col("msg_value").cast("string"),
        "partition_no",
        "msg_offset",
        "key_position",
    )


def order_delivery_report(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream accepted requests to a pre-populated order topic and report each message's partition and offset."""
    scratch_dir = new_scratch_path(spark, "delivery")
    topic = OrderTopic(spark, f"{scratch_dir}/topic", ORDER_TOPIC)
    topic.set_up(read_table(spark, data_dir, "order_messages"))
    requests = stream_table(spark, data_dir, "order_requests", max_files)
    Intake(
        requests, Gateway(topic, f"{scratch_dir}/rejects"), f"{scratch_dir}/checkpoint"
    ).catch_up()
    return topic.receipts.read().withColumnRenamed("message_id", "request_id")


def country_order_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both queues for replay in send order per country, and report which messages arrived out of order."""
    archive = ReplayArchive(spark, new_scratch_path(spark, "replay"))
    for queue_name in ("order_messages", "verdict_messages"):
        archive.add_queue(queue_name, read_table(spark, data_dir, queue_name))
    return archive.read().select(
        "queue_name",
        "message_id",
        "msg_key",
        "sent_at",
        "arrival_position",
        "restored_position",
        "behind_micros",
    )


def verdict_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode verdict messages into typed rows that include the reason and a parsed timestamp."""
    return verdict_log(read_table(spark, data_dir, "verdict_messages"))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages from both queues for later repair, and return the quarantined records."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.keep_new(
        decode_orders(read_table(spark, data_dir, "order_messages")), worker.STAGE_NAME
    )
    quarantine.keep_new(
        decode_verdicts(read_table(spark, data_dir, "verdict_messages")),
        drain.STAGE_NAME,
    )
    value_bytes = F.zeroifnull(F.length("msg_value")).cast("long").alias("value_bytes")
    return quarantine.read().select(
        "stage", "message_id", "error_type", "sent_at", value_bytes
    )
