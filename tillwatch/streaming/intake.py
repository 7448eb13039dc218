"""Ingestion gateway that validates requests and enqueues the accepted orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.messages import (
    with_message_envelope,
    decode_orders,
    order_json,
)
from tillwatch.operators.validation import accepted, validate_orders, field_errors
from tillwatch.runtime.overlap import meanwhile
from tillwatch.runtime.workspace import saved_and_counted, temporary_steps
from tillwatch.schemas import FIELD_ERROR, ORDER_FIELDS, REQUEST, build_schema
from tillwatch.sources.logs import Delivery, AppendLog, MessageQueue
from tillwatch.streaming.stage import Stage

HTTP_ACCEPTED = 202
HTTP_UNPROCESSABLE = 422


class Gateway:
    """Publishes valid requests to ``queue`` with the request ID as message ID, and logs errors for invalid ones."""

    def __init__(self, queue: MessageQueue, rejects_path: str):
        self.queue = queue
        self.rejects = AppendLog(
            queue.spark, rejects_path, build_schema(REQUEST, FIELD_ERROR)
        )

    @temporary_steps()
    def admit(self, requests: DataFrame, label: str | None = None) -> Delivery:
        """Validate a batch of requests, publish the valid orders, and return their count per queue partition."""
        is_invalid = F.col("errors").isNotNull()
        pruned = validate_orders(requests).withColumn(
            "body", F.when(is_invalid, F.col("body"))
        )
        validated, invalid_count = saved_and_counted(pruned, is_invalid)
        with meanwhile(
            self.queue.spark,
            lambda: invalid_count
            and self.rejects.append(field_errors(validated), label),
        ):
            orders = accepted(validated).select(
                "request_id", "received_at", *ORDER_FIELDS
            )
            return self.queue.publish(
                with_message_envelope(orders, "request_id", "received_at"),
                label,
                order_json(),
            )

    def answers(self) -> DataFrame:
        """Return each request's response. Orders are read back from the queue, so only durable ones are acknowledged."""
        queued = decode_orders(self.queue.read()).select(
            F.col("message_id").alias("request_id"),
            F.lit(HTTP_ACCEPTED).alias("http_status"),
            F.lit("queued").alias("status"),
            *ORDER_FIELDS,
        )
        rejected = self.rejects.read().select(
            "request_id",
            F.lit(HTTP_UNPROCESSABLE).alias("http_status"),
            F.lit("rejected").alias("status"),
        )
        return queued.unionByName(rejected.distinct(), allowMissingColumns=True)


class Intake(Stage):
    """Runs a gateway over a stream of requests."""

    def __init__(
        self,
        requests: DataFrame,
        gateway: Gateway,
        checkpoint: str,
        batch_rows: int | None = None,
    ):
        super().__init__(requests, checkpoint, batch_rows, "request_id")
        self.gateway = gateway

    def process(self, batch: DataFrame, label: str) -> None:
        self.gateway.admit(batch, label)
