"""Kafka-backed alternative to file queues. Requires Spark's Kafka connector on the classpath."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.logs import Delivery, deliver

_ID_HEADER = "message_id"
_TIME_HEADER = "sent_at_micros"

# A message id stores the partition in its low bits and the offset in the remaining bits.
_PARTITION_BITS = 12


class KafkaQueue:
    """A ``MessageQueue`` backed by a Kafka topic with three partitions.

    Unlike with a file queue, publishing is neither idempotent nor atomic. A retried batch produces duplicates,
    which storage deduplicates but screening counts, and a consumer may see a partial batch.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, topic: str):
        self.spark = spark
        self._writing = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
        self._reading = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }

    def publish(
        self,
        messages_df: DataFrame,
        label: str | None = None,
        payload: Column | None = None,
    ) -> Delivery:
        """Publish a batch. ``label`` is ignored because Kafka cannot use it to detect retries."""
        return deliver(messages_df, payload, self._writing["topic"], self._send)

    def _send(self, messages_df: DataFrame) -> None:
        to_records(messages_df).write.format("kafka").options(**self._writing).save()

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        return from_records(
            self.spark.read.format("kafka").options(**self._reading).load()
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream the topic from the earliest offset, with at most ``batch_size`` records per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(**self._reading)
        if batch_size:
            reader = reader.option("maxOffsetsPerTrigger", batch_size)
        return from_records(reader.load())


def to_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema.

    Tasks write in parallel and records are timestamped on send. Headers therefore carry the message id, which
    consumers use to restore the order, and the original timestamp, which that order is checked against.
    """
    header_values = {
        _ID_HEADER: F.col("message_id"),
        _TIME_HEADER: F.unix_micros("sent_at"),
    }
    headers = (
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    )
    return messages_df.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.col("partition_no").alias("partition"),
        F.array(*headers).alias("headers"),
    )


def from_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages.

    If headers are missing, fall back to the record timestamp and an id built from the offset and partition.
    That id reflects arrival order only within a partition.
    """
    fallback_id = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    return records_df.select(
        F.coalesce(_get_long_header(_ID_HEADER), fallback_id).alias("message_id"),
        F.col("partition").alias("partition_no"),
        F.coalesce(
            F.timestamp_micros(_get_long_header(_TIME_HEADER)), "timestamp"
        ).alias("sent_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def _get_long_header(name: str) -> Column:
    return (
        F.get(F.filter("headers", lambda entry: entry["key"] == name), 0)["value"]
        .cast("string")
        .try_cast("long")
    )
