"""Append-only Parquet logs, and the message queues and quarantines built on them."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.messages import QUEUE_PARTITIONS, filter_valid_messages
from tillwatch.runtime.overlap import meanwhile
from tillwatch.runtime.workspace import saved_and_counted
from tillwatch.schemas import MESSAGE, QUARANTINED_MESSAGE, TEXT, build_schema
from tillwatch.skew.hot_keys import coalesce_if_tiny, is_tiny
from tillwatch.sources.commits import COMMIT, Commits, new_commit_label
from tillwatch.sources.tables import stream_files

# Number of messages delivered to each queue partition.
Delivery = dict[int, int]

_QUEUE_ORDER = ("partition_no", "message_id")

logger = logging.getLogger(__name__)


class AppendLog:
    """An append-only log, written in batches and read as a table or a stream."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = list(partition_by)
        self._commits = Commits(spark, path)

    def has(self, label: str) -> bool:
        """Return whether a batch with ``label`` has been appended."""
        return self._commits.has(label)

    def labels(self) -> list[str]:
        """Return all batch labels, sorted."""
        return self._commits.names()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append a batch. If ``label`` is already in the log, the batch is treated as a retry and skipped."""
        label = label or new_commit_label()
        if not self.has(label):
            writer = df.select(*self.schema.names).write.format("parquet")
            self._commits.add(label, writer.partitionBy(self._partition_by))

    def read(self, label: str | None = None) -> DataFrame:
        """Read the whole log, or only the batch with ``label``."""
        self._commits.prepare()
        path = self._commits.folder(label) if label else self.path
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream the log from the start, ``batch_size`` files at a time. By default batches arrive whole, in order."""
        self._commits.prepare()
        data_schema = StructType(
            [field for field in self.schema if field.name not in self._partition_by]
        )
        partition_types = {COMMIT: TEXT} | {
            name: self.schema[name].dataType for name in self._partition_by
        }
        return stream_files(
            self.spark,
            self.path,
            build_schema(data_schema, **partition_types),
            batch_size,
        ).select(*self.schema.names)


class MessageQueue(Protocol):
    """A partitioned queue of keyed messages. Each consumer tracks its offset in its own checkpoint."""

    spark: SparkSession

    def publish(
        self,
        messages_df: DataFrame,
        label: str | None = None,
        payload: Column | None = None,
    ) -> Delivery:
        """Publish a batch. For messages without a ``msg_value``, pass ``payload`` to compute it at send time."""

    def read(self) -> DataFrame:
        """Read all messages."""

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream messages from the start of the queue."""


def deliver(
    df: DataFrame, payload: Column | None, queue: str, send: Callable[[DataFrame], None]
) -> Delivery:
    """Range-partition messages by queue partition and ``message_id``, send each range in order and return the counts.

    A hot queue partition is split across many tasks, and duplicate messages keep their input distribution.
    Sampling the range boundaries takes an extra pass, so ``payload`` is evaluated only after the shuffle.
    """
    if is_tiny(df):
        partitioned_df = df.coalesce(1)
    else:
        partitioned_df = df.withColumn(
            "origin", F.spark_partition_id()
        ).repartitionByRange(*_QUEUE_ORDER, "origin")
    return send_in_order(partitioned_df, payload, queue, send)


def send_in_order(
    df: DataFrame, payload: Column | None, queue: str, send: Callable[[DataFrame], None]
) -> Delivery:
    """Sort and send messages that are already range-partitioned as in ``deliver``, and return the counts."""
    encoded_df = df if payload is None else df.withColumn("msg_value", payload)
    metrics = Observation()
    counts = (
        F.count_if(F.col("partition_no") == number).alias(str(number))
        for number in range(QUEUE_PARTITIONS)
    )
    send(encoded_df.observe(metrics, *counts).sortWithinPartitions(*_QUEUE_ORDER))
    delivery_counts = {
        int(number): count for number, count in metrics.get.items() if count
    }
    logger.info("Delivered to %s, by partition: %s", queue, delivery_counts)
    return delivery_counts


class FileQueue(AppendLog):
    """A file-backed ``MessageQueue``, with one folder per batch and partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType = MESSAGE):
        super().__init__(spark, path, schema, partition_by=["partition_no"])

    def publish(
        self,
        messages_df: DataFrame,
        label: str | None = None,
        payload: Column | None = None,
    ) -> Delivery:
        """Publish a batch so that file name order matches message order in each partition. A retry is a no-op."""
        if label and self.has(label):
            return {}
        return deliver(
            messages_df, payload, self.path, lambda df: self.append(df, label)
        )


class Quarantine(AppendLog):
    """A dead-letter log of messages that a stage could not process, with their raw bytes and error type."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, QUARANTINED_MESSAGE)

    @contextmanager
    def sift(
        self, decoded_df: DataFrame, stage: str, label: str
    ) -> Iterator[DataFrame]:
        """Yield the valid messages while quarantining the invalid ones concurrently. The batch is decoded once."""
        is_invalid = F.col("error_type").isNotNull()
        pruned_df = decoded_df.withColumn(
            "msg_value", F.when(is_invalid, F.col("msg_value"))
        )
        messages_df, invalid_count = saved_and_counted(pruned_df, is_invalid)
        coalesced_df = coalesce_if_tiny(messages_df)
        with meanwhile(
            self.spark,
            lambda: invalid_count
            and self.append(_build_quarantine_rows(coalesced_df, stage), label),
        ):
            yield filter_valid_messages(messages_df)

    def keep_new(self, decoded_df: DataFrame, stage: str) -> None:
        """Quarantine the invalid messages from an entire queue, skipping those already quarantined."""
        self.append(
            _build_quarantine_rows(decoded_df, stage).join(
                self.read(), ["stage", "message_id"], "left_anti"
            )
        )


def _build_quarantine_rows(decoded_df: DataFrame, stage: str) -> DataFrame:
    invalid_df = (
        decoded_df.where(F.col("error_type").isNotNull())
        .select(*MESSAGE.names, "error_type")
        .distinct()
    )
    return invalid_df.withColumns(
        {"stage": F.lit(stage), "quarantined_at": F.current_timestamp()}
    )
