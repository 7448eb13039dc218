"""Sequenced message logs: a queue with offsets and an archive for replay."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.json_objects import extract_json_fields
from tillwatch.operators.lanes import (
    KEY_END_OFFSET,
    RESTORED_MESSAGE,
    key_end_offsets,
    restore_sending_order,
    with_offsets,
    with_previous_offsets,
)
from tillwatch.runtime.workspace import temporary_steps
from tillwatch.schemas import INT, LONG, MESSAGE, TEXT, TIME, build_schema
from tillwatch.skew.hot_keys import materialize_unless_small
from tillwatch.sources.commits import new_commit_label
from tillwatch.sources.logs import Delivery, AppendLog, FileQueue, send_in_order
from tillwatch.sources.replaced_table import OverwriteTable

_ROUTED_MESSAGE = build_schema(
    message_id=LONG,
    order_id=TEXT,
    topic=TEXT,
    msg_key=TEXT,
    sent_at=TIME,
    partition_no=INT,
)
RECEIPT = build_schema(_ROUTED_MESSAGE, msg_offset=LONG, previous_offset=LONG)
FAILED_DELIVERY = build_schema(
    message_id=LONG, topic=TEXT, partition_no=INT, error=TEXT, failed_at=TIME
)

_BACKLOG = "backlog"
_MAX_ERROR_CHARS = 500

logger = logging.getLogger(__name__)


class OrderTopic(FileQueue):
    """Order queue with contiguous offsets per partition and a delivery receipt for each published message.

    ``receipts`` are built by reading back the delivered messages. A failed attempt is logged in ``failures`` and
    raises. It must be retried with the same label before any other batch is published, as a streaming query does.
    Each key's end offset is stored separately, so appending never scans earlier messages.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        super().__init__(
            spark, f"{path}/messages", build_schema(MESSAGE, msg_offset=LONG)
        )
        self.name = name
        self.receipts = AppendLog(spark, f"{path}/receipts", RECEIPT)
        self.failures = AppendLog(spark, f"{path}/failures", FAILED_DELIVERY)
        self._ends = OverwriteTable(spark, f"{path}/ends", KEY_END_OFFSET)

    @temporary_steps()
    def set_up(self, backlog: DataFrame) -> bool:
        """Load the deduplicated ``backlog``, preserving partitions. Return False if the topic is already in use."""
        if self._ends.exists():
            return False
        self._send(materialize_unless_small(backlog.distinct()), _BACKLOG, None)
        self._move_ends(_BACKLOG)
        return True

    @temporary_steps()
    def publish(
        self, messages: DataFrame, label: str | None = None, value: Column | None = None
    ) -> Delivery:
        """Append a batch in ``message_id`` order and write its receipts. Retries skip completed steps."""
        label = label or new_commit_label()
        try:
            delivery = self._send(messages, label, value)
        except Exception as error:
            if not self.has(label):
                self._note_failure(messages, error)
            raise
        if not self.receipts.has(label):
            delivered = extract_json_fields(
                self.read(label), F.col("msg_value"), strings=["order_id"]
            )
            receipts = delivered.withColumn("topic", F.lit(self.name)).select(
                *_ROUTED_MESSAGE.names, "msg_offset"
            )
            self.receipts.append(
                with_previous_offsets(receipts, self._ends.read()), label
            )
        self._move_ends(label)
        return delivery

    def _send(self, messages: DataFrame, label: str, value: Column | None) -> Delivery:
        if self.has(label):
            return {}
        messages_with_offsets = with_offsets(messages, self._ends.read())
        return send_in_order(
            messages_with_offsets, value, self.name, lambda df: self.append(df, label)
        )

    def _move_ends(self, label: str) -> None:
        self._ends.replace(
            key_end_offsets(
                self._ends.read().unionByName(
                    self.read(label).select(*KEY_END_OFFSET.names)
                )
            ),
            label,
        )

    def _note_failure(self, messages: DataFrame, error: Exception) -> None:
        logger.error("Delivery to %s failed: %s", self.name, error)
        error_message = F.lit(f"{type(error).__name__}: {error}"[:_MAX_ERROR_CHARS])
        failure_columns = {
            "topic": F.lit(self.name),
            "error": error_message,
            "failed_at": F.current_timestamp(),
        }
        self.failures.append(messages.withColumns(failure_columns))


class ReplayArchive(AppendLog):
    """Archive of entire queues, deduplicated and preserved byte for byte, in files sorted by key and send order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, build_schema(RESTORED_MESSAGE, queue_name=TEXT))

    @temporary_steps()
    def add_queue(self, name: str, messages: DataFrame) -> None:
        """Archive a queue unless one with the same name is already archived."""
        if not self.has(name):
            restored = restore_sending_order(messages).withColumn(
                "queue_name", F.lit(name)
            )
            self.append(
                restored.sortWithinPartitions("msg_key", "restored_position"), name
            )

    def replay(self, name: str, key: str | None) -> DataFrame:
        """Return one key's messages in send order. Predicate pushdown skips data for other keys."""
        return (
            self.read(name)
            .where(F.col("msg_key").eqNullSafe(key))
            .orderBy("restored_position")
        )
