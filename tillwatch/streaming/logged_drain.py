"""Verdict consumer that batches by message count and logs each batch's effect on the order table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.batching import (
    BATCH_ENTRY,
    batch_entries,
    first_batch_per_order,
    assign_batch_numbers,
)
from tillwatch.runtime.workspace import saved_and_counted
from tillwatch.sources.commits import label_of, number_of, numbered
from tillwatch.sources.logs import AppendLog
from tillwatch.sources.order_store import OrderStore
from tillwatch.sources.replaced_table import OverwriteTable
from tillwatch.streaming.drain import Drain

MESSAGES_PER_BATCH = 50
MESSAGES_PER_WRITE = 10_000_000


class LoggedDrain(Drain):
    """Splits valid verdicts into batches of ``batch_messages`` and appends an entry to ``log`` for each.

    Each trigger reads all pending messages regardless of file boundaries, so only its last batch may be partial.
    That batch is written immediately: a verdict waits for the next trigger (set in ``start``), never for a full batch.
    Consecutive batches share one upsert of at most ``write_messages`` and are logged after it completes.

    Log entries are computed and persisted before a trigger's first upsert, while new orders can still be
    distinguished from existing ones. The table is counted only once, so this stage must be its only writer.
    """

    def __init__(
        self,
        messages: DataFrame,
        store: OrderStore,
        path: str,
        batch_messages: int = MESSAGES_PER_BATCH,
        write_messages: int = MESSAGES_PER_WRITE,
    ):
        if not 1 <= batch_messages <= write_messages:
            raise ValueError("Need 1 <= batch_messages <= write_messages.")
        super().__init__(messages, store, path)
        self.log = AppendLog(store.spark, f"{path}/batches", BATCH_ENTRY)
        self._planned = OverwriteTable(store.spark, f"{path}/planned", BATCH_ENTRY)
        self._batch_messages = batch_messages
        self._batches_per_write = write_messages // batch_messages

    def _store(self, verdicts: DataFrame, label: str) -> None:
        # Each log commit is labeled with its last batch number and its trigger's label.
        log_labels = self.log.labels()
        prior_labels = [
            log_label for log_label in log_labels if label_of(log_label) != label
        ]
        batch_offset = _last_batch_number(prior_labels)
        batched, message_count = saved_and_counted(
            assign_batch_numbers(verdicts, self._batch_messages, batch_offset + 1)
        )
        if message_count and self._planned.label() != label:
            new_orders = self.store.lacking(first_batch_per_order(batched))
            self._planned.replace(
                batch_entries(batched, new_orders, self._table_orders(prior_labels)),
                label,
            )

        final_batch = (
            batch_offset
            + (message_count + self._batch_messages - 1) // self._batch_messages
        )
        for last_committed in range(
            _last_batch_number(log_labels), final_batch, self._batches_per_write
        ):
            chunk_end = min(last_committed + self._batches_per_write, final_batch)
            in_chunk, log_label = F.col("batch_no").between(
                last_committed + 1, chunk_end
            ), numbered(chunk_end, label)
            self.store.upsert(batched.where(in_chunk), log_label)
            self.log.append(self._planned.read().where(in_chunk), log_label)

    def _table_orders(self, log_labels: list[str]) -> int:
        if not log_labels:
            return self.store.read().count()
        return self.log.read(log_labels[-1]).agg(F.max("table_orders")).first()[0]


def _last_batch_number(log_labels: list[str]) -> int:
    return number_of(log_labels[-1]) if log_labels else 0
