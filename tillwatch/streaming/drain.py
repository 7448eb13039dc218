"""Streaming stages that consume the verdict queue and upsert into the order table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.ledger import (
    LEDGER,
    ledger_postings,
    ledger_tally,
    replacement_postings,
    aggregate_ledger,
)
from tillwatch.operators.messages import decode_verdicts
from tillwatch.operators.revenue import approved
from tillwatch.operators.snapshots import (
    RECENT_COUNT,
    recency_sort_key,
    recent_entries,
    total_entries,
    with_row_numbers,
)
from tillwatch.runtime.workspace import materialize, saved_and_counted, temporary_steps
from tillwatch.schemas import STORED_ORDER
from tillwatch.skew.versions import latest_per_key
from tillwatch.sources.logs import Quarantine
from tillwatch.sources.order_store import OrderStore
from tillwatch.sources.replaced_table import OverwriteTable, SnapshotStore
from tillwatch.streaming.stage import Stage

STAGE_NAME = "drain"

# Buffer more recent orders than are displayed, since some may be overwritten by rows with earlier timestamps.
RECENT_BUFFER_SIZE = 10 * RECENT_COUNT


class Drain(Stage):
    """Upserts valid verdicts (only approvals if ``approved_only`` is set) and quarantines invalid messages."""

    def __init__(
        self,
        messages: DataFrame,
        store: OrderStore,
        path: str,
        approved_only: bool = False,
        batch_rows: int | None = None,
    ):
        super().__init__(messages, f"{path}/checkpoint", batch_rows)
        self.store = store
        self.approved_only = approved_only
        self.quarantine = Quarantine(store.spark, f"{path}/quarantine")

    def process(self, batch: DataFrame, label: str) -> None:
        with self.quarantine.sift(
            decode_verdicts(batch), STAGE_NAME, label
        ) as messages:
            verdicts = messages.select(*self.store.schema.names)
            self._store(approved(verdicts) if self.approved_only else verdicts, label)

    def _store(self, verdicts: DataFrame, label: str) -> None:
        self.store.upsert(verdicts, label)


class LiveTotalsDrain(Drain):
    """A ``Drain`` that also publishes all four snapshots after every micro-batch.

    The table is aggregated once. Each batch then updates a ledger incrementally, adding new rows and retracting
    the rows they replace, and maintains a buffer of recent orders. This stage must therefore be the table's only
    writer while it runs. If the table was written to since the last batch, the aggregates are fully recomputed.
    """

    def __init__(
        self,
        messages: DataFrame,
        store: OrderStore,
        snapshots: SnapshotStore,
        path: str,
        approved_only: bool = False,
        batch_rows: int | None = None,
    ):
        super().__init__(messages, store, path, approved_only, batch_rows)
        self.snapshots = snapshots
        self._ledger = OverwriteTable(store.spark, f"{path}/ledger", LEDGER)
        self._reserve = OverwriteTable(store.spark, f"{path}/newest", STORED_ORDER)

    @temporary_steps()
    def catch_up(self) -> None:
        super().catch_up()
        if not self._is_current(self.snapshots):
            self._publish()

    def _store(self, verdicts: DataFrame, label: str) -> None:
        # After a crash the table may be ahead of the ledger. Publishing then rebuilds the ledger from the table.
        if not self.store.has(label):
            ledger = self._ledger_lines()
            buffer = self._newest()
            existing = materialize(self.store.read_few(verdicts))
            super()._store(verdicts, label)
            postings = ledger.unionByName(replacement_postings(existing, verdicts))
            self._ledger.replace(aggregate_ledger(postings), self._edition())
            updates = latest_per_key(
                existing.unionByName(verdicts), ["order_id"], ["message_id"]
            )
            buffer, buffer_size = saved_and_counted(
                _update_recent_buffer(buffer, updates.select(*STORED_ORDER.names))
            )
            if buffer_size >= RECENT_COUNT:
                self._reserve.replace(buffer, self._edition())
        self._publish()

    def _edition(self) -> str:
        return f"after-{self.store.writes()}-writes"

    def _is_current(self, derived_table: OverwriteTable) -> bool:
        return derived_table.label() == self._edition()

    def _ledger_lines(self) -> DataFrame:
        if not self._is_current(self._ledger):
            self._ledger.replace(
                aggregate_ledger(ledger_postings(self.store.orders())), self._edition()
            )
        return self._ledger.read()

    def _newest(self) -> DataFrame:
        if not self._is_current(self._reserve):
            self._reserve.replace(
                _get_latest_orders(self.store.newest(RECENT_BUFFER_SIZE)),
                self._edition(),
            )
        return self._reserve.read()

    def _publish(self) -> None:
        totals = with_row_numbers(total_entries(ledger_tally(self._ledger_lines())))
        entries = totals.unionByName(
            recent_entries(self._newest()), allowMissingColumns=True
        )
        self.snapshots.replace(entries, self._edition())


def _update_recent_buffer(buffer: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the buffer. It is only complete from its oldest order onward, so older rows are dropped."""
    recent_updates = updates.where(
        recency_sort_key() >= buffer.select(F.min(recency_sort_key())).scalar()
    )
    return _get_latest_orders(
        buffer.join(updates, "order_id", "left_anti").unionByName(recent_updates)
    )


def _get_latest_orders(orders: DataFrame) -> DataFrame:
    return orders.orderBy(recency_sort_key().desc()).limit(RECENT_BUFFER_SIZE)
