"""Orchestration of the intake, screening, storage and refresh stages under one root directory."""

from threading import Event, Thread

from pyspark.sql import DataFrame

from tillwatch.operators.screening import Rules
from tillwatch.sources.shop import ShopStorage
from tillwatch.streaming.drain import Drain, LiveTotalsDrain
from tillwatch.streaming.intake import Gateway, Intake
from tillwatch.streaming.refresh import DEFAULT_REFRESH_SECONDS, SnapshotRefresher
from tillwatch.streaming.stage import DEFAULT_WAIT_SECONDS
from tillwatch.streaming.worker import FraudWorker


class OrderPipeline:
    """Processes a stream of requests end to end, from intake to dashboard snapshots.

    Stages communicate through the shop's queues and keep their own checkpoints, so a new pipeline on the
    same shop resumes where the previous one stopped, even after a crash. ``batch_rows`` sets the batch size
    for every stage. With ``live_totals``, the drain updates the snapshots incrementally from each batch,
    which avoids refreshing them with a full table scan.
    """

    def __init__(
        self,
        requests: DataFrame,
        shop: ShopStorage,
        rules: Rules = Rules(),
        approved_only: bool = False,
        batch_rows: int | None = None,
        live_totals: bool = False,
    ):
        root = shop.root
        orders = shop.order_queue
        verdicts = shop.verdict_queue
        store = shop.store
        gateway = Gateway(orders, f"{root}/intake/rejects")
        self.intake = Intake(requests, gateway, f"{root}/intake/checkpoint", batch_rows)
        self.worker = FraudWorker(
            orders.stream(),
            shop.risk_list,
            verdicts,
            f"{root}/worker",
            rules,
            batch_rows,
        )
        drain_args = f"{root}/drain", approved_only, batch_rows
        if live_totals:
            self.drain = LiveTotalsDrain(
                verdicts.stream(), store, shop.snapshots, *drain_args
            )
            self.refresher = None
        else:
            self.drain = Drain(verdicts.stream(), store, *drain_args)
            self.refresher = SnapshotRefresher(
                store.orders, shop.snapshots, store.newest
            )
        self._stages = (self.intake, self.worker, self.drain)
        self._stopping = Event()
        self._refreshing: Thread | None = None

    def catch_up(self) -> None:
        """Process all pending requests through every stage, refresh the snapshots and return."""
        for stage in self._stages:
            stage.catch_up()
        self.drain.store.compact_if_doubled()
        if self.refresher:
            self.refresher.refresh()

    def run_until(
        self,
        stop_event: Event,
        wait_seconds: float = DEFAULT_WAIT_SECONDS,
        refresh_seconds: float = DEFAULT_REFRESH_SECONDS,
    ) -> None:
        """Run until ``stop_event`` is set, then ``stop``. If a stage fails, halt the others and raise its error."""
        try:
            self.start(wait_seconds, refresh_seconds)
            while not stop_event.wait(1):
                self.raise_if_failed()
        finally:
            self._halt()
        self.catch_up()

    def start(
        self,
        wait_seconds: float = DEFAULT_WAIT_SECONDS,
        refresh_seconds: float = DEFAULT_REFRESH_SECONDS,
    ) -> None:
        """Run all stages concurrently in the background."""
        for stage in self._stages:
            stage.start(wait_seconds)
        self._stopping.clear()
        if self.refresher:
            refresh_args = refresh_seconds, None, self._stopping
            self._refreshing = Thread(
                target=self.refresher.run, args=refresh_args, daemon=True
            )
            self._refreshing.start()

    def raise_if_failed(self) -> None:
        """Re-raise the exception if any stage's background query has failed."""
        for stage in self._stages:
            if (
                stage.query is not None
                and (error := stage.query.exception()) is not None
            ):
                raise error

    def stop(self) -> None:
        """Stop the background queries, process pending data through every stage, and run a final refresh."""
        self._halt()
        self.catch_up()

    def _halt(self) -> None:
        self._stopping.set()
        for stage in self._stages:
            stage.halt()
        if self._refreshing is not None:
            self._refreshing.join()
