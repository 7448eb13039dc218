"""Periodic refresh of the dashboard snapshots from the order table."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from threading import Event

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.operators.snapshots import RECENT_COUNT, snapshot_entries
from tillwatch.runtime.workspace import temporary_steps
from tillwatch.schemas import BY_COUNTRY, BY_PRODUCT, BY_STATUS
from tillwatch.skew.hot_keys import is_small
from tillwatch.sources.replaced_table import SnapshotStore

DEFAULT_REFRESH_SECONDS = 5.0

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Duration of a refresh and the number of countries, products and orders it covered."""

    elapsed_ms: float
    countries: int
    products: int
    orders: int


class SnapshotRefresher:
    """Recomputes and publishes the four snapshots. Each cycle calls ``read_orders`` to get the current table.

    If that table is expensive to compute, pass ``read_newest``. Given a count N, it must return a DataFrame
    that includes the N most recent orders.
    """

    def __init__(
        self,
        read_orders: Callable[[], DataFrame],
        snapshots: SnapshotStore,
        read_newest: Callable[[int], DataFrame] | None = None,
    ):
        self._read_orders = read_orders
        self._read_newest = read_newest
        self.snapshots = snapshots
        self.last_report: RefreshReport | None = None

    def refresh(self) -> RefreshReport:
        """Run one refresh cycle. On failure, the previous snapshots stay published."""
        start_time = time.perf_counter()
        snapshot_name = F.col("snapshot_name")
        observation = Observation()
        with temporary_steps():
            orders = self._read_orders()
            recent_orders = (
                self._read_newest(RECENT_COUNT)
                if self._read_newest and not is_small(orders)
                else None
            )
            entries = snapshot_entries(orders, newest=recent_orders).observe(
                observation,
                F.count_if(snapshot_name == BY_COUNTRY).alias("countries"),
                F.count_if(snapshot_name == BY_PRODUCT).alias("products"),
                F.zeroifnull(
                    F.sum(F.when(snapshot_name == BY_STATUS, F.col("total_orders")))
                ).alias("orders"),
            )
            self.snapshots.replace(entries)
        self.last_report = RefreshReport(
            1000 * (time.perf_counter() - start_time), **observation.get
        )
        logger.info("Snapshots refreshed: %s", self.last_report)
        return self.last_report

    def run(
        self,
        interval_seconds: float = DEFAULT_REFRESH_SECONDS,
        cycles: int | None = None,
        stop_event: Event | None = None,
    ) -> None:
        """Refresh ``cycles`` times, or until ``stop_event`` is set. A failed cycle is logged and skipped."""
        stop_event = stop_event or Event()
        for cycle in count(1):
            try:
                self.refresh()
            except Exception:
                logger.exception(
                    "The refresh failed; the previous snapshots stay published."
                )
            if cycle == cycles or stop_event.wait(interval_seconds):
                return
