"""All storage for one deployment, under a single root directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.audits import find_duplicate_keys, find_stale_snapshots
from tillwatch.runtime.overlap import meanwhile
from tillwatch.sources.kafka import KafkaQueue
from tillwatch.sources.logs import MessageQueue, FileQueue
from tillwatch.sources.order_store import OrderStore
from tillwatch.sources.replaced_table import SnapshotStore
from tillwatch.sources.reports import ReportArchive
from tillwatch.sources.risk_list import RiskList

# Topics for accepted and screened orders. Producers and consumers depend on these names.
ORDER_TOPIC = "orders"
VERDICT_TOPIC = "orders-processed"


class ShopStorage:
    """The queues and tables under ``root``. If ``kafka_servers`` is set, both queues are Kafka topics."""

    def __init__(
        self, spark: SparkSession, root: str, kafka_servers: str | None = None
    ):
        def create_queue(topic: str) -> MessageQueue:
            return (
                KafkaQueue(spark, kafka_servers, topic)
                if kafka_servers
                else FileQueue(spark, f"{root}/queues/{topic}")
            )

        self.root = root
        self.order_queue = create_queue(ORDER_TOPIC)
        self.verdict_queue = create_queue(VERDICT_TOPIC)
        self.risk_list = RiskList(spark, f"{root}/risk_list")
        self.store = OrderStore(spark, f"{root}/orders")
        self.snapshots = SnapshotStore(spark, f"{root}/snapshots")
        self.reports = ReportArchive(spark, f"{root}/reports")

    def set_up(
        self,
        initial_risk_flags: DataFrame | None = None,
        initial_orders: DataFrame | None = None,
    ) -> None:
        """Create missing tables and seed the risk list. Safe to call on every startup."""
        self.store.set_up(initial_orders)
        self.risk_list.set_up(initial_risk_flags)
        self.risk_list.seed()

    def verify(self) -> None:
        """Raise if order IDs are duplicated or the snapshots do not reconcile with the order table."""
        orders = self.store.orders()
        with meanwhile(
            orders.sparkSession, find_duplicate_keys(orders).isEmpty
        ) as uniqueness_check:
            stale_snapshots = find_stale_snapshots(
                self.snapshots.read(), orders
            ).collect()
        if not uniqueness_check.result():
            raise RuntimeError("The order table holds an order id more than once.")
        if stale_snapshots:
            raise RuntimeError(
                f"The snapshots do not match the order table: {stale_snapshots}"
            )
