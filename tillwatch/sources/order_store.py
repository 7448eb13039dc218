"""Order table with one current row per order ID, bucketed by that ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.order_changes import (
    replay_corrections,
    with_strict_schema_check,
)
from tillwatch.operators.snapshots import recency_sort_key
from tillwatch.runtime.workspace import materialize, saved_and_counted
from tillwatch.schemas import LONG, STORED_ORDER, TEXT, TYPED_ORDER, build_schema
from tillwatch.sources.commits import new_commit_label
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.logs import AppendLog

ORDER_BUCKETS = 3
ORDERS_VIEW = "orders"

_SPARE_FACTOR = 10


class OrderStore(KeyedTable):
    """Order table versioned by the ID of each row's verdict message (null for rows loaded directly).

    The row with the highest ``message_id`` is current, so redeliveries and reruns are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = ORDER_BUCKETS):
        schema = build_schema(STORED_ORDER, message_id=LONG)
        super().__init__(
            spark, path, schema, ["order_id"], version=["message_id"], buckets=buckets
        )

    def set_up(self, initial_orders: DataFrame | None = None) -> bool:
        """Create the table if it does not exist, optionally loading ``initial_orders``."""
        return self.create(
            None
            if initial_orders is None
            else initial_orders.withColumn("message_id", F.lit(None))
        )

    def orders(self) -> DataFrame:
        """Return the current orders without metadata columns."""
        return self.read().select(*STORED_ORDER.names)

    def newest(self, count: int) -> DataFrame:
        """Return a superset of the latest ``count`` orders, avoiding full-table deduplication where possible.

        Candidates are taken from the most recent row versions, then their current rows are looked up. If too many
        were overwritten with earlier timestamps, the search widens and finally falls back to all orders.
        """
        sort_keys = (
            self.versions()
            .select(recency_sort_key().alias("rank"))
            .orderBy(F.desc("rank"))
        )
        for limit in (_SPARE_FACTOR * count, _SPARE_FACTOR**2 * count):
            candidates, row_count = saved_and_counted(sort_keys.limit(limit))
            current = materialize(
                self.read_few(candidates.select("rank.order_id")).select(
                    *STORED_ORDER.names
                )
            )
            if (
                row_count < limit
                or current.where(
                    recency_sort_key() >= candidates.select(F.min("rank")).scalar()
                ).count()
                >= count
            ):
                return current
        return self.orders()

    def register(self, name: str = ORDERS_VIEW) -> None:
        """Register a snapshot of the table as the temporary view ``name``."""
        self.read().createOrReplaceTempView(name)

    def merge_replay(self, replayed: DataFrame) -> DataFrame:
        """Correct statuses and restore missing orders from a replay with one verdict per order.

        Returns the inserted and updated rows with their new values.
        """
        label = new_commit_label()
        self.add(replay_corrections(self.read(), replayed), label)
        corrections, _ = self.split_off(label)
        return corrections.select(*STORED_ORDER.names)


def migrate_to_strict_schema(
    orders: DataFrame, path: str, quarantine_path: str
) -> KeyedTable:
    """Copy orders into a table with non-nullable columns and a typed timestamp.

    Invalid rows are quarantined with their ``cause``. Raises if the migrated and quarantined row counts
    do not sum to the source count. An interrupted migration is safe to rerun.
    """
    spark = orders.sparkSession
    table = KeyedTable(
        spark,
        path,
        TYPED_ORDER,
        ["order_id"],
        required=TYPED_ORDER.names,
        buckets=ORDER_BUCKETS,
    )
    quarantine = AppendLog(
        spark, quarantine_path, build_schema(STORED_ORDER, cause=TEXT)
    )
    validated = with_strict_schema_check(orders)
    table.create(validated.where(F.col("cause").isNull()))
    quarantine.append(validated.where(F.col("cause").isNotNull()), "migration")
    actual_count = table.read().select().union(quarantine.read().select()).count()
    expected_count = orders.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"The migration accounts for {actual_count} rows, but its source has {expected_count}."
        )
    return table
