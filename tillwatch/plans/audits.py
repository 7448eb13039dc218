"""Data quality and reconciliation jobs for the queues, the order table and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.audits import (
    partition_loads,
    validate_status_reasons,
    reconcile_orders,
    classify_duplicate_orders,
    reconcile_snapshots,
    count_integrity_violations,
)
from tillwatch.operators.messages import decode_verdicts, filter_valid_messages
from tillwatch.operators.snapshots import sales_tally, total_entries
from tillwatch.runtime.workspace import new_scratch_path
from tillwatch.sources.replaced_table import SnapshotStore
from tillwatch.sources.tables import read_table


def check_verdict_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every published verdict has a valid combination of status and reason."""
    return validate_status_reasons(read_table(spark, data_dir, "verdict_messages"))


def check_store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored orders with a duplicate key, an unexpected status or an invalid value."""
    return count_integrity_violations(read_table(spark, data_dir, "stored_orders"))


def check_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the aggregate snapshots and reconcile the published totals against the order table."""
    orders = read_table(spark, data_dir, "stored_orders")
    snapshot_store = SnapshotStore(spark, new_scratch_path(spark, "snapshots"))
    snapshot_store.replace(total_entries(sales_tally(orders)))
    return reconcile_snapshots(snapshot_store.read(), orders)


def partition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of messages and countries across the partitions of both queues."""
    return partition_loads(
        {
            name: read_table(spark, data_dir, name)
            for name in ("order_messages", "verdict_messages")
        }
    )


def lost_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile accepted orders against the verdict queue and the order table, returning the discrepancies."""
    pending = filter_valid_messages(
        decode_verdicts(read_table(spark, data_dir, "verdict_messages"))
    )
    accepted = read_table(spark, data_dir, "order_events")
    stored = read_table(spark, data_dir, "stored_orders")
    return reconcile_orders(accepted, pending, stored)


def repeated_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate accepted order IDs as resends, payload changes or collisions between accounts."""
    return classify_duplicate_orders(read_table(spark, data_dir, "order_events"))
