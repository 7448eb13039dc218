"""Jobs that create, load, backfill and compact the order table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.few_rows import with_global_aggregate
from tillwatch.operators.messages import (
    decode_verdicts,
    filter_valid_messages,
    verdict_log,
)
from tillwatch.operators.order_changes import (
    merge_report,
    pending_changes,
    find_status_reversals,
)
from tillwatch.operators.revenue import revenue_by
from tillwatch.operators.screening import final_verdicts
from tillwatch.plans._inputs import load_flagged_history, create_seeded_store
from tillwatch.runtime.workspace import new_scratch_path
from tillwatch.schemas import ORDER_FIELDS, STORED_ORDER
from tillwatch.sources.keyed_table import BUCKET
from tillwatch.sources.order_store import (
    ORDERS_VIEW,
    OrderStore,
    migrate_to_strict_schema,
)
from tillwatch.sources.shop import ShopStorage
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.streaming.drain import Drain
from tillwatch.streaming.logged_drain import MESSAGES_PER_WRITE, LoggedDrain
from tillwatch.streaming.order_flow import OrderPipeline


def order_store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed the order table, check that setup is idempotent, and read the table through its SQL view."""
    store = create_seeded_store(spark, data_dir)
    if store.set_up():
        raise RuntimeError("A second set-up did not find the order table.")
    store.register()
    return spark.table(ORDERS_VIEW).select(*STORED_ORDER.names, BUCKET)


def order_store_bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the order table and return each bucket's order count and share of the total."""
    bucket_counts = (
        create_seeded_store(spark, data_dir)
        .read()
        .groupBy(BUCKET)
        .agg(F.count("*").alias("total_orders"))
    )
    share = (F.col("total_orders") / F.col("all_orders")).alias("share")
    return with_global_aggregate(
        bucket_counts, "all_orders", F.sum("total_orders")
    ).select(*bucket_counts.columns, share)


def verdict_drain_stream(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream the verdict queue into the order table and return the table."""
    store = create_seeded_store(spark, data_dir)
    Drain(
        stream_table(spark, data_dir, "verdict_messages", max_files),
        store,
        new_scratch_path(spark, "drain"),
    ).catch_up()
    return store.orders()


def drain_approved_only(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream only approved verdicts into an empty order table and return the table."""
    store = OrderStore(spark, new_scratch_path(spark, "orders"))
    messages = stream_table(spark, data_dir, "verdict_messages", max_files)
    Drain(
        messages, store, new_scratch_path(spark, "drain"), approved_only=True
    ).catch_up()
    return store.orders()


def drain_batch_log(
    spark: SparkSession, data_dir: str, write_messages: int = MESSAGES_PER_WRITE
) -> DataFrame:
    """Consume the verdict queue in batches of 50 messages and log each batch's changes to the order table."""
    messages = stream_table(spark, data_dir, "verdict_messages")
    store = create_seeded_store(spark, data_dir)
    drain = LoggedDrain(
        messages, store, new_scratch_path(spark, "drain"), write_messages=write_messages
    )
    drain.catch_up()
    return drain.log.read()


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the verdict upsert: return the inserts, updates and unchanged orders with their revenue change."""
    verdicts = filter_valid_messages(
        decode_verdicts(read_table(spark, data_dir, "verdict_messages"))
    )
    return pending_changes(read_table(spark, data_dir, "stored_orders"), verdicts)


def verdict_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdicts that reverse an earlier one. The order table overwrites statuses and keeps no such history."""
    return find_status_reversals(
        filter_valid_messages(
            decode_verdicts(read_table(spark, data_dir, "verdict_messages"))
        )
    )


def order_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every verdict into the order table, compact it, and count the versions removed per order."""
    store = create_seeded_store(spark, data_dir)
    store.upsert(verdict_log(read_table(spark, data_dir, "verdict_messages")))
    store.compact()
    return store.as_last_compacted().select(
        *ORDER_FIELDS, "status", "message_id", "versions_removed"
    )


def order_store_typed_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored orders to the strict schema, quarantining rows that do not conform."""
    base_path = new_scratch_path(spark, "migration")
    stored_orders = read_table(spark, data_dir, "stored_orders")
    return (
        migrate_to_strict_schema(
            stored_orders, f"{base_path}/orders", f"{base_path}/quarantine"
        )
        .read()
        .drop(BUCKET)
    )


def reclassify_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order history under the current rules to correct stored statuses and backfill missing orders."""
    store = create_seeded_store(spark, data_dir)
    original_orders = store.orders()
    history = load_flagged_history(
        spark, data_dir, "order_id", "country_code", "product", "amount"
    )
    return merge_report(original_orders, store.merge_replay(final_verdicts(history)))


def orders_end_to_end(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Run raw requests through the full pipeline, verify the result, and aggregate orders by country and status."""
    shop = ShopStorage(spark, new_scratch_path(spark, "shop"))
    shop.set_up(read_table(spark, data_dir, "risk_countries"))
    OrderPipeline(
        stream_table(spark, data_dir, "order_requests", max_files), shop
    ).catch_up()
    shop.verify()
    return revenue_by(shop.store.orders(), "country_code", "status").withColumnRenamed(
        "total_revenue", "total_amount"
    )
