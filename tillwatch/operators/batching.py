"""Split a verdict backlog into fixed-size batches and compute each batch's inserts and updates to the order table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.schemas import LONG, build_schema
from tillwatch.skew.hot_keys import materialize_unless_small
from tillwatch.skew.ordered_groups import PrecedingAggregate, OrderedGroups

BATCH_ENTRY = build_schema(
    batch_no=LONG,
    messages=LONG,
    first_message_id=LONG,
    last_message_id=LONG,
    inserted_orders=LONG,
    updated_orders=LONG,
    table_orders=LONG,
)


def assign_batch_numbers(
    verdicts: DataFrame, batch_size: int, first_batch_no: int
) -> DataFrame:
    """Add ``batch_no``, incremented every ``batch_size`` rows in ``message_id`` order, counting redeliveries."""
    numbered = OrderedGroups.of(verdicts, [], ["message_id"]).numbered("place", start=0)
    return numbered.withColumn(
        "batch_no", F.expr(f"place div {batch_size:d}") + first_batch_no
    ).drop("place")


def first_batch_per_order(batched: DataFrame) -> DataFrame:
    """Return the earliest ``batch_no`` for each order id."""
    return batched.groupBy("order_id").agg(F.min("batch_no").alias("batch_no"))


def batch_entries(
    batched: DataFrame, new_orders: DataFrame, initial_row_count: int
) -> DataFrame:
    """Build one ``BATCH_ENTRY`` per batch, for a table that starts with ``initial_row_count`` rows.

    ``new_orders`` is the output of ``first_batch_per_order`` for ids not yet in the table.
    """
    batches = batched.groupBy("batch_no").agg(
        F.count("*").alias("messages"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
        F.count_distinct("order_id").alias("orders"),
    )
    inserts = new_orders.groupBy("batch_no").agg(F.count("*").alias("inserted_orders"))
    batch_counts = materialize_unless_small(
        batches.join(inserts, "batch_no", "left").fillna({"inserted_orders": 0})
    )
    running_totals = OrderedGroups.of(batch_counts, [], ["batch_no"]).before_each_row(
        grown=PrecedingAggregate.sum("inserted_orders")
    )
    inserted = F.col("inserted_orders")
    metrics = {
        "updated_orders": F.col("orders") - inserted,
        "table_orders": F.col("grown") + inserted + initial_row_count,
    }
    return running_totals.withColumns(metrics).select(*BATCH_ENTRY.names)
