"""Compute changes to the order table caused by new verdicts, replays and a stricter schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.evaluation import pushdown_barrier
from tillwatch.functions.money import is_finite, round_to_cents
from tillwatch.functions.times import parse_iso_timestamp, format_iso_timestamp
from tillwatch.schemas import APPROVED, BLOCKED, ORDER_FIELDS, STORED_ORDER
from tillwatch.skew.hot_keys import materialize_unless_small
from tillwatch.skew.ordered_groups import PrecedingAggregate, OrderedGroups
from tillwatch.skew.versions import latest_per_key


def pending_changes(stored: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Preview how upserting each order's latest verdict would change its row and the approved revenue."""
    latest = latest_per_key(
        verdicts.select("message_id", *STORED_ORDER.names), ["order_id"], ["message_id"]
    )
    row = F.struct(*STORED_ORDER.names)
    joined = latest.select("order_id", "message_id", row.alias("new")).join(
        stored.select("order_id", row.alias("old")), "order_id", "left"
    )
    old, new = F.col("old"), F.col("new")
    return joined.select(
        "order_id",
        "message_id",
        F.when(old.isNull(), "insert")
        .when(old == new, "unchanged")
        .otherwise("update")
        .alias("change_type"),
        old["status"].alias("old_status"),
        new["status"].alias("new_status"),
        round_to_cents(_approved_revenue(new) - _approved_revenue(old)).alias(
            "revenue_change"
        ),
    )


def _approved_revenue(row: Column) -> Column:
    return F.when(
        (row["status"] == APPROVED) & is_finite(row["amount"]), row["amount"]
    ).otherwise(0.0)


def find_status_reversals(verdicts: DataFrame) -> DataFrame:
    """Return the verdicts that switch an order between approved and blocked, numbered per order.

    A redelivered message sorts directly after its duplicate, so it never counts as a reversal.
    """
    decided = verdicts.where(F.col("status").isin(APPROVED, BLOCKED))
    status_history = materialize_unless_small(
        decided.select("message_id", "order_id", "status", "reason")
    )
    with_previous = OrderedGroups.of(
        status_history, ["order_id"], ["message_id"]
    ).before_each_row(previous=PrecedingAggregate.max(F.struct("message_id", "status")))
    reversals = with_previous.where(F.col("status") != F.col("previous.status")).select(
        "message_id",
        "order_id",
        F.col("previous.message_id").alias("previous_message_id"),
        F.col("previous.status").alias("old_status"),
        F.col("status").alias("new_status"),
        "reason",
    )
    return OrderedGroups.of(
        materialize_unless_small(reversals), ["order_id"], ["message_id"]
    ).numbered("reversal_no")


def replay_corrections(current: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return the upserts that reconcile the table with ``replayed``, which has one verdict per order.

    Existing orders have only their status updated. Missing orders are restored with ``ordered_at`` as their timestamp.
    """
    source = replayed.select(
        *ORDER_FIELDS,
        "status",
        format_iso_timestamp("ordered_at").alias("timestamp_text"),
    )
    joined = source.join(
        current.select("order_id", F.struct("*").alias("old")), "order_id", "left"
    )
    old = F.col("old")
    mismatched = joined.where(~old["status"].eqNullSafe(F.col("status")))
    preserved_cols = [
        name for name in current.columns if name not in ("order_id", "status")
    ]
    source_cols = {name: F.col(name) for name in source.columns}
    values = {
        name: F.when(old.isNotNull(), old[name]).otherwise(source_cols.get(name))
        for name in preserved_cols
    }
    return mismatched.withColumns(values).select(*current.columns)


def merge_report(pre_merge: DataFrame, corrections: DataFrame) -> DataFrame:
    """Report whether each order was inserted, corrected or kept when ``corrections`` were merged into the table."""
    row = F.struct("status", "amount")
    old = F.col("old")
    new = F.col("new")
    joined = pre_merge.select("order_id", row.alias("old")).join(
        corrections.select("order_id", row.alias("new")), "order_id", "full"
    )
    return joined.select(
        "order_id",
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise("corrected")
        .alias("merge_action"),
        old["status"].alias("old_status"),
        *(F.coalesce(new, old)[name].alias(name) for name in ("status", "amount")),
    )


def with_strict_schema_check(stored: DataFrame) -> DataFrame:
    """Add ``decided_at`` and ``cause``, which names the row's strict schema violation or is null for a valid row."""
    parsed = stored.withColumn(
        "decided_at", pushdown_barrier(parse_iso_timestamp(F.col("timestamp_text")))
    )
    null_checks = (
        F.when(F.col(name).isNull(), f"null_{name}") for name in STORED_ORDER.names
    )
    return parsed.withColumn(
        "cause",
        F.coalesce(
            *null_checks, F.when(F.col("decided_at").isNull(), "unreadable_time")
        ),
    )
