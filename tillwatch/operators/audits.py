"""Consistency checks across the queues, the order table and the published snapshots."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.json_objects import extract_json_fields
from tillwatch.functions.money import (
    is_finite,
    is_valid_price,
    round_to_cents,
    total,
    sum_where,
)
from tillwatch.functions.times import parse_iso_timestamp
from tillwatch.operators.validation import COUNTRY_CODE_LENGTH
from tillwatch.runtime.workspace import materialize
from tillwatch.schemas import (
    APPROVED,
    BLOCKED,
    BY_COUNTRY,
    BY_PRODUCT,
    BY_STATUS,
    HIGH_VELOCITY,
    OK,
    RISK_COUNTRY,
)
from tillwatch.session import default_settings
from tillwatch.skew.hot_keys import (
    HOT_ROWS_SETTING,
    HotKeys,
    salted_join,
    materialize_unless_small,
)

PAYLOAD = ("user_id", "country_code", "product", "amount")

# Source tags for reconciliation. Rows with the same id and payload are sorted in this order.
_ACCEPTED, _STORED, _PENDING = range(3)
# Reconciliation sorts the full payloads of every non-hot id, so it uses a lower hot-key threshold than usual.
_HOT_ID_ROWS = 20_000

# Tolerance for floating-point error caused by summation order, relative to the sum of absolute values.
_SUM_TOLERANCE = 1e-11


def validate_status_reasons(
    messages: DataFrame, block_reasons: tuple[str, ...] = (RISK_COUNTRY, HIGH_VELOCITY)
) -> DataFrame:
    """Count verdict messages per status and reason, and flag whether the rules allow each combination."""
    parsed = extract_json_fields(
        messages, F.col("msg_value"), as_text=["status", "reason"]
    )
    status, reason = F.col("status"), F.col("reason")
    is_allowed = ((status == APPROVED) & (reason == OK)) | (
        (status == BLOCKED) & reason.isin(*block_reasons)
    )
    return (
        parsed.where("is_object")
        .groupBy(
            status, reason, F.coalesce(is_allowed, F.lit(False)).alias("is_allowed")
        )
        .agg(
            F.count_distinct("message_id").alias("messages"),
            F.min("message_id").alias("first_message_id"),
        )
    )


def find_duplicate_keys(orders: DataFrame) -> DataFrame:
    """Return the order ids that have more than one row, with the row count in ``copies``."""
    return (
        orders.groupBy("order_id")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def count_integrity_violations(stored: DataFrame) -> DataFrame:
    """Return one row per integrity check on the order table, with its violation count."""
    status = F.col("status")
    constraints = {
        "not_approved": status == APPROVED,
        "unknown_status": status.isin(APPROVED, BLOCKED),
        "missing_user": F.col("user_id") != "",
        "missing_product": F.col("product") != "",
        "bad_country": F.char_length("country_code") == COUNTRY_CODE_LENGTH,
        "bad_amount": is_valid_price(F.col("amount")),
        "bad_timestamp": parse_iso_timestamp(F.col("timestamp_text")).isNotNull(),
    }
    violating_ids = stored.select(
        *(
            F.when(is_valid, None).otherwise(F.col("order_id")).alias(name)
            for name, is_valid in constraints.items()
        )
    )
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count(name).alias("violations"),
            F.min(name).alias("first_order_id"),
        )
        for name in constraints
    ]
    row_checks = violating_ids.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )
    key_check = find_duplicate_keys(stored).select(
        F.lit("duplicate_key").alias("check_name"),
        F.zeroifnull(F.sum("copies")).alias("violations"),
        F.min("order_id").alias("first_order_id"),
    )
    return key_check.unionByName(row_checks).select(
        "check_name",
        "violations",
        (F.col("violations") == 0).alias("passed"),
        "first_order_id",
    )


def reconcile_snapshots(published: DataFrame, orders: DataFrame) -> DataFrame:
    """Check the total of each aggregate snapshot against the order table.

    Counts must match exactly. Revenue must be finite and may differ by one cent per entry or by the
    floating-point error of summing the approved amounts, whichever is greater.
    """
    name = F.col("snapshot_name")
    is_approved = F.col("status") == APPROVED
    snapshot_names = (BY_COUNTRY, BY_PRODUCT, BY_STATUS)
    metric = F.when(name == BY_STATUS, F.col("total_orders")).otherwise(
        F.col("total_revenue")
    )
    expected = orders.agg(
        F.count("*").alias("total_orders"),
        sum_where(is_approved).alias("total_revenue"),
        F.sum(F.when(is_approved, F.abs("amount") * _SUM_TOLERANCE)).alias("noise"),
    ).withColumn("snapshot_name", F.explode(F.lit(list(snapshot_names))))
    combined = (
        published.where(name.isin(*snapshot_names))
        .select(name, metric.alias("shown"))
        .unionByName(
            expected.select(name, metric.alias("expected"), "noise"),
            allowMissingColumns=True,
        )
    )
    totals = combined.groupBy(name).agg(
        F.count_if(F.col("expected").isNull()).alias("entries"),
        F.zeroifnull(total("shown")).alias("snapshot_total"),
        F.max("expected").alias("table_total"),
        F.max("noise").alias("noise"),
    )
    difference = round_to_cents(F.abs(F.col("snapshot_total") - F.col("table_total")))
    tolerance = F.when(name == BY_STATUS, 0.0).otherwise(
        F.greatest(F.col("entries") / 100, "noise")
    )
    return totals.withColumn(
        "passed", is_finite(difference) & (difference <= tolerance)
    ).drop("noise")


def find_stale_snapshots(published: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the failed rows of ``reconcile_snapshots``, except where both totals are NaN or the same infinity."""
    totals_differ = F.col("snapshot_total") != F.col("table_total")
    return reconcile_snapshots(published, orders).where(
        ~F.col("passed") & totals_differ
    )


def partition_loads(queues: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each queue partition's message load and countries, including how many span multiple partitions."""
    partition_cols = ["queue_name", "partition_no"]
    deliveries = reduce(
        DataFrame.unionByName,
        (queue.withColumn("queue_name", F.lit(name)) for name, queue in queues.items()),
    )
    per_key = deliveries.groupBy(*partition_cols, "msg_key").agg(
        F.count_distinct("message_id").alias("sent"), F.count("*").alias("delivered")
    )
    has_key = F.col("msg_key").isNotNull()
    partition_stats = (
        per_key.withColumn(
            "homes", F.count("*").over(Window.partitionBy("queue_name", "msg_key"))
        )
        .groupBy(*partition_cols)
        .agg(
            F.sum("sent").alias("messages"),
            F.sum(F.col("delivered") - F.col("sent")).alias("redeliveries"),
            F.sum(F.when(has_key, 0).otherwise(F.col("sent"))).alias(
                "keyless_messages"
            ),
            F.count_if(has_key).alias("countries"),
            F.count_if(has_key & (F.col("homes") > 1)).alias("split_countries"),
            F.min(F.when(has_key, F.struct(-F.col("sent"), "msg_key")))[
                "msg_key"
            ].alias("top_country"),
        )
    )
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("queue_name"))
    return partition_stats.select(
        *partition_cols,
        "messages",
        "redeliveries",
        share.alias("message_share"),
        "keyless_messages",
        "countries",
        "split_countries",
        "top_country",
    )


def reconcile_orders(
    accepted: DataFrame, pending: DataFrame, stored: DataFrame
) -> DataFrame:
    """Find orders that were lost, are still pending, were never accepted, or were stored with a different payload.

    The three inputs are unioned and shuffled once by id. Only hot ids, with too many accepted or pending rows for one
    task, need a second shuffle. The order table is keyed by id, so it is excluded from hot-key detection.
    """
    pending_ids = materialize(pending.select("order_id"))
    combined = (
        accepted.select("order_id", *PAYLOAD, F.lit(_ACCEPTED).alias("source"))
        .unionByName(
            stored.select("order_id", *PAYLOAD, F.lit(_STORED).alias("source"))
        )
        .unionByName(
            pending_ids.withColumn("source", F.lit(_PENDING)), allowMissingColumns=True
        )
    )
    hot_ids = HotKeys(
        accepted.select("order_id").unionByName(pending_ids), ["order_id"]
    )
    with default_settings(accepted.sparkSession, {HOT_ROWS_SETTING: str(_HOT_ID_ROWS)}):
        has_hot_ids = bool(hot_ids.sizes)
    if has_hot_ids:
        hot_rows = combined.where(hot_ids.is_hot)
        cold_rows = combined.where(~hot_ids.is_hot)
        per_order = _reconciliation_flags(cold_rows).unionByName(
            _hot_key_reconciliation_flags(hot_rows)
        )
    else:
        per_order = _reconciliation_flags(combined)
    finding = (
        F.when(F.col("accepted_rows") == 0, "never_accepted")
        .when(F.col("is_altered"), "altered")
        .when(
            ~F.col("is_stored"),
            F.when(F.col("is_pending"), "undrained").otherwise("lost"),
        )
    )
    findings = per_order.select(
        "order_id", finding.alias("finding"), "accepted_rows", "is_stored", "is_pending"
    )
    return findings.where(F.col("finding").isNotNull())


def _reconciliation_flags(combined: DataFrame) -> DataFrame:
    """Flag which sources contain each id and whether it is stored with a payload that was never accepted.

    When sorted by payload and source, a stored row is first in its payload group only if no accepted row matches it.
    All window functions reuse that sort, whereas each aggregation would hold another copy of the task's ids.
    """
    source = F.col("source")
    id_window = Window.partitionBy("order_id")
    sorted_window = id_window.orderBy(*PAYLOAD, source)
    is_first = F.row_number().over(sorted_window) == 1
    change_flags = (
        ~F.lag(name).over(sorted_window).eqNullSafe(F.col(name)) for name in PAYLOAD
    )
    flagged = combined.select(
        "order_id",
        source,
        is_first.alias("leads_id"),
        F.greatest(is_first, *change_flags).alias("leads_payload"),
    )
    aggregates = {
        "accepted_rows": F.count_if(source == _ACCEPTED).over(id_window),
        "is_stored": F.bool_or(source == _STORED).over(id_window),
        "is_pending": F.bool_or(source == _PENDING).over(id_window),
        "is_altered": F.bool_or((source == _STORED) & F.col("leads_payload")).over(
            id_window
        ),
    }
    return (
        flagged.withColumns(aggregates)
        .where("leads_id")
        .select("order_id", *aggregates)
    )


def _hot_key_reconciliation_flags(combined: DataFrame) -> DataFrame:
    """Compute the same result as ``_reconciliation_flags``, pre-aggregating by payload to handle skewed ids."""
    source = F.col("source")
    per_payload = combined.groupBy("order_id", *PAYLOAD).agg(
        F.count_if(source == _ACCEPTED).alias("accepted"),
        F.bool_or(source == _STORED).alias("stored"),
        F.bool_or(source == _PENDING).alias("pending"),
    )
    return per_payload.groupBy("order_id").agg(
        F.sum("accepted").alias("accepted_rows"),
        F.bool_or("stored").alias("is_stored"),
        F.bool_or("pending").alias("is_pending"),
        F.bool_or(F.col("stored") & (F.col("accepted") == 0)).alias("is_altered"),
    )


def classify_duplicate_orders(accepted: DataFrame) -> DataFrame:
    """Classify order ids accepted more than once as resends, changed orders or id collisions between accounts."""
    duplicate_ids = (
        accepted.groupBy("order_id")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where(F.col("first_seq") < F.col("last_seq"))
    )
    group_cols = ["order_id", "first_seq", "last_seq"]
    per_payload = (
        salted_join(
            accepted,
            materialize_unless_small(duplicate_ids),
            ["order_id"],
            spread_by="seq",
        )
        .groupBy(*group_cols, *PAYLOAD)
        .agg(
            F.count("*").alias("copies"),
            F.sum(F.when(F.col("seq") < F.col("last_seq"), F.col("amount"))).alias(
                "overwritten"
            ),
        )
    )
    per_order = per_payload.groupBy(*group_cols).agg(
        F.sum("copies").alias("copies"),
        F.count_distinct("user_id").alias("accounts"),
        F.count("*").alias("payloads"),
        total("overwritten").alias("overwritten_amount"),
    )
    duplicate_type = (
        F.when(F.col("accounts") > 1, "clash")
        .when(F.col("payloads") > 1, "changed")
        .otherwise("resend")
    )
    return per_order.withColumn("repeat_kind", duplicate_type).select(
        "order_id",
        "copies",
        "accounts",
        "payloads",
        "first_seq",
        "last_seq",
        "repeat_kind",
        "overwritten_amount",
    )
