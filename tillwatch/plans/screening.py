"""Fraud screening jobs that classify orders from the live queue or by replaying the order history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.counters import deserialize_counters, resume_summary
from tillwatch.operators.messages import decode_verdicts
from tillwatch.operators.pace import risk_profiles
from tillwatch.operators.risk import list_history, risk_lookup, with_risk_flag_as_of
from tillwatch.operators.screening import (
    Rules,
    classify,
    classify_by_calendar_minute,
    final_verdicts,
    purchase_windows,
    revenue_by_verdict,
)
from tillwatch.plans._inputs import load_allowed_history, load_flagged_history
from tillwatch.runtime.workspace import new_scratch_path
from tillwatch.schemas import ORDER_FIELDS
from tillwatch.sources.logs import FileQueue
from tillwatch.sources.risk_list import RiskList
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.streaming.worker import FraudWorker


def fraud_worker_stream(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    max_files: int | None = None,
) -> DataFrame:
    """Screen the order stream against point-in-time risk flags and return the published verdicts."""
    scratch_dir = new_scratch_path(spark, "screening")
    risk_list = RiskList(spark, f"{scratch_dir}/risk_list")
    risk_list.set_up(read_table(spark, data_dir, "risk_countries"))
    risk_list.seed()
    risk_list.update(read_table(spark, data_dir, "risk_updates"))
    verdict_queue = FileQueue(spark, f"{scratch_dir}/verdict_queue")
    messages = stream_table(spark, data_dir, "order_messages", max_files)
    FraudWorker(
        messages, risk_list, verdict_queue, f"{scratch_dir}/worker", rules
    ).catch_up()
    return decode_verdicts(verdict_queue.read()).select(
        "message_id",
        *ORDER_FIELDS,
        "status",
        "reason",
        F.col("sent_at").alias("decided_at"),
    )


def velocity_state_resume(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    max_files: int | None = None,
) -> DataFrame:
    """Restore the saved velocity counters, process the queue, then save and return the updated counters."""
    scratch_dir = new_scratch_path(spark, "screening")
    risk_list = RiskList(spark, f"{scratch_dir}/risk_list")
    risk_list.set_up(read_table(spark, data_dir, "risk_countries"))
    messages = stream_table(spark, data_dir, "order_messages", max_files)
    worker = FraudWorker(messages, risk_list, None, f"{scratch_dir}/worker", rules)
    worker.load_counters(read_table(spark, data_dir, "velocity_states"))
    initial_counters = worker.counters.read()
    worker.catch_up()
    final_counters = deserialize_counters(
        worker.save_counters(f"{scratch_dir}/velocity_states")
    )
    return resume_summary(initial_counters, worker.decisions.read(), final_counters)


def classify_orders(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Classify historical orders, applying the country risk rule before the velocity limit."""
    orders = load_flagged_history(
        spark, data_dir, "order_id", "country_code", "product", "amount"
    )
    return classify(orders, rules).select(
        "seq", *ORDER_FIELDS, "ordered_at", "status", "reason"
    )


def classify_with_list_history(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Classify historical orders using the risk list as of each order's event time."""
    history = list_history(
        read_table(spark, data_dir, "risk_countries"),
        read_table(spark, data_dir, "risk_updates"),
    )
    orders = read_table(spark, data_dir, "order_events").drop("product", "queued_at")
    classified = classify(
        with_risk_flag_as_of(orders, risk_lookup(history), "ordered_at"), rules
    )
    return classified.select(
        "seq", "order_id", "country_code", "update_id", "status", "reason"
    )


def classify_with_price_rule(
    spark: SparkSession, data_dir: str, price_ceiling: float | None = 5000
) -> DataFrame:
    """Classify historical orders, also blocking amounts above ``price_ceiling``; None disables this rule."""
    classified = classify(
        load_flagged_history(spark, data_dir, "order_id", "amount"),
        Rules(price_ceiling=price_ceiling),
    )
    return classified.select("seq", "order_id", "amount", "status", "reason")


def velocity_calendar_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify historical orders, applying the velocity limit over tumbling calendar-minute windows."""
    classified = classify_by_calendar_minute(
        load_flagged_history(spark, data_dir, "order_id")
    )
    return classified.select(
        "seq",
        "order_id",
        "user_id",
        "minute_start",
        "place_in_minute",
        "status",
        "reason",
    )


def velocity_windows(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Return each user's velocity windows to explain why their orders were approved or blocked."""
    return purchase_windows(load_allowed_history(spark, data_dir), rules).select(
        "user_id",
        "window_no",
        "opening_seq",
        "opened_at",
        "last_order_at",
        "approved_orders",
        "blocked_orders",
        "blocked_amount",
    )


def approved_revenue_replay(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Compute revenue and blocked amounts per country from the order history, bypassing the order store."""
    orders = load_flagged_history(spark, data_dir, "order_id", "country_code", "amount")
    return revenue_by_verdict(final_verdicts(orders, rules))


def user_risk_profile(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Summarize each user's orders, blocked orders, distinct countries and peak order rate for bot detection."""
    return risk_profiles(
        load_flagged_history(spark, data_dir, "country_code", "amount"), rules
    )
