"""Jobs that maintain and analyze the country risk list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.risk import (
    find_evasions,
    list_history,
    orders_per_update,
    period_impact,
    with_list_entry,
)
from tillwatch.plans._inputs import load_flagged_history
from tillwatch.runtime.workspace import new_scratch_path
from tillwatch.sources.risk_list import RiskList
from tillwatch.sources.tables import read_table


def risk_list_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the risk list from the saved table, merge in the defaults, and return the old and new flags."""
    saved_flags = read_table(spark, data_dir, "risk_countries")
    risk_list = RiskList(spark, new_scratch_path(spark, "risk-list"))
    risk_list.set_up(saved_flags)
    risk_list.seed()
    previous_flags = saved_flags.withColumnRenamed("is_risk", "was_risk")
    return (
        risk_list.current()
        .drop("update_id")
        .join(previous_flags, "country_code", "left")
    )


def risk_list_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates to the saved risk list and return each flag with the ID of the update that set it."""
    risk_list = RiskList(spark, new_scratch_path(spark, "risk-list"))
    risk_list.set_up(read_table(spark, data_dir, "risk_countries"))
    accepted_updates = risk_list.update(read_table(spark, data_dir, "risk_updates"))
    update_counts = accepted_updates.groupBy("country_code").agg(
        F.count("*").alias("valid_updates")
    )
    return (
        risk_list.current()
        .join(update_counts, "country_code", "left")
        .fillna({"valid_updates": 0})
    )


def risk_update_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's validation errors, or the number of orders it applied to while in effect."""
    risk_list = RiskList(spark, new_scratch_path(spark, "risk-list"))
    accepted_updates = risk_list.update(read_table(spark, data_dir, "risk_updates"))
    rejected_updates = (
        risk_list.rejected.read()
        .withColumn("status", F.lit("rejected"))
        .drop("changed_at", "message")
    )
    responses = accepted_updates.unionByName(rejected_updates, allowMissingColumns=True)
    order_counts = orders_per_update(
        read_table(spark, data_dir, "order_events"), risk_list.history()
    )
    return responses.join(order_counts, "update_id", "left").fillna(
        {"governed_orders": 0}
    )


def risk_country_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its country's risk flag and whether the country is in the saved risk list."""
    orders = read_table(spark, data_dir, "order_events")
    flagged_orders = with_list_entry(
        orders, read_table(spark, data_dir, "risk_countries")
    )
    return flagged_orders.select(
        "seq", "order_id", "country_code", "is_listed", "is_risk"
    )


def risk_period_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each country's high-risk periods, with the count and amount of orders blocked in each."""
    history = list_history(
        read_table(spark, data_dir, "risk_countries"),
        read_table(spark, data_dir, "risk_updates"),
    )
    return period_impact(read_table(spark, data_dir, "order_events"), history)


def risk_country_evasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders from an allowed country up to ten minutes after the same user ordered from a high-risk one."""
    return find_evasions(load_flagged_history(spark, data_dir, "country_code"))
