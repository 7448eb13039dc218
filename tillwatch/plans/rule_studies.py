"""Jobs for evaluating and tuning the fraud rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.flag_reversals import flag_reversal_effects
from tillwatch.operators.rule_studies import (
    catch_rates,
    compare_window_strategies,
    fraud_labels,
    limit_sweep,
    verdicts_changed_by_resends,
)
from tillwatch.operators.screening import final_verdicts
from tillwatch.plans._inputs import load_allowed_history, load_flagged_history
from tillwatch.sources.tables import read_table


def velocity_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    window_lengths: Sequence[int] = (30, 60, 300),
    order_limits: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Compute the orders, users and amount blocked by each combination of window length and order limit."""
    return limit_sweep(
        load_allowed_history(spark, data_dir), window_lengths, order_limits
    )


def velocity_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare velocity limit verdicts under anchored, calendar-minute and sliding windows."""
    return compare_window_strategies(load_allowed_history(spark, data_dir))


def risk_list_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country, count the verdicts that would change if its risk flag were inverted."""
    return flag_reversal_effects(load_flagged_history(spark, data_dir, "country_code"))


def resend_false_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose verdict changes when retries count toward the velocity limit."""
    return verdicts_changed_by_resends(
        load_flagged_history(spark, data_dir, "order_id", "amount")
    )


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule's precision and recall against fraud labels from manual reviews."""
    verdicts = final_verdicts(load_flagged_history(spark, data_dir, "order_id"))
    return catch_rates(
        verdicts, fraud_labels(read_table(spark, data_dir, "order_reviews"))
    )
