"""Approximate aggregation jobs that accept a small, bounded error to run in a single pass with low memory use."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.estimates import (
    amount_quantiles,
    buyer_sketches,
    buyers_by_grain,
    find_heavy_hitter_accounts,
)
from tillwatch.runtime.workspace import new_scratch_path, materialize_at
from tillwatch.sources.tables import read_table


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store buyer sketches per country and day, then merge them to estimate distinct buyers at coarser grains."""
    sketches = buyer_sketches(read_table(spark, data_dir, "order_events"))
    return buyers_by_grain(
        materialize_at(sketches, new_scratch_path(spark, "buyer-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail amounts per country and status, for tuning limits and colour thresholds."""
    return amount_quantiles(read_table(spark, data_dir, "stored_orders"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts (at least 0.5% of all orders) without computing a count for every account."""
    return find_heavy_hitter_accounts(read_table(spark, data_dir, "order_events"))
