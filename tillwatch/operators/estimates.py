"""Approximate aggregations using fixed-size sketches that are built in parallel and then merged.

A single task merges all sketches of a group, so one sketch for each of a million input files would overload it.
Sketches are therefore built on input coalesced to the shuffle parallelism, or merged in two stages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import is_finite
from tillwatch.functions.times import utc_date
from tillwatch.runtime.sizes import get_shuffle_partitions

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_MERGING_TASKS = 1000


def buyer_sketches(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the order count and a HyperLogLog ``sketch`` of buyers per country and UTC day.

    A ``precision`` of 14 takes at most 16 KB and has a standard error of 0.8%.
    """
    # Hash the user id because sketches skip the empty string, which is a valid id.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), precision)
    by_country_day = _coalesce_partitions(orders).groupBy(
        "country_code", utc_date("ordered_at").alias("order_day")
    )
    return by_country_day.agg(sketch.alias("sketch"), F.count("*").alias("orders"))


def buyers_by_grain(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per country and day, per country, per day and overall."""
    grain = F.lit(["country_day", "country", "day", "all"])[F.grouping_id().cast("int")]
    merged = sketches.cube("country_code", "order_day").agg(
        grain.alias("grain"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        F.sum("orders").alias("total_orders"),
    )
    return merged.select("grain", "country_code", "order_day", "buyers", "total_orders")


def amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate amount quantiles per country and status, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx("amount", list(QUANTILES.values()), accuracy)
    groups = (
        _coalesce_partitions(orders)
        .where(is_finite("amount"))
        .groupBy("country_code", "status")
    )
    return groups.agg(
        F.count("*").alias("total_orders"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitter_accounts(
    orders: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return every account with at least ``min_share`` of all orders, and none below 80% of that share.

    A frequent-items sketch that tracks k accounts has an error below 3.5 / k of all orders. It is
    sized to keep the error within 10% of ``min_share``, and the threshold is set 10% below ``min_share``.
    """
    max_tracked = round(50 / min_share)
    top_k = round(1.25 / min_share)
    partial_sketches = orders.groupBy(
        (F.spark_partition_id() % _MERGING_TASKS).alias("part")
    ).agg(
        F.call_function("approx_top_k_accumulate", "user_id", F.lit(max_tracked)).alias(
            "sketch"
        ),
        F.count("*").alias("orders"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(max_tracked)
    )
    # Spark fails when combining zero sketches. Grouping by a constant avoids this on empty input.
    summary = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k)).alias(
            "leaders"
        ),
        F.sum("orders").alias("all_orders"),
    )
    top_accounts = summary.select(
        F.inline("leaders").alias("user_id", "estimated_orders"), "all_orders"
    )
    return top_accounts.where(
        F.col("estimated_orders") >= 0.9 * min_share * F.col("all_orders")
    )


def _coalesce_partitions(df: DataFrame) -> DataFrame:
    return df.coalesce(
        max(get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism)
    )
