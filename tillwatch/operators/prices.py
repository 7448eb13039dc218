"""Typical prices and outlier detection per product, using medians or sigma clipping.

Both methods operate on counts per product and amount, so the cost of processing a hot product
depends only on its number of distinct prices.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.functions.money import is_valid_price
from tillwatch.runtime.workspace import new_scratch_path, materialize, materialize_at
from tillwatch.schemas import DOUBLE, LONG, TEXT, build_schema
from tillwatch.skew.hot_keys import (
    HotKeys,
    hot_rows,
    salted_join,
    materialize_unless_small,
)
from tillwatch.skew.ordered_groups import PrecedingAggregate, OrderedGroups

MIN_ORDERS = 20
HALF_CENT = 0.005
PRICE_BAND = build_schema(
    build_schema(product=TEXT, rounds=LONG, kept_orders=LONG, dropped_orders=LONG),
    build_schema(mean_amount=DOUBLE, low_amount=DOUBLE, high_amount=DOUBLE),
)


def priced(orders: DataFrame) -> DataFrame:
    """Return the orders with a finite, positive amount."""
    return orders.where(is_valid_price(F.col("amount")))


def price_counts(orders: DataFrame) -> DataFrame:
    """Count validly priced orders per product and amount."""
    return priced(orders).groupBy("product", "amount").agg(F.count("*").alias("orders"))


def median_amounts(counts: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Compute the exact lower median and ``all_orders`` per product from the output of ``price_counts``.

    Products with fewer than ``min_orders`` orders are excluded.
    """
    totals = counts.groupBy("product").agg(F.sum("orders").alias("all_orders"))
    cumulative = OrderedGroups.of(counts, ["product"], ["amount"]).before_each_row(
        cheaper=PrecedingAggregate.sum("orders")
    )
    median_rank = F.ceil(F.col("all_orders") / 2)
    return (
        HotKeys(counts, ["product"])
        .join(
            cumulative,
            materialize_unless_small(totals.where(F.col("all_orders") >= min_orders)),
            spread_by="amount",
        )
        .where(
            median_rank.between(
                F.col("cheaper") + 1, F.col("cheaper") + F.col("orders")
            )
        )
        .select("product", F.col("amount").alias("usual_amount"), "all_orders")
    )


def find_outlier_orders(
    orders: DataFrame, factor: float = 4, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return orders priced above their product's median times ``factor``, or below the median divided by it."""
    medians = materialize(
        median_amounts(materialize_unless_small(price_counts(orders)), min_orders)
    )
    amount = F.col("amount")
    median_amount = F.col("usual_amount")
    direction = F.when(amount > median_amount * factor, "high").when(
        amount < median_amount / factor, "low"
    )
    outliers = salted_join(priced(orders), medians, ["product"], spread_by="seq").where(
        direction.isNotNull()
    )
    return outliers.select(
        "seq",
        "order_id",
        "product",
        "amount",
        "usual_amount",
        direction.alias("direction"),
    )


def sigma_clipped_bands(
    orders: DataFrame, num_sigmas: float = 3, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Compute each product's price band by sigma clipping until no amount falls outside the band.

    The band extends ``num_sigmas`` sample standard deviations plus half a cent on each side of the mean.
    A product with at most ``hot_rows`` distinct prices is clipped within a single task. The others are
    clipped in distributed passes until they converge. To prevent overflow for any finite amount, both
    paths weight amounts before summing them and scale deviations by the maximum amount.
    """
    counts = materialize(price_counts(orders))
    hot_products = materialize(
        counts.groupBy("product")
        .count()
        .where(F.col("count") > hot_rows(orders))
        .select("product")
    )
    bands = _clip_in_pandas(
        counts.join(hot_products, "product", "left_anti"), num_sigmas, min_orders
    )
    if hot_products.isEmpty():
        return bands
    hot_counts = materialize(
        salted_join(
            counts, hot_products, ["product"], spread_by="amount", how="left_semi"
        )
    )
    return bands.unionByName(
        _clip_in_distributed_passes(hot_counts, num_sigmas, min_orders)
    )


def _clip_in_pandas(counts: DataFrame, num_sigmas: float, min_orders: int) -> DataFrame:
    def sigma_clip(amounts: np.ndarray, weights: np.ndarray) -> tuple:
        total_orders = weights.sum()
        for iteration in count():
            size = int(weights.sum())
            max_amount = float(amounts[-1])
            mean = float(
                np.clip(
                    np.sum(amounts * (weights / total_orders)) * (total_orders / size),
                    amounts[0],
                    max_amount,
                )
            )
            sum_squares = np.sum(weights * ((amounts - mean) / max_amount) ** 2)
            margin = (
                max_amount * (num_sigmas * math.sqrt(sum_squares / max(size - 1, 1)))
                + HALF_CENT
            )
            in_band = (amounts >= mean - margin) & (amounts <= mean + margin)
            if in_band.all() or not in_band.any():
                return (
                    iteration,
                    size,
                    total_orders - size,
                    mean,
                    mean - margin,
                    mean + margin,
                )
            amounts = amounts[in_band]
            weights = weights[in_band]

    def clip_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bands = [
                (product, *sigma_clip(amounts, weights))
                for product, amounts, weights in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(bands, columns=PRICE_BAND.names)

    prices = F.sort_array(F.collect_list(F.struct("amount", "orders")))
    products = counts.groupBy("product").agg(
        prices.alias("prices"), F.sum("orders").alias("all_orders")
    )
    histograms = products.where(F.col("all_orders") >= min_orders).select(
        "product", "prices.amount", "prices.orders"
    )
    return histograms.mapInPandas(clip_products, PRICE_BAND)


def _clip_in_distributed_passes(
    counts: DataFrame, num_sigmas: float, min_orders: int
) -> DataFrame:
    """Run distributed sigma clipping. Retained amounts form an interval, so each pass forwards only its bounds."""
    spark = counts.sparkSession
    scratch_path = new_scratch_path(spark, "price-bands")
    totals = (
        counts.groupBy("product")
        .agg(F.sum("orders").alias("all_orders"))
        .where(F.col("all_orders") >= min_orders)
    )
    unconverged = materialize(totals).withColumns(
        {"floor": F.lit(0.0), "ceiling": F.lit(np.inf)}
    )
    has_outliers = (F.col("cheapest") < F.col("low_amount")) | (
        F.col("dearest") > F.col("high_amount")
    )
    hot_keys = HotKeys(counts, ["product"])
    for iteration in count():
        observation = Observation()
        candidate_bands = _bands(counts, hot_keys, unconverged, num_sigmas)
        observed = candidate_bands.observe(
            observation, F.count_if(has_outliers).alias("unsettled")
        )
        bands = materialize_at(observed, f"{scratch_path}/rounds={iteration}")
        if not observation.get["unsettled"]:
            break
        unconverged = bands.where(has_outliers).select(
            "product",
            "all_orders",
            F.greatest("cheapest", "low_amount").alias("floor"),
            F.least("dearest", "high_amount").alias("ceiling"),
        )
    converged = (
        spark.read.schema(build_schema(bands.schema, rounds=LONG))
        .parquet(scratch_path)
        .where(~has_outliers)
    )
    return converged.withColumn(
        "dropped_orders", F.col("all_orders") - F.col("kept_orders")
    ).select(*PRICE_BAND.names)


def _bands(
    counts: DataFrame, hot_keys: HotKeys, unconverged: DataFrame, num_sigmas: float
) -> DataFrame:
    """Compute each unconverged product's price band from the amounts between its ``floor`` and ``ceiling``."""
    amount, order_count, mean, max_amount = map(
        F.col, ("amount", "orders", "mean_amount", "dearest")
    )

    def join_within_bounds(
        products: DataFrame, low_col: str, high_col: str
    ) -> DataFrame:
        return hot_keys.join(counts, products, spread_by="amount").where(
            amount.between(F.col(low_col), F.col(high_col))
        )

    weighted_mean = F.sum(amount * (order_count / F.col("all_orders"))) * (
        F.col("all_orders") / F.sum(order_count)
    )
    stats = (
        join_within_bounds(unconverged, "floor", "ceiling")
        .groupBy("product", "all_orders")
        .agg(
            F.sum(order_count).alias("kept_orders"),
            F.min(amount).alias("cheapest"),
            F.max(amount).alias("dearest"),
            F.greatest(F.min(amount), F.least(weighted_mean, F.max(amount))).alias(
                "mean_amount"
            ),
        )
    )
    sum_squares = F.sum(order_count * F.pow((amount - mean) / max_amount, 2))
    margin = (
        max_amount
        * (
            num_sigmas
            * F.sqrt(sum_squares / F.greatest(F.col("kept_orders") - 1, F.lit(1)))
        )
        + HALF_CENT
    )
    products = join_within_bounds(materialize(stats), "cheapest", "dearest").groupBy(
        *stats.columns
    )
    return products.agg(
        (mean - margin).alias("low_amount"), (mean + margin).alias("high_amount")
    )
