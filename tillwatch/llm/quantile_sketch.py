"""A mergeable quantile sketch, stored as a DataFrame of counts in logarithmically spaced buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Merging sums the bucket counts, so tasks can partially aggregate
before the shuffle regardless of group size, and quantile estimates are unaffected by partitioning or retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Values below this are treated as zero.
MIN_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of the non-negative ``value`` column for each group of ``keys``, ignoring null values."""
    bucket = F.when(
        value >= MIN_VALUE, F.ceil(F.log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    return (
        df.where(value.isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``sketches`` to the coarser grouping ``keys``. Equivalent to sketching the raw values by those keys."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and one quantile column per entry in ``probabilities``.

    Estimates are within ``RELATIVE_ERROR``. A group has at most a few thousand buckets, regardless of its size.
    """
    window = Window.partitionBy(*keys)
    bucket_value = F.coalesce(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    cdf = sketches.withColumn(
        "rank", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    quantiles = (
        F.min(F.when(F.col("rank") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    return cdf.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
