"""Forecast each country's daily sales using weekly seasonality and a linear trend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import is_finite
from tillwatch.functions.times import utc_epoch_day
from tillwatch.runtime.workspace import materialize
from tillwatch.skew.versions import latest_per_key

WEEK = 7


def daily_sales(orders: DataFrame) -> DataFrame:
    """Sum ``sales`` per country and UTC epoch ``day``, using the latest version of each order."""
    versions = orders.select(
        "order_id",
        "seq",
        "country_code",
        "amount",
        utc_epoch_day("ordered_at").alias("day"),
    )
    latest_orders = latest_per_key(versions, ["order_id"], ["seq"]).where(
        is_finite("amount")
    )
    return latest_orders.groupBy("country_code", "day").agg(
        F.sum("amount").alias("sales")
    )


def forecast_next_week(daily_totals: DataFrame) -> DataFrame:
    """Forecast the next seven days with a least-squares fit of one intercept per weekday and a shared slope.

    Centring each day on its weekday's mean makes the slope a ratio of two sums and each intercept a
    mean. Days without sales add nothing to the sums, so they need no rows. Under two weeks of history
    is too little to separate trend from seasonality and produces no forecast.
    """
    daily_totals = materialize(daily_totals)
    first_day, last_day = daily_totals.select(
        F.zeroifnull(F.min("day")), F.zeroifnull(F.max("day"))
    ).first()

    # Each target day identifies a weekday, whose observations fall 1 to ``num_weeks`` weeks before it.
    target_day = F.col("target")
    num_weeks = F.floor((target_day - first_day) / WEEK)
    mean_day = target_day - WEEK * (num_weeks + 1) / 2
    sum_of_squares = WEEK**2 * num_weeks * (num_weeks * num_weeks - 1) / 12
    sales = F.when(
        F.pmod(target_day - F.col("day"), WEEK) == 0, F.col("sales")
    ).otherwise(0.0)
    weekday_stats = (
        daily_totals.where(F.lit(last_day - first_day + 1 >= 2 * WEEK))
        .withColumn(
            "target", F.explode(F.sequence(F.lit(last_day + 1), F.lit(last_day + WEEK)))
        )
        .groupBy("country_code", "target")
        .agg(
            F.sum(sales).alias("sales"),
            F.sum(sales * (F.col("day") - mean_day)).alias("moment"),
        )
    )
    country_window = Window.partitionBy("country_code")
    slope = F.sum("moment").over(country_window) / F.sum(sum_of_squares).over(
        country_window
    )
    return weekday_stats.select(
        "country_code",
        F.date_from_unix_date(target_day).alias("forecast_day"),
        (F.col("sales") / num_weeks + slope * (target_day - mean_day)).alias(
            "forecast_amount"
        ),
        slope.alias("daily_trend"),
    )
