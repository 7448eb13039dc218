"""Unsupervised anomaly scoring of orders against product and account baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import log_price
from tillwatch.operators.pace import with_velocity
from tillwatch.operators.screening import PLACEMENT_SORT_KEYS
from tillwatch.runtime.workspace import materialize
from tillwatch.skew.hot_keys import HotKeys, salted_join, materialize_unless_small

# Lower bounds on the spread of log amounts, so that a few cents' deviation from a fixed price is not an outlier.
_MIN_PRODUCT_SPREAD = 0.25
_MIN_ACCOUNT_SPREAD = 1.0
_IQR_PER_STDDEV = 1.349
_INVALID_AMOUNT_SCORE = 5.0
# Number of separate visits at which an account's baseline velocity and country entropy get a weight of 0.5.
_ORDERS_FOR_HALF_WEIGHT = 10


def anomaly_scores(orders: DataFrame) -> DataFrame:
    """Compute each order's anomaly score and identify the signal that contributes most.

    The score is the sum of four log-scale signals, each near 0 for a typical order:

    - ``product_price``: distance from the product's median, in robust standard deviations.
    - ``account_spend``: distance from the account's mean log amount.
    - ``country``: surprisal of the order's country for the account, in excess of its country entropy.
    - ``pace``: how far the account's order velocity over the last minute exceeds its baseline.

    The entropy and velocity baselines are weighted by the account's number of separate visits.
    Otherwise a bot with a single burst of orders would set its own baseline and look normal.
    """
    features = orders.select(
        "order_id",
        "user_id",
        "country_code",
        "product",
        *PLACEMENT_SORT_KEYS,
        log_price("amount").alias("log_amount"),
    )
    velocity_df = materialize(with_velocity(features))
    product_stats = materialize_unless_small(_product_quartiles(velocity_df))
    with_baselines = salted_join(
        velocity_df,
        _account_baselines(velocity_df),
        ["user_id", "country_code"],
        spread_by="seq",
    )
    enriched = HotKeys(velocity_df, ["product"]).join(
        with_baselines, product_stats, spread_by="seq"
    )

    signals = _anomaly_signals()
    score_exprs = (signal.alias(f"{name}_score") for name, signal in signals.items())
    scored = enriched.select("seq", "order_id", "user_id", *score_exprs)
    scores = {name: F.col(f"{name}_score") for name in signals}
    strongest = F.greatest(
        *(
            F.struct(score.alias("size"), F.lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    main_signal = F.when(strongest["size"] > 0, strongest["name"])
    return scored.withColumns(
        {"anomaly_score": sum(scores.values()), "main_signal": main_signal}
    )


def _anomaly_signals() -> dict[str, Column]:
    log_amount = F.col("log_amount")
    quartiles = F.col("quartiles")
    product_spread = F.greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(_MIN_PRODUCT_SPREAD)
    )
    account_spread = F.greatest("spend_spread", F.lit(_MIN_ACCOUNT_SPREAD))
    price_score = _deviation_score((log_amount - quartiles[1]) / product_spread)
    weight = F.col("visits") / (F.col("visits") + _ORDERS_FOR_HALF_WEIGHT)
    return {
        "product_price": F.coalesce(price_score, F.lit(_INVALID_AMOUNT_SCORE)),
        "account_spend": F.zeroifnull(
            _deviation_score((log_amount - F.col("usual_spend")) / account_spread)
        ),
        "country": F.greatest(
            F.log(F.col("orders") / F.col("orders_here")) - weight * F.col("variety"),
            F.lit(0.0),
        ),
        "pace": F.greatest(
            F.log1p("pace") - weight * F.log1p("usual_pace"), F.lit(0.0)
        ),
    }


def _deviation_score(z_score: Column) -> Column:
    """Convert a z-score to a score that grows quadratically near zero and logarithmically in the tails."""
    return F.log1p(z_score**2 / 4)


def _product_quartiles(orders: DataFrame) -> DataFrame:
    """Compute each product's log-amount ``quartiles`` from a histogram with bins of 0.01 (about 1% in price)."""
    histogram = orders.groupBy(
        "product", (F.rint(F.col("log_amount") * 100) / 100).alias("step")
    ).count()
    return histogram.groupBy("product").agg(
        F.percentile("step", [0.25, 0.5, 0.75], F.col("count")).alias("quartiles")
    )


def _account_baselines(velocity_df: DataFrame) -> DataFrame:
    """Return order counts per account and country, with the account's baseline spend, velocity and country entropy."""
    log_amount = F.col("log_amount")
    country_stats = velocity_df.groupBy("user_id", "country_code").agg(
        F.count("*").alias("orders_here"),
        F.count_if(F.col("pace") == 0).alias("visits"),
        F.sum("pace").alias("paces"),
        F.count(log_amount).alias("priced"),
        F.sum(log_amount).alias("spend"),
        F.sum(log_amount**2).alias("spend_squares"),
    )
    country_orders = F.col("orders_here")
    total_orders = F.sum("orders_here")
    mean_spend = F.try_divide(F.sum("spend"), F.sum("priced"))
    variance = F.try_divide(F.sum("spend_squares"), F.sum("priced")) - mean_spend**2
    account_stats = country_stats.groupBy("user_id").agg(
        total_orders.alias("orders"),
        F.sum("visits").alias("visits"),
        (F.sum("paces") / total_orders).alias("usual_pace"),
        mean_spend.alias("usual_spend"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("spend_spread"),
        (
            F.log(total_orders)
            - F.sum(country_orders * F.log(country_orders)) / total_orders
        ).alias("variety"),
    )
    return country_stats.select("user_id", "country_code", "orders_here").join(
        account_stats, "user_id"
    )
