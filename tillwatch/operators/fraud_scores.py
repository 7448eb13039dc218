"""A fraud scoring model trained on reviewed orders to complement the fixed rules."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import log_price
from tillwatch.operators.pace import group_accounts_with_velocity
from tillwatch.operators.rule_studies import fraud_labels
from tillwatch.operators.screening import PLACEMENT_SORT_KEYS
from tillwatch.runtime.workspace import materialize
from tillwatch.skew.hot_keys import HotKeys, salted_join, materialize_unless_small
from tillwatch.skew.ordered_groups import PrecedingAggregate, OrderedGroups

FEATURE_COUNT = 12


def order_features(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features from each order's price and its account's history at the time of the order.

    Baseline prices use only data before ``cutoff``, so no future data leaks into orders from ``cutoff`` on.
    """
    base_features = orders.select(
        "order_id",
        "user_id",
        "country_code",
        "product",
        *PLACEMENT_SORT_KEYS,
        log_price("amount").alias("log_amount"),
    )
    before_cutoff = base_features.where(F.col("ordered_at") < cutoff)
    baseline_prices = materialize_unless_small(
        before_cutoff.groupBy("product").agg(F.avg("log_amount").alias("usual"))
    )
    prior_count = PrecedingAggregate.sum(F.isnotnull("ordered_at").cast("int"))
    last_order_time = PrecedingAggregate.max("ordered_at")
    history = (
        group_accounts_with_velocity(
            base_features, earlier=prior_count, latest=last_order_time
        )
        .grouped_by("user_id", "country_code")
        .before_each_row(earlier_here=prior_count, latest_here=last_order_time)
    )
    enriched = HotKeys(orders, ["product"]).join(
        history, baseline_prices, spread_by="seq", how="left"
    )

    log_prior_orders = F.log1p("earlier")
    log_velocity = F.log1p("pace")
    other_country_share = F.zeroifnull(1 - F.try_divide("earlier_here", "earlier"))
    country_changed = (~F.col("latest").eqNullSafe(F.col("latest_here"))).cast("double")
    # High velocity and country changes are normal for a shared account but suspicious for a low-volume one.
    behaviour_features = [log_velocity, F.sqrt(other_country_share), country_changed]
    features = F.array(
        F.zeroifnull("log_amount"),
        F.least(F.zeroifnull(F.abs(F.col("log_amount") - F.col("usual"))), F.lit(1.5)),
        log_prior_orders,
        log_prior_orders**2,
        log_velocity**2,
        other_country_share,
        *behaviour_features,
        *(feature * log_prior_orders for feature in behaviour_features),
    )
    return enriched.select("seq", "order_id", "ordered_at", features.alias("features"))


def train_model(
    features: DataFrame, reviews: DataFrame, cutoff: datetime
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression model to the orders placed and reviewed before ``cutoff``.

    If the training data does not contain both fraudulent and legitimate orders, the model scores
    every order 0.5.
    """
    labels = fraud_labels(reviews.where(F.col("reviewed_at") < cutoff))
    labelled = salted_join(
        features.where(F.col("ordered_at") < cutoff),
        labels,
        ["order_id"],
        spread_by="seq",
    )
    training_data = materialize(
        labelled.select("features", F.col("is_fraud").cast("double").alias("label"))
    )
    if training_data.select("label").distinct().count() < 2:
        zero_features = F.array_repeat(F.lit(0.0), FEATURE_COUNT).alias("features")
        training_data = features.sparkSession.range(2).select(
            zero_features, F.col("id").cast("double").alias("label")
        )
    # With so few features, iteratively reweighted least squares needs far fewer passes than a gradient method.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, maxIter=10, tol=0.01
    )
    return estimator.fit(
        training_data.withColumn("features", array_to_vector(F.col("features")))
    )


def score_orders(
    model: GeneralizedLinearRegressionModel, features: DataFrame
) -> DataFrame:
    """Predict each order's ``fraud_score``, the probability that a review would find fraud."""
    scored = model.transform(
        features.withColumn("features", array_to_vector(F.col("features")))
    )
    return scored.select("seq", "order_id", F.col("prediction").alias("fraud_score"))


def evaluate_scores(
    scores: DataFrame, labels: DataFrame, score_col: str = "fraud_score"
) -> DataFrame:
    """Return one row with the count, fraud rate, mean score and ROC AUC of the labelled orders.

    AUC is the probability that a fraudulent order scores higher than a legitimate one, with ties counting half.
    """
    counts_by_score = materialize_unless_small(
        salted_join(scores, labels, ["order_id"], spread_by=score_col)
        .groupBy(score_col)
        .agg(
            F.count_if("is_fraud").alias("fraud"),
            F.count_if(~F.col("is_fraud")).alias("honest"),
        )
    )
    cumulative_counts = OrderedGroups.of(
        counts_by_score, [], [score_col]
    ).before_each_row(honest_below=PrecedingAggregate.sum("honest"))
    positives = F.col("fraud").cast("double")
    negatives = F.col("honest")
    u_statistic = F.sum(positives * (F.col("honest_below") + negatives / 2))
    return cumulative_counts.agg(
        F.zeroifnull(F.sum(F.col("fraud") + negatives)).alias("labelled_orders"),
        (F.sum(positives) / F.sum(positives + negatives)).alias("fraud_share"),
        (
            F.sum((positives + negatives) * F.col(score_col))
            / F.sum(positives + negatives)
        ).alias("mean_score"),
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias(
            "roc_area"
        ),
    )
