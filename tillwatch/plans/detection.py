"""Fraud detection jobs that supplement the fixed rules by analysing account links, prices and behaviour."""

import logging
from datetime import UTC, datetime

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.account_links import account_rings, distances_from_fraud
from tillwatch.operators.anomalies import anomaly_scores
from tillwatch.operators.fraud_scores import (
    order_features,
    score_orders,
    evaluate_scores,
    train_model,
)
from tillwatch.operators.prices import sigma_clipped_bands, find_outlier_orders
from tillwatch.operators.rule_studies import fraud_labels
from tillwatch.operators.segments import account_features, segment_accounts
from tillwatch.runtime.workspace import new_scratch_path, materialize_at
from tillwatch.sources.tables import read_table

# Default train/holdout split: earlier orders train the fraud model and the rest are scored.
TRAINING_CUTOFF = datetime(2026, 3, 23, tzinfo=UTC)

logger = logging.getLogger(__name__)


def linked_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts linked by shared order IDs, since a ring can evade per-account limits."""
    return account_rings(read_table(spark, data_dir, "order_events"))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop distance to confirmed fraud, using shared order IDs as edges."""
    labels = fraud_labels(read_table(spark, data_dir, "order_reviews"))
    return distances_from_fraud(read_table(spark, data_dir, "order_events"), labels)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced above four times, or below a quarter of, their product's median price."""
    return find_outlier_orders(read_table(spark, data_dir, "order_events"))


def price_band_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's normal price band by sigma clipping until no outliers remain."""
    return sigma_clipped_bands(read_table(spark, data_dir, "order_events"))


def fraud_score_model(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a fraud model on the data available as of ``cut``, then score orders from ``cut`` onward."""
    return _score_holdout_orders(spark, data_dir, cut)[0]


def fraud_score_quality(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Evaluate a model trained as of ``cut`` against the review labels of orders from ``cut`` onward."""
    return _score_holdout_orders(spark, data_dir, cut)[1]


def _score_holdout_orders(
    spark: SparkSession, data_dir: str, cut: datetime
) -> tuple[DataFrame, DataFrame]:
    scratch_dir = new_scratch_path(spark, "fraud-model")
    reviews = read_table(spark, data_dir, "order_reviews")
    features = materialize_at(
        order_features(read_table(spark, data_dir, "order_events"), cut),
        f"{scratch_dir}/features",
    )
    train_model(features, reviews, cut).save(f"{scratch_dir}/model")
    model = GeneralizedLinearRegressionModel.load(f"{scratch_dir}/model")
    scores = materialize_at(
        score_orders(model, features.where(F.col("ordered_at") >= cut)),
        f"{scratch_dir}/scores",
    )
    metrics = materialize_at(
        evaluate_scores(scores, fraud_labels(reviews)), f"{scratch_dir}/quality"
    )
    logger.info("Fraud model saved in %s: %s", scratch_dir, metrics.first())
    return scores, metrics


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments to distinguish regular buyers from bots."""
    return segment_accounts(
        account_features(read_table(spark, data_dir, "order_events"))
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each order from its price, country and velocity."""
    return anomaly_scores(read_table(spark, data_dir, "order_events"))
