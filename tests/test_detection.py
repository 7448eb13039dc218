import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, timestamp_at, event, frame, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.routes import parametrize_slicing
from tillwatch.operators.fraud_scores import order_features, evaluate_scores
from tillwatch.operators.rule_studies import fraud_labels
from tillwatch.plans import detection, detection_sql
from tillwatch.skew.hot_keys import HOT_ROWS_SETTING
from tillwatch.sources.tables import read_table

pytestmark = pytest.mark.side_by_side


def shared_order_events(groups):
    """Build events in which every account in a group submits the same order ID."""
    links = [(f"shared{i}", user) for i, group in enumerate(groups) for user in group]
    return [
        event(seq, order_id=order_id, user=user)
        for seq, (order_id, user) in enumerate(links)
    ]


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory):
    """Write an account graph with a long chain of shuffled names, a cycle, a star, a hot order ID and random links."""
    rng = random.Random(3)
    chain = rng.sample([f"chain{i}" for i in range(70)], 70)
    cycle = [f"loop{i}" for i in range(9)]
    groups = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *(("hub", f"spoke{i}") for i in range(40)),
        [f"crowd{i}" for i in range(40)] + ["spoke3", "crowd1"],
        *(
            [f"web{rng.randrange(120)}" for _ in range(rng.choice([1, 2, 2, 3]))]
            for _ in range(110)
        ),
    ]
    fraud_groups = [0, 40, 85, *rng.sample(range(120, len(groups)), 6)]
    reviews = [
        (i, f"shared{group}", True, timestamp_at(0))
        for i, group in enumerate(fraud_groups)
    ]
    return write_tables(
        tmp_path_factory.mktemp("network"),
        order_events=shared_order_events(groups),
        order_reviews=reviews,
    )


def test_account_rings_span_chains_of_any_length(spark, network_dir):
    rings_df = detection.linked_account_rings(spark, network_dir)
    assert_matches_sql(rings_df, detection_sql.LINKED_ACCOUNT_RINGS, network_dir)


def test_proximity_finds_nearest_source_and_breaks_ties_by_min_id(spark, network_dir):
    assert_matches_sql(
        detection.fraud_proximity(spark, network_dir),
        detection_sql.FRAUD_PROXIMITY,
        network_dir,
    )


@parametrize_slicing
def test_price_clipping_iterates_until_convergence(spark, tmp_path, route):
    long_tail = [10.0, 10.5] * 20 + [10.0**power for power in range(2, 16, 2)]
    amounts = {"tail": long_tail, "fixed": [0.1] * 20, "rare": [1.0] * 19}
    rows = [(product, amount) for product in amounts for amount in amounts[product]]
    events = [
        event(seq, product=product, amount=amount)
        for seq, (product, amount) in enumerate(rows)
    ]
    data_dir = write_tables(tmp_path, order_events=events)
    bands_df = detection.price_band_clipping(spark, data_dir)
    assert_matches_sql(bands_df, detection_sql.PRICE_BAND_CLIPPING, data_dir)
    assert_same_rows(
        bands_df.select("product", "rounds", "kept_orders"),
        [("tail", 7, 40), ("fixed", 0, 20)],
    )


@parametrize_slicing
def test_exactly_four_times_lower_median_is_not_an_outlier(spark, tmp_path, route):
    amounts = [2.49, 2.5] + [10.0] * 8 + [11.0] * 8 + [40.0, 40.01, NAN, -1.0]
    data_dir = write_tables(
        tmp_path,
        order_events=[event(seq, amount=amount) for seq, amount in enumerate(amounts)],
    )
    outliers_df = detection.price_outliers(spark, data_dir).select(
        "amount", "usual_amount", "direction"
    )
    assert_same_rows(outliers_df, [(2.49, 10.0, "low"), (40.01, 10.0, "high")])


@parametrize_slicing
def test_roc_auc_counts_ties_as_half(spark, route):
    legitimate_scores = {"a": 0.1, "b": 0.5, "f": 0.8}
    fraud_scores = {"c": 0.5, "d": 0.9, "e": 0.2}
    rows = [
        (order_id, score, order_id in fraud_scores)
        for order_id, score in (legitimate_scores | fraud_scores).items()
    ]
    scored_df = frame(
        spark, rows, "order_id string, fraud_score double, is_fraud boolean"
    )
    assert_same_rows(
        evaluate_scores(scored_df.drop("is_fraud"), scored_df.drop("fraud_score")),
        [(6, 0.5, 0.5, 5.5 / 9)],
    )


def test_fraud_model_generalizes_to_later_orders(spark, data_dirs):
    metrics = detection.fraud_score_quality(spark, data_dirs["large"]).first()
    assert metrics.labelled_orders > 3000
    assert metrics.roc_area > 0.75
    assert abs(metrics.mean_score - metrics.fraud_share) < 0.03


def test_scores_have_no_leakage_from_later_orders_or_post_cutoff_reviews(
    spark, data_dirs, tmp_path
):
    as_of = timestamp_at(0)
    sample_dir = data_dirs["sample"]
    orders_df = read_table(spark, sample_dir, "order_events")
    reviews_df = read_table(spark, sample_dir, "order_reviews")
    as_of_dir = write_tables(
        tmp_path,
        order_events=collect_rows(orders_df.where(F.col("ordered_at") <= as_of)),
        order_reviews=collect_rows(
            reviews_df.where(F.col("reviewed_at") < detection.TRAINING_CUTOFF)
        ),
    )
    full_history_scores = {
        row.seq: row.fraud_score
        for row in detection.fraud_score_model(spark, sample_dir).collect()
    }
    as_of_scores = {
        row.seq: row.fraud_score
        for row in detection.fraud_score_model(spark, as_of_dir).collect()
    }
    assert 100 < len(as_of_scores) < len(full_history_scores)
    assert as_of_scores == pytest.approx(
        {seq: full_history_scores[seq] for seq in as_of_scores}, abs=1e-6
    )


def test_features_match_with_and_without_slicing(spark, data_dirs):
    def collect_features():
        rows = order_features(
            read_table(spark, data_dirs["awkward"], "order_events"), timestamp_at(500)
        ).collect()
        return [(row.seq, *row.features) for row in rows]

    unsliced_features = collect_features()
    spark.conf.set(HOT_ROWS_SETTING, 3)
    assert_same_rows(collect_features(), unsliced_features)


def test_edge_case_orders_get_valid_probabilities(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    scores = [
        row.fraud_score
        for row in detection.fraud_score_model(
            spark, data_dir, cut=timestamp_at(500)
        ).collect()
    ]
    assert (
        len(scores)
        == read_table(spark, data_dir, "order_events")
        .where(F.col("ordered_at") >= timestamp_at(500))
        .count()
    )
    assert all(0 <= score <= 1 for score in scores) and len(set(scores)) > 1


def test_single_class_training_data_gives_constant_scores(spark, tmp_path):
    events = [event(seq, 100 * seq, amount=1.0 + seq) for seq in range(8)]
    reviews = [(1, "o0", True, timestamp_at(1)), (2, "o1", False, timestamp_at(900))]
    data_dir = write_tables(tmp_path, order_events=events, order_reviews=reviews)
    scores = [
        row.fraud_score
        for row in detection.fraud_score_model(
            spark, data_dir, cut=timestamp_at(400)
        ).collect()
    ]
    assert len(scores) == 4 and len(set(scores)) == 1


@pytest.mark.parametrize("tables", ["tiny", "sample", "large"])
def test_segments_have_low_within_cluster_variance(spark, data_dirs, tables):
    accounts_pdf = (
        detection.buyer_segments(spark, data_dirs[tables]).toArrow().to_pandas()
    )
    log_features = np.log1p(
        accounts_pdf[["total_orders", "mean_amount", "countries"]].to_numpy(float)
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segments = accounts_pdf["segment_no"].to_numpy()
    assert set(segments) == set(range(5))
    squared_distances = np.stack(
        [((points - points[segments == i].mean(0)) ** 2).sum(1) for i in range(5)], 1
    )
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.35 * (points**2).sum()
    )
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_distinct_feature_vectors_map_one_to_one_to_segments(
    spark, tmp_path, distinct_points
):
    amounts = [7.7] * 300 + [7.7 + 1e-7 * step for step in range(distinct_points)]
    events = [
        event(seq, user=f"u{seq}", amount=amount) for seq, amount in enumerate(amounts)
    ]
    data_dir = write_tables(tmp_path, order_events=events)
    pairs = set(
        collect_rows(
            detection.buyer_segments(spark, data_dir).select(
                "mean_amount", "segment_no"
            )
        )
    )
    assert (
        len(pairs)
        == len({segment for _, segment in pairs} & set(range(5)))
        == distinct_points
    )


def test_single_account_is_assigned_a_segment(spark, tmp_path):
    data_dir = write_tables(tmp_path, order_events=[event(1)])
    assert collect_rows(detection.buyer_segments(spark, data_dir)) == [
        ("u", 1, 10.0, 1, 0)
    ]


def test_injected_anomalies_score_highest_with_expected_main_signal(spark, tmp_path):
    normal_events = [
        event(seq, 1000 * seq, user=f"u{seq % 5}", amount=20.0 + seq % 3)
        for seq in range(200)
    ]
    burst_events = [
        event(1000 + step, 500 + step, user="u2", amount=21.0) for step in range(12)
    ]
    outliers = [
        event(2000, 300, user="u0", amount=900.0),
        event(2001, 300, user="u1", country="JP", amount=21.0),
    ]
    data_dir = write_tables(
        tmp_path, order_events=normal_events + burst_events + outliers
    )
    scores = {
        row.seq: row
        for row in detection.order_anomaly_scores(spark, data_dir).collect()
    }
    assert [scores[seq].main_signal for seq in (2000, 2001, 1011)] == [
        "product_price",
        "country",
        "pace",
    ]
    max_normal_score = max(scores[seq].anomaly_score for seq in range(200))
    assert (
        min(scores[seq].anomaly_score for seq in (2000, 2001, 1011))
        > 10 * max_normal_score
    )


def test_burst_scores_higher_for_new_account_than_for_account_with_bursty_history(
    spark, tmp_path
):
    reseller_events = [
        event(seq, 1000 * (seq // 6) + seq % 6, user="reseller") for seq in range(300)
    ]
    new_account_events = [event(1000 + step, step, user="bot") for step in range(6)]
    data_dir = write_tables(tmp_path, order_events=reseller_events + new_account_events)
    scores = {
        row.seq: row.pace_score
        for row in detection.order_anomaly_scores(spark, data_dir).collect()
    }
    assert scores[1005] > 2 * scores[5]


@parametrize_slicing
def test_edge_case_orders_get_finite_anomaly_scores(spark, data_dirs, route):
    scores = [
        row.anomaly_score
        for row in detection.order_anomaly_scores(spark, data_dirs["awkward"]).collect()
    ]
    assert (
        len(scores) == read_table(spark, data_dirs["awkward"], "order_events").count()
    )
    assert np.isfinite(scores).all()


def test_anomaly_scores_detect_injected_fraud_in_holdout_data(spark, tmp_path):
    # Synthetic buyers and fraud: account takeovers that spend far more from abroad, and bots that order in bursts.
    rng, orders = random.Random(17), []

    def add_order(user, seconds, is_fraud=False, country="CR", amount_multiplier=1):
        product = rng.randrange(1, 12)
        amount = round(amount_multiplier * 10 * product * rng.lognormvariate(0, 0.3), 2)
        order_event = event(
            len(orders),
            seconds,
            user=user,
            country=country,
            product=f"p{product}",
            amount=amount,
        )
        orders.append((order_event, is_fraud))

    for _ in range(3_000):
        add_order(
            f"buyer{rng.randrange(300)}",
            rng.uniform(0, 1e6),
            country="MX" if rng.random() < 0.05 else "CR",
        )
    for i in range(20):
        add_order(f"buyer{i}", rng.uniform(0, 1e6), True, "US", rng.uniform(2, 8))
        for step in range(5):
            add_order(f"bot{i}", 40_000 * i + 3 * step, True)
    scores_df = detection.order_anomaly_scores(
        spark, write_tables(tmp_path, order_events=[row for row, _ in orders])
    )
    labels_df = frame(
        spark,
        [(row[1], is_fraud) for row, is_fraud in orders],
        "order_id string, is_fraud boolean",
    )
    assert evaluate_scores(scores_df, labels_df, "anomaly_score").first().roc_area > 0.8


def test_unsupervised_anomaly_scores_detect_fraud(spark, data_dirs):
    labels_df = fraud_labels(read_table(spark, data_dirs["large"], "order_reviews"))
    scores_df = detection.order_anomaly_scores(spark, data_dirs["large"])
    assert evaluate_scores(scores_df, labels_df, "anomaly_score").first().roc_area > 0.7
