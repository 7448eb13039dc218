"""Compare risk flag reversal effects with a reference replay of each scenario. All orders are synthetic."""

import random
import re
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pytest

from tests.builders import event, frame
from tests.compare import assert_same_rows
from tests.routes import parametrize_slicing, sliced, small_arrow_batches
from tillwatch.operators import flag_reversals, reversal_kernels
from tillwatch.operators.flag_reversals import flag_reversal_effects
from tillwatch.operators.risk import with_risk_flag
from tillwatch.schemas import ORDER_EVENT, RISK_FLAG
from tillwatch.skew import anchored_windows
from tillwatch.skew.ordered_groups import SLICE
from tillwatch.skew.window_kernels import AT, WEIGHT, windows_of

RISK_COUNTRIES = {"PA", "CL"}
COUNTRIES = ["US"] * 8 + ["MX"] * 4 + ["PA"] * 3 + ["CR", "CL"]


def flagged(spark, events):
    return with_risk_flag(
        frame(spark, events, ORDER_EVENT),
        frame(spark, [(code, True) for code in RISK_COUNTRIES], RISK_FLAG),
    )


def traffic(orders, seconds, users=("guest",)):
    rng = random.Random(orders)
    return [
        event(
            seq,
            rng.randrange(seconds),
            user=rng.choice(users),
            country=rng.choice(COUNTRIES),
        )
        for seq in range(orders)
    ]


def approved(events, risk_countries):
    windows, approved_orders = {}, set()
    for seq, _, user, country, _, _, time, _ in sorted(
        events, key=lambda row: (row[6], row[0])
    ):
        if country not in risk_countries:
            start, count = windows.get(user, (time, 0))
            windows[user] = (
                (time, 1)
                if time - start >= timedelta(seconds=60)
                else (start, count + 1)
            )
            if windows[user][1] <= 3:
                approved_orders.add((seq, country))
    return approved_orders


def replayed(events):
    baseline = approved(events, RISK_COUNTRIES)
    for code in {row[3] for row in events}:
        scenario = approved(events, RISK_COUNTRIES ^ {code})
        other_country_changes = sum(
            country != code for _, country in scenario ^ baseline
        )
        yield code, code in RISK_COUNTRIES, len(baseline - scenario), len(
            scenario - baseline
        ), other_country_changes


@sliced
def test_hot_account_has_fewer_window_transitions_than_orders(spark, monkeypatch):
    transitions_per_slice = Counter()

    def spy_windows_at_starts(groups, routes):
        transitions_per_slice.update(row[SLICE] for row in routes.collect())
        return anchored_windows.windows_at_starts(groups, routes)

    monkeypatch.setattr(flag_reversals, "windows_at_starts", spy_windows_at_starts)
    events = traffic(orders=6_000, seconds=12_000)
    assert_same_rows(flag_reversal_effects(flagged(spark, events)), replayed(events))
    assert transitions_per_slice.total() < len(events) / 10
    assert len(transitions_per_slice) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@sliced
def test_hot_account_requires_one_extra_history_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    events = traffic(
        600, 3_000, users=["guest"] * 300 + [f"buyer{i}" for i in range(900)]
    )
    history_df = flagged(spark, events)
    assert_same_rows(
        flag_reversal_effects(history_df.mapInArrow(count_rows, history_df.schema)),
        replayed(events),
    )
    assert rows_read.value == 3 * len(events)


@sliced
def test_derived_columns_are_computed_after_shuffle_with_hot_account(spark):
    effects_df = flag_reversal_effects(flagged(spark, traffic(orders=100, seconds=600)))
    plan = effects_df._jdf.queryExecution().optimizedPlan().toString()
    post_shuffle_plan, pre_shuffle_plan = plan.split("RepartitionByExpression")
    for pattern in (r"unix_micros\(", rf"xxhash64\([^()]*\)+ AS {SLICE}"):
        assert re.search(pattern, post_shuffle_plan) and not re.search(
            pattern, pre_shuffle_plan
        )


def test_replay_skips_orders_that_cannot_reach_velocity_limit(monkeypatch):
    replayed_times = []

    def spy_windows_of(times, *args):
        replayed_times.extend(times)
        return windows_of(times, *args)

    monkeypatch.setattr(reversal_kernels, "windows_of", spy_windows_of)
    orders = [
        {
            "user_id": user,
            "country_code": code,
            "is_risk": code in RISK_COUNTRIES,
            AT: seq // 3 * 60,
            WEIGHT: 1,
        }
        for user in range(100)
        for seq, code in enumerate(COUNTRIES)
    ]
    batches = [pa.RecordBatch.from_pylist(orders)]
    changes = pa.Table.from_batches(
        reversal_kernels.count_changes(batches, ["user_id"], 60, 3)
    )
    assert [
        sum(changes[name].to_pylist()) for name in flag_reversals.CHANGES.names
    ] == [1_300, 400, 0]
    assert len(replayed_times) < len(orders) / 5


@pytest.mark.parametrize("batch_rows", [50, 10_000])
def test_unsliced_accounts_match_replay(spark, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    events = traffic(3_000, 500, users=[None, *map(str, range(200))])
    assert_same_rows(flag_reversal_effects(flagged(spark, events)), replayed(events))


@pytest.mark.parametrize("seconds", [1, 150, 3_000, 30_000])
@sliced
@small_arrow_batches
def test_sliced_accounts_match_replay_at_any_order_rate(spark, seconds):
    events = traffic(600, seconds, users=["guest"] * 5 + ["reseller", None])
    assert_same_rows(flag_reversal_effects(flagged(spark, events)), replayed(events))


@sliced
def test_sliced_accounts_match_replay_with_tree_merged_transitions(spark, monkeypatch):
    monkeypatch.setattr(anchored_windows, "ROUTES_PER_TASK", 0)
    events = traffic(orders=900, seconds=2_000)
    assert_same_rows(flag_reversal_effects(flagged(spark, events)), replayed(events))


@parametrize_slicing
def test_duplicate_rows_each_count_toward_velocity_limit(spark, route):
    events = [event(0, country="PA")] * 2 + [event(1, 1, country="")] * 200
    assert_same_rows(
        flag_reversal_effects(flagged(spark, events)),
        [("PA", True, 2, 2, 2), ("", False, 3, 0, 0)],
    )


@parametrize_slicing
def test_null_country_order_counts_as_approved_in_each_scenario_for_its_account(
    spark, route
):
    events = [
        event(seq, 100 * seq, country=code)
        for seq, code in enumerate(["US", "PA", None, "MX", "US"])
    ]
    expected = [("US", False, 2, 1, 1), ("PA", True, 0, 2, 1), ("MX", False, 1, 1, 1)]
    assert_same_rows(flag_reversal_effects(flagged(spark, events)), expected)
