import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, timestamp_at, event, frame
from tests.compare import assert_same_rows
from tests.routes import parametrize_slicing, sliced
from tillwatch.operators.counters import (
    COUNTER,
    deserialize_counters,
    serialize_counters,
)
from tillwatch.operators.flag_reversals import flag_reversal_effects
from tillwatch.operators.pace import group_accounts_with_velocity, with_velocity
from tillwatch.operators.risk import find_evasions, with_risk_flag
from tillwatch.operators.screening import Rules, classify, classify_by_calendar_minute
from tillwatch.schemas import (
    HIGH_VELOCITY,
    OK,
    ORDER_EVENT,
    RISK_COUNTRY,
    RISK_FLAG,
    SAVED_COUNTER,
    SUSPICIOUS_PRICE,
)
from tillwatch.skew.ordered_groups import SLICE

pytestmark = pytest.mark.side_by_side


def flagged(spark, events):
    return with_risk_flag(
        frame(spark, events, ORDER_EVENT),
        frame(spark, [("PA", True), ("CR", False)], RISK_FLAG),
    )


def events_at(*seconds):
    return [event(seq, second) for seq, second in enumerate(seconds)]


def collect_reasons(classified):
    rows = classified.orderBy("seq").collect()
    assert all((row.status == "APPROVED") == (row.reason == OK) for row in rows)
    return [row.reason for row in rows]


CASES = {
    "the fourth in a window is blocked": (
        events_at(0, 10, 20, 30),
        [OK, OK, OK, HIGH_VELOCITY],
    ),
    "a window lasts to its last microsecond": (
        events_at(0, 1, 2, 59.999999),
        [OK, OK, OK, HIGH_VELOCITY],
    ),
    "a window is over after sixty seconds": (events_at(0, 1, 2, 60), [OK] * 4),
    "blocked orders do not extend it": (
        events_at(0, 1, 2, 50, 60),
        [OK, OK, OK, HIGH_VELOCITY, OK],
    ),
    "it is anchored, not sliding": (
        events_at(0, 50, 55, 61, 62, 63, 64),
        [OK] * 6 + [HIGH_VELOCITY],
    ),
    "time comes before arrival": (events_at(9, 1, 1, 1), [HIGH_VELOCITY, OK, OK, OK]),
    "risky orders take no place": (
        [
            event(0, 0),
            event(1, 1, country="PA"),
            event(2, 2),
            event(3, 3),
            event(4, 4),
            event(5, 5, country="PA"),
        ],
        [OK, RISK_COUNTRY, OK, OK, HIGH_VELOCITY, RISK_COUNTRY],
    ),
    "accounts are independent": (
        [event(seq, seq, user="uU"[seq % 2]) for seq in range(6)],
        [OK] * 6,
    ),
    "unlisted countries pass": (
        [event(0, country="pa"), event(1, country="ZZ")],
        [OK, OK],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_default_rules(spark, case):
    events, expected = CASES[case]
    assert collect_reasons(classify(flagged(spark, events))) == expected


def test_limit_and_window_are_configurable(spark):
    classified = classify(
        flagged(spark, events_at(0, 9, 10, 11)), Rules(order_limit=1, window_seconds=10)
    )
    assert collect_reasons(classified) == [OK, HIGH_VELOCITY, OK, HIGH_VELOCITY]


def test_rules_reject_zero_order_limit():
    with pytest.raises(ValueError):
        Rules(order_limit=0)


def test_price_rule_applies_last_and_its_blocked_orders_count_toward_limit(spark):
    events = [
        event(seq, seq, amount=amount)
        for seq, amount in enumerate([5000.0, 5000.01, NAN, 9000.0])
    ]
    classified = classify(flagged(spark, events), Rules(price_ceiling=5000))
    assert collect_reasons(classified) == [
        OK,
        SUSPICIOUS_PRICE,
        SUSPICIOUS_PRICE,
        HIGH_VELOCITY,
    ]


def test_calendar_counter_resets_at_minute_boundary(spark):
    classified = classify_by_calendar_minute(
        flagged(spark, events_at(59, 59, 59, 60, 60, 60, 61))
    )
    assert collect_reasons(classified) == [OK] * 6 + [HIGH_VELOCITY]


@parametrize_slicing
def test_velocity_includes_timestamp_ties_and_excludes_minute_old_orders(spark, route):
    velocities = with_velocity(
        frame(spark, events_at(0, 0, 59.999999, 60, 60, 200), ORDER_EVENT)
    )
    assert [row.pace for row in velocities.orderBy("seq").collect()] == [
        0,
        1,
        2,
        1,
        2,
        0,
    ]


@sliced
def test_burst_marker_rows_are_assigned_to_separate_slices(spark):
    accounts = group_accounts_with_velocity(
        frame(spark, events_at(*[0] * 640), ORDER_EVENT)
    )
    last_slice_with_orders, max_velocity = accounts.rows.agg(
        F.max(SLICE), F.max("pace")
    ).first()
    assert max_velocity == 639
    assert last_slice_with_orders == pytest.approx(accounts.slices / 2, abs=2)


def test_evasion_window_ends_exactly_ten_minutes_after_last_risky_order(spark):
    events = [
        event(0, 0),
        event(1, 0, country="PA"),
        event(2, 0),
        event(3, 600),
        event(4, 600.000001),
    ]
    evasions = find_evasions(flagged(spark, events)).select(
        "seq", "risky_seq", "gap_micros"
    )
    assert_same_rows(evasions, [(2, 1, 0), (3, 1, 600_000_000)])


@parametrize_slicing
def test_flag_reversal_changes_verdicts_in_other_countries(spark, route):
    countries = ["PA", "MX", "CR", "CR", "CR"]
    events = [event(seq, seq, country=code) for seq, code in enumerate(countries)]
    effects = flag_reversal_effects(flagged(spark, events))
    assert_same_rows(
        effects, [("PA", True, 1, 1, 1), ("MX", False, 1, 1, 1), ("CR", False, 2, 0, 0)]
    )


def test_counter_serialization_round_trips_with_microsecond_precision(spark):
    counters = [
        ("a", 3, timestamp_at(0.000001)),
        ("b", 1, timestamp_at(0)),
        ("c", 7, timestamp_at(-2e9 + 0.5)),
    ]
    assert_same_rows(
        deserialize_counters(serialize_counters(frame(spark, counters, COUNTER))),
        counters,
    )


def test_counter_deserialization_requires_integer_count_and_numeric_timestamp(spark):
    # Synthetic, deliberately malformed counters.
    malformed = ["", "2", "[]", "[2, ", "[2]", "[2, 5, 1]", "[2, 5] x"]
    malformed += ["[2.5, 5]", '["2", 5]', "[true, 5]", "[2, NaN]", "[02, 5]"]
    serialized = [
        (text, text) for text in [*malformed, "[2, 1.0000006]", " [ 1,\n1e3 ] "]
    ]
    counters = deserialize_counters(frame(spark, serialized, SAVED_COUNTER)).select(
        "window_count", F.unix_micros("opened_at")
    )
    assert_same_rows(counters, [(2, 1_000_001), (1, 1_000_000_000)])
