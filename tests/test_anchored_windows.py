import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import timestamp_at, frame
from tests.compare import assert_same_rows, get_physical_plan
from tests.routes import parametrize_slicing, sliced
from tillwatch.skew import anchored_windows
from tillwatch.skew.anchored_windows import (
    WindowRule,
    with_anchored_windows,
    with_windows_by_rule,
)
from tillwatch.skew.ordered_groups import SLICE, OrderedGroups
from tillwatch.skew.window_kernels import (
    AT,
    LONG_AGO,
    OPENED,
    USED,
    WEIGHT,
    assign_windows,
    compute_window_transitions,
)


def reference_windows(rows, length):
    """Yield the window start and cumulative weight for each (key, time, weight) using a sequential scan."""
    windows = {}
    for key, time, weight in rows:
        start, total = windows.get(key, (None, 0))
        windows[key] = (
            (time, weight)
            if start is None or time - start >= length
            else (start, total + weight)
        )
        yield windows[key]


@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]), st.integers(-40, 40), st.integers(0, 3)
        ),
        min_size=1,
    ),
    length=st.integers(1, 12),
    batch_rows=st.integers(1, 30),
    in_time_order=st.booleans(),
)
def test_assign_windows_matches_reference_for_any_batch_size(
    rows, length, batch_rows, in_time_order
):
    rows = sorted(rows, key=lambda row: (str(row[0]), row[1] * in_time_order))
    schema = pa.schema(
        {"key": pa.string()} | dict.fromkeys((AT, WEIGHT, OPENED, USED), pa.int64())
    )
    columns = zip(*((*row, LONG_AGO, 0) for row in rows), strict=True)
    batches = pa.table(list(map(list, columns)), schema=schema).to_batches(batch_rows)
    result = pa.Table.from_batches(
        assign_windows(iter(batches), ["key"], length)
    ).to_pydict()
    assert list(zip(result[OPENED], result[USED], strict=True)) == list(
        reference_windows(rows, length)
    )


def test_window_transitions_are_bounded_by_window_length():
    times = np.arange(0, 100_000, 2)
    transitions = compute_window_transitions(
        pa.table({SLICE: np.zeros_like(times)}), times, np.ones_like(times), 9
    )
    assert transitions[AT].to_pylist() == [0, 2, 4, 6, 8, 10]
    assert transitions[OPENED].to_pylist() == [
        99_990,
        99_992,
        99_994,
        99_996,
        99_998,
        99_990,
    ]


ORDERED_TRAFFIC_PATTERNS = {
    "steady": lambda rng, seq: 7 * seq + rng.randrange(7),
    "many slices in one window": lambda rng, seq: seq // 4,
    "one instant": lambda rng, seq: 0,
}
TRAFFIC_PATTERNS = ORDERED_TRAFFIC_PATTERNS | {
    "late rows": lambda rng, seq: 3 * seq - rng.choice([0, 0, 0, 59, 60, 400]),
    "a row from the future": lambda rng, seq: 3 * seq + (900 if seq % 200 == 50 else 0),
    "backwards": lambda rng, seq: -seq,
}


@pytest.mark.parametrize("fan_in", [2, 8, None])
@sliced
def test_sliced_groups_match_reference_windows(spark, monkeypatch, fan_in):
    if fan_in:
        monkeypatch.setattr(anchored_windows, "FAN_IN", fan_in)
        monkeypatch.setattr(anchored_windows, "ROUTES_PER_TASK", 0)
    with ThreadPoolExecutor() as pool:
        cases = [(pattern, False) for pattern in TRAFFIC_PATTERNS] + [
            (pattern, True) for pattern in ORDERED_TRAFFIC_PATTERNS
        ]
        list(pool.map(lambda case: check_sliced_windows(spark, *case), cases))


def check_sliced_windows(spark, pattern, in_order):
    rng = random.Random(pattern)
    keys = ["hot"] * 6 + ["warm", "warm", None]
    rows = [
        (
            seq,
            rng.choice([*keys, f"cold{seq}"]),
            TRAFFIC_PATTERNS[pattern](rng, seq),
            rng.choice([1, 1, 2]),
        )
        for seq in range(600)
    ]
    timestamped_rows = [
        (seq, key, timestamp_at(time), weight) for seq, key, time, weight in rows
    ]
    events_df = frame(
        spark, timestamped_rows, "turn long, key string, time timestamp, weight long"
    )
    groups = OrderedGroups.of(events_df, ["key"], ["turn"])
    assert groups.hot is not None

    rule = WindowRule("time", 60, F.col("weight"), in_order)
    windowed_df = with_anchored_windows(groups, rule).select(
        "turn", "opened_at", "place"
    )
    expected = reference_windows([row[1:] for row in rows], 60)
    assert_same_rows(
        windowed_df,
        [
            (seq, timestamp_at(start), total)
            for seq, (start, total) in enumerate(expected)
        ],
    )


@sliced
def test_negative_weight_affects_only_its_own_window(spark):
    rows = [(None, 7 * seq, 1 if seq else -500) for seq in range(100)]
    events_df = frame(
        spark,
        [(timestamp_at(time), weight) for _, time, weight in rows],
        "time timestamp, weight long",
    )
    windowed_df = with_anchored_windows(
        OrderedGroups.of(events_df, [], ["time"]),
        WindowRule("time", 60, F.col("weight")),
    )
    expected = [
        (timestamp_at(start), total) for start, total in reference_windows(rows, 60)
    ]
    assert_same_rows(windowed_df.select("opened_at", "place"), expected)


@parametrize_slicing
def test_rules_share_one_shuffle_and_skip_null_timestamps(spark, route):
    times = [
        None,
        timestamp_at(0),
        timestamp_at(20),
        None,
        timestamp_at(40),
        timestamp_at(70),
    ]
    groups = OrderedGroups.of(
        frame(spark, list(enumerate(times)), "turn long, time timestamp"), [], ["turn"]
    )
    windowed_df = with_windows_by_rule(
        groups, {"_short": WindowRule("time", 30), "_long": WindowRule("time", 60)}
    )
    assert get_physical_plan(windowed_df).count("hashpartitioning") == 1
    assert_same_rows(
        windowed_df.select("turn", "place_short", "place_long"),
        [(0, None, None), (1, 1, 1), (2, 2, 2), (3, None, None), (4, 1, 3), (5, 1, 1)],
    )


def test_window_rule_rejects_zero_length():
    with pytest.raises(ValueError):
        WindowRule("time", 0)
