"""Purchase counters that persist each account's open window state between batches of orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS
from tillwatch.operators.screening import Rules, null_if_risky, with_verdict
from tillwatch.schemas import (
    HIGH_VELOCITY,
    LONG,
    RISK_COUNTRY,
    TEXT,
    TIME,
    build_schema,
)
from tillwatch.skew.anchored_windows import WindowRule, with_anchored_windows
from tillwatch.skew.hot_keys import materialize_unless_small
from tillwatch.skew.ordered_groups import OrderedGroups
from tillwatch.skew.versions import latest_per_key

COUNTER = build_schema(user_id=TEXT, window_count=LONG, opened_at=TIME)

# A counter is serialized as the JSON array [count, window start in epoch seconds].
_SPACE = r"[ \t\r\n]*"
_INTEGER = r"-?(?:0|[1-9]\d*)"
_NUMBER = rf"{_INTEGER}(?:\.\d+)?(?:[eE][+-]?\d+)?"
_STATE_JSON_PATTERN = _SPACE.join(
    [r"\A", r"\[", f"({_INTEGER})", ",", f"({_NUMBER})", r"\]", r"\z"]
)


def classify_from_counters(
    flagged: DataFrame,
    counters: DataFrame,
    *,
    order: Sequence[str],
    time: str,
    rules: Rules = Rules(),
) -> DataFrame:
    """Classify orders sorted by the ``order`` columns, resuming from the open windows in ``counters``.

    Each counter is unioned with the orders as one row weighted by its count. Its ``order`` columns
    are null, so it sorts first.
    """
    accounts = OrderedGroups.of(flagged, ["user_id"], order)
    open_windows = counters.select(
        "user_id", F.col("opened_at").alias("open_since"), "window_count"
    )
    accounts = accounts.including(
        open_windows if accounts.hot is None else materialize_unless_small(open_windows)
    )
    event_time = F.coalesce("open_since", null_if_risky(time))
    weight = F.coalesce("window_count", F.lit(1))
    windowed = with_anchored_windows(
        accounts, WindowRule(event_time, rules.window_seconds, weight)
    )
    return with_verdict(
        windowed.where(F.col("open_since").isNull()).drop("open_since", "window_count"),
        rules,
    )


def get_updated_counters(decisions: DataFrame) -> DataFrame:
    """Return the counters updated by these decisions. Orders over the limit do not change their counter."""
    counted_orders = decisions.where(~F.col("reason").isin(RISK_COUNTRY, HIGH_VELOCITY))
    return get_latest_counters(
        counted_orders.select(
            "user_id", F.col("place").alias("window_count"), "opened_at"
        )
    )


def get_latest_counters(counters: DataFrame) -> DataFrame:
    """Return each account's latest counter, by window start and then by count."""
    return latest_per_key(counters, ["user_id"], ["opened_at", "window_count"])


def deserialize_counters(serialized: DataFrame) -> DataFrame:
    """Parse counters from ``state_json``, dropping malformed rows."""
    count = F.regexp_extract("state_json", _STATE_JSON_PATTERN, 1).try_cast("long")
    seconds = F.regexp_extract("state_json", _STATE_JSON_PATTERN, 2).try_cast(
        "decimal(18,6)"
    )
    counters = serialized.select(
        "user_id",
        count.alias("window_count"),
        F.timestamp_seconds(seconds).alias("opened_at"),
    )
    return counters.dropna()


def serialize_counters(counters: DataFrame) -> DataFrame:
    """Serialize counters to ``state_json`` with microsecond precision."""
    seconds = (F.unix_micros("opened_at").cast("decimal(19,0)") / MICROS).cast(
        "decimal(19,6)"
    )
    state_json = F.format_string("[%d, %s]", "window_count", seconds.cast("string"))
    return counters.select("user_id", state_json.alias("state_json"))


def resume_summary(
    initial_counters: DataFrame, decisions: DataFrame, final_counters: DataFrame
) -> DataFrame:
    """Return each final counter with the run's verdict counts, including orders blocked in the restored window."""
    restored_windows = initial_counters.select(
        "user_id", F.col("opened_at").alias("saved_opening")
    )
    is_blocked = F.col("reason") == HIGH_VELOCITY
    per_window = (
        decisions.where(F.col("reason") != RISK_COUNTRY)
        .groupBy("user_id", "opened_at")
        .agg(
            F.count_if(~is_blocked).alias("approved"),
            F.count_if(is_blocked).alias("blocked"),
        )
    )
    in_restored_window = F.col("opened_at") == F.col("saved_opening")
    metrics = {
        "approved_orders": F.sum("approved"),
        "blocked_orders": F.sum("blocked"),
        "blocked_in_saved_window": F.sum(F.when(in_restored_window, F.col("blocked"))),
    }
    per_account = per_window.join(restored_windows, "user_id", "left").groupBy(
        "user_id"
    )
    verdict_counts = per_account.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return final_counters.join(verdict_counts, "user_id", "left").fillna(
        0, list(metrics)
    )
