"""As-of (point-in-time) joins against a change history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS
from tillwatch.skew.hot_keys import materialize_unless_small
from tillwatch.skew.ordered_groups import PrecedingAggregate, OrderedGroups

# Broadcast histories with up to this many entries to avoid shuffling the input rows.
SHORT_HISTORY = 2_000

_PERIODS = 64
_OUTSET = -(2**63)
_FOREVER = 2**63 - 1


class AsOfLookup:
    """A point-in-time lookup over ``history``, prepared once and reusable across joins.

    An entry with a null ``since`` has no lower time bound. Among entries with the same timestamp,
    the one with the greatest ``ties`` values takes precedence.
    """

    def __init__(
        self, history: DataFrame, key: str, since: str, ties: Sequence[str] = ()
    ):
        self._key = key
        self._values = [
            *ties,
            *(name for name in history.columns if name not in (key, since, *ties)),
        ]
        valid_from = F.coalesce(F.unix_micros(since), F.lit(_OUTSET))
        self._entries = history.select(
            key, F.struct(valid_from.alias("_start"), *self._values).alias("_entry")
        )
        self._extent: tuple[int, int] | None = None
        head = self._entries.limit(SHORT_HISTORY + 1).toArrow()
        if head.num_rows <= SHORT_HISTORY:
            start_times = {entry["_start"] for entry in head["_entry"].to_pylist()} - {
                _OUTSET
            }
            self._extent = min(start_times, default=0), max(start_times, default=0)
            self._entries = history.sparkSession.createDataFrame(
                head, self._entries.schema
            ).coalesce(1)

    def join(self, rows: DataFrame, at: str) -> DataFrame:
        """Add the value columns of the key's latest entry at or before each row's ``at``, or nulls if there is none."""
        if self._extent:
            joined_df = _join_by_range(
                rows, self._entries, self._key, at, *self._extent
            )
        else:
            joined_df = _join_by_forward_fill(rows, self._entries, self._key, at)
        return joined_df.select(
            *rows.columns, *(F.col("_entry")[name].alias(name) for name in self._values)
        )


def join_as_of(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    *,
    at: str,
    since: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Run a one-off as-of join using ``AsOfLookup``. No input row is dropped or duplicated."""
    return AsOfLookup(history, key, since, ties).join(rows, at)


def _join_by_range(
    rows: DataFrame,
    entries: DataFrame,
    key: str,
    at: str,
    min_start: int,
    max_start: int,
) -> DataFrame:
    """Run a binned broadcast range join.

    The join key includes a time bin between ``min_start`` and ``max_start``, so each row is compared with few intervals.
    """

    def get_time_bin(timestamp: Column | str) -> Column:
        return F.width_bucket(
            timestamp, F.lit(min_start), F.lit(max_start + MICROS), _PERIODS
        )

    valid_from = F.col("_entry._start")
    event_time = F.unix_micros(at)
    valid_to = F.lead(valid_from, default=_FOREVER).over(
        Window.partitionBy(key).orderBy("_entry")
    )
    intervals = entries.select(
        F.col(key).alias("_key"), "_entry", valid_to.alias("_end")
    )
    intervals = intervals.withColumn(
        "_period", F.explode(F.sequence(get_time_bin(valid_from), get_time_bin("_end")))
    )
    keys_match = (F.col(key) == F.col("_key")) & (
        get_time_bin(event_time) == F.col("_period")
    )
    return rows.join(
        F.broadcast(intervals),
        keys_match & (event_time >= valid_from) & (event_time < F.col("_end")),
        "left",
    )


def _join_by_forward_fill(
    rows: DataFrame, entries: DataFrame, key: str, at: str
) -> DataFrame:
    timeline = rows.withColumns(
        {"_time": F.unix_micros(at), "_is_row": F.lit(True)}
    ).unionByName(
        entries.withColumns({"_time": F.col("_entry._start"), "_is_row": F.lit(False)}),
        allowMissingColumns=True,
    )
    groups = OrderedGroups.of(timeline, [key], ["_time", "_is_row"])
    return materialize_unless_small(
        groups.before_each_row(_entry=PrecedingAggregate.max("_entry")).where("_is_row")
    )
