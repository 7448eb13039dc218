"""Windows anchored to an event rather than to fixed clock boundaries.

A group's first row opens a window, as does each row whose timestamp is at least one window length
after the current window's start. Each start therefore depends on all previous windows, which a SQL
window frame cannot express. Windows are assigned in a single vectorised scan of sorted rows instead.

Slices of a hot group are scanned in parallel, so each needs its initial window state. To compute it,
every slice is reduced to transitions (``ROUTE`` rows) that map an entry time to the start of the
slice's last window. These are then chained across slices. If there are too many for one task, they
are first combined in a tree reduction. Each task in the tree processes at most one window length of
distinct timestamps from each of ``FAN_IN`` branches, regardless of the group's row count.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS
from tillwatch.runtime.workspace import materialize, saved_and_counted
from tillwatch.schemas import LONG, TEXT, build_schema
from tillwatch.skew import window_kernels
from tillwatch.skew.ordered_groups import SLICE, PrecedingAggregate, OrderedGroups
from tillwatch.skew.window_kernels import (
    AT,
    CLOCK,
    LENGTH,
    LONG_AGO,
    OPENED,
    RULE,
    USED,
    WEIGHT,
    WEIGHT_BEFORE,
    follow_routes,
    assign_windows,
    shorten_routes,
    compute_slice_transitions,
)

FAN_IN = 2
ROUTES_PER_TASK = 1_000_000
ROUTE = build_schema(**dict.fromkeys((AT, OPENED, WEIGHT_BEFORE, WEIGHT, LENGTH), LONG))

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(window_kernels)


@dataclass(frozen=True)
class WindowRule:
    """Specification of windows lasting ``seconds`` over the ``time`` column.

    Each row adds ``weight`` to its window's running count, or nothing if its timestamp is null. A late
    row with a timestamp before the current window's start is assigned to that window. Set ``in_order``
    if timestamps are non-decreasing in each group's sort order, which saves a pass over hot groups.
    """

    time: Column | str
    seconds: float
    weight: Column | int = 1
    in_order: bool = False

    def __post_init__(self):
        if self.length <= 0:
            raise ValueError("A window must last at least a microsecond.")

    @property
    def length(self) -> int:
        """The window length in microseconds."""
        return round(self.seconds * MICROS)


def with_anchored_windows(groups: OrderedGroups, rule: WindowRule) -> DataFrame:
    """Add ``opened_at``, the start of each row's window, and ``place``, the row's 1-based position within it.

    Rows with a null timestamp belong to no window and get nulls in both columns.
    """
    return with_windows_by_rule(groups, {"": rule})


def with_windows_by_rule(
    groups: OrderedGroups, rules: Mapping[str, WindowRule]
) -> DataFrame:
    """Like ``with_anchored_windows``, but apply several rules in one scan. Each rule's key is its column suffix."""
    open_windows = None if groups.hot is None else _find_open_windows(groups, rules)
    state_cols, output_cols = {}, {}
    for suffix, rule in rules.items():
        rule_windows = (
            None if open_windows is None else open_windows.where(F.col(RULE) == suffix)
        )
        groups = groups.with_slice_values(
            rule_windows, {OPENED: OPENED + suffix, USED: USED + suffix}
        )
        state_cols[OPENED + suffix] = F.coalesce(OPENED + suffix, F.lit(LONG_AGO))
        state_cols[USED + suffix] = F.zeroifnull(USED + suffix).cast("long")
        output_cols[f"opened_at{suffix}"] = F.when(
            F.isnotnull(rule.time), F.timestamp_micros(OPENED + suffix)
        )
        output_cols[f"place{suffix}"] = F.when(
            F.isnotnull(rule.time), F.col(USED + suffix)
        )
    slice_keys = [SLICE, *groups.keys]
    lengths = _get_window_lengths(rules)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffix, length in lengths.items():
            batches = assign_windows(batches, slice_keys, length, suffix)
        return batches

    sorted_df = (
        groups.rows.repartition(SLICE)
        .sortWithinPartitions(*slice_keys, *groups.order)
        .withColumns(state_cols)
    )
    windowed_df = sorted_df.withColumns(_build_kernel_inputs(rules)).mapInArrow(
        scan_partition, sorted_df.schema
    )
    return groups.with_rows(
        windowed_df.withColumns(output_cols).drop(*state_cols)
    ).frame()


def windows_at_starts(groups: OrderedGroups, transitions: DataFrame) -> DataFrame:
    """Chain ``transitions`` across slices and return one row per slice with its initial ``OPENED`` and ``USED``."""
    transitions, row_count = saved_and_counted(transitions)
    reachable = _select_reachable_transitions(
        transitions.where(F.col(AT) > LONG_AGO), row_count, groups.keys, groups.slices
    )
    weights = transitions.select(SLICE, *groups.keys, WEIGHT).distinct()
    slices = (
        groups.with_rows(weights)
        .with_slice_values(reachable, {OPENED: OPENED, WEIGHT_BEFORE: "_within"})
        .rows
    )
    slices = slices.withColumn(
        WEIGHT_BEFORE, F.zeroifnull(F.sum(WEIGHT).over(groups.earlier_slices()))
    )
    last_window = F.struct(
        OPENED, (F.col(WEIGHT_BEFORE) + F.col("_within")).alias("before")
    )
    open_window = F.max(last_window).over(groups.earlier_slices())
    return materialize(
        slices.withColumns(
            {
                OPENED: open_window[OPENED],
                USED: F.col(WEIGHT_BEFORE) - open_window["before"],
            }
        )
    )


def _get_window_lengths(rules: Mapping[str, WindowRule]) -> dict[str, int]:
    return {suffix: rule.length for suffix, rule in rules.items()}


def _build_kernel_inputs(rules: Mapping[str, WindowRule]) -> dict[str, Column]:
    """Build the timestamp and weight columns for each rule."""
    input_cols = {}
    for suffix, rule in rules.items():
        input_cols[AT + suffix] = F.coalesce(F.unix_micros(rule.time), F.lit(LONG_AGO))
        input_cols[WEIGHT + suffix] = (
            F.when(F.isnull(rule.time), 0).otherwise(rule.weight).cast("long")
        )
    return input_cols


def _find_open_windows(
    groups: OrderedGroups, rules: Mapping[str, WindowRule]
) -> DataFrame:
    """Find the window that is open at the start of each hot group slice, per ``RULE``."""
    input_cols = _build_kernel_inputs(rules)
    hot_groups = groups.with_rows(groups.hot)
    max_times = {
        CLOCK + suffix: PrecedingAggregate.max(input_cols[AT + suffix])
        for suffix, rule in rules.items()
        if not rule.in_order
    }
    if max_times:
        hot_groups = hot_groups.with_slice_values(
            groups.before_each_slice(**max_times), {name: name for name in max_times}
        )
    keys = [SLICE, *groups.keys]
    order = list(groups.order)
    lengths = _get_window_lengths(rules)
    df = hot_groups.rows.withColumns(input_cols).select(
        *keys, *order, *input_cols, *max_times
    )
    schema = build_schema(df.select(*keys).schema, ROUTE, **{RULE: TEXT})
    transitions = df.groupBy(*keys).applyInArrow(
        lambda table: compute_slice_transitions(table, keys, order, lengths), schema
    )
    return windows_at_starts(groups.grouped_by(*groups.keys, RULE), transitions)


def _select_reachable_transitions(
    transitions: DataFrame, row_count: int, keys: Sequence[str], slices: int
) -> DataFrame:
    """Filter the ``row_count`` transitions to those reached by following each group's windows across slices."""
    if slices <= FAN_IN or row_count <= ROUTES_PER_TASK:
        candidates = transitions.withColumn("_branch", F.struct(*keys))
    else:
        parent = F.floor(F.col(SLICE) / FAN_IN).alias(SLICE)
        by_parent = transitions.withColumn(SLICE, parent).groupBy(SLICE, *keys)
        merged, merged_count = saved_and_counted(
            by_parent.applyInArrow(shorten_routes, transitions.schema)
        )
        entry_points = _select_reachable_transitions(
            merged, merged_count, keys, math.ceil(slices / FAN_IN)
        ).select(F.struct(SLICE, *keys).alias("_entered"), F.col(AT).alias("_entry"))
        # Transitions compress so well that millions of rows can appear small enough to broadcast.
        # Use a semi join, which never broadcasts its left side.
        join_condition = (F.col("_branch") == F.col("_entered")) & (
            F.col(AT) >= F.col("_entry")
        )
        candidates = transitions.withColumn("_branch", F.struct(parent, *keys)).join(
            materialize(entry_points), join_condition, "left_semi"
        )
    return (
        candidates.groupBy("_branch")
        .applyInArrow(follow_routes, candidates.schema)
        .drop("_branch")
    )
