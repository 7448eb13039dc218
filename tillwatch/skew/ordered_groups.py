"""Skew-tolerant running totals, ranks and lags within groups.

A window function sends each group to one task, which becomes a straggler when guest checkout or one
country holds a large share of the rows. This module range-partitions such groups into slices that run
in separate tasks, and joins each slice to one row that aggregates the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.runtime.workspace import materialize
from tillwatch.skew.cuts import RangeBoundaries
from tillwatch.skew.hot_keys import HotKeys

SLICE = "_slice"

_COPY = "_copy"


class PrecedingAggregate(NamedTuple):
    """An ``aggregate`` of ``value`` over preceding rows. ``merge`` combines two nullable partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> PrecedingAggregate:
        """Sum the preceding values. The result is 0 for a group's first row."""
        return cls(
            value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
        )

    @classmethod
    def count(cls) -> PrecedingAggregate:
        """Count the preceding rows."""
        return cls.sum(F.lit(1))

    @classmethod
    def min(cls, value: Column | str) -> PrecedingAggregate:
        """Take the minimum preceding value. The result is null for a group's first row."""
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column | str) -> PrecedingAggregate:
        """Take the maximum preceding value. For a struct that starts with the order columns, this is the latest."""
        return cls(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``. Chained operations share one shuffle.

    ``rows`` holds every row with its slice id. ``hot`` holds only the rows of the sliced groups, as they
    were before any operation, or None if no group needs slicing. Hot slice ids are less than ``slices``;
    every other group is a single slice whose id is a hash, which is cheap to sort.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot_keys: HotKeys
    cuts: RangeBoundaries | None = None
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> OrderedGroups:
        """Detect and slice the hot groups. This rescans ``df``; see ``hot_keys.materialize_unless_small``."""
        hot_keys = hot_keys or HotKeys(df, keys)
        if not hot_keys.sizes:
            return cls(df.withColumn(SLICE, hot_keys.key_hash), keys, order, hot_keys)
        key_hash = hot_keys.key_hash
        is_hot = hot_keys.is_hot
        hot_row_count = sum(hot_keys.sizes.values())
        boundaries = RangeBoundaries(df.where(is_hot), key_hash, order, hot_row_count)
        if boundaries.have_ties:
            # Duplicate rows fill entire slices. Add a tiebreaker id to split them, materialized to keep it stable.
            with_ids_df = materialize(
                df.where(is_hot).withColumn(_COPY, F.monotonically_increasing_id())
            )
            boundaries = RangeBoundaries(
                with_ids_df, key_hash, [*order, _COPY], hot_row_count
            )
            df = df.where(~is_hot).unionByName(with_ids_df, allowMissingColumns=True)
        df = _with_slice(df, hot_keys, boundaries)
        return cls(df, keys, order, hot_keys, boundaries, df.where(is_hot))

    @property
    def slices(self) -> int:
        """The total number of slices across the hot groups."""
        return 0 if self.cuts is None else self.cuts.count + 1

    def including(self, extra_df: DataFrame) -> OrderedGroups:
        """Union with ``extra_df``, keeping the existing slices. Missing columns are filled with nulls."""
        extra_df = self.rows.limit(0).unionByName(extra_df, allowMissingColumns=True)
        df = self.rows.unionByName(
            _with_slice(extra_df, self.hot_keys, self.cuts), allowMissingColumns=True
        )
        return replace(
            self,
            rows=df,
            hot=None if self.hot is None else df.where(self.hot_keys.is_hot),
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows by ``condition``, keeping the existing slices."""
        hot_df = None if self.hot is None else self.hot.where(condition)
        return replace(self, rows=self.rows.where(condition), hot=hot_df)

    def grouped_by(self, *keys: str) -> OrderedGroups:
        """Regroup within the existing slices. ``keys`` must include the keys used for slicing."""
        return replace(self, keys=keys)

    def with_rows(self, df: DataFrame) -> OrderedGroups:
        """Replace the rows with ``df``, which must already have slice ids, e.g. ``self.rows`` with extra columns."""
        return replace(self, rows=df)

    def in_slice(self) -> WindowSpec:
        """Return a window partitioned by slice and group keys."""
        return Window.partitionBy(SLICE, *self.keys)

    def earlier_slices(self) -> WindowSpec:
        """Return a window over a group's preceding slices, for a DataFrame with one row per slice."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def before_each_slice(self, **aggs: PrecedingAggregate) -> DataFrame | None:
        """Aggregate the preceding slices into one row per hot group and slice. Return None if no group is hot."""
        if self.hot is None:
            return None
        slice_aggs = (
            agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()
        )
        running_aggs = {
            name: agg.aggregate(name).over(self.earlier_slices())
            for name, agg in aggs.items()
        }
        return materialize(
            self.hot.groupBy(SLICE, *self.keys)
            .agg(*slice_aggs)
            .withColumns(running_aggs)
        )

    def with_slice_values(
        self, slice_df: DataFrame | None, aliases: Mapping[str, str]
    ) -> OrderedGroups:
        """Left join the per-slice columns of ``slice_df``, renamed by ``aliases``. Unmatched rows get nulls."""
        if slice_df is None:
            return self.with_rows(
                self.rows.withColumns(dict.fromkeys(aliases.values(), F.lit(None)))
            )
        join_key = F.struct(SLICE, *self.keys)
        values_df = slice_df.select(
            join_key.alias("_place"),
            *(F.col(old).alias(new) for old, new in aliases.items()),
        )
        return self.with_rows(
            self.rows.join(values_df, join_key == F.col("_place"), "left").drop(
                "_place"
            )
        )

    def with_earlier(self, **aggs: PrecedingAggregate) -> OrderedGroups:
        """Add a column for each named aggregate, computed over the preceding rows in the group."""
        carryover_df = self.before_each_slice(**aggs)
        carryover_cols = {name: f"_before_{name}" for name in aggs}
        shuffled = self.with_rows(self.rows.repartition(SLICE)).with_slice_values(
            carryover_df, carryover_cols
        )
        preceding_window = (
            self.in_slice()
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        columns = {
            name: agg.merge(
                agg.aggregate(agg.value).over(preceding_window),
                F.col(carryover_cols[name]),
            )
            for name, agg in aggs.items()
        }
        return self.with_rows(
            shuffled.rows.withColumns(columns).drop(*carryover_cols.values())
        )

    def before_each_row(self, **aggs: PrecedingAggregate) -> DataFrame:
        """Apply ``with_earlier`` and return the result as a DataFrame."""
        return self.with_earlier(**aggs).frame()

    def numbered(self, name: str, start: int = 1) -> DataFrame:
        """Add a per-group row number as column ``name``, counting from ``start``."""
        return self.before_each_row(**{name: PrecedingAggregate.count()}).withColumn(
            name, F.col(name) + start
        )

    def frame(self) -> DataFrame:
        """Return the rows without the internal slicing columns."""
        return self.rows.drop(SLICE, _COPY)


def _with_slice(
    df: DataFrame, hot_keys: HotKeys, boundaries: RangeBoundaries | None
) -> DataFrame:
    if boundaries is None:
        return df.withColumn(SLICE, hot_keys.key_hash)
    slice_id = F.when(hot_keys.is_hot, F.col(SLICE)).otherwise(hot_keys.key_hash)
    return boundaries.count_passed(df, SLICE).withColumn(SLICE, slice_id)
