"""Compute how reversing each country's risk flag would change the verdicts on historical orders.

Reversing a flag adds orders to the purchase windows or removes them, which also changes verdicts in other
countries. Orders are shuffled and sorted once, not once per country, and each batch is then evaluated
under every scenario that affects it. Hot accounts are sliced as in ``anchored_windows``.
"""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS
from tillwatch.operators import reversal_kernels
from tillwatch.operators.reversal_kernels import count_changes, scenario_routes
from tillwatch.operators.screening import PLACEMENT_SORT_KEYS, Rules
from tillwatch.runtime.sizes import get_shuffle_partitions
from tillwatch.runtime.workspace import materialize
from tillwatch.schemas import LONG, RISK_FLAG, TEXT, build_schema
from tillwatch.skew.anchored_windows import ROUTE, windows_at_starts
from tillwatch.skew.hot_keys import HotKeys
from tillwatch.skew.ordered_groups import SLICE, OrderedGroups
from tillwatch.skew.window_kernels import AT, LONG_AGO, OPENED, USED, WEIGHT

CHANGES = build_schema(newly_blocked=LONG, newly_approved=LONG, changed_elsewhere=LONG)

_SLICE_KEYS = (SLICE, "user_id")
# The Python worker loads a whole slice to compute its routes, so merged slices are capped at a few megabytes.
_JOINED_SLICE_ROWS = 50_000

cloudpickle.register_pickle_by_value(reversal_kernels)


def flag_reversal_effects(
    flagged_orders: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """For each country, count the verdicts that would change there and elsewhere if its flag were reversed."""
    length = rules.window_seconds * MICROS
    order_limit = rules.order_limit
    orders = flagged_orders.select(
        "user_id", "country_code", "is_risk", *PLACEMENT_SORT_KEYS
    )
    hot_keys = HotKeys(orders, ["user_id"])
    if hot_keys.sizes:
        partitioned_df = _repartition_with_open_windows(
            orders.where(~hot_keys.is_hot),
            _slice_hot_accounts(orders, hot_keys),
            length,
        )
    else:
        accounts = OrderedGroups.of(orders, ["user_id"], PLACEMENT_SORT_KEYS, hot_keys)
        partitioned_df = accounts.rows.withColumns(_time_and_weight()).repartition(
            SLICE
        )
    # Open windows sort first in each slice, with the baseline's last among them, as unseen scenarios start from it.
    sorted_df = partitioned_df.sortWithinPartitions(
        *_SLICE_KEYS, *PLACEMENT_SORT_KEYS, F.asc_nulls_last("country_code")
    )
    changes = sorted_df.drop(*PLACEMENT_SORT_KEYS).mapInArrow(
        lambda batches: count_changes(batches, _SLICE_KEYS, length, order_limit),
        build_schema(RISK_FLAG, CHANGES),
    )
    sum_exprs = (F.sum(name).alias(name) for name in CHANGES.names)
    return changes.groupBy("country_code").agg(
        F.bool_or("is_risk").alias("is_risk"), *sum_exprs
    )


def _time_and_weight() -> dict[str, Column]:
    return {AT: F.unix_micros("ordered_at"), WEIGHT: F.lit(1).cast("long")}


def _slice_hot_accounts(orders: DataFrame, hot_keys: HotKeys) -> OrderedGroups:
    """Split hot accounts into slices, materializing their orders so later passes avoid a full history scan."""
    hot_orders = materialize(orders.where(hot_keys.is_hot))
    return _merge_adjacent_slices(
        OrderedGroups.of(hot_orders, ["user_id"], PLACEMENT_SORT_KEYS, hot_keys)
    )


def _merge_adjacent_slices(hot_accounts: OrderedGroups) -> OrderedGroups:
    """Merge adjacent slices to as few as one per task, since each slice boundary adds routes in every scenario."""
    rows_per_slice = sum(hot_accounts.hot_keys.sizes.values()) / hot_accounts.slices
    merge_factor = max(
        1,
        min(
            hot_accounts.slices / get_shuffle_partitions(hot_accounts.hot),
            _JOINED_SLICE_ROWS / rows_per_slice,
        ),
    )
    merged_df = hot_accounts.hot.withColumn(SLICE, F.floor(F.col(SLICE) / merge_factor))
    return replace(hot_accounts, rows=merged_df, hot=merged_df)


def _repartition_with_open_windows(
    non_hot_orders: DataFrame, hot_accounts: OrderedGroups, length: int
) -> DataFrame:
    """Repartition all orders and open windows by slice, round-robin because so few slices would hash unevenly.

    Values that can be derived from an order's own columns are left out of the shuffle and computed after it.
    """
    orders = hot_accounts.hot.select(*non_hot_orders.columns, SLICE).unionByName(
        non_hot_orders, allowMissingColumns=True
    )
    combined_df = orders.unionByName(
        _open_windows(hot_accounts, length), allowMissingColumns=True
    )
    derived_cols = {SLICE: hot_accounts.hot_keys.key_hash} | _time_and_weight()
    filled_cols = {name: F.coalesce(name, expr) for name, expr in derived_cols.items()}
    num_partitions = get_shuffle_partitions(combined_df)
    return combined_df.repartitionById(
        num_partitions, F.pmod(filled_cols[SLICE], num_partitions).cast("int")
    ).withColumns(filled_cols)


def _open_windows(hot_accounts: OrderedGroups, length: int) -> DataFrame:
    """Return one row per hot account slice and scenario, representing the window open at the start of the slice."""

    def compute_slice_routes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return scenario_routes(batches, _SLICE_KEYS, length)

    slice_countries = materialize(
        hot_accounts.hot.select(*_SLICE_KEYS, "country_code").distinct()
    )
    scenarios = (
        slice_countries.select(*_SLICE_KEYS)
        .distinct()
        .join(slice_countries.drop(SLICE).distinct(), "user_id")
    )
    orders = hot_accounts.hot.select(
        *_SLICE_KEYS, "country_code", "is_risk", F.unix_micros("ordered_at").alias(AT)
    )
    slices = orders.unionByName(scenarios, allowMissingColumns=True).groupBy(
        *_SLICE_KEYS
    )
    schema = build_schema(
        slice_countries.select(*_SLICE_KEYS).schema, ROUTE, country_code=TEXT
    )
    routes = slices.applyInArrow(compute_slice_routes, schema)
    return windows_at_starts(
        hot_accounts.grouped_by("user_id", "country_code"), routes
    ).select(
        *_SLICE_KEYS,
        "country_code",
        F.coalesce(OPENED, F.lit(LONG_AGO)).alias(AT),
        F.zeroifnull(USED).alias(WEIGHT),
    )
