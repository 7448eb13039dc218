"""Vectorized kernels for ``flag_reversals``. They run on executors, with all times in microseconds.

Each scenario is identified by the country whose risk flag is reversed. ``BASELINE`` is the unmodified risk list.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.skew.window_kernels import (
    AT,
    LONG_AGO,
    OPENED,
    WEIGHT,
    iter_grouped_batches,
    compute_window_transitions,
    windows_of,
)

BASELINE = None


def scenario_routes(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one slice's window transitions for each scenario. A row with a null timestamp only declares a scenario."""
    table = pa.Table.from_batches(batches)
    orders = table.filter(table[AT].is_valid()).sort_by(AT)
    timestamps = orders[AT].to_numpy()
    is_risk = orders["is_risk"].to_numpy()
    for scenario in [BASELINE, *table["country_code"].unique().to_pylist()]:
        allowed = is_risk == _scenario_mask(orders["country_code"], scenario)
        transitions = compute_window_transitions(
            orders.select(keys),
            np.where(allowed, timestamps, LONG_AGO),
            allowed.astype(np.int64),
            length,
        )
        transitions = _deduplicate_adjacent_routes(transitions)
        scenario_col = pa.repeat(pa.scalar(scenario, pa.string()), len(transitions))
        yield from transitions.append_column("country_code", scenario_col).to_batches()


def count_changes(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    length: int,
    order_limit: int,
) -> Iterator[pa.RecordBatch]:
    """Count the verdicts that differ from the baseline, per batch of sorted orders and scenario.

    A row with a null ``is_risk`` is not an order: it holds the open window state of its country's
    scenario at the start of a slice. Each scenario is evaluated only for the accounts it affects.
    Low-velocity orders are simply counted, since their verdict changes only with their own country's flag.
    """
    open_windows, pruned_counts = {}, Counter()
    remaining_batches = _prune_low_velocity_orders(
        batches, keys, length, order_limit, pruned_counts
    )
    for batch, group_starts, continues_group in iter_grouped_batches(
        remaining_batches, keys
    ):
        previous_windows = open_windows if continues_group else {}
        open_windows = {}
        timestamps = batch[AT].to_numpy()
        weights = batch[WEIGHT].to_numpy()
        is_order = np.array(batch["is_risk"].is_valid())
        is_risk = np.array(batch["is_risk"].fill_null(False))
        group_sizes = np.diff(group_starts, append=batch.num_rows)
        changes = []
        for scenario in dict.fromkeys(
            [BASELINE, *batch["country_code"].unique().to_pylist(), *previous_windows]
        ):
            country_mask = _scenario_mask(batch["country_code"], scenario)
            is_affected = np.logical_or.reduceat(country_mask, group_starts) | (
                scenario is BASELINE
            )
            is_affected[0] |= scenario in previous_windows
            row_mask = np.repeat(is_affected, group_sizes)
            affected_sizes = group_sizes[is_affected]
            allowed = np.where(is_order, is_risk == country_mask, country_mask)[
                row_mask
            ]

            opened_at = np.full(len(affected_sizes), LONG_AGO)
            initial_counts = np.zeros_like(affected_sizes)
            if previous_windows and is_affected[0]:
                opened_at[0], initial_counts[0] = previous_windows.get(
                    scenario, previous_windows[BASELINE]
                )
            masked_times = np.where(allowed, timestamps[row_mask], LONG_AGO)
            offsets = np.cumsum(affected_sizes) - affected_sizes
            opened_at, positions = windows_of(
                masked_times,
                weights[row_mask] * allowed,
                offsets,
                opened_at,
                initial_counts,
                length,
            )
            if is_affected[-1]:
                open_windows[scenario] = opened_at[-1], positions[-1]

            approved = allowed & is_order[row_mask] & (positions <= order_limit)
            if scenario is BASELINE:
                baseline = approved
            else:
                flag = {
                    "country_code": scenario,
                    "is_risk": is_risk[country_mask].any(),
                }
                changes.append(
                    flag
                    | _count_verdict_differences(
                        baseline[row_mask], approved, country_mask[row_mask]
                    )
                )
        if changes:
            yield pa.RecordBatch.from_pylist(changes)
    if pruned_counts:
        yield pa.RecordBatch.from_pylist(
            [
                _flag_reversal_counts(*flag, count)
                for flag, count in pruned_counts.items()
            ]
        )


def _prune_low_velocity_orders(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    length: int,
    order_limit: int,
    pruned_counts: Counter,
) -> Iterator[pa.RecordBatch]:
    """Prune low-velocity orders, counting them in ``pruned_counts`` by country and flag, and rebatch the rest.

    A row with a null country, such as the baseline's open window, affects every scenario in its batch, so
    that batch is passed through unchanged.
    """
    buffer = []
    for batch, group_starts, _ in iter_grouped_batches(batches, keys):
        can_prune = not batch["country_code"].null_count
        prune_mask = (
            _low_velocity_mask(batch[AT].to_numpy(), group_starts, length, order_limit)
            & can_prune
        )
        grouped = (
            pa.table(batch)
            .filter(prune_mask)
            .group_by(["country_code", "is_risk"], use_threads=False)
        )
        for row in grouped.aggregate([([], "count_all")]).to_pylist():
            pruned_counts[row["country_code"], row["is_risk"]] += row["count_all"]
        remaining = batch.filter(~prune_mask)
        if sum(map(len, buffer)) + len(remaining) > len(batch):
            yield pa.concat_batches(buffer)
            buffer = []
        if can_prune:
            buffer.append(remaining)
        else:
            yield batch
    if buffer:
        yield pa.concat_batches(buffer)


def _low_velocity_mask(
    at: np.ndarray, group_starts: np.ndarray, length: int, order_limit: int
) -> np.ndarray:
    """Mark orders in sessions of at most ``order_limit`` orders, splitting sessions on gaps of at least ``length``.

    The first and last accounts of a batch are never marked, as they may continue in another batch.
    """
    session_starts = np.union1d(group_starts, np.flatnonzero(np.diff(at) >= length) + 1)
    sizes = np.diff(session_starts, append=len(at))
    account_no = np.searchsorted(group_starts, session_starts, side="right")
    return np.repeat(
        (sizes <= order_limit) & (account_no > 1) & (account_no < len(group_starts)),
        sizes,
    )


def _flag_reversal_counts(country_code: str, is_risk: bool, orders: int) -> dict:
    counts = {
        "newly_blocked": 0 if is_risk else orders,
        "newly_approved": orders if is_risk else 0,
    }
    return {
        "country_code": country_code,
        "is_risk": is_risk,
        **counts,
        "changed_elsewhere": 0,
    }


def _deduplicate_adjacent_routes(transitions: pa.Table) -> pa.Table:
    """Keep the last of consecutive transitions that leave the same window open. It is used in place of the others."""
    opened_at = transitions[OPENED].to_numpy()
    return transitions.filter(np.append(opened_at[:-1] != opened_at[1:], True))


def _scenario_mask(
    countries: pa.Array | pa.ChunkedArray, scenario: str | None
) -> np.ndarray:
    return np.array(
        countries.is_null()
        if scenario is BASELINE
        else pc.equal(countries, scenario).fill_null(False)
    )


def _count_verdict_differences(
    was_approved: np.ndarray, approved: np.ndarray, country_mask: np.ndarray
) -> dict[str, int]:
    changed = approved != was_approved
    return {
        "newly_blocked": np.count_nonzero(changed & was_approved),
        "newly_approved": np.count_nonzero(changed & approved),
        "changed_elsewhere": np.count_nonzero(changed & ~country_mask),
    }
