"""Vectorized kernels for ``anchored_windows``. They run on executors; all times are in microseconds."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.skew.ordered_groups import SLICE

AT = "_at"
WEIGHT = "_weight"
OPENED = "_opened"
USED = "_used"
WEIGHT_BEFORE = "_weight_before"
CLOCK = "_clock"
LENGTH = "_length"
RULE = "_rule"

# Sentinel timestamp: a window that starts here has expired before any real row.
LONG_AGO = -(2**62)


def iter_grouped_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, bool]]:
    """Yield each sorted batch, its group start indices, and whether its first group began in an earlier batch."""
    last_key = None
    for batch in batches:
        if batch.num_rows:
            run_ends = (
                pc.run_end_encode(batch[key]).run_ends.to_numpy()[:-1] for key in keys
            )
            continues_group = last_key == [batch[key][0].as_py() for key in keys]
            last_key = [batch[key][-1].as_py() for key in keys]
            yield batch, np.unique(np.concatenate([[0], *run_ends])), continues_group


def assign_windows(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    length: int,
    suffix: str = "",
) -> Iterator[pa.RecordBatch]:
    """Assign each row to a window. Rows must be sorted by group.

    On input, ``OPENED`` and ``USED`` describe the window open before the group's first row. On output, they hold
    each row's window start and cumulative weight in that window. Only the open window is carried between batches.
    """
    last_window = None
    for batch, group_starts, continues_group in iter_grouped_batches(batches, keys):
        at, weight, opened, used = (
            batch[name + suffix].to_numpy() for name in (AT, WEIGHT, OPENED, USED)
        )
        opened = opened[group_starts]
        used = used[group_starts]
        if continues_group:
            opened[0], used[0] = last_window
        opened, used = windows_of(at, weight, group_starts, opened, used, length)
        last_window = opened[-1], used[-1]
        for name, values in ((OPENED + suffix, opened), (USED + suffix, used)):
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(values)
            )
        yield batch.drop_columns([AT + suffix, WEIGHT + suffix])


def windows_of(
    at: np.ndarray,
    weight: np.ndarray,
    group_starts: np.ndarray,
    opened: np.ndarray,
    used: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's window start time and cumulative weight in that window.

    Groups begin at the indices ``group_starts``, with ``opened`` and ``used`` as their initial window state.
    """
    is_seed = np.insert(np.zeros(len(at), dtype=bool), group_starts, True)
    at = np.insert(at, group_starts, opened)
    weight = np.insert(weight, group_starts, used)
    start_indices = _find_window_start_indices(at, is_seed, length)[~is_seed]
    cumulative_weight = np.cumsum(weight)
    return (
        at[start_indices],
        cumulative_weight[~is_seed] - (cumulative_weight - weight)[start_indices],
    )


def _find_window_start_indices(
    at: np.ndarray, is_group_start: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each row, the index of the row that starts its window."""
    # An out-of-order row never starts a window, so the running maximum timestamp can replace its own.
    running_max = (
        pd.Series(at).groupby(np.cumsum(is_group_start), sort=False).cummax().to_numpy()
    )
    gap = np.where(
        is_group_start, length, np.minimum(np.diff(running_max, prepend=0), length)
    )
    timeline = np.cumsum(gap)
    next_start = np.append(np.searchsorted(timeline, timeline + length), len(at))
    # A full-length gap always starts a window. Find the remaining starts from these by pointer doubling.
    is_window_start = np.append(gap == length, True)
    while not is_window_start[next_start[is_window_start]].all():
        is_window_start[next_start[is_window_start]] = True
        next_start = next_start[next_start]
    return np.maximum.accumulate(np.where(is_window_start[:-1], np.arange(len(at)), 0))


def compute_slice_transitions(
    rows: pa.Table,
    keys: Sequence[str],
    order: Sequence[str],
    lengths: Mapping[str, int],
) -> pa.Table:
    """Compute one slice's window transitions for each rule. ``CLOCK`` is the latest time in preceding slices."""
    rows = rows.sort_by(
        [(name, "ascending") for name in order], null_placement="at_start"
    )
    first_row = rows.slice(0, 1).to_pylist()[0]
    tables = []
    for suffix, length in lengths.items():
        at = rows[AT + suffix].to_numpy()
        weight = rows[WEIGHT + suffix].to_numpy()
        transitions = compute_window_transitions(
            rows.select(keys), at, weight, length, first_row.get(CLOCK + suffix)
        )
        tables.append(
            transitions.append_column(RULE, pa.repeat(suffix, len(transitions)))
        )
    return pa.concat_tables(tables)


def compute_window_transitions(
    labels: pa.Table,
    at: np.ndarray,
    weight: np.ndarray,
    length: int,
    prev_max_at: int | None = None,
) -> pa.Table:
    """Compute the transitions across a sorted slice, with their ``labels`` and the slice's total ``WEIGHT``.

    A transition (or route) means that if a window starts at ``AT``, one also starts at ``OPENED``, preceded
    in its slice by rows with a total weight of ``WEIGHT_BEFORE``. If no window can start in the slice, a
    single sentinel row at ``LONG_AGO`` carries the weight forward.
    """
    can_start = at > np.maximum.accumulate(
        np.append(LONG_AGO if prev_max_at is None else prev_max_at, at[:-1])
    )
    indices = np.flatnonzero(can_start) if can_start.any() else [0]
    times = np.where(can_start, at, LONG_AGO)[indices]
    weight_before = (np.cumsum(weight) - weight)[indices]
    transitions = labels.take(indices)
    for name, values in {
        AT: times,
        OPENED: times,
        WEIGHT_BEFORE: weight_before,
        WEIGHT: weight.sum(),
        LENGTH: length,
    }.items():
        transitions = transitions.append_column(
            name, pa.array(np.full(len(indices), values, np.int64))
        )
    return shorten_routes(transitions)


def shorten_routes(routes: pa.Table) -> pa.Table:
    """Collapse chains of transitions within a time range into transitions that span the whole range.

    The window open at the start of the range expires within one ``LENGTH``, so only transitions that
    start in that interval, plus the first one after it, are reachable from outside the range.
    """
    routes, successors = _link_transitions(routes)
    chain_ends = np.where(successors < len(routes), successors, np.arange(len(routes)))
    while (chain_ends != chain_ends[chain_ends]).any():
        chain_ends = chain_ends[chain_ends]
    at = routes[AT].to_numpy()
    cutoff = np.searchsorted(at, at[0] + routes[LENGTH][0].as_py()) + 1
    return routes.take(chain_ends[:cutoff]).set_column(
        routes.schema.get_field_index(AT), AT, pa.array(at[:cutoff])
    )


def follow_routes(routes: pa.Table) -> pa.Table:
    """Return the chain of transitions that starts with the earliest. It contains at most one per slice."""
    routes, successors = _link_transitions(routes)
    chain = [0]
    while successors[chain[-1]] < len(routes):
        chain.append(successors[chain[-1]])
    return routes.take(chain)


def _link_transitions(routes: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sort transitions by time and find, for each, the index of the one that follows when its last window expires."""
    routes = routes.sort_by([(AT, "ascending"), (SLICE, "ascending")])
    return routes, np.searchsorted(
        routes[AT].to_numpy(), routes[OPENED].to_numpy() + routes[LENGTH].to_numpy()
    )
