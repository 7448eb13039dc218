"""Find duplicate fixed-length substrings in a block of bytes using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built from the BWT in order of increasing prefix length, following Beller,
Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler
transform" (2013). The search stops at the requested length, so long repeats cost no more than short ones.
"""

import numpy as np

# Two ranks and a position must fit in one 64-bit sort key.
MAX_BLOCK_BYTES = 2**21 - 2

_SYMBOL_BITS = 9


def find_first_occurrences(
    block: bytes, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the first offset of each distinct ``length``-byte substring, among offsets marked in ``is_start``."""
    symbols = with_terminator(block)
    suffixes = suffix_array(symbols)
    lcp = bounded_common_prefixes(symbols[suffixes - 1], length)
    starts = np.where(np.append(is_start, False)[suffixes], suffixes, len(block))
    first_offsets = np.minimum.reduceat(starts, np.flatnonzero(lcp < length))
    return np.sort(first_offsets[first_offsets < len(block)])


def with_terminator(block: bytes) -> np.ndarray:
    """Map the bytes to symbols from 1 to 256 and append a 0 terminator."""
    if len(block) > MAX_BLOCK_BYTES:
        raise ValueError(f"A block holds at most {MAX_BLOCK_BYTES} bytes.")
    return np.append(np.frombuffer(block, np.uint8) + np.uint16(1), np.uint16(0))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass re-sorts only the suffixes that are still tied."""
    size = len(symbols)
    bits = len(symbols).bit_length()
    depth = (63 - bits) // _SYMBOL_BITS
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffixes = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    rows = starts = np.arange(size)
    while len(rows):
        sorted_keys = np.sort(keys << bits | starts)
        keys = sorted_keys >> bits
        starts = sorted_keys & (1 << bits) - 1
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        group_rows = np.maximum.accumulate(rows * is_boundary[:-1])
        suffixes[rows], ranks[starts] = starts, group_rows
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, starts = rows[tied], starts[tied]
        keys = group_rows[tied] << bits | ranks[starts + depth]
        depth *= 2
    return suffixes


def bounded_common_prefixes(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Level ``n`` of the breadth-first search holds intervals of suffixes that share a prefix of ``n + 1`` symbols. If
    no shorter prefix's interval ended at the same row, the suffix after the interval has an LCP of exactly ``n``.
    """
    index = _BackwardIndex(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int16)
    lcp[[0, -1]] = 0
    lows, highs = np.array([0]), np.array([len(bwt)])
    for length in range(limit):
        lows, highs = index.extensions(lows, highs)
        unvisited = np.flatnonzero(lcp.take(highs) == limit)
        if not len(unvisited):
            break
        lows = lows.take(unvisited)
        highs = highs.take(unvisited)
        lcp[highs] = length
    return lcp[:-1]


class _BackwardIndex:
    """The last-to-first (LF) mapping of a BWT, plus each row's previous and next row with the same symbol."""

    def __init__(self, bwt: np.ndarray):
        size = len(bwt)
        by_symbol = np.argsort(bwt, kind="stable")
        is_same_symbol = np.diff(bwt[by_symbol]) == 0
        self._first_column, self._previous, self._next = np.empty((3, size), np.int32)
        self._first_column[by_symbol] = np.arange(size)
        self._previous[by_symbol] = np.append(
            -1, np.where(is_same_symbol, by_symbol[:-1], -1)
        )
        self._next[by_symbol] = np.append(
            np.where(is_same_symbol, by_symbol[1:], size), size
        )

    def extensions(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals of all one-symbol left extensions of the given disjoint, half-open intervals."""
        sizes = highs - lows
        interval_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = np.arange(len(interval_ids)) + (highs - np.cumsum(sizes)).take(
            interval_ids
        )
        lf_rows = self._first_column.take(rows)
        first_rows = lf_rows.compress(
            self._previous.take(rows) < lows.take(interval_ids)
        )
        last_rows = lf_rows.compress(self._next.take(rows) >= highs.take(interval_ids))
        return np.sort(first_rows), np.sort(last_rows) + 1
