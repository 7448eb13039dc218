"""Minimizer sampling: select positions by content alone, so identical passages produce the same samples."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)
# Process long sequences in blocks of this many windows to bound memory use regardless of text length.
_BLOCK_WINDOWS = 1 << 18


class Minimizers(NamedTuple):
    """The hash, position, first window and window count for each run of windows that share a minimizer."""

    hashes: np.ndarray
    places: np.ndarray
    first_windows: np.ndarray
    window_counts: np.ndarray


def ngram_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an unsigned 64-bit hash of each n-gram in ``symbols``."""
    hashes = symbols.astype(np.uint64)
    for stride in _doubling_strides(ngram_size):
        hashes = _mix_bits(hashes[:-stride]) + hashes[stride:]
    return _mix_bits(hashes)


def compute_minimizers(symbols: np.ndarray, ngram_size: int, window: int) -> Minimizers:
    """Select the leftmost n-gram with the minimum hash in each sliding window of ``window`` symbols."""
    starts = range(0, len(symbols) - window + 1, _BLOCK_WINDOWS)
    blocks = [
        _compute_block_minimizers(
            symbols[start : start + _BLOCK_WINDOWS + window - 1],
            ngram_size,
            window,
            start,
        )
        for start in starts
    ]
    return (
        Minimizers(*map(np.concatenate, zip(*blocks)))
        if blocks
        else Minimizers(*np.empty((4, 0), np.int64))
    )


def _compute_block_minimizers(
    symbols: np.ndarray, ngram_size: int, window: int, offset: int
) -> Minimizers:
    hashes = ngram_hashes(symbols, ngram_size)
    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for stride in _doubling_strides(window - ngram_size + 1):
        min_keys = np.minimum(min_keys[:-stride], min_keys[stride:])
    bounds = np.flatnonzero(
        np.concatenate(([True], min_keys[1:] != min_keys[:-1], [True]))
    )
    positions = (min_keys[bounds[:-1]] & _POSITION_MASK).view(np.int64)
    return Minimizers(
        hashes[positions].view(np.int64),
        positions + offset,
        bounds[:-1] + offset,
        bounds[1:] - bounds[:-1],
    )


def _doubling_strides(length: int) -> Iterator[int]:
    """Yield the strides that grow a window to ``length`` by repeatedly merging two adjacent or overlapping ones."""
    width = 1
    while width < length:
        stride = min(width, length - width)
        width += stride
        yield stride


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = ~values
    mixed *= _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed
