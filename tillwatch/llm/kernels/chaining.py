"""Align passages between two texts by collinear chaining of their shared seeds, then aligning along each chain.

Chaining uses the sparse dynamic programming algorithm of Abouelhoda and Ohlebusch, "Chaining algorithms for multiple
genome comparison" (2005). The gap penalty is linear in the words skipped in both texts. It splits into one term per
endpoint, so a Fenwick tree of prefix maxima finds a match's best predecessor in logarithmic time.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import accumulate, compress, pairwise, product
from operator import indexOf, ne
from typing import NamedTuple

import numpy as np

# Penalty per word skipped in either text. A matched word scores 1.
GAP_COST = 0.125

# Alignment extends past a chain's ends if _RESUME_WORDS words match after skipping at most _MAX_SKIP words.
_RESUME_WORDS = 3
_MAX_SKIP = 8
_SKIPS = sorted(
    product(range(_MAX_SKIP + 1), repeat=2),
    key=lambda skip: (max(skip), abs(skip[0] - skip[1])),
)

# Initial comparison window in words, doubled whenever it is too small.
_LOOK_AHEAD = 32

# Matches are prefiltered as a batch only if there are enough and their word-by-diagonal matrix fits the cell limits.
_MIN_BATCH_SIZE = 3
_CELLS_PER_MATCH = 1 << 15
_MAX_CELLS = 1 << 21

# (text words consumed, source words consumed, edit count)
EditPath = tuple[int, int, int]


class Match(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Aligned half-open word ranges in a text and its source, with their edit similarity and matching blocks."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float
    blocks: list[Match]


class PrefixMaxima:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    _NONE = (-math.inf, -1)

    def __init__(self, size: int):
        self._nodes = [self._NONE] * (size + 1)

    def offer(self, slot: int, entry: tuple[float, int]) -> None:
        """Store ``entry`` in the zero-based ``slot`` if it is greater than the current entry."""
        nodes, node = self._nodes, slot + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best_of_first(self, n_slots: int) -> tuple[float, int]:
        """Return the maximum entry in the first ``n_slots`` slots."""
        nodes, best = self._nodes, self._NONE
        while n_slots:
            if nodes[n_slots] > best:
                best = nodes[n_slots]
            n_slots &= n_slots - 1
        return best


def merge_seeds(
    starts: np.ndarray, source_starts: np.ndarray, seed_words: int
) -> list[Match]:
    """Merge overlapping or adjacent seeds on the same diagonal and return the sorted matches."""
    order = np.lexsort((starts, source_starts - starts))
    starts = starts[order]
    source_starts = source_starts[order]
    deltas = starts[1:] - starts[:-1]
    is_boundary = (deltas > seed_words) | (
        source_starts[1:] - source_starts[:-1] != deltas
    )
    boundaries = np.flatnonzero(np.concatenate(([True], is_boundary, [True])))
    first_seeds = boundaries[:-1]
    last_seeds = boundaries[1:] - 1
    lengths = starts[last_seeds] - starts[first_seeds] + seed_words
    return sorted(
        map(
            Match,
            starts[first_seeds].tolist(),
            source_starts[first_seeds].tolist(),
            lengths.tolist(),
        )
    )


def chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Partition the sorted ``matches`` into collinear chains, highest score first."""
    source_ends = sorted({match.source_end for match in matches})
    if all(match.source_start < source_ends[0] for match in matches):
        return [[match] for match in sorted(matches, key=lambda match: -match.length)]
    tree = PrefixMaxima(len(source_ends))
    pending = sorted(
        ((match.end, match.source_end, index) for index, match in enumerate(matches)),
        reverse=True,
    )
    scores, predecessors = [], []
    for start, source_start, length in matches:
        while pending[-1][0] <= start:
            end, source_end, index = pending.pop()
            tree.offer(
                bisect_left(source_ends, source_end),
                (scores[index] + GAP_COST * (end + source_end), index),
            )
        best_score, index = tree.best_of_first(bisect_right(source_ends, source_start))
        gain = best_score - GAP_COST * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)

    result, unassigned = [], set(range(len(matches)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            result.append(chain[::-1])
    return result


class _EditPathCache:
    """Caches ``_find_edit_paths`` for two texts, reusing a result where the words it read repeat, e.g. in a run."""

    def __init__(self, words: list[int], source: list[int]):
        self._words = words
        self._source = source
        self._last = {}

    def __call__(
        self, start: int, source_start: int, max_edits: int
    ) -> tuple[EditPath, ...]:
        cached_start, n_read, paths = self._last.get(
            (source_start, max_edits), (0, 0, None)
        )
        if (
            paths is None
            or self._words[start : start + n_read]
            != self._words[cached_start : cached_start + n_read]
        ):
            paths, n_read = _find_edit_paths(
                self._words, self._source, start, source_start, max_edits
            )
            self._last[source_start, max_edits] = start, n_read, paths
        return paths


class Aligner:
    """Aligns the ``words`` of a text with those of its ``source``."""

    def __init__(
        self, words: list[int], source: list[int], min_words: int, min_similarity: float
    ):
        self._words, self._source = words, source
        self._reversed = words[::-1], source[::-1]
        self._min_words = min_words
        self._min_similarity = min_similarity
        # Memoize because many chains extend to the same endpoints.
        self._ways_back = cache(_EditPathCache(*self._reversed))
        self._ways_ahead = cache(_EditPathCache(words, source))
        self._best_ways = cache(partial(_best_ways, min_words, min_similarity))

    def passages(self, chain: Sequence[Match]) -> Iterator[Passage]:
        """Yield the passages along ``chain`` that meet the length and similarity thresholds.

        A candidate below the similarity threshold is split at the gap with the most edits and retried.
        """
        blocks = self._blocks(chain)
        gap_edits = [
            edit_distance(
                self._words[left.end : right.start],
                self._source[left.source_end : right.source_start],
            )
            for left, right in pairwise(blocks)
        ]
        cumulative_edits = [0, *accumulate(gap_edits)]
        pending = [(0, len(blocks) - 1)] if blocks else []
        while pending:
            low, high = pending.pop()
            first, last = blocks[low], blocks[high]
            if last.end - first.start < self._min_words:
                continue
            max_len = max(last.end - first.start, last.source_end - first.source_start)
            similarity = (
                max_len - cumulative_edits[high] + cumulative_edits[low]
            ) / max_len
            if similarity >= self._min_similarity:
                matching_blocks = blocks[low : high + 1]
                yield Passage(
                    first.start,
                    last.end,
                    first.source_start,
                    last.source_end,
                    similarity,
                    matching_blocks,
                )
            else:
                worst_gap = max(
                    range(low, high),
                    key=lambda gap: (gap_edits[gap], -abs(2 * gap - low - high)),
                )
                pending += [(worst_gap + 1, high), (low, worst_gap)]

    def promising(self, matches: list[Match], max_edits: int) -> list[Match]:
        """Prune matches that ``passage_around`` would reject, such as most matches in runs of a repeated word.

        The filter is conservative, so the remaining matches may still be rejected.
        """
        if len(matches) < _MIN_BATCH_SIZE:
            return matches
        starts, source_starts, lengths = np.array(matches).T
        n_cells = len(self._words) * (
            np.ptp(source_starts - starts) + 2 * max_edits + 1
        )
        if n_cells > min(_CELLS_PER_MATCH * len(matches), _MAX_CELLS):
            return matches
        words = np.array(self._words)
        source = np.array(self._source)
        mids = starts + lengths // 2
        source_mids = source_starts + lengths // 2
        before = _extension_upper_bounds(
            words[::-1],
            source[::-1],
            len(words) - mids,
            len(source) - source_mids,
            max_edits,
        )
        after = _extension_upper_bounds(
            words, source, mids + 1, source_mids + 1, max_edits
        )
        feasible = np.zeros(len(matches), bool)
        for left_edits in range(max_edits + 1):
            bounds = before[:, :, left_edits, None] + 1 + after
            max_len = bounds.max(0)
            edits = left_edits + np.arange(max_edits + 1)
            feasible |= (
                (bounds[0] >= self._min_words)
                & ((max_len - edits) / max_len >= self._min_similarity)
            ).any(1)
        return list(compress(matches, feasible))

    def passage_around(self, match: Match, max_edits: int) -> Passage | None:
        """Return the best passage through ``match``, even if its edits are too dense for ``passages``."""
        if (
            self._words[match.start : match.end]
            != self._source[match.source_start : match.source_end]
        ):
            return None
        anchor = Match(
            match.start + match.length // 2, match.source_start + match.length // 2, 1
        )
        core = Passage(
            anchor.start,
            anchor.end,
            anchor.source_start,
            anchor.source_end,
            1.0,
            [anchor],
        )
        return self.widened(core, max_edits)

    def widened(self, core: Passage, max_edits: int) -> Passage | None:
        """Extend ``core`` with up to ``max_edits`` more edits on each side and return the best passage, if any.

        Passages are scored as unedited words minus edits, which excludes unrelated text at either end.
        """
        length = core.end - core.start
        source_length = core.source_end - core.source_start
        core_edits = round((1 - core.similarity) * max(length, source_length))
        first = self._mirrored(core.blocks[0])
        last = core.blocks[-1]
        before = self._ways_back(first.end, first.source_end, max_edits)
        after = self._ways_ahead(last.end, last.source_end, max_edits)
        if not (
            best := self._best_ways(before, (length, source_length, core_edits), after)
        ):
            return None
        left, right, source_left, source_right, similarity = best
        source_range = core.source_start - source_left, core.source_end + source_right
        return Passage(
            core.start - left, core.end + right, *source_range, similarity, core.blocks
        )

    def _blocks(self, chain: Sequence[Match]) -> list[Match]:
        """Verify and maximally extend the chain's matches, then add any nearby matches beyond both ends."""
        words, source = self._words, self._source
        blocks = []
        for match in chain:
            if (
                words[match.start : match.end]
                != source[match.source_start : match.source_end]
            ):
                continue
            if blocks:
                previous = blocks.pop()
                gap = words[previous.end : match.start]
                source_gap = source[previous.source_end : match.source_start]
                if gap == source_gap:
                    match = Match(
                        previous.start,
                        previous.source_start,
                        match.end - previous.start,
                    )
                else:
                    prefix_len = _common_prefix_length(gap, 0, source_gap, 0)
                    suffix_len = _common_prefix_length(
                        gap[prefix_len:][::-1], 0, source_gap[prefix_len:][::-1], 0
                    )
                    blocks.append(
                        Match(
                            previous.start,
                            previous.source_start,
                            previous.length + prefix_len,
                        )
                    )
                    match = Match(
                        match.start - suffix_len,
                        match.source_start - suffix_len,
                        match.length + suffix_len,
                    )
            blocks.append(match)
        if blocks:
            blocks[-1:] = _extend_match(blocks[-1], words, source)
            blocks[:1] = map(
                self._mirrored,
                _extend_match(self._mirrored(blocks[0]), *self._reversed)[::-1],
            )
        return blocks

    def _mirrored(self, match: Match) -> Match:
        return Match(
            len(self._words) - match.end,
            len(self._source) - match.source_end,
            match.length,
        )


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the Levenshtein distance between two sequences using Myers's bit-vector algorithm (1999)."""
    pattern, text = sorted((left, right), key=len)
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    vert_pos, vert_neg = mask, 0
    for word in text:
        match_bits = position_masks.get(word, 0) | vert_neg
        diag_zero = ((match_bits & vert_pos) + vert_pos) ^ vert_pos | match_bits
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        vert_pos = ((vert_pos & diag_zero) << 1 | ~(diag_zero | horiz_pos)) & mask
        vert_neg = diag_zero & horiz_pos & mask
    return len(text) + vert_pos.bit_count() - vert_neg.bit_count()


def _extend_match(match: Match, words: list[int], source: list[int]) -> list[Match]:
    """Extend ``match`` to the right and return it with any subsequent matches reachable across short gaps."""
    blocks = []
    while match:
        match = Match(
            *match[:2],
            match.length
            + _common_prefix_length(words, match.end, source, match.source_end),
        )
        blocks.append(match)
        match = _find_next_match(words, match.end, source, match.source_end)
    return blocks


def _best_ways(
    min_words: int,
    min_similarity: float,
    before: Sequence[EditPath],
    core: EditPath,
    after: Sequence[EditPath],
) -> tuple | None:
    """Return the best left and right extension lengths of ``core`` in the text and source, and the similarity."""
    (length, source_length, core_edits), best, best_score = core, None, (-math.inf, 0)
    for (left, source_left, left_edits), (right, source_right, right_edits) in product(
        before, after
    ):
        n_words = left + length + right
        edits = left_edits + core_edits + right_edits
        if (
            n_words >= min_words
            and (score := (n_words - 2 * edits, n_words)) > best_score
        ):
            max_len = max(n_words, source_left + source_length + source_right)
            if (similarity := (max_len - edits) / max_len) >= min_similarity:
                best = (left, right, source_left, source_right, similarity)
                best_score = score
    return best


def _find_edit_paths(
    words: list[int], source: list[int], start: int, source_start: int, max_edits: int
) -> tuple[tuple[EditPath, ...], int]:
    """Find the edit paths from ``start`` and ``source_start`` that end on a matching word.

    These are the furthest-reaching points on each diagonal, as in Ukkonen, "Algorithms for approximate string
    matching" (1985). A path is pruned if another reaches as far in both texts with no more edits. Return the paths
    and the number of ``words``, counted from ``start``, that they depend on.
    """
    if start == len(words) or source_start == len(source):
        return ((0, 0, 0),), 1
    width = (
        _common_prefix_length(words, start, source, source_start)
        + max_edits
        + _LOOK_AHEAD
    )
    while True:
        paths = _trace_edit_paths(
            _diagonal_match_bits(words, source, start, source_start, max_edits, width),
            max_edits,
            width,
        )
        if (
            n_read := max(consumed - edits for consumed, _, edits in paths)
            + max_edits
            + 1
        ) < width:
            return paths, n_read
        width = 2 * n_read


def _diagonal_match_bits(
    words: list[int],
    source: list[int],
    start: int,
    source_start: int,
    max_edits: int,
    width: int,
) -> int:
    """Return a bitmask of matching words from ``start``, with ``width`` bits per diagonal within ``max_edits``."""
    window = words[start : start + width - 1]
    # A path may consume no source words, in which case it ends on the preceding one.
    lookback = min(source_start, max_edits, 1)
    source_window = [-1] * (max_edits - lookback) + source[
        source_start - lookback : source_start + width + max_edits
    ]
    padded = np.array(
        window
        + [-2] * (width - len(window))
        + source_window
        + [-1] * (width + 2 * max_edits - len(source_window))
    )
    diagonals = np.ndarray(
        (2 * max_edits + 1, width),
        padded.dtype,
        padded[width:],
        strides=padded.strides * 2,
    )
    return int.from_bytes(
        np.packbits(diagonals == padded[:width], bitorder="little").tobytes(), "little"
    )


def _trace_edit_paths(
    match_bits: int, max_edits: int, width: int
) -> tuple[EditPath, ...]:
    """Trace the edit paths through a bitmask from ``_diagonal_match_bits``.

    Bit shifts apply one edit to all diagonals at once, and carry propagation advances along matching words.
    """
    reached = (match_bits + (1 << max_edits * width)) ^ match_bits
    prefix_len = reached.bit_count() - 1
    unvisited = match_bits << 1 & ~match_bits & ~reached
    paths = [(prefix_len, prefix_len, 0)]
    furthest = [prefix_len] * (prefix_len + 1) + [-1] * width
    for edits in range(1, max_edits + 1):
        if not unvisited:
            break
        reached |= reached << 1 | reached << width | reached >> (width - 1)
        reached |= ((reached & match_bits) + match_bits) ^ match_bits
        if not (cells := reached & unvisited):
            continue
        unvisited, endpoints = unvisited ^ cells, []
        while cells:
            diagonal, consumed = divmod(cell := cells.bit_length() - 1, width)
            cells ^= 1 << cell
            endpoints.append((consumed, consumed + diagonal - max_edits))
        for consumed, source_consumed in sorted(endpoints, reverse=True):
            if furthest[consumed] < source_consumed:
                paths.append((consumed, source_consumed, edits))
            while consumed >= 0 and furthest[consumed] < source_consumed:
                furthest[consumed] = source_consumed
                consumed -= 1
    return tuple(paths)


def _extension_upper_bounds(
    words: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Return upper bounds on ``_find_edit_paths`` path lengths, indexed by (text or source, start, edit count)."""
    offsets = source_starts - starts
    positions = np.arange(len(words) + 1, dtype=np.int32)
    diagonals = np.arange(offsets.min() - max_edits, offsets.max() + max_edits + 1)
    padded = np.append(source, -1)[
        np.arange(diagonals[0], diagonals[-1] + len(positions)).clip(-1, len(source))
    ]
    is_match = np.lib.stride_tricks.sliding_window_view(
        padded, len(positions)
    ) == np.append(words, -2)
    next_mismatch = np.minimum.accumulate(
        np.where(is_match, len(words), positions)[:, ::-1], 1
    )[:, ::-1]
    last_match_end = np.maximum.accumulate(np.where(is_match, positions + 1, 0), 1)

    band_offsets = np.arange(-max_edits, max_edits + 1)
    rows = (offsets - diagonals[0])[:, None] + band_offsets
    furthest = np.full((len(starts), len(band_offsets) + 2), -1)
    furthest[:, max_edits + 1] = starts - 1
    bounds = np.zeros((2, len(starts), max_edits + 1), np.int64)
    for edits in range(max_edits + 1):
        band = slice(max_edits - edits, max_edits + edits + 1)
        deletion = furthest[:, band]
        substitution = furthest[:, 1:][:, band]
        insertion = furthest[:, 2:][:, band]
        run_starts = np.minimum(
            np.maximum(deletion, np.maximum(substitution, insertion) + 1), len(words)
        )
        substitution[:] = next_mismatch[rows[:, band], run_starts]
        consumed = last_match_end[rows[:, band], substitution] - starts[:, None]
        bounds[0, :, edits] = consumed.max(1, initial=0)
        bounds[1, :, edits] = np.where(
            consumed > 0, consumed + band_offsets[band], 0
        ).max(1, initial=0)
    return bounds


def _find_next_match(
    words: list[int], start: int, source: list[int], source_start: int
) -> Match | None:
    n_words = _MAX_SKIP + 1
    if set(words[start : start + n_words]).isdisjoint(
        source[source_start : source_start + n_words]
    ):
        return None
    ngrams = _lookahead_ngrams(words, start)
    source_ngrams = _lookahead_ngrams(source, source_start)
    for skip, source_skip in () if set(ngrams).isdisjoint(source_ngrams) else _SKIPS:
        if (
            skip < len(ngrams)
            and source_skip < len(source_ngrams)
            and ngrams[skip] == source_ngrams[source_skip]
        ):
            return Match(start + skip, source_start + source_skip, _RESUME_WORDS)
    return None


def _lookahead_ngrams(words: list[int], start: int) -> list[tuple[int, ...]]:
    return list(
        zip(
            *(
                words[offset : offset + _MAX_SKIP + 1]
                for offset in range(start, start + _RESUME_WORDS)
            )
        )
    )


def _common_prefix_length(
    words: list[int], start: int, source: list[int], source_start: int
) -> int:
    max_len = min(len(words) - start, len(source) - source_start)
    if max_len <= 0 or words[start] != source[source_start]:
        return 0
    prefix_len, stride = 0, _LOOK_AHEAD
    while stride := min(stride, max_len - prefix_len):
        offset = start + prefix_len
        source_offset = source_start + prefix_len
        window = words[offset : offset + stride]
        source_window = source[source_offset : source_offset + stride]
        if window != source_window:
            return prefix_len + indexOf(map(ne, window, source_window), True)
        prefix_len = prefix_len + stride
        stride = 2 * stride
    return prefix_len
