"""Vectorized candidate filtering: find the sources that share enough words with a text to align a passage."""

from collections.abc import Iterator, Sequence

import numpy as np

from tillwatch.llm.kernels.minimizers import ngram_hashes

# Sources are checked in blocks of this many cells, with one cell per (source, text word) pair.
_BLOCK_CELLS = 1 << 18
# With at least this many candidates, prefilter on rare words: those whose document frequency is below
# _RARE_FRACTION times the candidate count.
_MIN_PREFILTER_SIZE = 32
_RARE_FRACTION = 0.5
_EPSILON = 1e-6


class SourceIndex:
    """An index of the seed hashes and word counts of source word sequences."""

    def __init__(
        self,
        sources: Sequence[np.ndarray],
        seed_words: int,
        min_words: int,
        min_similarity: float,
    ):
        self._min_words = min_words
        self._min_similarity = min_similarity
        words = np.concatenate(sources)
        source_ids = np.repeat(np.arange(len(sources)), list(map(len, sources)))

        seeds = ngram_hashes(words, seed_words).view(np.int64)
        is_run_start = np.ones(len(seeds), bool)
        is_run_start[1:] = (seeds[1:] != seeds[:-1]) | (
            np.diff(source_ids[: len(seeds)]) > 0
        )
        order = np.flatnonzero(is_run_start)[np.argsort(seeds[is_run_start])]
        self._seeds = seeds[order]
        self._owners = source_ids[order]

        entries, self._counts = np.unique(source_ids << 32 | words, return_counts=True)
        self._vocabulary, self._words = np.unique(
            entries.astype(words.dtype), return_inverse=True
        )
        self._edges = np.searchsorted(entries >> 32, np.arange(len(sources) + 1))
        self._holders = np.sort(self._words << 32 | entries >> 32).astype(np.uint32)
        self._holder_edges = np.append(0, np.bincount(self._words).cumsum())

    def partners(
        self, words: np.ndarray, seeds: np.ndarray, n_sources: int
    ) -> Iterator[int]:
        """Yield the source ids below ``n_sources`` that match a seed and may share a passage with ``words``."""
        has_seed = np.zeros(len(self._edges), bool)
        lows = self._seeds.searchsorted(seeds)
        highs = self._seeds.searchsorted(seeds, "right")
        for low, high in set(zip(lows.tolist(), highs.tolist())):
            has_seed[self._owners[low:high]] = True
        candidates = np.flatnonzero(has_seed[:n_sources])
        if not len(candidates) or len(words) < self._min_words:
            return
        unique_words, inverse, text_counts = np.unique(
            words, return_inverse=True, return_counts=True
        )
        vocab_ids = np.minimum(
            self._vocabulary.searchsorted(unique_words), len(self._vocabulary) - 1
        )
        in_vocab = self._vocabulary[vocab_ids] == unique_words
        if len(candidates) >= _MIN_PREFILTER_SIZE:
            candidates = self._sifted(
                candidates, vocab_ids, in_vocab, inverse, text_counts
            )
        block_size = _BLOCK_CELLS // len(words) + 1
        for block in (
            candidates[start : start + block_size]
            for start in range(0, len(candidates), block_size)
        ):
            counts = self._stock(block, vocab_ids, in_vocab)
            has_min_overlap = (
                np.minimum(counts, text_counts).sum(1)
                >= self._min_words * self._min_similarity - _EPSILON
            )
            if has_min_overlap.any():
                yield from block[has_min_overlap][
                    self._has_span((counts[has_min_overlap] > 0)[:, inverse])
                ].tolist()

    def _sifted(
        self,
        source_ids: np.ndarray,
        vocab_ids: np.ndarray,
        in_vocab: np.ndarray,
        inverse: np.ndarray,
        text_counts: np.ndarray,
    ) -> np.ndarray:
        """Return the sources with enough of the text's rare words for a passage, assuming all common words match."""
        doc_freqs = (
            self._holder_edges[vocab_ids + 1] - self._holder_edges[vocab_ids]
        ) * in_vocab
        is_rare = doc_freqs < _RARE_FRACTION * len(source_ids)
        prefix_sums = np.append(0, (~is_rare[inverse] - self._min_similarity).cumsum())
        min_rare_words = (
            np.minimum.accumulate(prefix_sums[: -self._min_words])
            - prefix_sums[self._min_words :]
        ).min()
        if min_rare_words <= _EPSILON:
            return source_ids
        lengths = doc_freqs[is_rare]
        postings = self._holders[
            _concat_ranges(self._holder_edges[vocab_ids[is_rare]], lengths)
        ]
        rare_counts = np.bincount(
            postings, np.repeat(text_counts[is_rare], lengths), len(self._edges)
        )
        return source_ids[rare_counts[source_ids] >= min_rare_words - _EPSILON]

    def _stock(
        self, source_ids: np.ndarray, vocab_ids: np.ndarray, in_vocab: np.ndarray
    ) -> np.ndarray:
        """Return the source-by-word count matrix for a text's distinct words, given as vocabulary indices."""
        columns = np.zeros(len(self._vocabulary), np.int32)
        columns[vocab_ids[in_vocab]] = np.flatnonzero(in_vocab) + 1
        lengths = self._edges[source_ids + 1] - self._edges[source_ids]
        entries = _concat_ranges(self._edges[source_ids], lengths)
        counts = np.zeros((len(source_ids), len(vocab_ids) + 1), np.int32)
        counts[
            np.repeat(np.arange(len(source_ids)), lengths),
            columns[self._words[entries]],
        ] = self._counts[entries]
        return counts[:, 1:]

    def _has_span(self, in_source: np.ndarray) -> np.ndarray:
        """Flag rows with a long enough span that starts and ends on shared words and has a high enough overlap."""
        gains = in_source - self._min_similarity
        prefix_sums = gains.cumsum(1)
        min_prefix_sums = np.minimum.accumulate(
            np.where(in_source, prefix_sums - gains, np.inf), 1
        )
        min_end = self._min_words - 1
        n_starts = in_source.shape[1] - self._min_words + 1
        return (
            in_source[:, min_end:]
            & (prefix_sums[:, min_end:] >= min_prefix_sums[:, :n_starts] - _EPSILON)
        ).any(1)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )
