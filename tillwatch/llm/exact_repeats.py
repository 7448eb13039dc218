"""Suffix-array deduplication: remove every long byte string that occurs earlier in the corpus.

A *window* is any ``min_length`` consecutive bytes of a text. A corpus-wide index would not fit on one machine, so
windows are partitioned into small indexes by their *anchor* (minimizer), the k-gram with the minimum hash. Identical
windows have the same anchor and are therefore co-located. Adjacent windows usually share an anchor and are shuffled
as one *segment*.

1. Count anchors. An anchor that occurs once has no duplicate windows, so its text is never indexed.
2. Extract the remaining segments and deduplicate them before the shuffle, keeping the earliest copy.
3. Index blocks of segments and find each window's first occurrence with ``kernels.bwt``.
4. Remove every window that is not a first occurrence.

Only first occurrences are joined back to the documents, so even a passage that appears in a third of the corpus
causes no skew. An anchor with too many distinct segments for one block is split by re-anchoring on longer k-grams.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import DOC_KEY, to_keyed_bytes
from tillwatch.llm.kernels.bwt import MAX_BLOCK_BYTES, find_first_occurrences
from tillwatch.llm.kernels.minimizers import compute_minimizers
from tillwatch.llm.kernels.spans import SPANS_TYPE, Span, merge_spans, without
from tillwatch.llm.steps import as_step, map_rows, step
from tillwatch.runtime.workspace import saved_and_counted

# A run of consecutive windows is packed into one integer: start offset in the high bits, count in this many low bits.
_COUNT_BITS = 14
_COUNT_MASK = (1 << _COUNT_BITS) - 1


def remove_repeats(
    documents: DataFrame, min_length: int = 100, block_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_length``-byte substring that also starts at an earlier position.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Substrings are
    matched against the original input and never span documents. ``block_bytes`` sets the size of each index and
    does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes,
    which may be split mid-character. Null text is treated as empty, and long texts are never truncated. Null and
    duplicate ids are ordered as described in ``corpus``, so identical rows are not deduplicated against each other.
    Other columns are ignored, and empty input returns no rows.
    """
    if (
        not 2 <= min_length <= _COUNT_MASK
        or not 2 * min_length <= block_bytes <= MAX_BLOCK_BYTES // 2
    ):
        raise ValueError(
            f"min_length must be from 2 to {_COUNT_MASK}, and block_bytes from twice that to 1 MB."
        )

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, first_runs in rows:
            removed = _find_repeated_spans(len(text), first_runs, min_length)
            yield doc_id, len(text), removed, without(text, removed)

    texts = to_keyed_bytes(documents)
    joined_df = _with_runs(
        texts, _find_first_occurrence_runs(texts, min_length, block_bytes)
    ).select("doc_id", "text", "runs")
    return map_rows(
        joined_df,
        remove_spans,
        f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
    )


@as_step
def _find_first_occurrence_runs(
    texts: DataFrame, min_length: int, block_bytes: int
) -> DataFrame:
    """Return each document's ``runs`` of windows that have no earlier occurrence."""
    gram_size = max(1, min_length // 3)
    unique_runs = step(
        _group_runs_by_document(_find_unique_anchor_runs(texts, gram_size, min_length))
    )
    run_dfs = [unique_runs]
    pending_df = _with_runs(texts, unique_runs).withColumn("start", F.lit(0))
    while True:
        segments = step(
            _split_into_distinct_segments(pending_df, gram_size, min_length)
        )
        sizes = segments.groupBy("anchor").agg(F.sum(F.length("text")).alias("bytes"))
        skewed_anchors, n_skewed = saved_and_counted(
            sizes.where((F.col("bytes") > block_bytes) & (gram_size < min_length))
        )
        first_runs = _find_first_runs_in_segments(
            segments.join(skewed_anchors, "anchor", "left_anti"),
            min_length,
            block_bytes,
        )
        run_dfs.append(first_runs.select(*DOC_KEY, F.array("run").alias("runs")))
        if not n_skewed:
            return (
                reduce(DataFrame.union, run_dfs)
                .groupBy(*DOC_KEY)
                .agg(F.flatten(F.collect_list("runs")).alias("runs"))
            )
        pending_df = segments.join(skewed_anchors, "anchor", "left_semi").withColumn(
            "runs", F.array().cast("array<long>")
        )
        gram_size = min_length - (min_length - gram_size) // 4


def _find_unique_anchor_runs(
    texts: DataFrame, gram_size: int, min_length: int
) -> DataFrame:
    """Return each ``run`` of windows whose anchor occurs exactly once in the corpus."""

    def compute_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text in rows:
            minimizers = compute_minimizers(
                np.frombuffer(text, np.uint8), gram_size, min_length
            )
            yield *key, minimizers.hashes, minimizers.first_windows << _COUNT_BITS | minimizers.window_counts

    schema = "id long, text_hash long, anchor array<long>, run array<long>"
    anchor_arrays = map_rows(texts.select(*DOC_KEY, "text"), compute_anchors, schema)
    anchors = anchor_arrays.select(
        *DOC_KEY, F.inline(F.arrays_zip("anchor", "run"))
    ).groupBy("anchor")
    anchor_counts = anchors.agg(
        F.count("*").alias("n"),
        *(F.min(name).alias(name) for name in [*DOC_KEY, "run"]),
    )
    return anchor_counts.where(F.col("n") == 1).select(*DOC_KEY, "run")


def _split_into_distinct_segments(
    texts: DataFrame, gram_size: int, min_length: int
) -> DataFrame:
    """Split each ``text`` into segments and deduplicate them, keeping the earliest copy.

    ``start`` is the text's offset in its document. Windows already covered by ``runs`` are skipped.
    """

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, offset, text, resolved_runs in rows:
            if (resolved_runs & _COUNT_MASK).sum() > len(text) - min_length:
                continue
            anchors, _, starts, counts = compute_minimizers(
                np.frombuffer(text, np.uint8), gram_size, min_length
            )
            is_pending = np.ones(len(starts), bool)
            is_pending[np.searchsorted(starts, resolved_runs >> _COUNT_BITS)] = False
            starts, ends = (
                starts[is_pending],
                (starts + counts + min_length - 1)[is_pending],
            )
            segments = [
                text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield *key, anchors[is_pending], starts + offset, segments

    schema = "id long, text_hash long, anchor array<long>, start array<long>, text array<binary>"
    # Overlapping segments compress well together, and materializing frees the shuffled texts before the next shuffle.
    segment_arrays = step(
        map_rows(
            texts.select(*DOC_KEY, "start", "text", "runs"), extract_segments, schema
        )
    )
    segments = segment_arrays.select(
        *DOC_KEY, F.inline(F.arrays_zip("anchor", "start", "text"))
    )
    deduplicated_df = segments.groupBy("anchor", "text").agg(
        F.min(F.struct(*DOC_KEY, "start")).alias("place")
    )
    return deduplicated_df.select("anchor", "place.*", "text")


def _find_first_runs_in_segments(
    segments: DataFrame, min_length: int, block_bytes: int
) -> DataFrame:
    """Return each ``run`` of windows that do not occur in an earlier segment.

    Segments with the same anchor always go into the same block. Windows within a segment are distinct because each
    has the anchor at a different offset, so an anchor with only one segment needs no indexing.
    """

    def index_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        block, size = [], 0
        for _, group in groupby(rows, itemgetter(0)):
            anchor_segments = [segment[1:] for segment in group]
            if len(anchor_segments) == 1:
                ((doc_id, text_hash, start, text),) = anchor_segments
                yield [doc_id], [text_hash], [
                    start << _COUNT_BITS | len(text) - min_length + 1
                ]
                continue
            block += anchor_segments
            size += sum(len(text) for *_, text in anchor_segments)
            if size >= block_bytes:
                yield _find_first_runs_in_block(block, min_length)
                block, size = [], 0
        if block:
            yield _find_first_runs_in_block(block, min_length)

    partitioned_df = (
        segments.select("anchor", *DOC_KEY, "start", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    run_arrays = map_rows(
        partitioned_df,
        index_segments,
        "id array<long>, text_hash array<long>, run array<long>",
    )
    return run_arrays.select(F.inline(F.arrays_zip(*DOC_KEY, "run")))


def _find_first_runs_in_block(
    segments: list[tuple], min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document ids, text hashes and packed runs of the first occurrences in a block.

    Segments are sorted in corpus order, so a window's first occurrence in the block is also its first in the corpus.
    """
    ids, text_hashes, starts, texts = zip(*sorted(segments))
    lengths = np.fromiter(map(len, texts), np.int64)
    ends = np.cumsum(lengths)
    is_window = np.arange(min_length, ends[-1] + min_length) <= np.repeat(ends, lengths)
    first_offsets = find_first_occurrences(b"".join(texts), is_window, min_length)
    boundaries = np.flatnonzero(
        np.concatenate(([True], np.diff(first_offsets) > 1, [True]))
    )
    run_offsets = first_offsets[boundaries[:-1]]
    segment_indices = np.searchsorted(ends, run_offsets, side="right")
    run_starts = (
        np.take(starts, segment_indices)
        + run_offsets
        - (ends - lengths)[segment_indices]
    )
    return (
        np.take(ids, segment_indices),
        np.take(text_hashes, segment_indices),
        run_starts << _COUNT_BITS | np.diff(boundaries),
    )


def _find_repeated_spans(
    n_bytes: int, first_runs: np.ndarray, min_length: int
) -> list[Span]:
    """Return the merged byte spans covered by the windows outside the first-occurrence runs."""
    runs = np.sort(first_runs)
    gap_starts = np.concatenate(([0], (runs >> _COUNT_BITS) + (runs & _COUNT_MASK)))
    gap_ends = np.concatenate((runs >> _COUNT_BITS, [n_bytes - min_length + 1]))
    is_gap = gap_starts < gap_ends
    return merge_spans(
        zip(gap_starts[is_gap].tolist(), (gap_ends[is_gap] + min_length - 1).tolist())
    )


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs into an array.

    Repartitions first because each task sees too few runs per document to benefit from map-side aggregation.
    """
    return (
        runs.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("run").alias("runs"))
    )


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    return texts.join(runs, DOC_KEY, "left").withColumn(
        "runs", F.coalesce("runs", F.array())
    )
