"""Fuzzy substring deduplication: remove long passages that exactly or nearly match text in an earlier document.

1. Use every word k-gram as a *seed*. k is small enough that a passage always shares at least one seed with its source,
   regardless of where the edits fall.
2. Join each seed to its first occurrence in the corpus, so the number of links is linear rather than quadratic in the
   number of copies. First occurrences are found without materializing a row per seed; see ``shared_grams``.
3. Chain the seeds in each *region* of a document that shares many of them with one source; see ``kernels.chaining``.
4. Align each chain against the source and remove the passages that meet the length and similarity thresholds.
5. First occurrences can point to the wrong source, e.g. when each part of a passage was previously quoted elsewhere.
   Wherever repeated seeds span the minimum passage length and alignment found no exact match, use every window of that
   length as a seed.
6. A seed is *unresolved* (``open``) if it occurs in an earlier document and none of its words have been removed. Join
   unresolved seeds to all their earlier occurrences, then chain and align again. To limit this join, first prune
   positions that share too few shorter n-grams to be part of a passage or source. That filter weakens as the corpus
   grows, so the remaining *segments* (``pieces``) are bucketed by seed and kept only if they share enough words with a
   single other segment. Candidate pairs are never shuffled or persisted: documents are hash-partitioned into groups,
   and each source is sent once to every group that contains a candidate match.

Every run of ``min_words`` words that occurs in an earlier document is therefore removed; step 5 compares these runs by
64-bit hash. An edited passage is aligned with its source unless every seed they share already overlaps removed text.
"""

import functools
import itertools
import math
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import DOC_KEY, NULL_ID_SENTINEL, to_keyed_bytes
from tillwatch.llm.kernels.chaining import Aligner, Match, Passage, chains, merge_seeds
from tillwatch.llm.kernels.minimizers import ngram_hashes
from tillwatch.llm.kernels.source_index import SourceIndex
from tillwatch.llm.kernels.spans import Span, merge_spans, without
from tillwatch.llm.shared_grams import (
    NOWHERE,
    WORD_ID,
    bundle_runs,
    map_first_open_grams,
    map_shared_grams,
)
from tillwatch.llm.steps import as_step, map_rows, batch_by_size, step
from tillwatch.runtime.sizes import input_bytes

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_SOURCE_KEY = ["source_id", "source_hash"]
_PASSAGE = "source_doc_id: long, start: long, end: long, source_start: long, source_end: long, similarity: double"
_SOWN = (
    "id long, text_hash long, seed array<long>, place array<long>, times array<long>"
)
_PIECE = "start: long, words: binary, open: array<long>"
_PIECES = f"id: long, text_hash: long, {_PIECE}"
_STRETCH = "source: long, start: int, end: int, source_start: int, source_end: int, chains: array<array<int>>"
# Approximate bytes of text per group held by a task, and bytes of source segments indexed per batch.
_GROUP_BYTES = 4 << 20
_INDEX_BYTES = 4 << 20
# Bytes of segment data per seed bucket, used to choose the bucket count.
_HOME_BYTES = 512 << 10
# Groups are processed in passes. Each pass shuffles sources up to twice the input size or this value, if larger.
_LEAST_TURN_BYTES = 64 << 20
_MASK_BITS = 64
# Span start positions evaluated per block, which bounds memory usage regardless of text length.
_BLOCK_STARTS = 4096
_ROUNDING = 1e-6


@dataclass(frozen=True)
class PassageMatchConfig:
    """Match thresholds: a passage has at least ``min_words`` words, a ``min_similarity`` fraction of them unedited.

    Its first and last words must match the source exactly.
    """

    min_words: int = 50
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError("Need 1 <= min_words and 0 < min_similarity <= 1.")

    @functools.cached_property
    def longest(self) -> int:
        """Length in words above which a passage always contains a shorter valid passage."""
        return math.ceil(2 * self.min_words / self.min_similarity)

    @functools.cached_property
    def seed_words(self) -> int:
        """Seed length: the longest run of unedited words that every passage is guaranteed to contain."""
        return min(
            length // (self.max_edits(length) + 1)
            for length in range(self.min_words, self.longest + 1)
        )

    @functools.cached_property
    def least_unedited(self) -> np.ndarray:
        """Minimum number of unedited words for each passage or source length from 1 to ``longest``."""
        lengths = [max(length, self.min_words) for length in range(1, self.longest + 1)]
        return np.array(
            [length - self.max_edits(length) for length in lengths], np.int32
        )

    def max_edits(self, length: int) -> int:
        """Return the maximum number of edits allowed in a passage of ``length`` words."""
        return int(length * (1 - self.min_similarity) + _ROUNDING)

    def possible_spans(self, positions: np.ndarray, width: int) -> list[Span]:
        """Return candidate passage or source spans, given the sorted ``positions`` of all shared ``width``-grams.

        One edit affects at most ``width`` n-grams, so spans with too many unshared n-grams for their length are pruned.
        """
        allowance = width * (1 - self.min_similarity)
        if len(positions) < max(
            self.min_words * (1 - allowance) - width + 1 - _ROUNDING, 1
        ):
            return []
        offset = max(int(positions[0]) - self.min_words, 0)
        scores = np.full(
            int(positions[-1]) - offset + self.min_words + 1, allowance - 1
        )
        scores[positions - offset] = allowance
        prefix_sums = np.concatenate(([0], np.cumsum(scores)))
        suffix_max = np.maximum.accumulate(prefix_sums[::-1])
        ends = (
            len(scores)
            - np.searchsorted(
                suffix_max, prefix_sums - allowance * (width - 1) - _ROUNDING
            )
            + width
            - 1
        )
        starts = np.flatnonzero(ends - np.arange(len(ends)) >= self.min_words)
        if not len(starts):
            return []
        starts, ends = starts + offset, np.maximum.accumulate(ends[starts]) + offset
        boundaries = np.flatnonzero(
            np.concatenate(([True], starts[1:] > ends[:-1], [True]))
        )
        return list(
            zip(starts[boundaries[:-1]].tolist(), ends[boundaries[1:] - 1].tolist())
        )


def remove_shared_passages(
    documents: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared after ASCII lowercasing. Returns one row per input row with
    ``doc_id``, ``n_words``, ``n_removed`` (words removed), ``kept`` (remaining text) and ``passages``. Each passage
    has its ``source_doc_id``, half-open word ranges in both documents, and ``similarity``.

    Null text is treated as empty, and text is never truncated. Null and duplicate ids are ordered as described in
    ``corpus``, so duplicate rows do not match each other. Other columns are ignored, and empty input returns no rows.
    """

    def remove_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, aligned, windows in rows:
            n_words = len(text.split())
            passages = (
                []
                if aligned is None
                else [tuple(passage.values()) for passage in aligned]
            )
            if windows is not None:
                passages = _add_window_passages(
                    passages, windows, n_words, rule.min_words
                )
            spans = merge_spans((start, end) for _, start, end, *_ in passages)
            n_removed = sum(end - start for start, end in spans)
            decoded = [
                (None if source_id == NULL_ID_SENTINEL else source_id, *ranges)
                for source_id, *ranges in passages
            ]
            yield doc_id, n_words, n_removed, _remove_word_runs(text, spans), sorted(
                decoded, key=lambda passage: passage[1:]
            )

    texts = to_keyed_bytes(documents).select(*DOC_KEY, "text")
    joined = texts.join(_find_shared_passages(texts, rule), DOC_KEY, "left")
    with_matches = joined.select(
        F.nullif("id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "text",
        "passages",
        "windows",
    )
    schema = f"doc_id long, n_words long, n_removed long, kept binary, passages array<struct<{_PASSAGE}>>"
    return map_rows(with_matches, remove_passages, schema).withColumn(
        "kept", F.col("kept").cast("string")
    )


@as_step
def _find_shared_passages(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return aligned ``passages`` and additional exact-match ``windows`` for documents that match an earlier one."""
    aligned = _align_documents(texts, rule)
    passages = step(
        aligned.select(*DOC_KEY, "passages")
        .where(F.size("passages") > 0)
        .dropDuplicates(DOC_KEY)
    )
    window = F.array("place", "times", "source_place", *_SOURCE_KEY)
    windows = step(
        _join_first_occurrence(_keep_duplicate_seeds(aligned))
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(window).alias("windows"))
    )

    additional = _find_additional_passages(
        texts, _find_candidate_segments(aligned, windows, rule), passages, rule
    )
    all_passages = (
        passages.union(additional)
        .groupBy(*DOC_KEY)
        .agg(F.flatten(F.collect_set("passages")).alias("passages"))
    )
    return all_passages.join(windows, DOC_KEY, "full")


@as_step
def _align_documents(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return each document's aligned ``passages`` and unresolved windows (``seed``, ``place`` and ``times``).

    ``pieces`` holds the segments that contain unresolved seeds or may be the source for another document's.
    """

    def align(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text, regions, repeated, linked in rows:
            words, linked = _word_ids(text), repeated[:0] if linked is None else linked
            passages, exact_spans = (
                ([], []) if regions is None else _align_passages(words, regions, rule)
            )
            windows = _find_unresolved_windows(
                words, _runs(repeated, 1, rule.seed_words), exact_spans, rule.min_words
            )
            unresolved = _drop_removed_seeds(
                linked, [(start, end) for _, start, end, *_ in passages], rule
            )
            # Skip the interior of exact matches, where the earlier document is an equivalent source.
            interiors = [
                (
                    start and start + rule.longest,
                    end - rule.longest * (end < len(words)),
                )
                for start, end in exact_spans
            ]
            needed = _seed_neighbourhood_mask(
                repeated, len(words), rule
            ) & ~_coverage_mask(interiors, len(words))
            yield *key, *windows, passages, _extract_segments(
                0, words, unresolved, needed, rule
            )

    links = _link_first_occurrences(texts, rule)
    sources = links.select("number", *DOC_KEY).toDF("source", *_SOURCE_KEY)
    regions = links.select(*DOC_KEY, F.inline("stretches")).join(sources, "source")
    # Using the same columns in the same plan lets sources and targets reuse a single shuffle of the texts.
    joined = texts.join(_group_regions_by_document(texts, regions), DOC_KEY, "left")
    candidates = joined.join(links.select(*DOC_KEY, "repeated", "linked"), DOC_KEY)
    return map_rows(
        candidates,
        align,
        f"{_SOWN}, passages array<struct<{_PASSAGE}>>, pieces array<struct<{_PIECE}>>",
    )


@as_step
def _link_first_occurrences(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return each document's ``repeated`` seed positions, those ``linked`` to another document, and chained regions.

    Each region in ``stretches`` references its ``source`` document by ``number``.
    """

    def link_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, doc_number, _, positions, sources, source_positions in rows:
            linked = np.flatnonzero(sources != doc_number)
            regions = list(
                _find_chained_regions(
                    positions[linked], sources[linked], source_positions[linked], rule
                )
            )
            yield *key, doc_number, positions, positions[linked], regions

    schema = (
        "id long, text_hash long, number long, repeated array<long>, linked array<long>"
    )
    schema += f", stretches array<struct<{_STRETCH}>>"
    return map_first_open_grams(
        _sort_repeated_seeds(texts, rule),
        rule.seed_words,
        link_seeds,
        schema,
        open_only=True,
    )


@as_step
def _find_candidate_segments(
    aligned: DataFrame, windows: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Return the segments that may contain an additional passage or its source."""
    segments = _filter_by_shared_ngrams(
        _explode_unresolved_segments(aligned, windows, rule),
        min(3, rule.seed_words),
        rule,
    )
    return _filter_by_shared_ngrams(segments, min(2, rule.seed_words), rule)


@as_step
def _explode_unresolved_segments(
    aligned: DataFrame, windows: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Explode to one row per segment, dropping unresolved seeds that overlap the removed ``windows``."""

    def explode_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, segments, starts, ends in rows:
            removed = (
                []
                if starts is None
                else merge_spans(zip(starts.tolist(), ends.tolist()))
            )
            for start, words, unresolved in map(dict.values, segments):
                yield *key, start, words, _drop_removed_seeds(
                    unresolved + start, removed, rule
                ) - start

    starts = F.transform("windows", lambda window: window[0]).alias("starts")
    ends = F.transform(
        "windows", lambda window: window[0] + window[1] + rule.min_words - 1
    ).alias("ends")
    window_spans = windows.select(*DOC_KEY, starts, ends)
    segments = aligned.select(*DOC_KEY, "pieces").where(F.size("pieces") > 0).distinct()
    return map_rows(
        segments.join(window_spans, DOC_KEY, "left"), explode_segments, _PIECES
    )


@as_step
def _filter_by_shared_ngrams(
    pieces: DataFrame, width: int, rule: PassageMatchConfig
) -> DataFrame:
    """Trim segments to spans where unresolved text and earlier documents share enough ``width``-grams for a passage."""

    def build_runs(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        for _, doc_rows in itertools.groupby(rows, itemgetter(0, 1)):
            yield [
                (
                    *segment_key,
                    unresolved,
                    words,
                    _seed_neighbourhood_mask(
                        unresolved, len(words) // WORD_ID.itemsize, rule
                    ).tobytes(),
                )
                for *segment_key, words, unresolved in doc_rows
            ]

    def trim_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, start, unresolved, words, has_earlier, has_later in rows:
            targets, sources = (
                rule.possible_spans(np.flatnonzero(shared), width)
                for shared in (has_earlier, has_later)
            )
            if targets or sources:
                is_target = _coverage_mask(targets, len(words))
                unresolved = unresolved[is_target[unresolved]]
                needed = is_target & _seed_neighbourhood_mask(
                    unresolved, len(words), rule
                ) | _coverage_mask(sources, len(words))
                yield from (
                    (*key, *segment)
                    for segment in _extract_segments(
                        start, words, unresolved, needed, rule
                    )
                )

    sorted_segments = pieces.repartitionByRange(*DOC_KEY).sortWithinPartitions(
        *DOC_KEY, "start"
    )
    bundles = step(
        bundle_runs(
            sorted_segments,
            build_runs,
            "id: long, text_hash: long, start: long, open: array<long>",
        )
    )
    return map_shared_grams(bundles, width, trim_segments, _PIECES)


@as_step
def _routed(pieces: DataFrame, turn_bytes: int, rule: PassageMatchConfig) -> DataFrame:
    """Build a routing table of segments that share an unresolved seed and enough words for a passage with another.

    Segments are identified by document key and ``start``. For a source, ``mask`` is a bitmask of the groups containing
    its later candidate matches, offset by ``first_group``. A segment with earlier matches has a row with both null.
    """

    def match_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in itertools.groupby(rows, itemgetter(0)):
            targets = []
            for is_source, members in itertools.groupby(group, itemgetter(1)):
                if not is_source:
                    targets = [member[2:] for member in members]
                elif targets:
                    yield from _match_candidate_sources(
                        targets, (member[2:-2] for member in members), rule
                    )

    n_buckets = max(
        input_bytes(pieces) // _HOME_BYTES,
        pieces.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed = _assign_seed_buckets(pieces, n_buckets, rule).select(
        *DOC_KEY, "start", "receiver", "words", "size", F.inline("visits")
    )
    # Handle skew: shard any bucket whose targets do not fit in one task, and replicate its sources to every shard.
    is_target = F.size("open") > 0
    n_shards = F.col("n_shares")
    required_shards = F.ceil(
        F.sum(F.when(is_target, F.col("size"))) / _GROUP_BYTES
    ).alias("n_shares")
    bucket_stats = step(
        bucketed.groupBy("home").agg(required_shards, F.sum("size").alias("load"))
    )
    shuffle_bytes = (
        bucket_stats.agg(F.sum((n_shards + 1) * F.col("load"))).first()[0] or 0
    )

    bucketed = bucketed.join(F.broadcast(bucket_stats), "home")
    group = (F.col("share") * (n_buckets + 1) + F.col("home")).alias("group")
    targets = bucketed.where(is_target).withColumn(
        "share", F.pmod(F.hash(*DOC_KEY, "start"), n_shards)
    )
    targets = targets.select(
        group,
        F.lit(False).alias("is_source"),
        *DOC_KEY,
        "start",
        "words",
        "open",
        "receiver",
    )
    sources = bucketed.withColumn(
        "share", F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    sources = sources.select(
        group, F.lit(True).alias("is_source"), *DOC_KEY, "start", "words"
    )
    combined = targets.unionByName(sources, allowMissingColumns=True)
    schema = "id long, text_hash long, start long, first_group int, mask long"
    routes = _map_groups(
        combined, n_buckets, shuffle_bytes // turn_bytes + 1, match_candidates, schema
    )
    return routes.groupBy(*DOC_KEY, "start", "first_group").agg(
        F.bit_or("mask").alias("mask")
    )


@as_step
def _assign_seed_buckets(
    pieces: DataFrame, n_homes: int, rule: PassageMatchConfig
) -> DataFrame:
    """Assign each segment to the buckets of those of its seeds that are unresolved in any segment.

    ``visits`` pairs each bucket (``home``) with the segment's own unresolved seeds in it. A seed's bucket is derived
    from the first segment in which it is unresolved, which colocates seeds from the same line.
    """

    def build_runs(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        for *segment, words, unresolved, bucket in rows:
            is_unresolved = np.zeros(len(words) // WORD_ID.itemsize, bool)
            is_unresolved[unresolved] = True
            yield [(*segment, unresolved, bucket, words, is_unresolved.tobytes())]

    def group_seeds_by_bucket(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *segment, unresolved, _, words, _, buckets, _ in rows:
            distinct_buckets = set(buckets[buckets != NOWHERE].tolist())
            if assignments := [
                (bucket, unresolved[buckets[unresolved] == bucket])
                for bucket in sorted(distinct_buckets)
            ]:
                yield *segment, words.tobytes(), words.nbytes, assignments

    bucketed = pieces.withColumn(
        "number", F.pmod(F.xxhash64(*DOC_KEY, "start"), F.lit(n_homes))
    )
    fields = "id: long, text_hash: long, start: long, receiver: int, open: array<long>, number: long"
    schema = (
        "id long, text_hash long, start long, receiver int, words binary, size long"
    )
    schema += ", visits array<struct<home: long, open: array<long>>>"
    return map_first_open_grams(
        step(bundle_runs(bucketed, build_runs, fields)),
        rule.seed_words,
        group_seeds_by_bucket,
        schema,
    )


@as_step
def _find_additional_passages(
    texts: DataFrame, pieces: DataFrame, passages: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Find additional ``passages`` by matching each document's unresolved seeds to all earlier documents' segments."""

    def search_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        documents = []
        for (_, is_source), members in itertools.groupby(rows, itemgetter(0, 1)):
            if is_source:
                yield from _search_group(documents, map(as_source, members), rule)
            else:
                documents = list(map(as_document, members))

    lengths = texts.select(*DOC_KEY, F.length("text").alias("size")).join(
        pieces.where(F.size("open") > 0), DOC_KEY, "semi"
    )
    text_bytes = lengths.distinct().agg(F.sum("size")).first()[0] or 0
    n_groups = max(
        text_bytes // _GROUP_BYTES, texts.sparkSession.sparkContext.defaultParallelism
    )
    group = F.pmod(F.hash(*DOC_KEY), F.lit(n_groups)).alias("group")
    segment_key = [*DOC_KEY, "start"]
    routes = _routed(
        pieces.select(*segment_key, group, "words", "open"),
        _bytes_per_pass(texts),
        rule,
    )

    target_segments = pieces.join(routes.where(F.isnull("mask")), segment_key, "semi")
    segments_by_doc = target_segments.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("start", "words", "open")).alias("pieces")
    )
    targets = step(
        texts.join(segments_by_doc, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .join(passages, DOC_KEY, "left")
    )
    source_segments = step(
        pieces.select(*segment_key, "words").join(
            routes.where(F.isnotnull("mask")), segment_key
        )
    )
    shuffle_bytes = (
        source_segments.agg(
            F.sum(F.bit_count("mask").cast("long") * F.length("words"))
        ).first()[0]
        or 0
    )
    set_bits = F.filter(
        F.lit(list(range(_MASK_BITS))), lambda bit: F.getbit("mask", bit) == 1
    )
    replicated = source_segments.withColumn("bit", F.explode(set_bits))
    target_group = (F.col("first_group") + F.col("bit")).alias("group")
    sources = replicated.select(
        target_group, F.lit(True).alias("is_source"), *DOC_KEY, "start", "words"
    )
    targets = targets.select(
        group, F.lit(False).alias("is_source"), *DOC_KEY, "text", "pieces", "passages"
    )
    combined = targets.unionByName(sources, allowMissingColumns=True)
    as_document = itemgetter(
        *map(combined.columns.index, [*DOC_KEY, "text", "pieces", "passages"])
    )
    as_source = itemgetter(*map(combined.columns.index, [*DOC_KEY, "start", "words"]))
    schema = f"id long, text_hash long, passages array<struct<{_PASSAGE}>>"
    return _map_groups(
        combined,
        n_groups,
        shuffle_bytes // _bytes_per_pass(texts) + 1,
        search_groups,
        schema,
    )


def _bytes_per_pass(texts: DataFrame) -> int:
    return max(2 * input_bytes(texts), _LEAST_TURN_BYTES)


def _map_groups(
    df: DataFrame, n_groups: int, n_passes: int, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to complete groups, one pass at a time. Each group's sources come last, sorted by document key."""
    n_passes = min(n_passes, n_groups)

    def run_pass(pass_idx: int) -> DataFrame:
        pass_df = df.where(F.col("group") % n_passes == pass_idx)
        pass_df = pass_df.repartitionById(
            math.ceil(n_groups / n_passes), (F.col("group") / n_passes).cast("int")
        )
        return step(
            map_rows(
                pass_df.sortWithinPartitions("group", "is_source", *DOC_KEY),
                func,
                schema,
            )
        )

    return functools.reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _match_candidate_sources(
    targets: list[tuple], sources: Iterator[tuple], rule: PassageMatchConfig
) -> Iterator[tuple]:
    """Match one bucket's ``targets`` against its sorted ``sources`` and yield routing rows for ``_routed``."""
    target_words = [np.frombuffer(encoded, WORD_ID) for *_, encoded, _, _ in targets]
    seeds = _hash_ngrams(np.concatenate(target_words), rule.seed_words)
    offsets = np.cumsum([0, *map(len, target_words)])
    has_match = np.zeros(len(targets), bool)
    for batch in batch_by_size(sources, lambda source: len(source[-1]), _INDEX_BYTES):
        source_words = [np.frombuffer(source[-1], WORD_ID) for source in batch]
        index = SourceIndex(
            source_words, rule.seed_words, rule.min_words, rule.min_similarity
        )
        masks = defaultdict(functools.partial(np.zeros, len(batch), np.int64))
        for target_idx, (*key, _, _, positions, group) in enumerate(targets):
            n_earlier = bisect_left(batch, tuple(key))
            bit = group % _MASK_BITS
            if candidates := list(
                index.partners(
                    target_words[target_idx],
                    seeds[offsets[target_idx] + positions],
                    n_earlier,
                )
            ):
                has_match[target_idx] = True
                masks[group - bit][candidates] |= np.int64(1) << bit
        for first_group, mask in masks.items():
            yield from (
                (*batch[source_idx][:-1], first_group, mask[source_idx])
                for source_idx in np.flatnonzero(mask)
            )
    yield from (
        (*segment_key, None, None)
        for *segment_key, _, _, _ in itertools.compress(targets, has_match)
    )


def _search_group(
    documents: list[tuple], sources: Iterator[tuple], rule: PassageMatchConfig
) -> Iterator[tuple]:
    """Yield additional passages for a group's ``documents``, retaining only candidates from the sorted ``sources``."""
    targets = []
    for *key, text, segments, aligned in documents:
        removed = (
            []
            if aligned is None
            else [(passage["start"], passage["end"]) for passage in aligned]
        )
        targets.append(
            (
                tuple(key),
                _word_ids(text),
                removed,
                [(segment, []) for segment in segments],
            )
        )

    for batch in batch_by_size(sources, lambda source: len(source[-1]), _INDEX_BYTES):
        source_words = [np.frombuffer(source[-1], WORD_ID) for source in batch]
        index = SourceIndex(
            source_words, rule.seed_words, rule.min_words, rule.min_similarity
        )
        for key, words, removed, segments in targets:
            n_earlier = bisect_left(batch, key)
            for segment, candidates in segments if n_earlier else ():
                positions = segment["start"] + segment["open"]
                search_range = slice(
                    max(positions[0] - rule.min_words, 0),
                    positions[-1] + rule.seed_words + rule.min_words,
                )
                target_words = words[search_range]
                is_retained = ~_coverage_mask(removed, len(words))[search_range]
                seeds = np.unique(
                    _hash_ngrams(target_words, rule.seed_words)[
                        positions - search_range.start
                    ]
                )
                for source_idx in index.partners(target_words, seeds, n_earlier):
                    if (
                        _removable_word_mask(
                            target_words, source_words[source_idx], rule
                        )
                        & is_retained
                    ).any():
                        candidates.append(batch[source_idx])

    for key, words, removed, segments in targets:
        pairs = (
            (segment, source)
            for segment, candidates in segments
            for source in candidates
        )
        regions = [
            region for pair in pairs for region in _chain_unresolved_seeds(*pair, rule)
        ]
        if passages := _align_passages(words, regions, rule, removed)[0]:
            yield *key, passages


def _chain_unresolved_seeds(
    segment: dict, source_segment: tuple, rule: PassageMatchConfig
) -> Iterator[dict]:
    """Chain the unresolved seeds of ``segment`` against an earlier document's segment and yield the regions."""
    *source_key, source_offset, encoded = source_segment
    words = np.frombuffer(segment["words"], WORD_ID)
    source = np.frombuffer(encoded, WORD_ID)
    positions, source_positions = _find_seed_pairs(words, segment["open"], source, rule)
    for run_start, run_end in _runs(positions, rule.longest, 1):
        run_slice = slice(*np.searchsorted(positions, (run_start, run_end)))
        run_positions = segment["start"] + positions[run_slice]
        run_source_positions = source_positions[run_slice]
        start, end, source_start, source_end, seed_chains = _build_chained_region(
            run_positions, run_source_positions, rule
        )
        yield dict(
            zip(_SOURCE_KEY, source_key),
            start=start,
            end=end,
            source_start=source_offset + source_start,
            chains=seed_chains,
            source_words=source[source_start:source_end],
        )


def _group_regions_by_document(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """Collect each document's regions into ``stretches``, attaching the ``source_words`` needed to align each one."""

    def encode_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((*key, _word_ids(text).tobytes()) for *key, text in rows)

    source_keys = step(regions.select(*_SOURCE_KEY).distinct().toDF(*DOC_KEY))
    encoded = map_rows(
        texts.join(source_keys, DOC_KEY, "left_semi"),
        encode_words,
        "source_id long, source_hash long, words binary",
    )
    sources = encoded.distinct()
    word_bytes = WORD_ID.itemsize
    start = F.col("source_start")
    source_words = F.substring(
        "words", word_bytes * start + 1, word_bytes * (F.col("source_end") - start)
    )
    region = F.struct(
        *_SOURCE_KEY,
        "start",
        "end",
        "source_start",
        "chains",
        source_words.alias("source_words"),
    )
    return (
        regions.join(sources, _SOURCE_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(region).alias("stretches"))
    )


@as_step
def _sort_repeated_seeds(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Sort the output of ``_find_repeated_seeds`` by document key and deduplicate it to one run per document."""

    def deduplicate(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        return (
            [next(duplicates)]
            for _, duplicates in itertools.groupby(rows, itemgetter(0, 1))
        )

    sorted_docs = (
        _find_repeated_seeds(texts, rule)
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
    )
    numbered = sorted_docs.select(
        *DOC_KEY, F.monotonically_increasing_id().alias("number"), "words", "is_seed"
    )
    return bundle_runs(numbered, deduplicate, "id: long, text_hash: long, number: long")


@as_step
def _find_repeated_seeds(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return each document's ``words`` and a mask of repeated seed starts that are dense enough to form a passage."""

    def build_runs(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        for *key, text in rows:
            words = _word_ids(text)
            yield [(*key, words.tobytes(), b"\1" * len(words))]

    def filter_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, words, has_earlier, has_later in rows:
            is_repeated = has_earlier | has_later
            if spans := rule.possible_spans(
                np.flatnonzero(is_repeated), rule.seed_words
            ):
                yield *key, words.tobytes(), (
                    is_repeated & _coverage_mask(spans, len(words))
                ).tobytes()

    bundles = step(bundle_runs(texts, build_runs, "id: long, text_hash: long"))
    schema = "id long, text_hash long, words binary, is_seed binary"
    return map_shared_grams(
        bundles, rule.seed_words, filter_seeds, schema, within_documents=True
    )


@as_step
def _keep_duplicate_seeds(sown: DataFrame) -> DataFrame:
    """Return the document key, ``place`` and ``times`` for each ``seed`` that appears more than once in the input."""
    counts = sown.select(F.explode("seed").alias("seed")).groupBy("seed").count()
    repeated = step(counts.where(F.col("count") > 1).select("seed"))
    return sown.select(*DOC_KEY, F.inline(F.arrays_zip("seed", "place", "times"))).join(
        repeated, "seed", "left_semi"
    )


def _join_first_occurrence(seeds: DataFrame) -> DataFrame:
    """Join each seed to its first occurrence (``source_place``), keeping only matches in a different document."""
    earliest = seeds.groupBy("seed").agg(
        F.min(F.struct(*DOC_KEY, "place")).alias("first")
    )
    first_occurrences = step(
        earliest.select("seed", "first.*").toDF("seed", *_SOURCE_KEY, "source_place")
    )
    return seeds.join(first_occurrences, "seed").where(
        F.array(*DOC_KEY) != F.array(*_SOURCE_KEY)
    )


def _find_chained_regions(
    positions: np.ndarray,
    sources: np.ndarray,
    source_positions: np.ndarray,
    rule: PassageMatchConfig,
) -> Iterator[tuple]:
    """Yield the source, word ranges in both documents, and chains of each region sharing many seeds with one source.

    Each chain is a flat list of match fields, with positions relative to the range starts.
    Regions with few seeds are usually boilerplate lines and are deferred to ``_chain_unresolved_seeds``.
    """
    min_seeds = max(rule.min_words // 2, 1)
    if len(positions) < min_seeds:
        return
    order = np.argsort(sources, kind="stable")
    positions = positions[order]
    sources = sources[order]
    source_positions = source_positions[order].astype(np.int64)
    is_boundary = (sources[1:] != sources[:-1]) | (
        positions[1:] - positions[:-1] > rule.longest
    )
    boundaries = np.flatnonzero(np.concatenate(([True], is_boundary, [True])))
    for region_idx in np.flatnonzero(boundaries[1:] - boundaries[:-1] >= min_seeds):
        start, end = boundaries[region_idx : region_idx + 2]
        yield int(sources[start]), *_build_chained_region(
            positions[start:end], source_positions[start:end], rule
        )


def _build_chained_region(
    positions: np.ndarray, source_positions: np.ndarray, rule: PassageMatchConfig
) -> tuple:
    start = max(0, int(positions[0]) - rule.min_words)
    end = int(positions[-1]) + rule.seed_words + rule.min_words
    shifts = source_positions - positions
    max_edits = rule.max_edits(rule.longest)
    source_start = max(0, start + int(shifts.min()) - max_edits)
    source_end = end + int(shifts.max()) + max_edits
    seed_chains = chains(
        merge_seeds(positions - start, source_positions - source_start, rule.seed_words)
    )
    return (
        start,
        end,
        source_start,
        source_end,
        [list(itertools.chain.from_iterable(chain)) for chain in seed_chains],
    )


def _align_passages(
    words: np.ndarray,
    regions: Iterable[dict],
    rule: PassageMatchConfig,
    removed: Iterable[Span] = (),
) -> tuple[list[tuple], list[Span]]:
    """Align regions from longest to shortest and return the passages that each remove at least one new word.

    Also returns the spans in which those passages match their sources exactly.
    """
    passages = []
    exact_spans = []
    is_removed = bytearray(_coverage_mask(removed, len(words)))

    def has_remaining_words(start: int, end: int) -> bool:
        return is_removed.find(0, max(start, 0), end) >= 0

    def generate_candidates(region: dict) -> Iterator[Passage]:
        offset = region["start"]
        target = words[offset : region["end"]]
        source = np.frombuffer(region["source_words"], WORD_ID)
        if not has_remaining_words(offset, region["end"]):
            return
        get_removable_spans = functools.cache(
            lambda: _runs(
                offset + np.flatnonzero(_removable_word_mask(target, source, rule)),
                1,
                1,
            )
        )
        aligner = Aligner(
            target.tolist(), source.tolist(), rule.min_words, rule.min_similarity
        )
        matches, max_edits = [], rule.max_edits(rule.longest)
        for fields in region["chains"]:
            # A chain can extend to any removable span in its region, so stop only once they are all removed.
            if matches and not any(
                itertools.starmap(has_remaining_words, get_removable_spans())
            ):
                return
            chain = list(
                map(
                    Match._make, itertools.batched(map(int, fields), len(Match._fields))
                )
            )
            yield from (
                aligner.widened(passage, max_edits)
                for passage in aligner.passages(chain)
            )
            matches += chain
        matches = [
            match
            for match in matches
            if has_remaining_words(offset + match.start, offset + match.end)
        ]
        if not matches or not any(
            itertools.starmap(has_remaining_words, get_removable_spans())
        ):
            return
        target_mask, source_mask = _candidate_word_masks(target, source, rule)

        def is_candidate(match: Match) -> bool:
            return (
                target_mask[match.start : match.end]
                & source_mask[match.source_start : match.source_end]
            ).any()

        for match in aligner.promising(list(filter(is_candidate, matches)), max_edits):
            if has_remaining_words(offset + match.start, offset + match.end):
                if passage := aligner.passage_around(match, max_edits):
                    yield passage

    def region_sort_key(region: dict) -> tuple:
        return (
            region["start"] - region["end"],
            region["start"],
            *map(region.get, _SOURCE_KEY),
            region["source_start"],
        )

    for region in sorted(regions, key=region_sort_key):
        offset, source_offset = region["start"], region["source_start"]
        for passage in generate_candidates(region):
            start, end = offset + passage.start, offset + passage.end
            if has_remaining_words(start, end):
                is_removed[start:end] = b"\1" * (end - start)
                source_range = (
                    source_offset + passage.source_start,
                    source_offset + passage.source_end,
                )
                passages.append(
                    (region["source_id"], start, end, *source_range, passage.similarity)
                )
                exact_spans += [
                    (offset + block.start, offset + block.end)
                    for block in passage.blocks
                ]
    return passages, exact_spans


def _find_seed_pairs(
    words: np.ndarray,
    positions: np.ndarray,
    source: np.ndarray,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Return a 2 x N array of matching target and source seed positions, limited to those that may be in a passage."""
    target_mask, source_mask = _candidate_word_masks(words, source, rule)
    positions, occurrences = positions[target_mask[positions]], defaultdict(list)
    for source_pos in np.flatnonzero(source_mask).tolist() if len(positions) else ():
        occurrences[source[source_pos : source_pos + rule.seed_words].tobytes()].append(
            source_pos
        )
    pairs = [
        (pos, source_pos)
        for pos in positions.tolist()
        for source_pos in occurrences[words[pos : pos + rule.seed_words].tobytes()]
    ]
    return np.array(pairs, np.int64).reshape(-1, 2).T


def _candidate_word_masks(
    words: np.ndarray, source: np.ndarray, rule: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Flag target and source words that may be in a shared passage. Counting overlap is far cheaper than alignment."""
    target_mask = _word_overlap_mask(words, source, rule)
    source_mask = _word_overlap_mask(source, words[target_mask], rule)
    return _word_overlap_mask(words, source[source_mask], rule), source_mask


def _word_overlap_mask(
    words: np.ndarray, reference: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Flag ``words`` in spans whose multiset overlap with ``reference`` is large enough for a passage."""
    if len(reference) < rule.least_unedited[0]:
        return np.zeros(len(words), bool)
    return _overlap_span_mask(_find_exhaustion_positions(words, reference), rule)


def _removable_word_mask(
    words: np.ndarray, source: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Flag ``words`` that a passage from ``source`` might remove, with no false negatives at any passage length."""
    exhaustion_positions = _find_exhaustion_positions(words, source)
    n_shared = np.count_nonzero(exhaustion_positions < 0)
    if n_shared < rule.least_unedited[0]:
        return np.zeros(len(words), bool)
    if n_shared < rule.least_unedited[-1]:
        return _overlap_span_mask(exhaustion_positions, rule, full_length=True)
    return _coverage_mask(
        rule.possible_spans(
            np.flatnonzero(exhaustion_positions < np.arange(len(words))), 1
        ),
        len(words),
    )


def _find_exhaustion_positions(words: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """For each word, return the latest span start that exhausts its ``reference`` count before reaching it, or -1."""
    order = np.argsort(words, kind="stable")
    reference = np.sort(reference)
    sorted_words = words[order]
    lookback = np.maximum(
        np.arange(len(words))
        - reference.searchsorted(sorted_words, "right")
        + reference.searchsorted(sorted_words),
        -1,
    )
    exhaustion_positions = np.empty(len(words), np.int32)
    exhaustion_positions[order] = np.where(
        (lookback >= 0) & (sorted_words[lookback] == sorted_words), order[lookback], -1
    )
    return exhaustion_positions


def _overlap_span_mask(
    exhaustion_positions: np.ndarray,
    rule: PassageMatchConfig,
    full_length: bool = False,
) -> np.ndarray:
    """Flag words in spans of up to ``longest`` words that have enough multiset overlap with the reference.

    A span must end on a word whose reference count is not yet exhausted. With ``full_length``, it may end on any word
    in the reference but must be at least ``min_words`` long.
    """
    n_words = len(exhaustion_positions)
    # A span's overlap cannot exceed that of the whole sequence, which bounds the span length.
    min_overlap = rule.least_unedited[
        : rule.least_unedited.searchsorted(
            np.count_nonzero(exhaustion_positions < 0), "right"
        )
    ]
    if not (max_length := len(min_overlap)):
        return np.zeros(n_words, bool)
    exhaustion_positions = np.concatenate(
        (exhaustion_positions, np.full(max_length, n_words + max_length, np.int32))
    )
    in_reference = exhaustion_positions < np.arange(len(exhaustion_positions))
    candidate_starts = in_reference.nonzero()[0].astype(np.int32)
    ends = np.zeros(n_words, np.int64)
    if len(candidate_starts) > rule.longest:
        candidate_starts = candidate_starts[
            _coverage_mask(rule.possible_spans(candidate_starts, 1), n_words)[
                candidate_starts
            ]
        ]
    for block_start in range(0, len(candidate_starts), _BLOCK_STARTS):
        starts = candidate_starts[block_start : block_start + _BLOCK_STARTS]
        positions = starts[:, None] + np.arange(max_length)
        is_matched = exhaustion_positions.take(positions) < starts[:, None]
        is_end = (in_reference.take(positions) if full_length else is_matched) & (
            is_matched.cumsum(1, np.int32) >= min_overlap
        )
        if full_length:
            is_end[:, : rule.min_words - 1] = False
        ends[starts] = (starts + max_length - is_end[:, ::-1].argmax(1)) * is_end.any(1)
    return np.maximum.accumulate(ends) > np.arange(n_words)


def _find_unresolved_windows(
    words: np.ndarray,
    repeated_spans: Iterable[Span],
    exact_spans: Iterable[Span],
    length: int,
) -> tuple:
    """Return the hashes, positions and run lengths of windows inside a repeated span but not inside an exact match.

    Windows inside an exact match are already removed and cannot be first occurrences, so duplicates add no windows.
    Identical windows at consecutive positions are run-length encoded.
    """
    is_unresolved = np.zeros(max(len(words) - length + 1, 0), bool)
    for spans, flag in ((repeated_spans, True), (exact_spans, False)):
        for start, end in spans:
            is_unresolved[start : max(end - length + 1, 0)] = flag
    positions = np.flatnonzero(is_unresolved)
    if not len(positions):
        return positions, positions, positions
    hashes = _hash_ngrams(words, length)[positions]
    run_starts = np.flatnonzero(
        np.append(
            True, (hashes[1:] != hashes[:-1]) | (positions[1:] - positions[:-1] > 1)
        )
    )
    return (
        hashes[run_starts],
        positions[run_starts],
        np.diff(run_starts, append=len(positions)),
    )


def _add_window_passages(
    passages: list[tuple], windows: np.ndarray, n_words: int, length: int
) -> list[tuple]:
    """Return ``passages`` plus enough merged runs of the matched ``windows`` to cover every word in those windows."""
    runs: list[list] = []
    for first_pos, n_repeats, source_pos, *source_key in sorted(
        window.tolist() for window in windows
    ):
        for pos in range(first_pos, first_pos + n_repeats):
            alignment_key = (*source_key, source_pos - pos)
            if runs and runs[-1][1:] == [pos + length - 1, alignment_key]:
                runs[-1][1] += 1
            else:
                runs.append([pos, pos + length, alignment_key])

    window_passages = []
    is_removed = bytearray(n_words)
    for _, start, end, *_ in passages:
        is_removed[start:end] = b"\1" * (end - start)
    next_starts = [*(start for start, *_ in runs[1:]), n_words]
    for (start, end, (source_id, _, shift)), next_start in zip(runs, next_starts):
        if is_removed.find(0, start, min(end, next_start)) >= 0:
            is_removed[start:end] = b"\1" * (end - start)
            window_passages.append(
                (source_id, start, end, start + shift, end + shift, 1.0)
            )
    return passages + window_passages


def _extract_segments(
    offset: int,
    words: np.ndarray,
    seeds: np.ndarray,
    needed: np.ndarray,
    rule: PassageMatchConfig,
) -> list[tuple]:
    """Return the document offset, words and relative unresolved seed positions of each run in the ``needed`` mask."""
    return [
        (
            offset + start,
            words[start:end].tobytes(),
            seeds[(start <= seeds) & (seeds + rule.seed_words <= end)] - start,
        )
        for start, end in _runs(np.flatnonzero(needed), 1, 1)
    ]


def _drop_removed_seeds(
    positions: np.ndarray, removed: list[Span], rule: PassageMatchConfig
) -> np.ndarray:
    """Filter the sorted ``positions`` to seeds that do not overlap a ``removed`` span."""
    if not removed or not len(positions):
        return positions
    return positions[
        ~_coverage_mask(
            [(start - rule.seed_words + 1, end) for start, end in removed],
            positions[-1] + 1,
        )[positions]
    ]


def _seed_neighbourhood_mask(
    positions: np.ndarray, n_words: int, rule: PassageMatchConfig
) -> np.ndarray:
    """Flag words within alignment range of the seeds at the sorted ``positions``."""
    runs = _runs(positions, rule.longest, rule.seed_words)
    return _coverage_mask(
        [(start - rule.min_words, end + rule.min_words) for start, end in runs], n_words
    )


def _coverage_mask(spans: Iterable[Span], n_words: int) -> np.ndarray:
    is_covered = np.zeros(n_words, bool)
    for start, end in spans:
        is_covered[max(start, 0) : max(end, 0)] = True
    return is_covered


def _runs(positions: np.ndarray, max_gap: int, length: int) -> list[Span]:
    """Group sorted ``positions`` at most ``max_gap`` apart into spans ending ``length`` past their last position."""
    if not len(positions):
        return []
    breaks = (positions[1:] - positions[:-1] > max_gap).nonzero()[0]
    starts = [int(positions[0]), *positions[1:][breaks].tolist()]
    ends = [*positions[breaks].tolist(), int(positions[-1])]
    return [(start, end + length) for start, end in zip(starts, ends)]


def _hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    return ngram_hashes(words, width).view(np.int64)


def _word_ids(text: bytes) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, text.lower().split()), WORD_ID)


def _remove_word_runs(text: bytes, spans: list[Span]) -> bytes:
    """Remove the word ``spans`` from ``text``, including their trailing whitespace."""
    if not spans:
        return text
    lengths = np.fromiter(map(len, _WORD_AND_SPACE.findall(text)), np.int64)
    byte_offsets = np.cumsum(np.concatenate(([len(text) - lengths.sum()], lengths)))
    return without(
        text, [(byte_offsets[start], byte_offsets[end]) for start, end in spans]
    )
