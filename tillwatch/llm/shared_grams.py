"""Find word n-grams that occur elsewhere in a corpus without exploding to one row per n-gram.

Runs of words are materialized in numbered *bundles* of bounded size. Each bundle sends its distinct n-gram hashes, as
packed arrays, to hash-range buckets, so a frequent n-gram is shuffled only once per bundle. Each bucket responds with
either a flag byte per n-gram (occurs in an earlier bundle, is open in a later one) or its first open occurrence.
An n-gram is *open* if the caller has flagged it in the run's ``is_open`` mask.
Hashes are twice the size of the word ids, so they are never materialized and are shuffled in sequential passes.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.kernels.minimizers import ngram_hashes
from tillwatch.llm.steps import map_rows, batch_by_size, step

WORD_ID = np.dtype("<u4")
NOWHERE = -1

_BUNDLE_BYTES = 1 << 20
_BYTES_PER_RUN = 64
_BUCKET_GRAMS = 1 << 19
_PART_BUCKETS = 8
_MOST_PARTS = 4
_EARLIER, _LATER = np.uint8(1), np.uint8(2)
_OCCURRENCE = np.dtype([("number", "<i8"), ("place", "<i4")])


def bundle_runs(
    rows: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[list[tuple]]],
    fields_ddl: str,
) -> DataFrame:
    """Pack the runs that ``func`` yields for each partition into bundles, preserving the order of ``rows``.

    ``func`` yields one list of runs per document. A run holds the fields in ``fields_ddl``, its word ids as bytes,
    and one byte per word indicating whether the n-gram starting there is open.
    Materialize the result with ``step``: bundles are read several times and their ids must stay stable.
    """

    def estimate_bytes(runs: list[tuple]) -> int:
        return sum(len(words) + _BYTES_PER_RUN for *_, words, _ in runs)

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        for documents in batch_by_size(func(rows), estimate_bytes, _BUNDLE_BYTES):
            runs = [
                (*run, doc_idx)
                for doc_idx, document in enumerate(documents)
                for run in document
            ]
            yield sum(len(is_open) for *_, is_open, _ in runs), runs

    schema = f"n_words long, runs array<struct<{fields_ddl}, words: binary, is_open: binary, document: int>>"
    return map_rows(rows, pack, schema).withColumn(
        "bundle", F.monotonically_increasing_id()
    )


def map_shared_grams(
    bundles: DataFrame,
    width: int,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    within_documents: bool = False,
) -> DataFrame:
    """Apply ``func`` to tuples of each run's fields, its word ids, and two masks over its ``width``-grams.

    The first mask marks open n-grams that occur in an earlier document, and the second marks n-grams that are open in
    a later one. With ``within_documents``, earlier and later positions in the same document also count.
    """

    def build_request(
        select_grams: Callable, encoded: np.ndarray, masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, grams, is_open = _extract_grams(encoded, masks, width)
        selected = select_grams(grams)
        distinct, slots = np.unique(grams[selected], return_inverse=True)
        any_open = np.zeros(len(distinct), bool)
        any_open[slots[is_open[selected]]] = True
        return distinct, any_open

    def build_response(
        slots: np.ndarray, bundle_ids: np.ndarray, any_open: bytes
    ) -> np.ndarray:
        return _flags(slots, bundle_ids, np.frombuffer(any_open, bool))

    def unpack(rows: Iterator[tuple]) -> Iterator[tuple]:
        for runs, responses in rows:
            encoded, masks, doc_indices = (
                [run[name] for run in runs] for name in ("words", "is_open", "document")
            )
            positions, grams, is_open = _extract_grams(encoded, masks, width)
            lengths = np.fromiter(map(len, masks), np.int64)
            ranks = (
                positions
                if within_documents
                else np.repeat(np.array(doc_indices, np.int64), lengths)[positions]
            )
            slots = np.unique(grams, return_inverse=True)[1]
            flags = (
                _flags(slots, ranks, is_open)
                | np.frombuffer(b"".join(responses), np.uint8)[slots]
            )
            seen_earlier, open_later = np.zeros((2, lengths.sum()), bool)
            seen_earlier[positions], open_later[positions] = (
                is_open & (flags & _EARLIER > 0),
                flags & _LATER > 0,
            )
            for run, (start, end) in zip(
                runs, itertools.pairwise([0, *lengths.cumsum().tolist()])
            ):
                *fields, words, _, _ = run.values()
                yield *fields, np.frombuffer(words, WORD_ID), seen_earlier[
                    start:end
                ], open_later[start:end]

    with_responses = _exchange_grams(
        bundles, ["words", "is_open"], build_request, build_response
    )
    return map_rows(with_responses, lambda rows: func(unpack(rows)), schema)


def map_first_open_grams(
    bundles: DataFrame,
    width: int,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    open_only: bool = False,
) -> DataFrame:
    """Apply ``func`` to tuples of each run's fields, its word ids, and three arrays describing its ``width``-grams.

    The arrays hold each n-gram's position, the ``number`` field of the run with its first open occurrence (``NOWHERE``
    if there is none), and its position in that run. With ``open_only``, n-grams not open in this run are omitted.
    """

    def get_grams(
        encoded: Iterable[bytes], masks: Iterable[bytes]
    ) -> tuple[np.ndarray, ...]:
        positions, grams, is_open = _extract_grams(encoded, masks, width)
        selected = np.flatnonzero(is_open) if open_only else slice(None)
        return (
            positions[selected],
            grams[selected],
            is_open[selected],
            np.cumsum([0, *map(len, masks)]),
        )

    def find_first(
        size: int,
        slots: np.ndarray,
        positions: np.ndarray,
        bounds: np.ndarray,
        run_ids: Iterable,
    ) -> np.ndarray:
        min_pos = _min_per_slot(size, slots, positions, bounds[-1])
        run_idx = np.repeat(
            np.arange(len(bounds), dtype=np.int32), [*np.diff(bounds), 1]
        )[min_pos]
        first = np.empty(size, _OCCURRENCE)
        first["number"], first["place"] = (
            np.append(run_ids, NOWHERE)[run_idx],
            min_pos - bounds[run_idx],
        )
        return first

    def build_request(
        select_grams: Callable,
        encoded: np.ndarray,
        masks: np.ndarray,
        run_ids: np.ndarray,
    ) -> tuple:
        positions, grams, is_open, bounds = get_grams(encoded, masks)
        selected = select_grams(grams)
        distinct, slots = np.unique(grams[selected], return_inverse=True)
        open_mask = is_open[selected]
        return distinct, find_first(
            len(distinct),
            slots[open_mask],
            positions[selected[open_mask]],
            bounds,
            run_ids,
        )

    def build_response(slots: np.ndarray, _: np.ndarray, payload: bytes) -> np.ndarray:
        occurrences = np.append(
            np.frombuffer(payload, _OCCURRENCE),
            np.array((NOWHERE, NOWHERE), _OCCURRENCE),
        )
        open_idx = np.flatnonzero(occurrences["number"] != NOWHERE)
        first_idx = _min_per_slot(len(slots), slots[open_idx], open_idx, len(slots))[
            slots
        ]
        # Return NOWHERE for a bundle's own occurrences: it can recompute them, and repeated values compress well.
        first_idx[first_idx == np.arange(len(slots))] = len(slots)
        return occurrences.take(first_idx)

    def unpack(rows: Iterator[tuple]) -> Iterator[tuple]:
        for runs, responses in rows:
            encoded, masks, run_ids = (
                [run[name] for run in runs] for name in ("words", "is_open", "number")
            )
            positions, grams, is_open, bounds = get_grams(encoded, masks)
            slots = np.unique(grams, return_inverse=True)[1]
            remote = np.frombuffer(b"".join(responses), _OCCURRENCE)
            local = find_first(
                len(remote), slots[is_open], positions[is_open], bounds, run_ids
            )
            first = [
                np.where(remote["number"] == NOWHERE, local[name], remote[name])[slots]
                for name in _OCCURRENCE.names
            ]
            for run, offset, limits in zip(
                runs,
                bounds,
                itertools.pairwise(positions.searchsorted(bounds).tolist()),
            ):
                (*fields, words, _, _), span = run.values(), slice(*limits)
                yield *fields, np.frombuffer(words, WORD_ID), positions[
                    span
                ] - offset, *(arr[span] for arr in first)

    with_responses = _exchange_grams(
        bundles, ["words", "is_open", "number"], build_request, build_response
    )
    return map_rows(with_responses, lambda rows: func(unpack(rows)), schema)


def _exchange_grams(
    bundles: DataFrame, fields: list[str], request_fn: Callable, response_fn: Callable
) -> DataFrame:
    """Return each bundle's ``runs`` with the bucket responses (``answers``) for its distinct n-grams, in hash order.

    ``request_fn`` receives a function that selects the n-grams of one pass, followed by the runs' ``fields``. It
    returns those n-grams, deduplicated and sorted, and a value for each. ``response_fn`` receives a bucket's slots
    (indices into its distinct hashes), bundle ids and values, ordered by bundle id.
    """
    n_buckets = (bundles.agg(F.sum("n_words")).first()[0] or 0) // _BUCKET_GRAMS + 1
    n_passes = min(math.ceil(n_buckets / _PART_BUCKETS), _MOST_PARTS)
    bounds = [n_buckets * pass_idx // n_passes for pass_idx in range(n_passes + 1)]
    runs = bundles.select("bundle", *(f"runs.{name}" for name in fields))
    results = [
        step(
            _lookup_grams_by_bucket(
                runs, request_fn, response_fn, range(*span), n_buckets
            )
        )
        for span in itertools.pairwise(bounds)
    ]
    sorted_responses = F.sort_array(F.collect_list(F.struct("bucket", "answer")))[
        "answer"
    ].alias("answers")
    responses = (
        functools.reduce(DataFrame.union, results)
        .groupBy("bundle")
        .agg(sorted_responses)
    )
    return bundles.join(responses, "bundle").select("runs", "answers")


def _lookup_grams_by_bucket(
    runs: DataFrame,
    request_fn: Callable,
    response_fn: Callable,
    buckets: range,
    n_buckets: int,
) -> DataFrame:
    """Return one ``answer`` per bundle and bucket in ``buckets``, covering its distinct n-grams in hash order."""

    def assign_buckets(grams: np.ndarray) -> np.ndarray:
        return (grams >> 32) * n_buckets >> 32

    def select_grams(grams: np.ndarray) -> np.ndarray:
        bucket_ids = assign_buckets(grams)
        return np.flatnonzero(
            (buckets.start <= bucket_ids) & (bucket_ids < buckets.stop)
        )

    def emit_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for bundle, *fields in rows:
            distinct, values = request_fn(select_grams, *fields)
            bounds = assign_buckets(distinct).searchsorted(
                np.arange(buckets.start, buckets.stop + 1, dtype=np.uint64)
            )
            for bucket, (start, end) in zip(
                buckets, itertools.pairwise(bounds.tolist())
            ):
                if start < end:
                    yield bucket, bundle, distinct[start:end].tobytes(), values[
                        start:end
                    ].tobytes()

    def emit_responses(rows: Iterator[tuple]) -> Iterator[tuple]:
        for bucket, requests in itertools.groupby(rows, itemgetter(0)):
            _, bundle_ids, grams, values = zip(*requests)
            hashes = np.frombuffer(b"".join(grams), np.uint64)
            lengths = np.fromiter(map(len, grams), np.int64) // hashes.itemsize
            responses = response_fn(
                np.unique(hashes, return_inverse=True)[1],
                np.repeat(bundle_ids, lengths),
                b"".join(values),
            )
            for bundle, (start, end) in zip(
                bundle_ids, itertools.pairwise([0, *lengths.cumsum().tolist()])
            ):
                yield bucket, bundle, responses[start:end].tobytes()

    requests = map_rows(
        runs, emit_requests, "bucket int, bundle long, grams binary, values binary"
    )
    by_bucket = requests.repartition("bucket").sortWithinPartitions("bucket", "bundle")
    return map_rows(by_bucket, emit_responses, "bucket int, bundle long, answer binary")


def _extract_grams(
    encoded: Iterable[bytes], masks: Iterable[bytes], width: int
) -> tuple[np.ndarray, ...]:
    """Return the bundle-relative positions, hashes and open flags of n-grams that do not cross a run boundary."""
    grams = ngram_hashes(np.frombuffer(b"".join(encoded), WORD_ID), width)
    crossing = np.fromiter(map(len, masks), np.int64).cumsum()[:, None] - np.arange(
        1, width
    )
    within_run = np.ones(len(grams), bool)
    within_run[crossing[(crossing >= 0) & (crossing < len(grams))]] = False
    positions = np.flatnonzero(within_run)
    return positions, grams[positions], np.frombuffer(b"".join(masks), bool)[positions]


def _min_per_slot(
    size: int, slots: np.ndarray, values: np.ndarray, default: int
) -> np.ndarray:
    """For each of ``size`` slots, return the minimum of ``default`` and the slot's ``values``."""
    minima = np.full(size, default)
    np.minimum.at(minima, slots, values)
    return minima


def _flags(slots: np.ndarray, ranks: np.ndarray, is_open: np.ndarray) -> np.ndarray:
    """Flag whether each n-gram, identified by its slot, occurs at a lower rank and whether it is open at a higher one."""
    first = np.full(len(slots), np.iinfo(np.int64).max)
    last_open = np.full(len(slots), -1)
    np.minimum.at(first, slots, ranks)
    np.maximum.at(last_open, slots[is_open], ranks[is_open])
    return (first[slots] < ranks) * _EARLIER | (last_open[slots] > ranks) * _LATER
