"""Select documents that resemble a trusted target corpus using importance resampling.

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams, one to the target and one to the raw corpus.
A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights
and taking the top ``k`` samples ``k`` documents without replacement, in proportion to their weights. See Xie et al.,
"Data Selection for Language Models via Importance Resampling" (2023).
"""

import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import DOC_KEY, to_keyed_bytes, text_bytes
from tillwatch.llm.kernels.minimizers import ngram_hashes
from tillwatch.llm.steps import map_rows, step

# Matches words (treating any non-ASCII character as a letter) and runs of punctuation.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+")
_MAX_BUCKET_BITS = 22
# Pseudocount added to every bucket, so that n-grams unseen by either model still have a finite weight.
_SMOOTHING = 1.0
_RANK_ACCURACY = 10_000


def sample_target_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int = 100_000
) -> DataFrame:
    """Return the ``text`` of documents whose ``quality`` label is 1, hash-sampled to at most ``max_documents`` ids.

    The limit keeps the ids small enough to broadcast, which avoids shuffling the text. Null ids and labels are
    ignored. An id with multiple labels qualifies if any of them is 1.
    """
    positive_ids = (
        labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull())
        .select("doc_id")
        .distinct()
    )
    sampled_ids = positive_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(step(sampled_ids)), "doc_id", "left_semi")
        .select("text")
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, bucket_bits: int = 16
) -> np.ndarray:
    """Return the log probability ratio of ``target`` to ``raw`` for each of ``2 ** bucket_bits`` hash buckets.

    Counts every ``text`` in both inputs. The target is smoothed towards the raw model, so an empty target gives zeros.
    """
    if not 1 <= bucket_bits <= _MAX_BUCKET_BITS:
        raise ValueError(f"bucket_bits must be from 1 to {_MAX_BUCKET_BITS}.")
    raw_counts = _count_buckets(raw, bucket_bits) + _SMOOTHING
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = _count_buckets(target, bucket_bits)
    prior = _SMOOTHING * len(raw_probs)
    return np.log((target_counts / raw_probs + prior) / (target_counts.sum() + prior))


def resample(
    documents: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents by importance weight, or all of them if there are at most ``k``.

    Returns one row per input row with ``doc_id``, ``log_weight``, ``draw`` (log weight plus noise) and ``selected``.
    The noise is derived from a hash of the document and ``seed``, so the sample is deterministic across retries and
    repartitioning. Null or empty text has log weight 0, and text is never truncated. Duplicate rows tie and are
    selected together, even if that exceeds ``k``. Null ids are sampled like any other. Other columns are ignored,
    and empty input returns no rows.
    """
    bucket_bits = len(log_ratios).bit_length() - 1

    def score_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, noise, text in rows:
            log_weight = float(log_ratios[_hash_to_buckets(text, bucket_bits)].sum())
            yield doc_id, log_weight, log_weight + noise

    with_noise = to_keyed_bytes(documents).select(
        "doc_id",
        _gumbel_noise(F.xxhash64(F.lit(seed), *DOC_KEY)).alias("noise"),
        "text",
    )
    scored = step(
        map_rows(
            with_noise, score_documents, "doc_id long, log_weight double, draw double"
        )
    )
    return scored.withColumn(
        "selected", F.col("draw") >= kth_largest(scored, "draw", k)
    )


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact ``k``-th largest value without sorting, or ``inf`` / ``-inf`` if ``k`` selects no / all rows.

    Each pass brackets the value between approximate quantiles, leaving at most a thousandth of the rows.
    """
    value, n_rows = F.col(column), df.count()
    if not 0 < k < n_rows:
        return np.inf if k <= 0 else -np.inf
    while True:
        quantiles = [
            min(1.0, max(0.0, 1 - (k - 0.5) / n_rows + sign * 2 / _RANK_ACCURACY))
            for sign in (1, 0, -1)
        ]
        pivots = df.agg(F.percentile_approx(value, quantiles, _RANK_ACCURACY)).first()[
            0
        ]
        counts = df.agg(
            *(
                F.array(F.count_if(value > pivot), F.count_if(value >= pivot))
                for pivot in pivots
            )
        )
        n_skipped = 0
        for pivot, (n_above, n_at_or_above) in zip(pivots, counts.first()):
            if k <= n_above:
                df, n_rows = df.where(value > pivot), n_above
                break
            if k <= n_at_or_above:
                return pivot
            df = df.where(value < pivot)
            n_skipped = n_at_or_above
        k, n_rows = k - n_skipped, n_rows - n_skipped


def _count_buckets(documents: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per bucket. Map-side aggregation bounds each task's shuffle output and the result by model size."""

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for (text,) in rows:
            np.add.at(counts, _hash_to_buckets(text, bucket_bits), 1)
        yield (counts,)

    partial_counts = map_rows(
        documents.select(text_bytes().alias("text")),
        count_partition,
        "counts array<long>",
    )
    bucket_counts = partial_counts.select(
        F.posexplode("counts").alias("bucket", "n")
    ).where(F.col("n") > 0)
    totals = bucket_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << bucket_bits
    )


def _hash_to_buckets(text: bytes, bucket_bits: int) -> np.ndarray:
    """Return the hash bucket of each unigram and bigram. Case is preserved, as all-caps text is a quality signal."""
    tokens = np.fromiter(map(zlib.crc32, _TOKEN_PATTERN.findall(text)), np.uint32)
    hashes = np.concatenate((ngram_hashes(tokens, 1), ngram_hashes(tokens, 2)))
    return (hashes >> np.uint64(64 - bucket_bits)).view(np.int64)


def _gumbel_noise(random_bits: Column) -> Column:
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / 2**52
    return -F.log(-F.log(uniform))
