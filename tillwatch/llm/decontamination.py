"""Detect benchmark contamination in training documents using winnowing. Runs entirely in the JVM.

The minimum k-gram hash in each window of words is kept as a fingerprint (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Two texts that share a window select the same k-gram from it, so joining documents to
benchmark items on fingerprint finds every shared window. Each hit is then extended word by word in both directions,
which also rules out hash collisions.

Document fingerprints are prefiltered with a fixed-size bitmap of the benchmark fingerprints. Only the remaining
candidates and a few words of context are shuffled, not the full texts.
"""

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.evaluation import pushdown_barrier
from tillwatch.llm.corpus import (
    DOC_KEY,
    key_columns,
    unpack_rows,
    text_or_empty,
    pack_row,
)
from tillwatch.llm.expressions import find_all_matches
from tillwatch.llm.steps import as_step, step

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# A narrower window finds every match that a wider one would. Each width used costs a pass, so keep this list short.
_WINNOWING_WIDTHS = (1, 2, 4, 8, 10)
# Maximum number of 64-bit rows in the broadcast bitmap, regardless of benchmark size.
_BITMAP_ROWS = 1 << 20


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find where documents contain ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. Returns one
    row per input row: ``doc_id``, ``n_words``, ``hit_words`` (sorted zero-based positions of matched words), and
    the sorted ``item_ids`` that matched.

    Null or empty text in either table has no words, and long texts are never truncated. Items with a null id
    contribute to ``hit_words`` but not ``item_ids``, and duplicate items are listed once. See ``corpus`` for how null
    and duplicate document ids are handled. Other columns are ignored. An empty benchmark produces no hits, and an
    empty corpus returns no rows.
    """
    n_words = F.size(_words()).cast("long").alias("n_words")
    joined_df = documents.select("doc_id", *key_columns(), n_words).join(
        _find_hits(documents, benchmark, window), DOC_KEY, "left"
    )
    hit_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return joined_df.select("doc_id", "n_words", *hit_columns)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all input columns."""
    contaminated_keys = _find_hits(documents, benchmark, window).select(*DOC_KEY)
    return unpack_rows(
        documents.select(pack_row(), *key_columns()).join(
            step(contaminated_keys), DOC_KEY, "left_anti"
        )
    )


@as_step
def _find_hits(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` for each contaminated document."""
    if window < 1:
        raise ValueError("window must be at least 1.")
    items = step(_prepare_benchmark_items(benchmark, window))
    widths = [width for (width,) in items.select("width").distinct().collect()] or [
        window
    ]

    item_fingerprints = _union_over_widths(
        widths,
        lambda width: _winnow_fingerprints(items.where(F.col("width") == width), width),
    )
    item_context = _context_words(window).alias("item_context")
    item_fingerprints = step(
        item_fingerprints.select(
            "fingerprint", "item_id", "needed", item_context
        ).distinct()
    )

    tokenized_df = documents.select(*key_columns(), _words())
    bitmap = step(_build_bitmap(item_fingerprints))

    def find_candidates(width: int) -> DataFrame:
        fingerprints = _winnow_fingerprints(tokenized_df, width).withColumn(
            "bitmap_row", _bitmap_row()
        )
        candidates = fingerprints.join(F.broadcast(bitmap), "bitmap_row").where(
            F.col("bits").bitwiseAND(_bitmap_bit()) != 0
        )
        return candidates.select(
            *DOC_KEY, "fingerprint", "place", _context_words(window).alias("context")
        )

    return _aggregate_hits_by_document(
        _extend_seeds(
            _union_over_widths(widths, find_candidates).join(
                item_fingerprints, "fingerprint"
            )
        )
    )


def _words() -> Column:
    return find_all_matches(text_or_empty(), _WORD_PATTERN).alias("words")


def _prepare_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Tokenize each item into ``words`` and add its minimum match length (``needed``) and winnowing ``width``."""
    items = benchmark.select("item_id", _words()).where(F.size("words") > 0)
    min_words = F.least(F.size("words"), F.lit(window))
    widths = F.lit([min(window, _WINNOWING_WIDTHS[-1]), *_WINNOWING_WIDTHS])
    return items.withColumns(
        {
            "needed": min_words,
            "width": F.array_max(F.filter(widths, lambda width: width <= min_words)),
        }
    )


def _union_over_widths(
    widths: list[int], build_df: Callable[[int], DataFrame]
) -> DataFrame:
    return reduce(DataFrame.union, map(build_df, widths))


def _winnow_fingerprints(tokenized_df: DataFrame, width: int) -> DataFrame:
    """Select the leftmost minimum-hash k-gram in each window of ``width`` consecutive ``words``.

    Each selected k-gram is emitted once, with its ``fingerprint`` and position (``place``). Windows are exploded into
    rows because row expressions benefit from codegen. Fingerprints lowercase all letters, which is faster than A-Z
    alone and can only add false positives that seed extension then rejects.
    """
    gram_size = width // 2 + 1

    def hash_gram_at(offset: int) -> Column:
        return F.xxhash64(
            *(F.get("hashes", F.col("start") + (offset + i)) for i in range(gram_size))
        )

    hashed_df = tokenized_df.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    )
    starts = F.when(
        F.size("hashes") >= width, F.sequence(F.lit(0), F.size("hashes") - width)
    )
    gram_hashes = pushdown_barrier(
        F.array(*map(hash_gram_at, range(width - gram_size + 1)))
    )
    windows = hashed_df.withColumn("start", F.explode(starts)).withColumn(
        "grams", gram_hashes
    )
    min_hash = F.array_min("grams")
    offset = (F.array_position("grams", min_hash) - 1).cast("int")
    differs_from_previous = (
        (F.col("start") == 0)
        | (offset == width - gram_size)
        | (hash_gram_at(-1) <= min_hash)
    )
    return windows.where(differs_from_previous).withColumns(
        {"fingerprint": min_hash, "place": F.col("start") + offset}
    )


def _build_bitmap(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.groupBy(_bitmap_row().alias("bitmap_row")).agg(
        F.bit_or(_bitmap_bit()).alias("bits")
    )


def _bitmap_row() -> Column:
    return F.shiftright("fingerprint", 6).bitwiseAND(_BITMAP_ROWS - 1)


def _bitmap_bit() -> Column:
    return F.expr("shiftleft(1L, int(fingerprint & 63))")


def _context_words(window: int) -> Column:
    """Return a struct of the words ``before`` a fingerprint's position (nearest first) and from it ``onward``."""
    position = F.col("place")
    n_before = F.least(position, F.lit(window - 1))
    before = F.reverse(F.slice("words", position - n_before + 1, n_before))
    return F.struct(
        before.alias("before"), F.slice("words", position + 1, window).alias("onward")
    )


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Extend each seed to the ``span`` of words matching the item, keeping spans of at least ``needed`` words."""

    def words_equal(*words: Column) -> Column:
        doc_word, item_word = (
            F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
            for word in words
        )
        return doc_word.eqNullSafe(item_word)

    def match_length(side: str) -> Column:
        matches = F.zip_with(
            f"context.{side}", f"item_context.{side}", lambda x, y: words_equal(x, y)
        )
        return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")

    position = F.col("place")
    span = F.struct(
        (position - match_length("before")).alias("start"),
        (position + match_length("onward")).alias("end"),
    )
    return seeds.withColumn("span", span).where(
        F.col("span.end") - F.col("span.start") >= F.col("needed")
    )


def _aggregate_hits_by_document(spans: DataFrame) -> DataFrame:
    positions = F.flatten(
        F.transform(
            F.collect_set("span"), lambda span: F.sequence(span.start, span.end - 1)
        )
    )
    return spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.array_distinct(positions)).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
