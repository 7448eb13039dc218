"""Quality rules with adaptive thresholds per language and source. Runs entirely in the JVM.

Long words are common in German and symbols are common in source code, so a global threshold would be too strict for
some groups and too lenient for others. Instead, each signal gets a quantile sketch per language and source, and a
document is rejected if it deviates too far from its group's median. Deviation is measured in units of the narrower
half of the interquartile range, which is robust to low-quality documents until they make up half of the group.
These rules reject nothing from a group without outliers.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import quantile_sketch
from tillwatch.llm.corpus import unpack_rows, text_or_empty, pack_row
from tillwatch.llm.expressions import let, find_all_matches, map_sliding_windows
from tillwatch.llm.steps import as_step, step
from tillwatch.skew.hot_keys import salted_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
_START_BITS = 31
_QUARTILES = {"lower": 0.25, "median": 0.5, "upper": 0.75}


class QualityRule(NamedTuple):
    """A rule that rejects high outliers of the signal ``counted / per``, and also low outliers if ``two_sided``.

    ``least_spread`` is a lower bound on the spread, for groups with almost no variation.
    """

    name: str
    counted: str
    per: str
    least_spread: float
    two_sided: bool = False


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_spread=0.25, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.0125),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.05),
    QualityRule("non_letters", "n_non_letters", "word_chars", least_spread=0.03),
    QualityRule("capitals", "n_capitals", "word_chars", least_spread=0.03),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    tolerance: float = 8.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Evaluate each document against the base check and the quality ``rules``.

    Returns one row per input row with ``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``failed_rules``.

    Words are split on ASCII whitespace. A document fails the base check if it has fewer than ``MIN_WORDS`` words or
    more than ``MAX_REPEAT_PERCENT`` percent of them are in repeated n-grams. It is kept if it passes that check and
    is within ``tolerance`` times the spread of the median for every rule. Groups with fewer than ``min_group_size``
    documents fall back to language-level thresholds, then to corpus-level thresholds.

    Null or empty text has no words and fails, and long text is never truncated. A null language or source is a
    regular grouping value. Every row is counted, even if its ID is null or duplicated, and a value exactly at a
    threshold passes. Other columns are ignored, and empty input returns no rows.
    """
    evaluated = _apply_quality_rules(
        step(_compute_text_metrics(documents)), rules, tolerance, min_group_size
    )
    return evaluated.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "failed_rules"
    )


def keep_good_documents(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    tolerance: float = 8.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    evaluated = _apply_quality_rules(
        step(_compute_text_metrics(documents, pack_row())),
        rules,
        tolerance,
        min_group_size,
    )
    return unpack_rows(evaluated.where("kept"))


def _compute_text_metrics(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    text = text_or_empty()

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.size(find_all_matches(text, _SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_non_letters": F.size(find_all_matches(text, r"[^\p{L}\s\p{M}]")),
            "n_capitals": F.size(find_all_matches(text, r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    counts = let(
        find_all_matches(text, _WORD),
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )
    # Use a struct as the join key so a group still matches its thresholds when lang or source is null.
    group = F.struct("lang", "source").alias("group")
    metrics = (
        documents.select("doc_id", group, *extra_cols, "text")
        .select("*", F.inline(F.array(counts)))
        .drop("text")
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return metrics.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by their text."""

    def find_repeat_starts(hashes: Column) -> Column:
        encoded = F.transform(
            hashes,
            lambda value, start: F.shiftleft(value, _START_BITS).bitwiseOR(start),
        )
        candidates = _filter_duplicate_entries(
            encoded, lambda entry: F.shiftright(entry, _START_BITS)
        )
        return F.sort_array(
            _filter_duplicate_entries(
                F.transform(candidates, get_ngram), lambda entry: entry.window
            ).start
        )

    def get_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_START_BITS - 1).cast("int")
        ngram = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats, let(find_repeat_starts(hashes), count_covered_words)
        ).otherwise(0)

    return let(map_sliding_windows(words, REPEAT_WINDOW, F.xxhash64), count_from_hashes)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the ``entries`` whose ``key`` occurs more than once. Sorting the entries must order them by ``key``."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)


def _apply_quality_rules(
    measured: DataFrame,
    rules: Sequence[QualityRule],
    tolerance: float,
    min_group_size: int,
) -> DataFrame:
    def flag_violation(rule: QualityRule) -> Column:
        stats = F.col("usual")[rule.name]
        deviation = _signal_ratio(rule) - stats.median
        max_deviation = tolerance * F.greatest(stats.spread, F.lit(rule.least_spread))
        return F.when(
            (F.abs(deviation) if rule.two_sided else deviation) > max_deviation,
            rule.name,
        )

    group_stats = _group_signal_stats(
        measured.where(~F.col("base_failed")), rules, min_group_size
    )
    joined = salted_join(
        measured,
        group_stats,
        ["group"],
        spread_by=F.struct("doc_id", "word_chars"),
        how="left",
    )
    evaluated = joined.withColumn(
        "failed_rules", F.array_compact(F.array(*map(flag_violation, rules)))
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


@as_step
def _group_signal_stats(
    measured: DataFrame, rules: Sequence[QualityRule], min_group_size: int
) -> DataFrame:
    """Return one row per ``group``, where ``usual`` maps each rule to its signal's ``median`` and ``spread``."""
    signals = F.create_map(
        *(expr for rule in rules for expr in (F.lit(rule.name), _signal_ratio(rule)))
    )
    language = F.struct("group.lang").alias("language")
    signal_values = measured.select(
        "group", language, F.explode(signals).alias("rule", "signal")
    )
    sketches = step(
        quantile_sketch.sketch(
            signal_values, ["rule", "language", "group"], F.col("signal")
        )
    )

    def compute_stats(name: str, keys: list[str], min_size: int) -> DataFrame:
        quartiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, _QUARTILES
        )
        spread = F.least(
            quartiles.median - quartiles.lower, quartiles.upper - quartiles.median
        ).alias("spread")
        return quartiles.select(
            *keys,
            F.when(quartiles.n >= min_size, F.struct("median", spread)).alias(name)
        )

    level_stats = (
        compute_stats("of_group", ["rule", "language", "group"], min_group_size)
        .join(
            step(compute_stats("of_language", ["rule", "language"], min_group_size)),
            ["rule", "language"],
        )
        .join(F.broadcast(compute_stats("of_corpus", ["rule"], 1)), "rule")
    )
    rule_stats = F.struct("rule", F.coalesce("of_group", "of_language", "of_corpus"))
    return level_stats.groupBy("group").agg(
        F.map_from_entries(F.collect_list(rule_stats)).alias("usual")
    )


def _signal_ratio(rule: QualityRule) -> Column:
    return F.try_divide(rule.counted, rule.per)
