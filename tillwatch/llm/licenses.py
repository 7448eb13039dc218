"""License detection using the Dice coefficient of word bigrams. Runs entirely in the JVM, without a shuffle.

A license may be a whole file, a few header paragraphs or one sentence in an article, so every sentence, line,
paragraph and run of consecutive paragraphs is a candidate *passage*, as is the full text. The Dice coefficient is
``2 * shared / (a + b)`` for sets of ``a`` and ``b`` bigrams. The overlap between a passage and a template is bounded
by the template size ``b`` and by the number of passage bigrams in the template vocabulary. These bounds prune
nearly all passage-template pairs before any set intersection is computed.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.evaluation import pushdown_barrier
from tillwatch.llm.corpus import text_or_empty
from tillwatch.llm.expressions import let, find_all_matches
from tillwatch.llm.license_templates import TEMPLATES

# Templates are embedded in the query plan as literals, so their total size is capped.
MAX_TEMPLATE_CHARS = 2_000_000

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# A line with no letters or digits, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"[.!?] "
# Spelling variants that are equivalent in license text.
_TEXT_REPLACEMENTS = {"licenc": "licens", "https:": "http:", "&": " and "}
_RUNS_TYPE = "array<struct<first: int, last: int, match: struct<distance: double, license: string, agreement: int>>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licenses in each document.

    Returns one row per input row with ``doc_id`` and ``licenses``, an array of each detected ``license`` and its
    best ``dice`` score, highest first.

    ``templates`` are (license, text) pairs. Matching ignores case, punctuation, layout and comment markers. A
    passage matches its most similar template if the score is at least ``threshold``, with ties broken by ascending
    license name. When paragraph runs overlap, the run with the highest agreement score determines the license, so
    the opening clauses of a long license are not misidentified as a shorter one.

    Null or empty text has no licenses, and long text is never truncated. Rows are processed independently, so IDs
    may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if (
        not 0 < threshold <= 1
        or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"Need 0 < threshold <= 1, and at most {MAX_TEMPLATE_CHARS} characters of templates."
        )
    catalog = _TemplateCatalog(documents.sparkSession, templates, threshold)

    def find_matches(tokenized: Column) -> Column:
        passage_matches = F.transform(
            _candidate_passages(tokenized),
            lambda words: let(_bigram_hashes(words), catalog.nearest),
        )
        paragraphs = F.transform(tokenized, lambda lines: F.flatten(F.flatten(lines)))
        runs = let(
            F.filter(paragraphs, lambda words: F.size(words) > 0),
            lambda x: _match_paragraph_runs(x, catalog),
        )
        return F.concat(passage_matches, let(runs, _resolve_overlapping_matches))

    matches = let(_tokenize_paragraphs(text_or_empty()), find_matches)
    licenses = let(F.sort_array(F.array_compact(matches)), _best_match_per_license)
    return documents.select("doc_id", "text").select(
        "doc_id", pushdown_barrier(licenses).alias("licenses")
    )


class _TemplateCatalog:
    """Bigram sets for the license templates, computed with the same expressions used for documents."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[tuple[str, str]],
        threshold: float,
    ):
        records = [{"license": name, "text": text} for name, text in templates]
        df = spark.range(1).select(
            F.inline(_struct_array_literal(records, "license: string, text: string"))
        )
        bigrams = F.array_distinct(
            let(_word_hashes(_normalise_text(F.col("text"))), _bigram_hashes)
        )
        entries = [
            row.asDict()
            for row in df.select("license", bigrams.alias("bigrams")).collect()
            if row.bigrams
        ]
        self._templates = _struct_array_literal(
            entries, "license: string, bigrams: array<long>"
        )
        self._vocabulary = sorted(
            {bigram for entry in entries for bigram in entry["bigrams"]}
        )
        self._largest = max((len(entry["bigrams"]) for entry in entries), default=0)
        self._threshold = threshold

    def max_size(self, bigrams: Column) -> Column:
        """Return an upper bound on a matching passage's distinct bigram count, given the document's ``bigrams``."""
        in_vocab = F.array_distinct(
            F.filter(bigrams, lambda bigram: bigram.isin(self._vocabulary))
        )
        return F.ceil(
            F.least(F.size(in_vocab), F.lit(self._largest)) * (2 / self._threshold - 1)
        )

    def nearest(self, bigrams: Column) -> Column:
        """Return a passage's best template match, or null if no template reaches the threshold.

        The result holds the ``distance`` (negated Dice score), ``license`` and ``agreement``, which is the size of
        the bigram intersection minus the size of the symmetric difference.
        """

        def match_if_nonempty(in_vocab: Column) -> Column:
            size = F.size(F.array_distinct(bigrams))
            match = let(
                F.array_distinct(in_vocab),
                lambda distinct: let(size, lambda n: self._nearest(distinct, n)),
            )
            return F.when(F.size(in_vocab) > 0, match)

        return let(
            F.filter(bigrams, lambda bigram: bigram.isin(self._vocabulary)),
            match_if_nonempty,
        )

    def _nearest(self, in_vocab: Column, passage_size: Column) -> Column:
        """Compute ``nearest`` from a passage's in-vocabulary bigrams and its total distinct bigram count."""

        def dice_score(n_shared: Column, template_size: Column) -> Column:
            return 2 * n_shared / (passage_size + template_size)

        def is_candidate(template: Column) -> Column:
            template_size = F.size(template.bigrams)
            return (
                dice_score(F.least(F.size(in_vocab), template_size), template_size)
                >= self._threshold
            )

        def score_template(template: Column) -> Column:
            def build_match(n_shared: Column) -> Column:
                distance = (-dice_score(n_shared, F.size(template.bigrams))).alias(
                    "distance"
                )
                agreement = (
                    3 * n_shared - passage_size - F.size(template.bigrams)
                ).alias("agreement")
                return F.struct(distance, template.license.alias("license"), agreement)

            return let(
                F.size(F.array_intersect(template.bigrams, in_vocab)), build_match
            )

        best_match = F.array_min(
            F.transform(F.filter(self._templates, is_candidate), score_template)
        )
        accepted_match = let(
            best_match, lambda match: F.when(-match.distance >= self._threshold, match)
        )
        return F.when(
            dice_score(F.size(in_vocab), F.size(in_vocab)) >= self._threshold,
            accepted_match,
        )


def _struct_array_literal(entries: list[dict], fields: str) -> Column:
    return F.from_json(F.lit(json.dumps(entries)), f"array<struct<{fields}>>")


def _normalise_text(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in _TEXT_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _word_hashes(text: Column) -> Column:
    return F.transform(
        find_all_matches(text, _WORD_PATTERN), lambda word: F.xxhash64(word)
    )


def _bigram_hashes(words: Column) -> Column:
    """Return a hash for each pair of adjacent ``words``."""
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words,
        lambda word, index: F.shiftleft(F.get(words, index), 1).bitwiseXOR(word),
    )


def _tokenize_paragraphs(text: Column) -> Column:
    """Return word hashes nested by paragraph, line and sentence, so that ``text`` is tokenized only once."""

    def tokenize_line(line: Column) -> Column:
        return F.transform(F.split(line, _SENTENCE_BREAK), _word_hashes)

    paragraphs = F.split(_normalise_text(text), _PARAGRAPH_BREAK)
    return F.transform(
        paragraphs,
        lambda paragraph: F.transform(F.split(paragraph, "\n"), tokenize_line),
    )


def _candidate_passages(paragraphs: Column) -> Column:
    """Return the words of each sentence, and of each line, paragraph or full text that has more than one part."""

    def flatten_multipart(groups: Column, depth: int) -> Column:
        def flatten_group(group: Column) -> Column:
            for _ in range(depth):
                group = F.flatten(group)
            return group

        return F.transform(
            F.filter(groups, lambda group: F.size(group) > 1), flatten_group
        )

    lines = F.flatten(paragraphs)
    return F.concat(
        F.flatten(lines),
        flatten_multipart(lines, 1),
        flatten_multipart(paragraphs, 2),
        flatten_multipart(F.array(paragraphs), 3),
    )


def _match_paragraph_runs(paragraphs: Column, catalog: _TemplateCatalog) -> Column:
    """Return each matching multi-paragraph run as its ``first`` and ``last`` paragraph indexes and its ``match``."""

    def match_runs_from(words: Column, first: Column, max_size: Column) -> Column:
        def build_state(bigrams: Column, last: Column, matches: Column) -> Column:
            return F.struct(
                bigrams.alias("bigrams"), last.alias("last"), matches.alias("found")
            )

        def extend_run(run: Column, next_paragraph: Column) -> Column:
            def update_state(bigrams: Column) -> Column:
                needs_scoring = (run.last == first) | (
                    F.size(bigrams) > F.size(run.bigrams)
                )
                match = F.when(needs_scoring, catalog.nearest(bigrams)).alias("match")
                candidate = F.array(
                    F.struct(first.alias("first"), (run.last + 1).alias("last"), match)
                )
                matches = F.concat(
                    run.found, F.filter(candidate, lambda x: x.match.isNotNull())
                )
                return build_state(bigrams, run.last + 1, matches)

            extension = F.concat(
                F.slice(F.get(paragraphs, run.last), -1, 1), next_paragraph
            )
            return advance_if_within_limit(
                run,
                let(
                    F.array_union(run.bigrams, let(extension, _bigram_hashes)),
                    update_state,
                ),
            )

        # F.aggregate cannot exit early, so process slices of doubling size and skip them once the run exceeds max_size.
        def double_run(run: Column, _: Column) -> Column:
            next_paragraphs = F.slice(paragraphs, run.last + 2, run.last - first + 1)
            return advance_if_within_limit(
                run, F.aggregate(next_paragraphs, run, extend_run)
            )

        def advance_if_within_limit(run: Column, extended_run: Column) -> Column:
            return F.when(F.size(run.bigrams) <= max_size, extended_run).otherwise(run)

        initial = build_state(
            F.array_distinct(_bigram_hashes(words)), first, F.array().cast(_RUNS_TYPE)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(paragraphs)).cast("int")),
            initial,
            double_run,
        ).found

    def match_all_runs(max_size: Column) -> Column:
        matches = F.flatten(
            F.transform(
                paragraphs, lambda words, first: match_runs_from(words, first, max_size)
            )
        )
        return F.when(max_size > 0, matches)

    runs = F.when(
        F.size(paragraphs) > 1,
        let(
            catalog.max_size(let(F.flatten(paragraphs), _bigram_hashes)), match_all_runs
        ),
    )
    return F.coalesce(runs, F.array().cast(_RUNS_TYPE))


def _resolve_overlapping_matches(runs: Column) -> Column:
    """Resolve license conflicts between overlapping ``runs`` and return the remaining matches.

    A run is dropped if it overlaps a run with a different license and a higher agreement score, provided that no
    overlapping run outscores that run in turn.
    """

    def filter_runs(
        other_runs: Column, suppresses: Callable[[Column, Column], Column]
    ) -> Column:
        def is_suppressed(run: Column) -> Column:
            overlapping = F.filter(
                other_runs,
                lambda other: (other.first <= run.last) & (run.first <= other.last),
            )
            return F.exists(
                overlapping, lambda other: suppresses(other.match, run.match)
            )

        return F.filter(runs, lambda run: ~is_suppressed(run))

    def scores_higher(other: Column, match: Column) -> Column:
        return other.agreement > match.agreement

    def overrides_license(other: Column, match: Column) -> Column:
        return scores_higher(other, match) & (other.license != match.license)

    return let(
        filter_runs(runs, scores_higher),
        lambda best_runs: filter_runs(best_runs, overrides_license).match,
    )


def _best_match_per_license(ordered: Column) -> Column:
    """Return the best Dice score for each license, given matches sorted by ascending distance."""

    def get_best_match(name: Column) -> Column:
        distance = F.filter(ordered, lambda match: match.license == name)[0].distance
        return F.struct(name.alias("license"), (-distance).alias("dice"))

    return F.transform(F.array_distinct(ordered.license), get_best_match)
