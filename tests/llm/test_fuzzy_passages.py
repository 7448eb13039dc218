import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.builders import (
    document,
    edge_case_documents,
    random_text,
    read_table_rows,
    table,
    replace_words,
    write_table,
)
from tillwatch.llm import fuzzy_passages, shared_grams
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.fuzzy_passages import PassageMatchConfig, remove_shared_passages
from tillwatch.llm.kernels import chaining
from tillwatch.llm.kernels.chaining import (
    GAP_COST,
    Aligner,
    Match,
    chains,
    edit_distance,
    merge_seeds,
)
from tillwatch.llm.kernels.source_index import SourceIndex
from tillwatch.llm.queries import substring_dedup
from tillwatch.llm.steps import map_rows, step

WORDS = st.lists(st.integers(0, 3), max_size=40)


@settings(deadline=None)
@given(WORDS, WORDS)
def test_edit_distance_matches_brute_force(left, right):
    assert edit_distance(left, right) == brute_force.edit_distance(left, right)


@settings(deadline=None)
@given(
    st.sets(
        st.builds(Match, st.integers(0, 80), st.integers(0, 80), st.integers(1, 9)),
        min_size=1,
    ).map(sorted)
)
def test_first_chain_has_highest_score(matches):
    def gap_penalty(left: Match, right: Match) -> float:
        return GAP_COST * (
            right.start - left.end + right.source_start - left.source_end
        )

    def precedes(left: Match, right: Match) -> bool:
        return left.end <= right.start and left.source_end <= right.source_start

    best_scores = {}
    for match in matches:
        gains = [
            best_scores[left] - gap_penalty(left, match)
            for left in best_scores
            if precedes(left, match)
        ]
        best_scores[match] = match.length + max([0, *gains])
    first, *others = chains(matches)
    assert sum(match.length for match in first) - sum(
        gap_penalty(*pair) for pair in pairwise(first)
    ) == max(best_scores.values())
    assert sorted(sum(others, first)) == matches
    assert all(
        precedes(*pair) for chain in (first, *others) for pair in pairwise(chain)
    )


@pytest.mark.side_by_side
def test_removes_all_exact_duplicate_passages_from_sample_corpus_without_false_positives(
    spark, data_dirs
):
    rows = sorted(read_table_rows(data_dirs["sample"], "documents"))
    words_by_doc = {
        doc_id: brute_force.split_words(brute_force.ascii_lower(text))
        for doc_id, text, *_ in rows
    }
    result = remove_shared_passages(
        read_corpus_table(spark, data_dirs["sample"], "documents")
    ).collect()
    seen, n_checked = set(), 0
    for row in sorted(result):
        windows = brute_force.windows_of(words_by_doc[row.doc_id], 50)
        repeated = {
            start + offset
            for start, window in enumerate(windows)
            if hash(window) in seen
            for offset in range(50)
        }
        seen.update(map(hash, windows))
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        assert repeated <= removed and row.n_removed == len(removed)
        remaining_words = [
            word
            for pos, word in enumerate(words_by_doc[row.doc_id])
            if pos not in removed
        ]
        assert (
            brute_force.split_words(brute_force.ascii_lower(row.kept))
            == remaining_words
        )
        for passage in row.passages:
            passage_words = words_by_doc[row.doc_id][passage.start : passage.end]
            source_words = words_by_doc[passage.source_doc_id][
                passage.source_start : passage.source_end
            ]
            assert passage.source_doc_id < row.doc_id and len(passage_words) >= 50
            assert edit_distance(passage_words, source_words) <= 0.2 * max(
                len(passage_words), len(source_words)
            )
            n_checked += 1
    assert n_checked > 50


@pytest.mark.side_by_side
@pytest.mark.settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
def test_removes_edited_passages_and_keeps_short_or_dissimilar_ones(spark, tmp_path):
    passages = [random_text(seed, 120).split() for seed in range(6)]
    cases = [
        (replace_words(" ".join(passages[0]), range(10, 115, 15)), 120),
        (
            " ".join(
                [
                    *passages[1][:40],
                    "two",
                    "more",
                    *passages[1][40:80],
                    *passages[1][83:],
                ]
            ),
            119,
        ),
        (" ".join(passages[2][:50]).upper(), 50),
        (" ".join(passages[3][:49]), 0),
        (
            replace_words(
                " ".join(passages[4]), [pos for pos in range(120) if pos % 24 >= 14]
            ),
            0,
        ),
        (" ".join([*passages[5][60:], *passages[5][:60]]), 120),
    ]
    sources = [
        document(i - 10, " ".join(passage)) for i, passage in enumerate(passages)
    ]
    copies = [
        document(i, f"{random_text(f'a{i}', 80)} {text} {random_text(f'b{i}', 80)}")
        for i, (text, _) in enumerate(cases)
    ]
    result = sorted(
        remove_shared_passages(
            table(spark, tmp_path, "documents", sources + copies)
        ).collect()
    )
    assert [row.n_removed for row in result] == [0] * len(sources) + [
        n_removed for _, n_removed in cases
    ]
    assert (
        result[len(sources)].kept == f"{random_text('a0', 80)} {random_text('b0', 80)}"
    )


def apply_random_edits(passage: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of ``passage`` with ``n_edits`` random word substitutions or insertions at interior positions."""
    rng, words = random.Random(seed), list(passage)
    for pos in sorted(rng.sample(range(1, len(words) - 1), n_edits), reverse=True):
        words[pos : pos + 1] = rng.choice([["edit"], ["edit"], [words[pos], "edit"]])
    return words


def build_documents_with_passages(passages: list[list[str]]) -> list[tuple]:
    """Build one document per passage, padded on each side with 20 document-specific random words."""
    return [
        document(
            i, " ".join([random_text(f"a{i}", 20), *words, random_text(f"b{i}", 20)])
        )
        for i, words in enumerate(passages)
    ]


@pytest.mark.side_by_side
def test_removes_short_passages_regardless_of_edit_positions(spark, tmp_path):
    # The passages and their corrupted copies are synthetic.
    cases = [
        (length, stride) for length in (50, 55, 60, 70, 80) for stride in range(5, 13)
    ]
    sources = [
        random_text(seed, length).split() for seed, (length, _) in enumerate(cases * 2)
    ]
    evenly_edited = [
        replace_words(" ".join(src), range(2, n - 1, stride)).split()
        for src, (n, stride) in zip(sources, cases)
    ]
    randomly_edited = [
        apply_random_edits(src, n // stride, n * stride)
        for src, (n, stride) in zip(sources[len(cases) :], cases)
    ]
    documents = table(
        spark,
        tmp_path,
        "documents",
        build_documents_with_passages(sources + evenly_edited + randomly_edited),
    )
    removed_counts = [
        row.n_removed for row in sorted(remove_shared_passages(documents).collect())
    ]
    assert removed_counts[: -len(randomly_edited)] == [0] * len(sources) + [
        len(copy) for copy in evenly_edited
    ]
    assert removed_counts[-len(randomly_edited) :] == [
        len(copy) for copy in randomly_edited
    ]


@pytest.mark.side_by_side
def test_removes_passage_whose_fragments_first_occur_in_other_documents(
    spark, tmp_path
):
    passage = random_text("quoted", 90).split()
    line = random_text("line", 7).split()
    excerpts = [passage[start : start + 30] for start in range(0, 75, 15)]
    candidates = [
        passage,
        passage[3:53],
        passage[20:],
        line * 3,
        line * 12,
        line[2:] + line * 20,
    ]
    texts = [
        " ".join([random_text(f"a{i}", 20), *words, random_text(f"b{i}", 20)])
        for i, words in enumerate(excerpts + candidates)
    ]
    documents = table(
        spark,
        tmp_path,
        "documents",
        [document(doc_id, text) for doc_id, text in enumerate(texts)],
    )
    result = sorted(remove_shared_passages(documents).collect())
    assert [row.n_removed for row in result] == [0] * len(excerpts) + [
        0,
        50,
        70,
        0,
        0,
        145,
    ]
    assert [tuple(match) for match in result[6].passages] == [(5, 20, 70, 23, 73, 1.0)]


@pytest.mark.side_by_side
def test_removes_edited_passage_whose_seeds_first_occur_in_excerpts(spark, tmp_path):
    # The passage, its excerpts and its corrupted copies are synthetic.
    passage = random_text("quoted", 90).split()
    excerpts = [passage[start : start + 30] for start in range(0, 75, 15)] * 3
    scrambled = [
        word for start in range(80, -1, -10) for word in passage[start : start + 10]
    ]
    copies = [
        replace_words(" ".join(passage), positions).split()
        for positions in ([45], [60], range(2, 89, 5))
    ]
    documents = table(
        spark,
        tmp_path,
        "documents",
        build_documents_with_passages([*excerpts, scrambled, passage, *copies]),
    )
    result = sorted(remove_shared_passages(documents).collect())
    assert [row.n_removed for row in result] == [0] * 17 + [90, 90, 90]
    assert [tuple(match) for match in result[17].passages] == [
        (16, 20, 110, 20, 110, 89 / 90)
    ]


@pytest.mark.side_by_side
def test_removes_edited_tail_when_another_source_covers_all_words_near_its_seeds(
    spark, tmp_path
):
    # The passages and the corrupted tail are synthetic.
    head = random_text("head", 80).split()
    middle = random_text("middle", 40).split()
    tail = random_text("tail", 40)
    edited_tail = replace_words(tail, range(0, 40, 4)).split()
    passages = [
        middle + tail.split(),
        head + middle + edited_tail[:20],
        head + middle + edited_tail,
    ]
    *_, last = sorted(
        remove_shared_passages(
            table(spark, tmp_path, "documents", build_documents_with_passages(passages))
        ).collect()
    )
    assert last.n_removed == 160
    assert [passage.source_doc_id for passage in last.passages] == [1, 0]


@pytest.mark.side_by_side
def test_substring_dedup_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *edge_case_documents(),
        document(0, "tick tock " * 10),
        document(913, "tick tock " * 300),
    ]
    result = substring_dedup(spark, write_table(tmp_path, "documents", rows)).collect()
    assert sorted(row.n_words for row in result) == sorted(
        len(brute_force.split_words(row[1])) for row in rows
    )
    assert {row.doc_id: row.source_doc_ids for row in result if row.n_removed} == {
        None: [906],
        910: [909],
        913: [912],
    }
    assert [row.n_removed for row in result if row.doc_id == 913] == [600]


def test_overlap_below_threshold_does_not_produce_quadratic_row_count(
    spark, tmp_path, monkeypatch
):
    # The runs of a single repeated word are synthetic.
    runs = [["the"] * 35] * 300
    rows_read = spark.sparkContext.accumulator(0)

    def iter_and_count(rows):
        for row in rows:
            rows_read.add(1)
            yield row

    def map_rows_spy(df, function, schema):
        return map_rows(df, lambda rows: function(iter_and_count(rows)), schema)

    monkeypatch.setattr(fuzzy_passages, "map_rows", map_rows_spy)
    result = remove_shared_passages(
        table(spark, tmp_path, "documents", build_documents_with_passages(runs))
    ).collect()
    assert [row.n_removed for row in result] == [0] * len(runs)
    assert rows_read.value < len(runs) * (20 + spark.sparkContext.defaultParallelism)


def test_removes_passages_across_multiple_bundles_groups_and_rounds(
    spark, tmp_path, monkeypatch
):
    for name, size in {"_BUNDLE_BYTES": 2_000, "_BUCKET_GRAMS": 500}.items():
        monkeypatch.setattr(shared_grams, name, size)
    for name, size in {
        "_GROUP_BYTES": 300,
        "_INDEX_BYTES": 1,
        "_LEAST_TURN_BYTES": 10_000,
    }.items():
        monkeypatch.setattr(fuzzy_passages, name, size)
    monkeypatch.setattr(fuzzy_passages, "input_bytes", lambda _: 0)
    # The passages and their corrupted copies are synthetic.
    sources = [random_text(seed, 60) for seed in range(40)]
    copies = [replace_words(source, range(2, 59, 5)) for source in sources]
    documents = table(
        spark,
        tmp_path,
        "documents",
        build_documents_with_passages([text.split() for text in sources + copies]),
    )
    result = [
        list(map(tuple, row.passages))
        for row in sorted(remove_shared_passages(documents).collect())
    ]
    assert result == [[]] * 40 + [
        [(doc_id, 20, 80, 20, 80, 0.8)] for doc_id in range(40)
    ]


def test_pruning_has_no_false_negatives_on_repetitive_text():
    # The runs of repeated words and their corrupted copies are synthetic.
    config = PassageMatchConfig(min_words=20)
    rng = random.Random(0)
    n_passages = 0
    n_pruned = 0
    max_edits = config.max_edits(config.longest)
    for _ in range(150):
        runs = [
            (rng.randrange(6), rng.randint(1, 12)) for _ in range(rng.randint(2, 10))
        ]
        source = np.repeat(*zip(*runs)).astype(np.uint32)
        edited_runs = [
            (word if rng.random() < 0.8 else 9, max(length + rng.randint(-3, 3), 1))
            for word, length in runs
        ]
        words = np.repeat(*zip(*edited_runs)).astype(np.uint32)
        seeds, source_seeds = (
            fuzzy_passages._hash_ngrams(text, config.seed_words)
            for text in (words, source)
        )
        positions, source_positions = np.nonzero(seeds[:, None] == source_seeds)
        matches = (
            merge_seeds(positions, source_positions, config.seed_words)
            if len(positions)
            else []
        )
        aligner = Aligner(
            words.tolist(), source.tolist(), config.min_words, config.min_similarity
        )
        candidates = aligner.promising(matches, max_edits)
        removable_mask = fuzzy_passages._removable_word_mask(words, source, config)
        index = SourceIndex(
            [source + 10, source, words],
            config.seed_words,
            config.min_words,
            config.min_similarity,
        )
        candidate_sources = list(index.partners(words, seeds, 2))
        n_pruned += len(matches) - len(candidates)
        for match in matches:
            if passage := aligner.passage_around(match, max_edits):
                assert (
                    match in candidates
                    and removable_mask[passage.start : passage.end].all()
                    and candidate_sources == [1]
                )
                n_passages += 1
    assert n_passages > 100 and n_pruned > 100


@pytest.mark.parametrize(
    "sizes",
    [{}, {"_HOME_BYTES": 1_000, "_GROUP_BYTES": 2_000, "_LEAST_TURN_BYTES": 200_000}],
)
def test_documents_sharing_only_common_phrases_are_pruned_before_search(
    spark, tmp_path, monkeypatch, sizes
):
    # The phrases and the corrupted copy are synthetic. No two of the original texts share more than one phrase.
    texts = [
        " ".join(random_text(f"{i}-{(a + i * b) % 7}", 12) for i in range(5))
        for a in range(7)
        for b in range(7)
    ]
    texts.append(replace_words(texts[30], range(2, 59, 5)))
    original_routed = fuzzy_passages._routed
    routed_ids = set()

    def routed_spy(*args):
        routes = original_routed(*args)
        routed_ids.update(route.id for route in routes.collect())
        return routes

    for name, value in {**sizes, "_routed": routed_spy}.items():
        monkeypatch.setattr(fuzzy_passages, name, value)
    documents = table(
        spark,
        tmp_path,
        "documents",
        build_documents_with_passages([text.split() for text in texts]),
    )
    result = [
        list(map(tuple, row.passages))
        for row in sorted(remove_shared_passages(documents).collect())
    ]
    assert result == [[]] * 49 + [[(30, 20, 80, 20, 80, 0.8)]]
    assert routed_ids == {30, 49}


@pytest.mark.parametrize("open_only", [False, True])
def test_maps_each_ngram_to_its_first_open_occurrence(spark, monkeypatch, open_only):
    for name, size in {"_BUNDLE_BYTES": 500, "_BUCKET_GRAMS": 50}.items():
        monkeypatch.setattr(shared_grams, name, size)
    rng = random.Random(0)
    runs = []
    ngrams = []
    first_occurrences = {}
    for run_id in range(60):
        words = [rng.randrange(6) for _ in range(rng.randrange(25))]
        is_open = [rng.random() < 0.4 for _ in words]
        runs.append(
            (run_id, np.array(words, shared_grams.WORD_ID).tobytes(), bytes(is_open))
        )
        for pos, ngram in enumerate(zip(words, words[1:], words[2:])):
            if is_open[pos]:
                first_occurrences.setdefault(ngram, (run_id, pos))
            if is_open[pos] or not open_only:
                ngrams.append((run_id, pos, ngram))

    def explode_ngrams(rows):
        return (
            (run_id, *ngram) for run_id, _, *arrays in rows for ngram in zip(*arrays)
        )

    runs_df = spark.createDataFrame(runs, "number long, words binary, is_open binary")
    bundles = step(
        shared_grams.bundle_runs(
            runs_df, lambda runs: ([run] for run in runs), "number: long"
        )
    )
    result = shared_grams.map_first_open_grams(
        bundles,
        3,
        explode_ngrams,
        "run long, place long, first long, at long",
        open_only,
    )
    expected = [
        (run_id, pos, *first_occurrences.get(ngram, (shared_grams.NOWHERE, 0)))
        for run_id, pos, ngram in ngrams
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_deduplicates_windows_within_repeated_word_run():
    words = np.array([1, *[2] * 500, 3], np.uint32)
    _, positions, counts = fuzzy_passages._find_unresolved_windows(
        words, [(0, len(words))], [], 50
    )
    assert (positions.tolist(), counts.tolist()) == ([0, 1, 452], [1, 451, 1])


def test_rare_word_filter_matches_indexing_each_source_separately():
    rng = np.random.default_rng(0)
    words = np.arange(80, dtype=np.uint32)
    overlap_rates = [0] * 80 + list(np.linspace(0.3, 0.9, 40))
    sources = [
        np.where((words < 25) | (rng.random(80) < rate), words, 99)
        for rate in overlap_rates
    ]
    seeds = fuzzy_passages._hash_ngrams(words, 4)
    expected = [
        i
        for i, source in enumerate(sources)
        if list(SourceIndex([source], 4, 50, 0.8).partners(words, seeds, 1))
    ]
    assert (
        list(SourceIndex(sources, 4, 50, 0.8).partners(words, seeds, len(sources)))
        == expected
    )
    assert 10 < len(expected) < 40


def test_edit_path_cache_returns_furthest_matching_cells_of_full_dp_table():
    rng, max_edits = random.Random(0), 6
    for _ in range(20):
        words, source = (
            [w for _ in range(6) for w in [rng.randrange(3)] * rng.randint(1, 25)]
            for _ in range(2)
        )
        path_cache = chaining._EditPathCache(words, [9, *source])
        for start in range(0, len(words), 4):
            cells = [(0, 0, 0)]
            prev_row = list(range(len(source) + 1))
            for i, word in enumerate(words[start:], 1):
                row = [i]
                for j, source_word in enumerate(source, 1):
                    row.append(
                        min(
                            prev_row[j - 1] + (word != source_word),
                            prev_row[j] + 1,
                            row[-1] + 1,
                        )
                    )
                    if word == source_word and row[-1] <= max_edits:
                        cells.append((i, j, row[-1]))
                prev_row = row
            expected = []
            for cell in sorted(cells, key=lambda cell: (cell[2], -cell[0], -cell[1])):
                if not any(
                    cell[0] <= endpoint[0] and cell[1] <= endpoint[1]
                    for endpoint in expected
                ):
                    expected.append(cell)
            assert list(path_cache(start, 1, max_edits)) == expected
