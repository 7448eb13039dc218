import random

import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    document,
    edge_case_documents,
    random_text,
    read_table_rows,
    table,
    write_table,
)
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.queries import benchmark_decontamination

pytestmark = pytest.mark.side_by_side


def test_sample_corpus_matches_brute_force(spark, data_dirs):
    expected = brute_force.contamination(
        *(
            read_table_rows(data_dirs["sample"], name)
            for name in ("documents", "benchmark")
        )
    )
    assert_same_rows(benchmark_decontamination(spark, data_dirs["sample"]), expected)
    assert any(row[-1] for row in expected)


@pytest.mark.settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
def test_finds_all_matches_with_tied_ngrams_and_varying_item_lengths(spark, tmp_path):
    rng = random.Random(4)
    items = [(n, " ".join(rng.choices("ab", k=5 + n % 12))) for n in range(24)]
    items += [(100 + n, " ".join("c" * n)) for n in range(1, 5)]
    rows = [
        document(n, " ".join(rng.choices("aaaabbbbc", k=n % 70))) for n in range(280)
    ]
    write_table(tmp_path, "benchmark", items)
    result_df = benchmark_decontamination(
        spark, write_table(tmp_path, "documents", rows)
    )
    assert_same_rows(result_df, brute_force.contamination(rows, items))


def test_edge_case_documents_and_benchmark_items_match_brute_force(spark, tmp_path):
    question = f"École {random_text('question', 14)}"
    words = question.split()
    items = [
        (10, question),
        (10, question),
        (9, question),
        (None, random_text("same id", 30)),
        (2, None),
        (3, "?!"),
    ]
    items += [(4, random_text("long", 60_000)[-200:]), (5, random_text("shared", 70))]
    boundary_texts = [
        " ".join(words[:9]),
        ",\n".join(words[1:11]).upper(),
        " ".join(words[:10]).lower(),
        "_".join(words),
    ]
    rows = [
        *edge_case_documents(),
        *(document(doc_id, text) for doc_id, text in enumerate(boundary_texts)),
    ]
    documents_df = table(spark, tmp_path, "documents", rows)
    benchmark_df = table(spark, tmp_path, "benchmark", items)
    expected = brute_force.contamination(rows, items)
    assert [row[2] for row in expected[-len(boundary_texts) :]] == [0, 10, 0, 15]
    assert_same_rows(benchmark_decontamination(spark, str(tmp_path)), expected)
    uncontaminated_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row, report_row in zip(rows, expected)
        if not report_row[-1]
    ]
    assert_same_rows(drop_contaminated(documents_df, benchmark_df), uncontaminated_rows)


def test_empty_benchmark_flags_no_documents(spark, tmp_path):
    write_table(tmp_path, "benchmark", [])
    result_df = benchmark_decontamination(
        spark, write_table(tmp_path, "documents", edge_case_documents())
    )
    assert_same_rows(result_df, brute_force.contamination(edge_case_documents(), []))
