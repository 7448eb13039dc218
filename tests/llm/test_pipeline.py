import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    SCHEMAS,
    document,
    edge_case_documents,
    random_text,
    table,
    write_table,
)
from tests.llm.test_packing import assert_packed
from tillwatch.llm.__main__ import main
from tillwatch.llm.queries import JOBS
from tillwatch.runtime.workspace import materialize

pytestmark = pytest.mark.side_by_side


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        document(doc_id, random_text(doc_id, 200)) for doc_id in range(10, 70)
    ]
    low_quality = document(1, random_text(10, 200).upper())
    duplicate = document(70, clean_rows[1][1].replace(" ", "\n"))
    contaminated = document(71, f"{random_text(71, 100)} {random_text('question', 12)}")
    # The email address is fictitious.
    with_pii, redacted = (
        document(72, f"{random_text(72, 100)} {suffix}")
        for suffix in ("someone@example.com", "[EMAIL]")
    )
    remaining_by_stage = [
        [duplicate, contaminated, with_pii],
        [contaminated, with_pii],
        [with_pii],
        [redacted],
    ]

    data_dir = write_table(tmp_path, "benchmark", [(1, random_text("question", 30))])
    docs = table(
        spark, tmp_path, "documents", [low_quality, *clean_rows, *remaining_by_stage[0]]
    )
    for (_, stage), remaining_rows in zip(
        corpus_pipeline.STAGES[:-1], remaining_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == [*SCHEMAS["documents"], *CONFLICTING_COLUMNS]
        assert_same_rows(
            docs, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows + remaining_rows]
        )
    assert_packed(
        corpus_pipeline.pack(spark, docs, data_dir).collect(),
        clean_rows + remaining_by_stage[-1],
    )


def test_pipeline_handles_edge_case_rows_end_to_end(spark, tmp_path):
    write_table(tmp_path, "benchmark", [(1, random_text(904, 40)), (2, None)])
    pieces = corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", edge_case_documents())
    ).collect()
    dropped_ids = (900, 901, 902, 903, 904, 911, 912)
    assert_packed(
        pieces,
        [
            row
            for row in dict.fromkeys(edge_case_documents())
            if row[1] and row[0] not in dropped_ids
        ],
    )


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    for name in SCHEMAS:
        write_table(tmp_path, name, [])
    assert job(spark, str(tmp_path)).collect() == []


def test_cli_writes_parquet_output(spark, tmp_path):
    output_path = str(tmp_path / "found")
    main(
        [
            "personal_data_scan",
            "--data",
            write_table(tmp_path, "documents", edge_case_documents()),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == len(edge_case_documents())
