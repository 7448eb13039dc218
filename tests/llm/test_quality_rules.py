import math
import random
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    document,
    edge_case_documents,
    random_text,
    read_table_rows,
    table,
)
from tillwatch.llm import quantile_sketch
from tillwatch.llm.quality_rules import evaluate_quality, keep_good_documents
from tillwatch.llm.queries import quality_rules

pytestmark = pytest.mark.side_by_side


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    rng = random.Random(3)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2_700)]
    df = spark.createDataFrame(
        pa.table(
            {"all": [1] * 3_000, "part": [n % 7 for n in range(3_000)], "value": values}
        )
    )
    merged = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["all", "part"], F.col("value")), ["all"]
    )
    quantiles = {"low": 0.05, "median": 0.5, "high": 0.99}
    estimates = quantile_sketch.estimate_quantiles(merged, ["all"], quantiles).first()
    for name, quantile in quantiles.items():
        exact = sorted(values)[math.ceil(quantile * len(values)) - 1]
        assert estimates[name] == pytest.approx(
            exact, rel=quantile_sketch.RELATIVE_ERROR
        )


def test_sample_corpus_matches_brute_force_and_labels(spark, data_dirs):
    result = collect_rows(quality_rules(spark, data_dirs["sample"]))
    expected = [
        brute_force.baseline_quality_metrics(*row[:2])
        for row in read_table_rows(data_dirs["sample"], "documents")
    ]
    assert_same_rows([row[:7] for row in result], expected)
    assert not any(base_failed and passed for *_, base_failed, passed, _ in result)
    passed_by_doc = {
        doc_id: passed
        for doc_id, *_, base_failed, passed, _ in result
        if not base_failed
    }
    labels = read_table_rows(data_dirs["sample"], "labels")
    assert (
        mean(
            passed_by_doc[doc_id] == quality
            for doc_id, quality, _ in labels
            if doc_id in passed_by_doc
        )
        > 0.98
    )


def test_edge_case_rows_match_brute_force_and_preserve_columns(spark, tmp_path):
    phrase = "a b c d e"
    texts = [
        random_text(1, 9),
        random_text(2, 10),
        f"{phrase} {random_text(3, 40)} {phrase}",
        f"{phrase} {random_text(4, 39)}\t{phrase}",
    ]
    texts += [
        "x\n\nx\n \n \nx \nx\r\nx",
        "north east wind will blow nor theast wind will blow",
        "a a a a a a",
    ]
    rows = [
        *edge_case_documents(),
        *(document(doc_id, text) for doc_id, text in enumerate(texts)),
    ]
    documents = table(spark, tmp_path, "documents", rows)
    result = collect_rows(evaluate_quality(documents))
    assert_same_rows(
        [row[:7] for row in result],
        [brute_force.baseline_quality_metrics(*row[:2]) for row in rows],
    )
    passing_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row in rows
        if not brute_force.baseline_quality_metrics(*row[:2])[-1]
    ]
    assert_same_rows(keep_good_documents(documents), passing_rows)


@pytest.mark.settings(
    {"spark.tillwatch.hotGroupRows": "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}
)
def test_thresholds_are_per_group_and_small_groups_fall_back_to_coarser_groups(
    spark, tmp_path
):
    def build_tabular_text(seed: int) -> str:
        return random_text(seed, 60).replace(" ", "| ")

    rows = [document(100 + n, random_text(n, 60), "en", "web") for n in range(200)]
    rows += [document(400 + n, build_tabular_text(n), "en", None) for n in range(60)]
    rows += [
        document(500 + n, build_tabular_text(n), "de", "tables") for n in range(60)
    ]
    groups = [
        ("en", "web"),
        ("en", None),
        ("en", "rare"),
        ("de", "rare"),
        ("rare", "rare"),
    ]
    rows += [
        document(doc_id, build_tabular_text(-1), *group)
        for doc_id, group in enumerate(groups)
    ]
    rejected = evaluate_quality(table(spark, tmp_path, "documents", rows)).where(
        "not kept"
    )
    assert_same_rows(
        rejected.select("doc_id", "failed_rules"),
        [(doc_id, ["symbols"]) for doc_id in (0, 2, 4)],
    )
