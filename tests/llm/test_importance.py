import math
import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.builders import (
    document,
    edge_case_documents,
    read_table_rows,
    table,
    write_table,
)
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.importance import (
    fit_log_ratios,
    kth_largest,
    sample_target_documents,
    resample,
)
from tillwatch.llm.queries import importance_resampling

pytestmark = pytest.mark.side_by_side


def test_selection_predicts_held_out_labels(spark, data_dirs):
    documents, labels = (
        read_corpus_table(spark, data_dirs["large"], name)
        for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        sample_target_documents(documents, labels.where(F.col("doc_id") % 2 == 0)),
        documents,
    )
    label_rows = read_table_rows(data_dirs["large"], "labels")
    k = round(
        documents.count()
        * mean(quality for doc_id, quality, _ in label_rows if doc_id % 2 == 0)
    )
    selected = dict(
        collect_rows(resample(documents, log_ratios, k).select("doc_id", "selected"))
    )
    assert sum(selected.values()) == k
    assert (
        mean(
            selected[doc_id] == quality
            for doc_id, quality, _ in label_rows
            if doc_id % 2
        )
        > 0.93
    )


def test_weights_are_log_likelihood_ratios(spark, tmp_path):
    documents = table(
        spark,
        tmp_path,
        "documents",
        [document(n, "aa" if n < 300 else "bb") for n in range(1200)],
    )
    log_ratios = fit_log_ratios(
        documents.where("doc_id < 400"), documents, bucket_bits=4
    )
    weights = dict(
        collect_rows(resample(documents, log_ratios, 1).select("doc_id", "log_weight"))
    )
    assert weights[0] == pytest.approx(math.log(0.75 / 0.25), abs=0.1)
    assert weights[1000] == pytest.approx(math.log(0.25 / 0.75), abs=0.1)


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(
    spark, tmp_path
):
    documents = table(
        spark,
        tmp_path,
        "documents",
        [document(n, "word" if n % 2 else "") for n in range(20_000)],
    )
    log_ratios = np.full(4, math.log(3))
    sampled_rows = collect_rows(
        resample(documents, log_ratios, 600).where("selected").select("doc_id")
    )
    assert len(sampled_rows) == 600
    assert mean(doc_id % 2 for (doc_id,) in sampled_rows) == pytest.approx(
        0.75, abs=0.06
    )
    assert_same_rows(
        resample(documents.repartition(5), log_ratios, 600)
        .where("selected")
        .select("doc_id"),
        sampled_rows,
    )


@pytest.mark.parametrize("distinct_values", [3, 10**9])
def test_kth_largest_is_exact(spark, distinct_values):
    rng = random.Random(2)
    values = [float(rng.randrange(distinct_values)) for _ in range(60_000)]
    df = spark.createDataFrame(pa.table({"value": values}))
    sorted_values = sorted(values, reverse=True)
    for k, expected in [
        (0, math.inf),
        (1, sorted_values[0]),
        (23_456, sorted_values[23_455]),
        (60_000, -math.inf),
    ]:
        assert kth_largest(df, "value", k) == expected


def test_handles_edge_case_rows_and_labels(spark, tmp_path):
    write_table(
        tmp_path,
        "labels",
        [
            (906, 1, 0),
            (906, 0, 0),
            (None, 1, 0),
            (904, None, None),
            (912, 0, 0),
            (5, 1, 0),
        ],
    )
    result = importance_resampling(
        spark, write_table(tmp_path, "documents", edge_case_documents())
    ).collect()
    assert sorted(str(row.doc_id) for row in result) == sorted(
        str(row[0]) for row in edge_case_documents()
    )
    assert {row.log_weight for row in result if row.doc_id in (900, 901, 902)} == {0}
    assert [row.kept for row in result if row.doc_id == 906] == [True] * 3
    assert sum(row.kept for row in result) == round(0.6 * len(result))


def test_keeps_all_documents_when_labels_are_empty(spark, tmp_path):
    write_table(tmp_path, "labels", [])
    result = importance_resampling(
        spark, write_table(tmp_path, "documents", edge_case_documents())
    )
    assert_same_rows(result.select("log_weight", "kept").distinct(), [(0.0, True)])
