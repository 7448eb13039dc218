import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import (
    document,
    edge_case_documents,
    random_text,
    read_table_rows,
    table,
    write_table,
)
from tillwatch.llm.exact_repeats import remove_repeats
from tillwatch.llm.kernels.bwt import (
    bounded_common_prefixes,
    suffix_array,
    with_terminator,
)
from tillwatch.llm.queries import suffix_array_dedup


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab", b"abab", b"\xff"]), max_size=60).map(
        b"".join
    ),
    st.integers(1, 12),
)
def test_lcp_array_from_bwt_is_exact_up_to_limit(block, limit):
    symbols = with_terminator(block)
    suffix_starts = suffix_array(symbols)
    suffixes = [block[start:] for start in suffix_starts]
    assert suffixes == sorted(block[start:] for start in range(len(block) + 1))
    expected = [
        min(limit, len(os.path.commonprefix(pair)))
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert bounded_common_prefixes(symbols[suffix_starts - 1], limit).tolist() == [
        0,
        *expected,
    ]


@pytest.mark.side_by_side
def test_tiny_corpus_matches_brute_force(spark, data_dirs):
    expected = brute_force.exact_repeats(
        read_table_rows(data_dirs["tiny"], "documents")
    )
    assert_same_rows(suffix_array_dedup(spark, data_dirs["tiny"]), expected)
    assert any(removed_bytes for _, _, removed_bytes, _, _ in expected)


@pytest.mark.side_by_side
def test_edge_case_documents_and_min_length_boundary_match_brute_force(spark, tmp_path):
    text = random_text("edge", 60)
    boundary_texts = [
        text,
        f"#{text[:99]}#",
        f"%{text[:100]}%",
        text[150:200],
        text[200:250],
        "é" * 51,
    ]
    rows = [
        *edge_case_documents(),
        *(document(doc_id, text) for doc_id, text in enumerate(boundary_texts)),
    ]
    expected = brute_force.exact_repeats(rows)
    assert [
        removed_bytes for _, _, removed_bytes, _, _ in expected[-len(boundary_texts) :]
    ] == [0, 0, 100, 0, 0, 100]
    assert_same_rows(
        suffix_array_dedup(spark, write_table(tmp_path, "documents", rows)), expected
    )


@pytest.mark.side_by_side
@pytest.mark.settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
def test_splitting_anchors_that_exceed_block_size_preserves_result(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        document(doc_id, "".join(rng.choices("aab", k=150))) for doc_id in range(120)
    ]
    result_df = remove_repeats(
        table(spark, tmp_path, "documents", rows), min_length=20, block_bytes=100
    )
    removed_bytes = F.col("n_bytes") - F.length("kept")
    report_df = result_df.select(
        "doc_id", "n_bytes", removed_bytes, F.size("removed"), F.sha2("kept", 256)
    )
    assert_same_rows(report_df, brute_force.exact_repeats(rows, 20))
