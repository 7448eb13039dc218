# Every address and number in this file is either synthetic or a published example value.
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    document,
    edge_case_documents,
    read_table_rows,
    table,
    write_table,
)
from tillwatch.llm.kernels.recognizers import findings, redacted
from tillwatch.llm.personal_data import BASE_KINDS, redact_personal_data
from tillwatch.llm.queries import personal_data_scan

PII_FRAGMENTS = [
    *"a@.+- (_%é09\U0001f600٣",
    "b.c",
    "@x.org",
    "10.0.",
    "255",
    "256",
    "4111 1111 ",
    "1111 1111",
    "+1 555",
]


@settings(deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_base_findings_match_baseline_patterns(text):
    spans = [
        finding[:3] for finding in findings(text, 0.5) if finding.kind in BASE_KINDS
    ]
    assert spans == brute_force.baseline_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.org+c@d.org", "[EMAIL][EMAIL]"),
        ("pay 4111-1111-1111-1111 now", "pay [CARD] now"),
        ("pay 4111-1111-1111-1112 now", None),
        ("version 010.2.3.4 or 1.2.3.256", "version [IP] or 1.2.3.256"),
        ("me@192.0.2.1", "[EMAIL]"),
        ("to GB82 WEST 1234 5698 7654 32 please", "to [IBAN] please"),
        ("to DE89370400440532013000.", "to [IBAN]."),
        ("to DE88370400440532013000.", None),
        ("Amex 3782 822463 10005", "Amex [SHORT_CARD]"),
        ("counted 3782 822463 10005", None),
        ("call (202) 555-0143", "call [LOCAL_PHONE]"),
        ("part 202-555-0143", None),
        ("call +1 (202) 555-0143", "call [PHONE]"),
        ("SSN: 078-05-1120", "SSN: [SSN]"),
        ("SSN: 000-05-1120", None),
        ("from 2001:db8::1 at 12:30:45", "from [IPV6] at 12:30:45"),
        ("serial 2001:db8::1", None),
    ],
)
def test_redaction_depends_on_checksums_and_context(text, expected):
    assert redacted(text, findings(text, 0.5)) == (expected or text)


def test_context_words_adjust_confidence_score():
    scores = [
        findings(f"{word} 192.0.2.1", 0.5)[0].score
        for word in ("version", "just", "host")
    ]
    assert scores == [0.25, 0.6, 0.95]


@pytest.mark.parametrize("run", ["a", "7", "7 ", "1.", "a@", "+1(", "AB12 ", "abcd:"])
def test_scans_long_repetitive_input_in_linear_time(run):
    start_time = time.thread_time()
    findings(f"{run * 100_000} @ 0.0.0.{'0' * 5_000}", 0.5)
    assert time.thread_time() - start_time < 5


@pytest.mark.side_by_side
def test_sample_corpus_and_edge_case_rows_match_brute_force(spark, tmp_path, data_dirs):
    rows = [*read_table_rows(data_dirs["sample"], "documents"), *edge_case_documents()]
    expected = []
    for doc_id, text, *_ in rows:
        spans = brute_force.baseline_pii_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (doc_id, *counts, brute_force.sha256(serialized_spans), serialized_spans)
        )
    assert_same_rows(
        personal_data_scan(spark, write_table(tmp_path, "documents", rows)), expected
    )


@pytest.mark.side_by_side
def test_redaction_changes_only_pii_spans_and_text_length(spark, tmp_path):
    rows = [
        *edge_case_documents(),
        document(1, "\U0001f600 write to someone@example.com today"),
    ]
    expected = [
        *edge_case_documents(),
        document(1, "\U0001f600 write to [EMAIL] today"),
    ]
    result = redact_personal_data(table(spark, tmp_path, "documents", rows))
    assert_same_rows(result, [(*row, *CONFLICTING_COLUMNS) for row in expected])
