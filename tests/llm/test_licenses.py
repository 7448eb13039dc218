import re
import textwrap

import pytest

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.brute_force import windows_of
from tests.llm.builders import (
    document,
    edge_case_documents,
    random_text,
    read_table_rows,
    table,
    replace_words,
    write_table,
)
from tillwatch.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.queries import license_scan

pytestmark = pytest.mark.side_by_side


def bigrams(text: str) -> set[tuple]:
    normalized = (
        text.lower()
        .replace("licenc", "licens")
        .replace("https:", "http:")
        .replace("&", " and ")
    )
    return set(windows_of(re.findall(r"[^\W_]+", normalized), 2))


def unpruned_scan(
    text: str, templates: list[tuple[str, set]], threshold: float
) -> list[tuple[str, float]]:
    lines = text.split("\n")
    sentences = [sentence for line in lines for sentence in re.split("[.!?] ", line)]
    best_scores = {}
    for segment in map(
        bigrams, {text, *re.split(r"\n[^\w\n]*\n", text), *lines, *sentences}
    ):
        neg_score, name = min(
            (-2 * len(segment & template) / (len(segment) + len(template)), name)
            for name, template in templates
        )
        if -neg_score >= threshold:
            best_scores[name] = max(best_scores.get(name, 0), -neg_score)
    return sorted(best_scores.items(), key=lambda item: (-item[1], item[0]))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_matches_unpruned_scan(spark, tmp_path, data_dirs, threshold):
    texts = [
        text for _, text, *_ in read_table_rows(data_dirs["tiny"], "documents")[:60]
    ]
    for i, (_, template) in enumerate([*TEMPLATES[::9], *TEMPLATES[-12:]]):
        edited = replace_words(template, range(i % 7, len(template.split()), 9 + i))
        texts += [
            f"{random_text(i, 30)}\n{edited} {random_text(i, i % 6)}",
            template[: len(template) * 3 // 4],
        ]
    documents = table(
        spark, tmp_path, "documents", [document(*row) for row in enumerate(texts)]
    )
    result = scan_licenses(documents, threshold=threshold)
    templates = [(name, bigrams(text)) for name, text in TEMPLATES]
    expected = [unpruned_scan(text, templates, threshold) for text in texts]
    assert [
        list(map(tuple, row.licenses)) for row in sorted(result.collect())
    ] == expected
    assert sum(map(bool, expected)) > 20


def test_detects_multi_paragraph_license_inside_longer_file(spark, tmp_path):
    def get_paragraphs(name: str) -> list[str]:
        return re.split(
            r"\s(?=\d\. |THIS SOFTWARE IS|You may obtain|http://)",
            dict(TEMPLATES)[name],
        )

    def build_source_file(paragraphs: list[str]) -> str:
        header = "\n *\n".join(
            textwrap.indent(textwrap.fill(paragraph, 70), " * ")
            for paragraph in paragraphs
        )
        return f"{random_text(1, 300)}\n\n/*\n{header}\n */\n{random_text(2, 500)}"

    # The files are synthetic and their copyright holder is fictitious.
    bsd2, bsd3, apache = map(
        get_paragraphs, ("BSD-2-Clause", "BSD-3-Clause", "Apache-2.0")
    )
    bsd3_with_holder = [
        paragraph.replace("the copyright holder", "Nobody Ltd") for paragraph in bsd3
    ]
    cases = [
        (bsd2, [("BSD-2-Clause", 1.0)]),
        (
            ["(c) Nobody. All rights reserved.", *bsd3],
            [("BSD-3-Clause", 1.0), (ALL_RIGHTS_RESERVED, 1.0)],
        ),
        (bsd3_with_holder, [("BSD-3-Clause", pytest.approx(0.98, abs=0.01))]),
        ([*bsd3, *apache], [("Apache-2.0", 1.0), ("BSD-3-Clause", 1.0)]),
        (
            [*bsd2, random_text(3, 100), *bsd3],
            [("BSD-2-Clause", 1.0), ("BSD-3-Clause", 1.0)],
        ),
        (
            [bsd2[0], *[bsd2[1]] * 30, *bsd2[2:]],
            [("BSD-2-Clause", pytest.approx(1, abs=0.01))],
        ),
    ]
    rows = [
        document(doc_id, build_source_file(paragraphs))
        for doc_id, (paragraphs, _) in enumerate(cases)
    ]
    result = sorted(scan_licenses(table(spark, tmp_path, "documents", rows)).collect())
    assert [list(map(tuple, row.licenses)) for row in result] == [
        expected for _, expected in cases
    ]


def test_scans_notices_headers_and_edge_case_rows_without_shuffle_or_python_udfs(
    spark, tmp_path
):
    header = textwrap.indent(textwrap.fill(dict(TEMPLATES)["BSD-3-Clause"], 70), " * ")
    cases = [
        (
            f"{random_text(1, 300)}. RELEASED under the MIT licence! {random_text(2, 300)}",
            "MIT",
        ),
        (
            f"/*\n * Copyright 2020 Nobody\n *\n{header}\n */\n{random_text(3, 500)}",
            "BSD-3-Clause",
        ),
        (
            "Licensed under CC BY-NC 4.0.\nAll rights reserved.",
            f"CC-BY-NC-4.0,{ALL_RIGHTS_RESERVED}",
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        (
            "We asked whether the MIT License would be right for a work of all rights",
            "",
        ),
    ]
    rows = [
        *edge_case_documents(),
        *(document(doc_id, text) for doc_id, (text, _) in enumerate(cases)),
    ]
    result = license_scan(spark, write_table(tmp_path, "documents", rows))
    expected = [(row[0], "") for row in edge_case_documents()] + [
        (doc_id, names) for doc_id, (_, names) in enumerate(cases)
    ]
    assert_same_rows(result.select("doc_id", "licenses"), expected)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))
