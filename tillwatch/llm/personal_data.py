"""Detect and redact personal data (PII). Each document is processed within its partition, without a shuffle.

Email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers are always
reported. Bank account numbers that pass the mod-97 check, shorter card numbers, local phone numbers, social security
numbers and IPv6 addresses are reported if their score, adjusted for nearby context words, is at least ``min_score``.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import text_or_empty
from tillwatch.llm.kernels.recognizers import RECOGNIZERS, findings, redacted
from tillwatch.llm.steps import limit_batch_size, map_rows

BASE_KINDS = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.always]


def find_personal_data(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Detect personal data in each document.

    Returns one row per input row with ``doc_id`` and its ``findings``, each with ``kind``, ``start``, ``end`` and
    ``score``. Findings are sorted by kind and then by start, and offsets are in code points. Only findings of
    different kinds can overlap.

    Null or empty text has no findings, and long text is never truncated. Rows are processed independently, so IDs
    may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, findings(text, min_score)) for doc_id, text in rows)

    schema = "doc_id long, findings array<struct<kind: string, start: long, end: long, score: double>>"
    return map_rows(
        documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text")),
        scan_partition,
        schema,
    )


def redact_personal_data(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Null text stays null. If an ``n_chars`` column exists, it is adjusted by the change in text length.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and redacted(text, findings(text, min_score))
                for text in texts.to_pylist()
            ],
            texts.type,
        )

    limit_batch_size(documents.sparkSession)
    updates = {"text": redact(F.make_valid_utf8("text"))}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.col("n_chars") + F.zeroifnull(
            F.length(updates["text"]) - F.length("text")
        )
    return documents.withColumns(updates)
