"""Builders for small test corpora. All text and PII is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}

# Added to every table to catch name collisions with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id text_hash row group count kept n_words words hashes start place runs anchor fingerprint first copy "
    "component_id findings licenses position chapter system width noise ids sequence_id usual _slice _salt"
).split()


def random_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` random words of two to eight letters. Deterministic for a given ``seed``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int]) -> str:
    """Replace the words at ``positions`` in ``text`` with placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"changed{'x' * (position % 5)}"
    return " ".join(words)


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    """Build a row for the documents table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long text, duplicate rows and IDs, and special characters."""
    shared_text = random_text("shared", 70)
    long_text = random_text("long", 60_000)
    return [
        document(900, None),
        document(901, ""),
        document(902, " \t\r\n\x0b\x0c "),
        document(903, "one"),
        document(904, random_text(904, 40), lang=None),
        document(905, random_text(905, 40), source=None),
        (None, None, None, None, None),
        document(None, f"{random_text('no id', 30)} {shared_text}"),
        document(None, random_text("no id either", 30)),
        *[document(906, f"{shared_text}\n{random_text(906, 30)}")] * 3,
        document(907, random_text("same id", 30)),
        document(907, random_text("same id, other text", 30)),
        document(
            -908,
            f"ÉCOLE École İ ΟΔΟΣ no break \x1c \x85 \U0001f600 漢字 \x00 {random_text(908, 30)}",
        ),
        document(909, long_text),
        document(910, f"{random_text(910, 20)} {long_text[-600:]}"),
        document(911, "a" * 5_000),
        document(912, "tick tock " * 300),
    ]


def write_table(
    data_dir: Path, name: str, rows: Sequence[tuple], n_files: int = 3
) -> str:
    """Write table ``name`` as Parquet with ``CONFLICTING_COLUMNS`` appended, and return the data directory."""
    columns = SCHEMAS[name] | dict.fromkeys(CONFLICTING_COLUMNS, "string")
    records = [
        dict(zip(columns, (*row, *CONFLICTING_COLUMNS), strict=True)) for row in rows
    ]
    (data_dir / f"{name}.parquet").mkdir(parents=True)
    for part in range(n_files):
        table = pa.Table.from_pylist(records[part::n_files], pa.schema(columns.items()))
        pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def table(
    spark: SparkSession, data_dir: Path, name: str, rows: Sequence[tuple]
) -> DataFrame:
    """Write ``rows`` to the Parquet table ``name`` and read it back as a DataFrame."""
    return spark.read.parquet(f"{write_table(data_dir, name, rows)}/{name}.parquet")


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a table from ``data_dir`` as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]
