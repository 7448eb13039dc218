"""Helpers for reading corpus tables and building document keys.

A document is identified by ``DOC_KEY``: its ``doc_id`` and a hash of its text. Rows that match on both are the
same document and each get the same result, while rows that only share an id are different documents. The key also
defines the corpus sort order, with null ids last.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY = ["id", "text_hash"]
NULL_ID_SENTINEL = 2**63 - 1

# Operators nest the caller's columns in this struct to avoid name collisions with intermediate columns.
ROW_COLUMN = "row"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def key_columns() -> list[Column]:
    """Derive the ``DOC_KEY`` columns from ``doc_id`` and ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``DOC_KEY`` columns, and ``text`` as UTF-8 bytes."""
    return documents.select("doc_id", *key_columns(), text_bytes().alias("text"))


def pack_row() -> Column:
    """Pack all columns into a struct named ``ROW_COLUMN``."""
    return F.struct("*").alias(ROW_COLUMN)


def unpack_rows(df: DataFrame) -> DataFrame:
    """Restore the columns packed by ``pack_row``."""
    return df.select(f"{ROW_COLUMN}.*")
