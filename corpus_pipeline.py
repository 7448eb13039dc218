"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns. See each stage's operator for how it handles null, empty, very long and duplicate
rows. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.personal_data import redact_personal_data
from tillwatch.llm.quality_rules import keep_good_documents
from tillwatch.llm.queries import piece_report
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.runtime.workspace import (
    new_scratch_path,
    temporary_steps,
    materialize_at,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outliers for their language and source."""
    return keep_good_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, dropping any exact duplicates of it."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their token IDs, into 1,024-token sequences."""
    return piece_report(pack_documents(docs, capacity=1024), "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage's output to shared storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with temporary_steps():
            docs = materialize_at(stage(spark, docs, sf_dir), output_path)
    return docs
