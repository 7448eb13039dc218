"""Predefined corpus jobs. Each runs one operator on the full tables in a directory and reports on every document.

Reports contain counts and digests instead of text, which keeps them small and makes runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import importance
from tillwatch.llm.chat_windows import format_conversations
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.exact_repeats import remove_repeats
from tillwatch.llm.expressions import sha256_of_list
from tillwatch.llm.fuzzy_passages import remove_shared_passages
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.personal_data import BASE_KINDS, find_personal_data
from tillwatch.llm.quality_rules import evaluate_quality
from tillwatch.llm.simhash import near_duplicate_groups


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that has already occurred and report removal statistics per document."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and report the position of each chunk."""
    return piece_report(
        pack_documents(read_corpus_table(spark, data_dir, "documents"), capacity=1024)
    )


def piece_report(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Summarize the chunks from ``pack_documents``, replacing their token ids with a checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents, weighted by their similarity to those labelled high quality.

    The sampling fraction is the fraction of high-quality labels. If there are no labels, every document is kept.
    """
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    log_ratios = importance.fit_log_ratios(
        importance.sample_target_documents(documents, labels), documents
    )
    positive_rate = labels.agg(
        F.coalesce(F.avg((F.col("quality") == 1).cast("double")), F.lit(1.0))
    ).first()[0]
    resampled = importance.resample(
        documents, log_ratios, k=round(positive_rate * documents.count())
    )
    return resampled.withColumnRenamed("selected", "kept")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the best match, if any."""
    best_match = F.get("licenses", 0)
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        best_match.license.alias("license"),
        best_match.dice.alias("dice"),
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join(F.sort_array("licenses.license"), ",").alias("licenses"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that are 80% similar to one in an earlier document and report statistics per document."""
    return remove_shared_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.size("passages").cast("long").alias("n_passages"),
        F.sort_array(F.array_distinct(F.array_compact("passages.source_doc_id"))).alias(
            "source_doc_ids"
        ),
        F.array_min("passages.similarity").alias("least_similarity"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the thresholds for its language and source."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.withColumn("failed_rules", F.array_join("failed_rules", ","))


def chat_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as windows of at most 2,048 tokens, with text, token ids and loss masks."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with a benchmark item, and which items match."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha256_of_list(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts for the four base kinds, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        return F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha256_of_list(format_spans(filter_by_kind(*BASE_KINDS))).alias("base_sha256"),
        F.array_join(format_spans("findings"), ",").alias("spans"),
    )


JOBS = (
    suffix_array_dedup,
    sequence_packing,
    importance_resampling,
    license_scan,
    simhash_near_dedup,
    substring_dedup,
    quality_rules,
    chat_training_windows,
    benchmark_decontamination,
    personal_data_scan,
)
