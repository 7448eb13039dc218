"""Estimate a DataFrame's size without executing it. Estimates only affect the choice of plan, never the results."""

from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Above this many files, a count job is faster than reading the Parquet footers sequentially.
_MAX_FOOTER_READS = 16


def input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the input files of ``df``. Inputs of unknown size are treated as very large."""
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in _get_plan_leaves(df))


def count_input_rows(df: DataFrame) -> int:
    """Count the input rows of ``df``, using Parquet metadata where possible. Intended for small inputs."""
    return sum(_count_leaf_rows(df.sparkSession, leaf) for leaf in _get_plan_leaves(df))


def _count_leaf_rows(spark: SparkSession, leaf: JavaObject) -> int:
    if leaf.nodeName() == "LocalRelation":
        return leaf.data().size()
    source_df = DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, leaf
        ),
        spark,
    )
    files = source_df.inputFiles()
    is_parquet = leaf.nodeName() == "LogicalRelation" and all(
        file.endswith(".parquet") for file in files
    )
    if is_parquet and len(files) <= _MAX_FOOTER_READS:
        return sum(_read_parquet_row_count(spark.sparkContext, file) for file in files)
    return source_df.count()


@lru_cache(maxsize=4096)
def _read_parquet_row_count(context: SparkContext, file: str) -> int:
    jvm = context._jvm
    hadoop_conf = context._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.parquet
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    input_file = parquet.hadoop.util.HadoopInputFile.fromPath(path, hadoop_conf)
    reader = parquet.hadoop.ParquetFileReader.open(
        input_file, parquet.HadoopReadOptions.builder(hadoop_conf).build()
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def _get_plan_leaves(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, so that a join will not shuffle."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))
