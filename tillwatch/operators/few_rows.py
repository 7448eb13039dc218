"""Helpers for small DataFrames whose size is bounded by the query, such as a top ten or one row per verdict reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_n_rows(
    df: DataFrame, sort_key: Column, n: int, rank_col: str, ascending: bool = True
) -> DataFrame:
    """Return the top ``n`` rows by ``sort_key``, ranked from 1 in ``rank_col``. Tasks emit only their local top n."""
    top_rows = (
        df.select(sort_key.alias("key"), F.struct("*").alias("row"))
        .orderBy("key", ascending=ascending)
        .limit(n)
    )
    sorted_rows = top_rows.agg(
        F.sort_array(F.collect_list(F.struct("key", "row")), ascending)["row"].alias(
            "rows"
        )
    )
    return sorted_rows.select(F.posexplode("rows")).select(
        "col.*", (F.col("pos") + 1).cast("long").alias(rank_col)
    )


def with_global_aggregate(
    small_df: DataFrame, output_col: str, aggregate: Column
) -> DataFrame:
    """Add ``aggregate``, computed over all rows, as a column without evaluating the input twice."""
    aggregated = small_df.agg(
        F.collect_list(F.struct(*small_df.columns)).alias("rows"),
        aggregate.alias(output_col),
    )
    return aggregated.select(F.inline("rows"), output_col)
