"""Sales reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.labels import COUNTRY_NAMES, label
from tillwatch.operators.forecast import daily_sales, forecast_next_week
from tillwatch.operators.revenue import (
    approved,
    best,
    hourly_block_rates,
    with_revenue_rank,
    revenue_by,
    running_revenue,
    status_shares,
    zone_band_totals,
)
from tillwatch.runtime.workspace import new_scratch_path
from tillwatch.sources.order_store import ORDERS_VIEW
from tillwatch.sources.reports import ReportArchive
from tillwatch.sources.tables import read_table

_REVENUE_REPORT = "select {} as group_value, round(sum(amount), 2) as total_revenue from {} group by all"
ANALYST_REPORTS = {
    "by_country": _REVENUE_REPORT.format("country_code", ORDERS_VIEW),
    "by_status": f"select status as group_value, count(*) as total_orders from {ORDERS_VIEW} group by all",
    "by_product": _REVENUE_REPORT.format("product", ORDERS_VIEW),
}


def adhoc_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three analyst reports over orders of every status and record each report's duration."""
    read_table(spark, data_dir, "stored_orders").createOrReplaceTempView(ORDERS_VIEW)
    reports = ReportArchive(spark, new_scratch_path(spark, "reports")).run(
        ANALYST_REPORTS
    )
    results = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.select(F.lit(name).alias("report"), "*") for name, df in reports.items()),
    )
    rank = F.when(F.col("report") != "by_status", F.col("revenue_rank"))
    return with_revenue_rank(results, "group_value", within=["report"]).withColumn(
        "revenue_rank", rank
    )


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by approved revenue and add their display names."""
    totals = revenue_by(
        approved(read_table(spark, data_dir, "stored_orders")), "country_code"
    )
    country_label = label(F.col("country_code"), COUNTRY_NAMES).alias("country_label")
    return with_revenue_rank(totals, "country_code").select(
        "country_code", country_label, "total_revenue", "revenue_rank"
    )


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by approved revenue."""
    totals = revenue_by(
        approved(read_table(spark, data_dir, "stored_orders")), "product"
    )
    return with_revenue_rank(totals, "product").select(
        "product", "total_revenue", "revenue_rank"
    )


def top_five_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by approved revenue."""
    totals = revenue_by(
        approved(read_table(spark, data_dir, "stored_orders")), "product"
    )
    return best(totals, "product", 5).select("revenue_rank", "product", "total_revenue")


def top_products_per_country(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top ``top_n`` products per country by approved revenue."""
    totals = revenue_by(
        approved(read_table(spark, data_dir, "stored_orders")),
        "country_code",
        "product",
    )
    top_products = best(totals, "product", top_n, within=["country_code"])
    return top_products.select(
        "country_code", "revenue_rank", "product", "total_orders", "total_revenue"
    )


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of orders for each status."""
    return status_shares(read_table(spark, data_dir, "stored_orders"))


def zone_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by sales zone and price band."""
    return zone_band_totals(read_table(spark, data_dir, "stored_orders"))


def daily_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily approved revenue and its running total per country."""
    return running_revenue(read_table(spark, data_dir, "stored_orders"))


def block_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly order block rate per country."""
    return hourly_block_rates(read_table(spark, data_dir, "stored_orders"))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily order amounts per country for the week after the order history ends."""
    return forecast_next_week(daily_sales(read_table(spark, data_dir, "order_events")))
