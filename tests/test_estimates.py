import pytest
from pyspark.sql import functions as F

from tests.compare import connect_duckdb
from tillwatch.plans.estimates import (
    approx_amount_quantiles,
    approx_distinct_buyers,
    approx_heavy_users,
)
from tillwatch.sources.tables import read_table

pytestmark = [
    pytest.mark.side_by_side,
    pytest.mark.settings({"spark.sql.files.maxPartitionBytes": "4m"}),
    pytest.mark.parametrize("tables", ["large", "many files", "awkward"]),
]


@pytest.fixture(scope="module")
def folders(shared_session, data_dirs, tmp_path_factory):
    """Extend `data_dirs` with a copy of the large tables split into 24 files each, to exercise sketch merging.

    The copy's order events include 200,000 extra single-order accounts, far more than a sketch can track.
    """
    multi_file_dir = str(tmp_path_factory.mktemp("scattered"))
    for name in ("order_events", "stored_orders"):
        df = read_table(shared_session, data_dirs["large"], name)
        if name == "order_events":
            visitor_id = F.concat_ws("-", "visitor", "seq")
            visitors_df = df.withColumn(
                "visitor", F.explode(F.lit(["a", "b"]))
            ).withColumn("user_id", visitor_id)
            df = df.union(visitors_df.drop("visitor"))
        df.repartition(24).write.parquet(f"{multi_file_dir}/{name}.parquet")
    return data_dirs | {"many files": multi_file_dir}


def run_exact_query(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_approx_buyer_counts_are_within_tolerance_at_every_grain(
    spark, folders, tables
):
    data_dir = folders[tables]
    query = """
        select ['country_day', 'country', 'day', 'all'][grouping(country_code, day) + 1], country_code, day,
            count(distinct user_id), count(*)
        from (select *, ordered_at::date as day from order_events) group by cube (country_code, day)"""
    exact_counts = {row[:3]: row[3:] for row in run_exact_query(data_dir, query)}
    estimates = {
        row[:3]: row[3:] for row in approx_distinct_buyers(spark, data_dir).collect()
    }
    expected = {
        group: (pytest.approx(buyers, rel=0.03, abs=1), orders)
        for group, (buyers, orders) in exact_counts.items()
    }
    assert estimates == expected


def test_approx_quantiles_are_observed_amounts_within_rank_error(
    spark, folders, tables
):
    data_dir = folders[tables]
    query = """
        select country_code, status, list(amount order by amount)
        from stored_orders where isfinite(amount) group by all"""
    sorted_amounts = {row[:2]: row[2] for row in run_exact_query(data_dir, query)}
    estimates = approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.total_orders for row in estimates} == {
        group: len(sorted_amounts[group]) for group in sorted_amounts
    }
    for row in estimates:
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            ranks = (
                rank
                for rank, amount in enumerate(sorted_amounts[row[:2]], 1)
                if amount == estimate
            )
            assert any(
                abs(rank - quantile * row.total_orders) <= 0.001 * row.total_orders + 1
                for rank in ranks
            )


def test_reports_all_heavy_hitters_and_no_low_volume_accounts(spark, folders, tables):
    data_dir = folders[tables]
    exact_counts = dict(
        run_exact_query(
            data_dir, "select user_id, count(*) from order_events group by all"
        )
    )
    total = sum(exact_counts.values())
    estimates = approx_heavy_users(spark, data_dir).collect()
    assert {row.user_id for row in estimates} >= {
        user for user in exact_counts if exact_counts[user] >= 0.005 * total
    }
    for row in estimates:
        assert exact_counts[row.user_id] >= 0.004 * total
        assert (row.estimated_orders, row.all_orders) == (
            pytest.approx(exact_counts[row.user_id], abs=0.001 * total),
            total,
        )
