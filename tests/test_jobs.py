"""Compare each built-in job with its reference SQL on typical, edge-case and empty tables."""

import importlib
import importlib.util
import inspect
import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.builders import generate_edge_case_tables, write_in_parts
from tests.compare import assert_matches_sql, get_physical_plan
from tests.routes import non_utc_timezone, shuffled, sliced, small_arrow_batches
from tillwatch.catalog import all_jobs
from tillwatch.skew.hot_keys import HOT_ROWS_SETTING

pytestmark = pytest.mark.side_by_side

JOBS = all_jobs()
LARGE_SCALE_CASE = pytest.param(
    "awkward",
    id="as if huge",
    marks=[sliced, shuffled, small_arrow_batches, non_utc_timezone],
)


def get_reference_sql(name):
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not get_reference_sql(name)]
STREAMING_JOBS = [
    name for name in JOBS if "max_files" in inspect.signature(JOBS[name]).parameters
]


@pytest.fixture(scope="module", autouse=True)
def inspected_writes():
    """Check write plans on large-scale code paths, since a job's final plan may only scan its own output."""
    original_write = DataFrame.write.fget

    def inspect_and_write(df):
        if df.sparkSession.conf.get(HOT_ROWS_SETTING, None):
            assert_scalable(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(inspect_and_write))
        yield


def assert_scalable(df):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(df),
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", LARGE_SCALE_CASE, "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dirs, name, tables):
    result_df = JOBS[name](spark, data_dirs[tables])
    assert_scalable(result_df)
    assert_matches_sql(result_df, get_reference_sql(name), data_dirs[tables])


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_job_matches_reference_sql_with_one_file_per_trigger(
    spark, tmp_path, name
):
    data_dir = write_in_parts(tmp_path, 4, **generate_edge_case_tables(seed=8))
    assert_matches_sql(
        JOBS[name](spark, data_dir, max_files=1), get_reference_sql(name), data_dir
    )


def test_only_allowlisted_jobs_lack_reference_sql():
    assert sorted(JOBS_WITHOUT_SQL) == [
        "approx_amount_quantiles",
        "approx_distinct_buyers",
        "approx_heavy_users",
        "buyer_segments",
        "dashboard_panel_documents",
        "fraud_score_model",
        "fraud_score_quality",
        "order_anomaly_scores",
        "order_message_publish",
        "order_store_bucket_balance",
        "order_store_setup",
    ]


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_reference_sql_handle_empty_tables(spark, data_dirs, name):
    assert JOBS[name](spark, data_dirs["empty"]).count() == (
        1 if name == "fraud_score_quality" else 0
    )
