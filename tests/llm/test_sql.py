import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.llm.builders import (
    SCHEMAS,
    edge_case_documents,
    random_text,
    read_table_rows,
    write_table,
)
from tillwatch.llm import queries, queries_sql

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize(
    "job", [queries.quality_rules, queries.benchmark_decontamination]
)
def test_job_matches_reference_sql(spark, tmp_path, data_dirs, job):
    short_documents = [
        row for row in edge_case_documents() if len(row[1] or "") < 10_000
    ]
    extra_rows = {
        "documents": short_documents,
        "benchmark": [(-1, random_text("shared", 4)), (-2, None)],
    }
    with duckdb.connect() as connection:
        for name, rows in extra_rows.items():
            data_dir = write_table(
                tmp_path, name, read_table_rows(data_dirs["sample"], name) + rows
            )
            connection.read_parquet(f"{data_dir}/{name}.parquet/*.parquet").select(
                *SCHEMAS[name]
            ).create_view(name)
        expected = connection.sql(getattr(queries_sql, job.__name__.upper()))
        result = job(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
