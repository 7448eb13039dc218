"""Run SQL reports and persist their results and run metadata."""

import logging
import time
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.runtime.workspace import saved_and_counted
from tillwatch.schemas import DOUBLE, LONG, TEXT, build_schema
from tillwatch.sources.commits import new_commit_label
from tillwatch.sources.logs import AppendLog

REPORT_RUN = build_schema(
    name=TEXT, elapsed_ms=DOUBLE, row_count=LONG, result_path=TEXT
)

logger = logging.getLogger(__name__)


class ReportRun(NamedTuple):
    """Duration, row count and output path of a report run."""

    name: str
    elapsed_ms: float
    row_count: int
    result_path: str


class ReportArchive:
    """Stores report results under one path and logs a ``ReportRun`` for each in ``runs``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.runs = AppendLog(spark, f"{path}/runs", REPORT_RUN)

    def run(self, statements: Mapping[str, str]) -> dict[str, DataFrame]:
        """Run each named statement once, record the runs, and return the materialized results by name."""
        label, results, runs = new_commit_label(), {}, []
        for name, statement in statements.items():
            path = f"{self._path}/results/{label}/{name}"
            start_time = time.perf_counter()
            results[name], row_count = saved_and_counted(
                self._spark.sql(statement), path=path
            )
            runs.append(
                ReportRun(
                    name, 1000 * (time.perf_counter() - start_time), row_count, path
                )
            )
            logger.info("%s", runs[-1])
        timings = self._spark.createDataFrame(
            pa.Table.from_pylist([run._asdict() for run in runs]), REPORT_RUN
        )
        self.runs.append(timings, label)
        return results
