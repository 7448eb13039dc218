"""Pytest marks that force small test tables through the code paths intended for large datasets."""

import pytest

from tillwatch.skew.hot_keys import HOT_ROWS_SETTING

sliced = pytest.mark.settings({HOT_ROWS_SETTING: 3})
shuffled = pytest.mark.settings({"spark.sql.autoBroadcastJoinThreshold": -1})
no_partition_coalescing = pytest.mark.settings(
    {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
)
small_arrow_batches = pytest.mark.settings(
    {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
)
non_utc_timezone = pytest.mark.settings(
    {"spark.sql.session.timeZone": "America/St_Johns"}
)

parametrize_slicing = pytest.mark.parametrize(
    "route", ["whole", pytest.param("sliced", marks=sliced)]
)
parametrize_join_strategy = pytest.mark.parametrize(
    "join", ["broadcast", pytest.param("shuffled", marks=shuffled)]
)
