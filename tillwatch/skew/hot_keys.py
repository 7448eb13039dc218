"""Detect and handle hot keys: keys with too many rows for one task, e.g. guest checkout or a reused order id.

Hot keys are detected by sampling. The sample only selects the execution strategy; every row is processed either way.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.runtime.sizes import (
    fits_broadcast,
    input_bytes,
    count_input_rows,
    get_shuffle_partitions,
)
from tillwatch.runtime.workspace import materialize

# A key with at most this many rows is never hot. This session setting does not affect results.
HOT_ROWS_SETTING = "spark.tillwatch.hotGroupRows"
DEFAULT_HOT_ROWS = 200_000

_FILE_BYTES_PER_ROW = 32
_TINY_BYTES = 2 << 20
_SAMPLES_PER_HOT_KEY = 100
_KEYS_PER_TASK = 4
_SALT = "_salt"


def hot_rows(rows: DataFrame) -> int:
    """Return the row count above which a key may be hot, as configured in the DataFrame's session."""
    return int(rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def is_small(rows: DataFrame) -> bool:
    """Return whether the input fits in one task. Also checks the row count, since duplicates compress very well."""
    max_rows = hot_rows(rows)
    return (
        input_bytes(rows) <= max_rows * _FILE_BYTES_PER_ROW
        and count_input_rows(rows) <= max_rows
    )


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to one partition if it is tiny, so grouping and sorting need no shuffle."""
    return rows.coalesce(1) if is_tiny(rows) else rows


def is_tiny(rows: DataFrame) -> bool:
    """Return whether an extra stage would cost more than the work itself, as with most streaming micro-batches."""
    return input_bytes(rows) <= _TINY_BYTES and is_small(rows)


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless it is small, so hot key detection does not recompute it."""
    return rows if is_small(rows) else materialize(rows)


class HotKeys:
    """The hot values of ``keys`` in ``rows``, detected on first use and cached."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        self.key_hash = F.xxhash64(F.lit(0), *keys)

    @cached_property
    def sizes(self) -> dict[int, float]:
        """Estimated row counts by ``key_hash``, for keys that exceed a quarter of an average task's rows."""
        if is_small(self._rows):
            return {}
        threshold = hot_rows(self._rows)
        max_keys = _KEYS_PER_TASK * get_shuffle_partitions(self._rows)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        metrics = Observation()
        sample_df = (
            self._rows.select(*self._keys)
            .sample(fraction, seed=0)
            .observe(metrics, F.count("*").alias("rows"))
        )
        counts_df = (
            sample_df.groupBy(self.key_hash)
            .count()
            .where(F.col("count") > threshold * fraction)
        )
        top_keys = counts_df.orderBy(F.desc("count")).limit(max_keys).collect()
        return {
            key: count / fraction
            for key, count in top_keys
            if count * max_keys > metrics.get["rows"]
        }

    @cached_property
    def is_hot(self) -> Column:
        """A boolean column that is true for rows with a hot key."""
        return self.key_hash.isin(list(self.sizes))

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        *,
        spread_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner, left, semi or anti join where ``skewed_df`` is skewed on the keys and ``other_df`` is not.

        Hot key rows are salted across all tasks by ``spread_by``, and their matches are replicated for each salt.
        Adaptive query execution would not split the key if either side were aggregated on it.
        """
        if fits_broadcast(other_df) or not self.sizes:
            return skewed_df.join(other_df, self._keys, how)
        num_salts = F.when(self.is_hot, get_shuffle_partitions(skewed_df)).otherwise(1)
        salted_df = skewed_df.withColumn(_SALT, F.pmod(F.hash(spread_by), num_salts))
        replicated_df = other_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self._keys, _SALT], how).drop(_SALT)


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Detect hot keys and run ``HotKeys.join``. Use when ``skewed_df`` is cheap to sample."""
    return HotKeys(skewed_df, keys).join(
        skewed_df, other_df, spread_by=spread_by, how=how
    )
