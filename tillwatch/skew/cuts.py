"""Boundaries that divide ordered groups into slices of about equal size.

They are taken from a sample and become constants of the plan, so a row falls into the same slice in
every pass and every retry. Any boundaries give right results; the sample only makes slices even.
"""

import json
import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from tillwatch.runtime.sizes import get_shuffle_partitions

_SLICES_PER_TASK = 8
_ROWS_PER_SLICE = 2_000_000
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16
# A group's band on the number line is its hash without this many bits, which leaves a double room for the order.
_BAND_SHIFT = 40
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class RangeBoundaries:
    """Cuts through some ``size`` rows that are sorted by the hash ``group`` and then by ``order``."""

    def __init__(
        self, rows: DataFrame, group: Column, order: Sequence[str], size: float
    ):
        is_number = isinstance(
            rows.schema[order[0]].dataType, NumericType | TimestampType
        )
        self._position = F.struct(group, *order)
        self._band = F.shiftright(group, _BAND_SHIFT)
        self._number = (F.col(order[0]) if is_number else F.lit(None)).cast("double")

        cut = F.struct(
            self._position.alias("position"),
            self._band.alias("band"),
            self._number.alias("number"),
        )
        cuts = _sample_boundaries(rows, cut, size).select(
            "cuts.position", "cuts.band", "cuts.number"
        )
        text, self._bands, self._numbers = cuts.withColumn(
            "position", F.to_json("position", _MICROSECOND_TIMESTAMP_OPTIONS)
        ).first()
        self._positions = F.from_json(
            F.lit(text),
            cuts.schema["position"].dataType,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        self.count = len(self._bands)
        self.have_ties = any(
            left == right for left, right in pairwise(json.loads(text))
        )

    def count_passed(self, rows: DataFrame, name: str) -> DataFrame:
        """Add ``name``: how many cuts a row has passed. It never falls along a group's order."""
        return self._by_number(rows.drop(name), name) or rows.withColumn(
            name, self._by_position()
        )

    def _by_number(self, rows: DataFrame, name: str) -> DataFrame | None:
        """The quick way, if the first order column is a number or a time that tells all cuts apart."""
        if (
            None in self._numbers
            or len(set(self._numbers)) < 2
            or not all(map(math.isfinite, self._numbers))
        ):
            return None
        low, high = min(self._numbers), max(self._numbers)

        def on_line(band, number):
            return band + (number - low) / (high - low) / 2

        splits = sorted(set(map(on_line, self._bands, self._numbers)))
        if len(splits) < self.count:
            return None
        # A null takes the lower bound and a NaN the upper one, which is where they sort.
        bounded = F.least(
            F.greatest(self._number, F.lit(low - (high - low) / 2)), F.lit(high)
        )
        buckets = Bucketizer(
            splits=[-math.inf, *splits, math.inf], inputCol="_on_line", outputCol=name
        )
        numbered = buckets.transform(
            rows.withColumn("_on_line", on_line(self._band, bounded))
        )
        return numbered.withColumn(name, F.col(name).cast("int")).drop("_on_line")

    def _by_position(self) -> Column:
        """A binary search that compares all order columns, of any type."""

        def advance(passed: Column, stride: Column) -> Column:
            is_past = F.get(self._positions, passed + stride - 1) <= self._position
            return F.when(is_past, passed + stride).otherwise(passed)

        strides = [2**power for power in range(self.count.bit_length(), -1, -1)]
        return F.aggregate(F.lit(strides), F.lit(0), advance)


def _sample_boundaries(rows: DataFrame, value: Column, size: float) -> DataFrame:
    """One row with the sorted array ``cuts``: evenly spaced values from a sample of bounded size."""
    slices = min(
        max(_SLICES_PER_TASK * get_shuffle_partitions(rows), size / _ROWS_PER_SLICE),
        _MAX_SLICES,
    )
    wanted = math.ceil(min(size, slices * _SAMPLES_PER_SLICE))
    sample = (
        rows.sample(min(1.0, wanted / size), seed=0)
        .select(value.alias("value"))
        .limit(4 * wanted)
    )
    step = math.ceil(wanted / slices)
    cuts = F.filter(
        F.sort_array(F.collect_list("value")), lambda _, index: index % step == step - 1
    )
    return sample.agg(cuts.alias("cuts"))
