"""Array expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if ``body`` references it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    values: Column, width: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``width`` elements. Returns an empty array if ``values`` is shorter."""

    def map_windows(array: Column) -> Column:
        starts = F.when(
            F.size(array) >= width, F.sequence(F.lit(1), F.size(array) - width + 1)
        ).otherwise(F.array())
        return F.transform(starts, lambda start: func(F.slice(array, start, width)))

    return let(values, map_windows)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of the regex ``pattern`` in ``text``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def sha256_of_list(texts: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of ``texts`` joined by commas."""
    return F.sha2(F.array_join(texts, ","), 256)
