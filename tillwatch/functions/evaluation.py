"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so the optimizer does not inline it into every downstream filter that references it."""
    return F.explode_outer(F.array(expr))
