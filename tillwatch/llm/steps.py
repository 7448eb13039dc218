"""Corpus job helpers: checkpoints that survive executor loss, and Python maps over size-bounded Arrow batches."""

import functools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.runtime.workspace import (
    new_scratch_path,
    materialize,
    temporary_steps,
    materialize_at,
)
from tillwatch.session import default_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_OUTPUT_ROWS = 256


def step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def as_step(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and then delete its intermediate tables."""

    @functools.wraps(compute)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        output_path = new_scratch_path(df.sparkSession, "step")
        with default_settings(
            df.sparkSession, _SHUFFLE_CLEANUP_CONF
        ), temporary_steps():
            return materialize_at(compute(df, *args, **kwargs), output_path)

    return wrapper


def limit_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless it is already configured. Spark's default suits short rows, not documents."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield tuples that match ``schema``."""
    limit_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, bytes_read = [], 0

        def track_bytes(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal bytes_read
            bytes_read += batch.nbytes
            return batch

        for row in func(map(track_bytes, batches)):
            buffer.append(row)
            if len(buffer) == _OUTPUT_ROWS or bytes_read >= _BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, bytes_read = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but pass rows to ``func`` as tuples, with array columns as NumPy arrays."""
    return map_batches(
        df,
        lambda batches: func(
            row for batch in batches for row in _batch_to_tuples(batch)
        ),
        schema,
    )


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], limit: int
) -> Iterator[list]:
    """Group ``items`` into batches, yielding each as soon as its total size reaches ``limit``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += size_fn(item)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def _batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    def convert_column(column: pa.Array) -> Iterable:
        return (
            column.to_numpy(zero_copy_only=False)
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )

    return zip(*map(convert_column, batch.columns))
