"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.runtime.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_created_folders: ContextVar[list[Folder] | None] = ContextVar(
    "folders_made", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, or else the context's checkpoint folder.

    Only a local session may have neither; it then gets a temporary folder, which goes when the process ends.
    """
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if context.master.split("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tillwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under this application's directory in shared storage."""
    path = f"{shared_folder(spark)}/tillwatch-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
    if (folders := _created_folders.get()) is not None:
        folders.append(Folder(spark, path))
    return path


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete only the scratch directories created inside the ``with`` block."""
    folders: list[Folder] = []
    token = _created_folders.set(folders)
    try:
        yield
    finally:
        _created_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to the new directory ``path`` and read it back with accurate size statistics."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so it is computed once and survives executor loss."""
    return materialize_at(rows, new_scratch_path(rows.sparkSession, "step"))


def saved_and_counted(
    rows: DataFrame, where: Column | bool = True, path: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows``, at ``path`` if given, and count the rows matching ``where`` during the write."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count_if(F.lit(where)).alias("rows"))
    return (
        materialize_at(observed_df, path) if path else materialize(observed_df)
    ), observation.get["rows"]
