"""Atomic commits for Spark output folders.

Output is written to a hidden staging folder and then renamed into place, so readers never see partial
output from a failed job. This requires atomic folder renames (HDFS, POSIX, or an object store with
a hierarchical namespace) and a single writer per path.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrameWriter, SparkSession

from tillwatch.runtime.folders import Folder
from tillwatch.sources.sharding import ShardedWriter

COMMIT = "commit"


class Commits:
    """The ``commit=<name>`` folders under one path. Spark exposes the name as the ``commit`` partition column."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._root = Folder(spark, path)
        self._made_here: dict[str, Folder] = {}

    def folder(self, name: str) -> str:
        """Return the path of the named commit."""
        return f"{self.path}/{COMMIT}={name}"

    def prepare(self) -> None:
        """Create the root folder if it does not exist."""
        self._root.make()

    def has(self, name: str) -> bool:
        """Return whether the named commit exists."""
        return Folder(self._spark, self.folder(name)).exists()

    def size(self, name: str) -> int:
        """Return the size of the named commit in bytes."""
        return Folder(self._spark, self.folder(name)).size()

    def names(self) -> list[str]:
        """Return all commit names, sorted."""
        return sorted(
            entry.partition("=")[2]
            for entry in self._root.entries()
            if entry.startswith(f"{COMMIT}=")
        )

    def add(self, name: str, writer: DataFrameWriter | ShardedWriter) -> None:
        """Run ``writer`` and commit its output as ``name``. The commit is atomic, so it needs no success marker."""
        staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
        staging = Folder(self._spark, staging_path)
        target = Folder(self._spark, self.folder(name))
        try:
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).save(staging_path)
            if not staging.rename_to(target):
                raise OSError(
                    f"Could not commit {self.folder(name)}; is another writer running?"
                )
        except Exception:
            staging.remove()
            raise
        self._made_here[name] = target

    def add_empty(self, name: str) -> None:
        """Add an empty commit without running a Spark job."""
        Folder(self._spark, self.folder(name)).make()

    def next_name(self, label: str) -> str:
        """Return a numbered commit name that sorts after all existing ones."""
        existing_names = self.names()
        return numbered(
            number_of(existing_names[-1]) + 1 if existing_names else 0, label
        )

    def discard(self, names: Iterable[str]) -> None:
        """Delete the named commits, skipping any that this instance did not write."""
        for name in self._made_here.keys() & names:
            self._made_here.pop(name).remove()


def numbered(number: int, label: str) -> str:
    """Format a ``<number>-<label>`` name, for commits whose order matters."""
    return f"{number:012d}-{label}"


def number_of(name: str) -> int:
    """Parse the sequence number from a numbered commit name."""
    return int(name.partition("-")[0])


def label_of(name: str) -> str:
    """Parse the label from a numbered commit name."""
    return name.partition("-")[2]


def new_commit_label() -> str:
    """Generate a unique label for a write that is not a retry."""
    return f"write-{uuid.uuid4().hex}"
