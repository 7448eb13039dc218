"""Directory operations on any file system available to the session: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for directory operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._path)

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def entries(self) -> list[str]:
        """Return the entry names, or an empty list if the directory is missing. Names must not contain commas."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        if not statuses:
            return []
        # Fetch all paths as one string, "{<path>,<path>}", to avoid several Py4J calls per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return (
            listing[1:-1].replace(f"{paths[0].getParent().toString()}/", "").split(",")
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def rename_to(self, target: Folder) -> bool:
        """Rename the directory to ``target`` unless it already exists, and return whether the rename succeeded."""
        return not target.exists() and self._files.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete the directory recursively. Only call this on directories written by the current job."""
        self._files.delete(self._path, True)
