"""File utilities that work on any file system supported by Spark."""

import time
from functools import cache

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._location = self._hadoop_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._location).toString()

    def exists(self, entry: str = "") -> bool:
        """Return whether the directory, or the given entry in it, exists."""
        return self._system.exists(self._hadoop_path(f"{self.path}/{entry}"))

    def size(self) -> int:
        """Return the total size of the directory's contents in bytes."""
        return self._system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """List the names of the directory's entries."""
        statuses = self._system.listStatus(self._location) if self.exists() else ()
        if len(statuses) == 0:
            return []
        # Fetching one "{parent/a,parent/b}" string is much faster than a Py4J call per name.
        paths = _java_class(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = _java_class(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._location)

    def move_to(self, path: str) -> None:
        """Rename the directory to `path`, which must not already exist."""
        if not self._system.rename(self._location, self._hadoop_path(path)):
            raise OSError(f"cannot move {self.path} to {path}")

    def date_in_name_order(self) -> None:
        """Set modification times so that a file stream reads the part files in name order."""
        part_files = [name for name in self.names() if name.startswith("part-")]
        start_ms = time.time_ns() // 1_000_000 - len(part_files)
        for mtime_ms, name in enumerate(
            sorted(part_files, key=lambda f: (len(f), f)), start_ms
        ):
            self._system.setTimes(
                self._hadoop_path(f"{self.path}/{name}"), mtime_ms, -1
            )

    def _hadoop_path(self, path: str):
        return _java_class(self._jvm, "org.apache.hadoop.fs.Path")(path)


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)
