"""File and directory operations that the DataFrame API lacks, using Hadoop's FileSystem API."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for a location's Hadoop file system, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def normalize(self, path: str) -> str:
        """Normalize an absolute path on any file system to the format that ``qualify`` returns."""
        return self._path(path).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI for use by other libraries."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths of the files and directories that match a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def names(self, pattern: str) -> list[str]:
        """Return the basename of each path that matches a glob pattern."""
        return [path.rpartition("/")[2] for path in self.paths(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching basename, if any, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        """Move a file or directory unless the target exists, and return whether it succeeded."""
        return not self.exists(target) and self._hadoop.rename(
            self._path(source), self._path(target)
        )

    def remove(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)
        self._hadoop.cancelDeleteOnExit(self._path(path))

    def remove_on_exit(self, path: str) -> None:
        self._hadoop.deleteOnExit(self._path(path))

    def _matches(self, pattern: str) -> Sequence:
        return self._hadoop.globStatus(self._path(pattern)) or []
