"""File operations and file streaming for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether `path` exists as a file or directory."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a file."""
        return self._system.isFile(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in `directory`, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        # Fetch all entries as a single string to avoid a JVM round trip per entry.
        paths = self._as_sequence(
            self._paths_of(self._system.listStatus(self._path(directory)))
        )
        names = (
            path.rpartition("/")[2] for path in paths.mkString("\0").split("\0") if path
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_content(self, path: str) -> bool:
        """Return whether `path` is a file or a directory with at least one non-hidden entry."""
        return self.is_file(path) or bool(self.children(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        """Create `directory` and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def session_folder(self, parent: str) -> str:
        """Create a directory under `parent` that is deleted when the Spark application exits."""
        session_dir = f"{parent}/marketflow-scratch-{uuid.uuid4().hex}"
        self.make_folder(session_dir)
        self._system.deleteOnExit(self._path(session_dir))
        return session_dir

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a directory under `parent` that is deleted when the context exits."""
        temp_dir = f"{parent}/marketflow-scratch-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    @contextmanager
    def draft_folder(self, directory: str, commit_marker: str) -> Iterator[None]:
        """Create a new `directory` and delete it on exit unless it has a `commit_marker` file."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        try:
            yield
        finally:
            if not self.exists(f"{directory}/{commit_marker}"):
                self._system.delete(self._path(directory), True)

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, failing if `target` already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Encode `text` as UTF-8 and write it atomically with `publish`."""
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)


def stream_files(spark: SparkSession, reader: DataStreamReader, path: str) -> DataFrame:
    """Stream a directory or a single file, which Spark's file source only accepts as a glob."""
    if HadoopFileSystem(spark, path).is_file(path):
        directory, separator, name = path.rpartition("/")
        path = f"{directory}{separator}{{{name}}}"
    # By default, Spark skips late-arriving files whose modification time is over a week old.
    return reader.option("maxFileAge", "36500d").load(path)
