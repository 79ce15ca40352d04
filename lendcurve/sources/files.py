"""Single-file operations on any file system accessible to Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


class HadoopFileSystem:
    """Wrapper for Hadoop FileSystem operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._hadoop_path(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def size(self, pattern: str) -> int | None:
        """Return the total bytes at or under a path or glob pattern, or None if nothing matches."""
        fs, hadoop_path = self._locate(pattern)
        if statuses := fs.globStatus(hadoop_path):
            return sum(
                fs.getContentSummary(status.getPath()).getLength()
                for status in statuses
            )
        return None

    def location(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> str:
        """Create a directory and its parents, and return its fully qualified path."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        return self.location(path)

    def names(self, directory: str, pattern: str) -> list[str]:
        """List the names of directory entries that match a glob pattern."""
        fs, hadoop_path = self._locate(join_path(directory, pattern))
        return [
            status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
        ]

    def count(self, directory: str, pattern: str) -> int:
        """Count the directory entries that match a glob pattern."""
        fs, hadoop_path = self._locate(join_path(directory, pattern))
        return len(fs.globStatus(hadoop_path) or ())

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, if any."""
        fs, hadoop_path = self._locate(join_path(directory, pattern))
        sorted_statuses = fs.globStatus(hadoop_path)
        return (
            sorted_statuses[len(sorted_statuses) - 1].getPath().getName()
            if sorted_statuses
            else None
        )

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, directory: str, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        fs, target_path = self._locate(join_path(directory, name))
        _, temp_path = self._locate(join_path(directory, f"_draft-{uuid.uuid4().hex}"))
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            fs.delete(temp_path, False)
            raise FileExistsError(
                f"{join_path(directory, name)} was written by another job"
            )

    def new_folder(self, parent: str) -> ManagedFolder:
        """Allocate a unique directory path under ``parent``."""
        path = join_path(parent, uuid.uuid4().hex)
        return ManagedFolder(path, *self._locate(path))


class ManagedFolder:
    """A directory allocated by this run, and the only kind that the library deletes."""

    def __init__(self, path: str, fs, hadoop_path) -> None:
        self.path = path
        self._system = fs
        self._located = hadoop_path

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._located, True)
