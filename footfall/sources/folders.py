"""Hadoop file system operations that Spark's writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from footfall.session import new_folder_path


def new_temp_name() -> str:
    """Generate a unique hidden name for staging a file or directory until it is published."""
    return f"_draft-{uuid.uuid4().hex}"


class Folder:
    """A directory on any Hadoop file system, resolved from ``path``. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, relative_path: str):
        return self._path_class(f"{self.path}/{relative_path}")

    def uri(self) -> str:
        """Return the directory's fully qualified, percent-encoded URI."""
        return (
            self._file_system.makeQualified(self._path_class(self.path))
            .toUri()
            .toString()
        )

    def make(self, relative_path: str = "") -> None:
        """Create this directory or a subdirectory if it does not exist."""
        self._file_system.mkdirs(self._at(relative_path))

    def exists(self, relative_path: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._at(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._at(relative_path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a Hadoop glob, including hidden ones."""
        return [
            status.getPath().toString()
            for status in self._file_system.globStatus(self._at(pattern)) or []
        ]

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        parent = relative_path.rpartition("/")[0]
        temp_path = f"{parent}/{new_temp_name()}"
        stream = self._file_system.create(self._at(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(temp_path, relative_path)

    def publish(self, temp_path: str, relative_path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        if self.exists(relative_path) or not self._file_system.rename(
            self._at(temp_path), self._at(relative_path)
        ):
            raise FileExistsError(
                f"Could not publish {self.path}/{relative_path}; is another job writing there?"
            )


class ManagedFolder(Folder):
    """A directory created by the current run under the shared directory. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, new_folder_path(spark, prefix))
        self.make()

    def remove(self, relative_path: str) -> None:
        """Recursively delete a path that the current run wrote inside this directory."""
        if {"", ".", ".."} & set(relative_path.split("/")):
            raise ValueError(
                f"{relative_path!r} does not name something inside {self.path}."
            )
        self._file_system.delete(self._at(relative_path), True)
