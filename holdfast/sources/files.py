"""File operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Write options that enable the success marker even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A directory that may not exist yet. All names are relative to its root."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop.Path(self.root).getFileSystem(self._configuration)
        self._claimed: set[str] = set()

    def path(self, name: str = "") -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}" if name else self.root

    def _entry(self, name: str):
        return self._hadoop.Path(self.path(name))

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._entry(name))

    def is_file(self, name: str) -> bool:
        """Return whether the entry is a regular file."""
        return self._files.isFile(self._entry(name))

    def names(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted entries, excluding dotfiles; empty if it is missing."""
        if not self.exists(name):
            return []
        entries = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._entry(name))
        )
        return sorted(entry for entry in entries if not entry.startswith("."))

    def mark(self, name: str) -> None:
        """Create an empty file. Creation is atomic, so it can serve as a commit marker."""
        self._files.create(self._entry(name), True).close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        with closing(self._files.create(self._entry(name), True)) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._entry(name))) as file:
            return file.readAllBytes().decode()

    def copy_file(self, name: str, target: str) -> None:
        """Copy the file ``name`` to ``target``, overwriting any existing file."""
        self._hadoop.FileUtil.copy(
            self._files,
            self._entry(name),
            self._files,
            self._entry(target),
            False,
            True,
            self._configuration,
        )

    def claim(self, prefix: str) -> str:
        """Reserve and return a unique subdirectory name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._claimed.add(name)
        return name

    def release(self, name: str) -> None:
        """Delete a subdirectory only if this instance reserved it with ``claim``."""
        if name in self._claimed:
            self._claimed.remove(name)
            self._files.delete(self._entry(name), True)
