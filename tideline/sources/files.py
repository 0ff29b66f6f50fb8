"""Lightweight metadata operations on any file system Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``root``. Path arguments are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the fully qualified root URI, for libraries that cannot resolve Hadoop's default file system."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.root)).toUri().toASCIIString()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self._fs.exists(self._locate(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether ``name`` is a regular file."""
        return self._fs.isFile(self._locate(name))

    def names(self, directory: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(directory))
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def make_folder(self, name: str = "") -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._locate(name))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target) or not self._fs.rename(
            self._locate(source), self._locate(target)
        ):
            raise OSError(f"cannot rename {self.path(source)} to {self.path(target)}")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Atomically create a small JSON file, so readers never see a partial write."""
        temp_path = posixpath.join(
            posixpath.dirname(name), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._locate(temp_path), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.rename(temp_path, name)

    def new_folder(self, prefix: str) -> OwnFolder:
        """Return a uniquely named directory under ``root``. It is created on first write."""
        return OwnFolder(self, f"{prefix}-{uuid.uuid4().hex}")

    def claim_folder(self, name: str) -> OwnFolder | None:
        """Create ``name`` as a directory owned by this run, or return None if it already exists."""
        if self.exists(name):
            return None
        self.make_folder(name)
        return OwnFolder(self, name)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


class OwnFolder:
    """A directory owned and written by this run. A run only ever deletes directories it owns."""

    def __init__(self, parent: Files, name: str):
        self._parent = parent
        self.name = name
        self.path = parent.path(self.name)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._parent._fs.delete(self._parent._locate(self.name), True)
