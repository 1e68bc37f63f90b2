"""Small-file I/O on any file system configured for Spark: HDFS, an object store or local disk."""

from __future__ import annotations

import json
import uuid
from typing import Any

import yaml
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        )

    def sizes(self) -> dict[str, int]:
        """Return the size of each entry in bytes, keyed by name."""
        entries = (
            self._system.listStatus(self._root)
            if self._system.exists(self._root)
            else ()
        )
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._system.exists(self._as_path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a UTF-8 text file."""
        stream = self._system.open(self._as_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._as_path(self._root, temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this directory. The destination must not exist."""
        target = self._as_path(self._root, new_name)
        if self._system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._as_path(self._root, name), target):
            raise OSError(f"could not move {self.path}/{name} to {new_name}")


class VersionedDocument:
    """A JSON document stored as one numbered file per version. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def _count(self) -> int:
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def save(self, document: dict[str, Any], version: int | None = None) -> None:
        """Save a new version. An explicit ``version`` avoids a directory listing and fails if it already exists."""
        text = json.dumps(document, indent=2, default=str)
        self._folder.write_text(f"{version or self._count() + 1:08d}.json", text)

    def version(self, version: int) -> dict[str, Any] | None:
        """Return the given version (1-based), or None if it does not exist."""
        name = f"{version:08d}.json"
        return (
            json.loads(self._folder.read_text(name)) if self._folder.has(name) else None
        )

    def latest(self) -> dict[str, Any] | None:
        """Return the latest version, or None if nothing has been saved."""
        return self.version(self._count())


def read_yaml(spark: SparkSession, *paths: str) -> dict[str, Any]:
    """Read YAML files and merge their top-level sections, with later files overriding earlier ones."""
    sections: dict[str, Any] = {}
    for path in paths:
        parent, _, name = str(path).rpartition("/")
        folder = Folder(spark, parent or ".")
        if name not in folder.names():
            raise FileNotFoundError(path)
        sections |= yaml.safe_load(folder.read_text(name)) or {}
    return sections
