"""Small-file I/O and folder listings through the session's Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A local or remote folder, accessed using the session's Hadoop configuration.

    ``made`` tracks the relative paths of the entries created by this instance.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self.made: set[str] = set()
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the relative path ``name``."""
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size of ``name`` in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._child(name)).getLength()
            if self.has(name)
            else 0
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the alphabetically last entry name matching a glob pattern, or ``None``."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """List the entry names matching a glob pattern, in alphabetical order."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry to the relative path ``new_name``, which must not already exist."""
        self._fs.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"could not rename {self.path}/{name} to {new_name}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Encode ``text`` as UTF-8 and write it with ``create_bytes``."""
        return self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> bool:
        """Create a small file atomically. Return ``False`` if it already exists."""
        if self.has(name):
            return False
        temp_path = self._child(f"_pending-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.rename(temp_path, self._child(name)):
            self.made.add(name)
            return True
        if self.has(name):
            return False
        raise OSError(f"could not create {self.path}/{name}")

    def discard(self, name: str) -> None:
        """Delete an entry created by this instance. Raise ``PermissionError`` for any other."""
        if name not in self.made:
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        self._fs.delete(self._child(name), True)
        self.made.remove(name)

    def new_name(self, prefix: str) -> str:
        """Generate and track a unique name for an entry that the caller will create."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.made.add(name)
        return name

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = self.new_name(prefix)
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"
