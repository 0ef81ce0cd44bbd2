"""Small-file I/O through the Hadoop FileSystem API, so it works on any storage Spark can read."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's storage. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by the catalog."""
        return self._fs.makeQualified(self._new_path(self.path)).toString()

    @property
    def sql_literal(self) -> str:
        """The ``uri`` as an escaped SQL string literal."""
        return "'" + self.uri.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        folder = self._resolve(subfolder)
        if not self._fs.exists(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(folder)
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        if self.exists(new_name) or not self._fs.rename(
            *map(self._resolve, (name, new_name))
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def link(self, name: str, target: str) -> bool:
        """Atomically point a symlink at a subfolder. Return False if symlinks are unsupported."""
        if self._fs.getUri().getScheme() != "file":
            return False
        link_path = self._fs.makeQualified(self._resolve(name)).toUri().getPath()
        temp_path = os.path.join(
            os.path.dirname(link_path), f".{uuid.uuid4().hex}.draft"
        )
        try:
            os.symlink(target, temp_path, target_is_directory=True)
        except OSError:
            if os.path.islink(link_path):
                raise
            return False
        os.replace(temp_path, link_path)
        return True

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class ManagedFolder:
    """A folder with a unique random name. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        self._spark = spark

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder or one of its subfolders."""
        if ".." in subfolder.split("/"):
            raise ValueError(f"{subfolder} is not inside {self.path}")
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{subfolder}")
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
