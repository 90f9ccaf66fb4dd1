"""Lightweight metadata operations on Spark's configured Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or the local disk. Names are paths relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.own_names: set[str] = set()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._path_class(self.path_of(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_mounted(self) -> bool:
        """Return whether the folder is on an OS-mounted file system, such as a local or network disk."""
        return self._fs.getUri().getScheme() == "file"

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path_class(self.path)).getLength()

    def names_in(self, name: str = "") -> list[str]:
        """List the folder or a subfolder in sorted order, excluding Spark's hidden and marker files."""
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        parent, _, basename = name.rpartition("/")
        temp_name = f"{parent}/.{basename}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a path, raising ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path_of(new_name))
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(
                f"could not rename {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._at(name), epoch_millis, -1)

    def modified(self, name: str) -> int:
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def new_name(self, parent: str) -> str:
        """Generate a unique output folder name under ``parent`` and track it as owned by this instance."""
        name = f"{parent}/{uuid.uuid4().hex[:16]}"
        self.own_names.add(name)
        return name

    def remove_own(self, name: str) -> None:
        """Delete a folder whose name this instance generated. Raise ``KeyError`` for any other name."""
        self.own_names.remove(name)
        self._fs.delete(self._at(name), True)
