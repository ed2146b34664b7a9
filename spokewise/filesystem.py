"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` if it already exists."""
        temp_file = HadoopPath(
            self._spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def new_folder(self, prefix: str) -> OwnedDirectory:
        """Return a unique subdirectory path without creating it."""
        return OwnedDirectory(self._spark, f"{self.path}/{prefix}-{uuid4().hex}")


class OwnedDirectory(HadoopPath):
    """A directory with a unique name generated by this process. Only these directories can be deleted."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
