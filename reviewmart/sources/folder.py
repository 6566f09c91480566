"""Hadoop FileSystem wrappers for the few operations that the DataFrame API does not provide."""

from __future__ import annotations

from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Directory listing and small-file I/O using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        folder_path = self._hadoop_path(str(path))
        self._files = folder_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._files.makeQualified(folder_path).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of ``name`` in this folder."""
        return f"{self.uri}/{name}"

    def url(self, name: str) -> str:
        """Return :meth:`path` percent-encoded, for the few Spark APIs that take a URL."""
        return self._hadoop_path(self.path(name)).toUri().toString()

    def resolved(self) -> Folder:
        """Resolve this folder through any mount table. Missing paths and glob patterns are returned unchanged."""
        path = self._hadoop_path(self.uri)
        return (
            Folder(self.spark, self._files.resolvePath(path).toString())
            if self._files.exists(path)
            else self
        )

    def has(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._hadoop_path(self.path(name)))

    def names_in(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._hadoop_path(self.path(subfolder)))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._hadoop_path(self.path(name)))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._hadoop_path(self.path(name))
        temp_path = self._hadoop_path(self.path(f"{name}.{uuid4().hex}.draft"))
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(self.path(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._files.getContentSummary(
            self._hadoop_path(self.path(name))
        ).getLength()

    def address_of(self, url: str) -> str:
        """Normalize a file URL reported by Spark to the format of :attr:`uri`."""
        return self._hadoop_path(unquote(url)).toString()

    def holds_input_of(self, df: DataFrame) -> bool:
        """Return whether any input file of ``df`` is under this folder."""
        folder_url = (
            self._hadoop_path(self.uri).toUri().toString().replace(":///", ":/")
        )
        input_files = (file.replace(":///", ":/") for file in df.inputFiles())
        return any(
            f"{file}/".startswith(f"{folder_url.rstrip('/')}/") for file in input_files
        )


class ManagedFolder(Folder):
    """A new, uniquely named folder under ``parent``. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._files.delete(self._hadoop_path(self.uri), True)
