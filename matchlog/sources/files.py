"""File utilities for any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Parquet codec for stored tables and raw JSON; compresses them far better than Spark's default.
HIGH_COMPRESSION_CODEC = "zstd"

_THIS_RUN = uuid.uuid4().hex


def generate_owned_name() -> str:
    """Generate a unique name that ``Folder.remove_own`` recognizes as owned by this process."""
    return _THIS_RUN + uuid.uuid4().hex[:16]


class Folder:
    """A directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        # Fully qualify the path: the SQL catalog resolves relative paths against its own directory.
        self.path: str = self._fs.makeQualified(location).toString().rstrip("/")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        location = self._at(subdir)
        if not self._fs.exists(location):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(location)
        )

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        return [
            name
            for name in self.names()
            if self._fs.getFileStatus(self._at(name)).isDirectory()
        ]

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file, or return an empty string if it does not exist."""
        if not self.has(name):
            return ""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small file. Concurrent readers may see a partial write."""
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically; fail if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def rename(self, old: str, new: str) -> None:
        """Rename a file or directory; fail if the destination exists."""
        if self.has(new) or not self._fs.rename(self._at(old), self._at(new)):
            raise FileExistsError(f"{self.path}/{new} was written by someone else")

    def remove_own(self, path: str) -> bool:
        """Delete a subdirectory if this process owns it, and return whether it was deleted.

        An owned path contains a name that this process got from ``generate_owned_name``.
        """
        subpath = path.removeprefix(f"{self.path}/")
        return (
            subpath != path
            and _THIS_RUN in subpath
            and self._fs.delete(self._at(subpath), True)
        )


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/matchlog-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._at(""))
        self._fs.deleteOnExit(self._at(""))
        self._issued: set[str] = set()

    def new_path(self, label: str) -> str:
        """Allocate a unique path in this directory."""
        path = f"{self.path}/{label}-{uuid.uuid4().hex}"
        self._issued.add(path)
        return path

    def release(self, path: str) -> None:
        """Delete a path allocated by ``new_path``. Other paths are ignored."""
        if path in self._issued:
            self._fs.delete(self._hadoop_path(path), True)


def count_row_groups(spark: SparkSession, address: str) -> int:
    """Read the row group count from the footer of the Parquet file at the given URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(unquote(address))
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    reader = reader_class.open(spark._jsc.hadoopConfiguration(), path)
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()
