"""File and directory operations on any file system Spark supports (local, HDFS, object stores)."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._made_here = False

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def version(self) -> str:
        """Return a fingerprint that changes when files under this path are added, removed or rewritten."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return f"{self}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def read_text(self) -> str | None:
        """Read a small text file. Return None if it is missing or a partial write left a bad checksum."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                return None
            raise
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, creating parent directories as needed."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
        self._made_here = True

    def discard(self, child: str) -> None:
        """Delete `child` if it exists. Only allowed in a temporary directory created by this instance."""
        if not self._made_here:
            raise PermissionError(f"{self} is not a temporary folder of this run")
        if child in self.children():
            self._system.delete((self / child)._path, True)
