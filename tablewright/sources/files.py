"""File utilities for any file system accessible to the Spark session."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet files to a new folder.

    No ``_SUCCESS`` marker is needed because the path is not exposed to readers until this returns.
    """
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.mode("append").partitionBy(*partition_by).parquet(folder)


class Location:
    """A file or folder accessed through Hadoop, which supports schemes such as ``hdfs://``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return (
            self.exists()
            and self._system.getFileStatus(self._hadoop_path).isDirectory()
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all the folder's contents."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """List the folder's entry names, excluding those that Spark treats as hidden."""
        entries = self._system.listStatus(self._hadoop_path) if self.is_folder() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = Location(
            self._spark, f"{self.path}.{uuid4().hex}.pending"
        )._hadoop_path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._hadoop_path):
            self._system.delete(temp_path, False)
            raise FileExistsError(self.path)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        return OwnFolder(self, prefix)


class OwnFolder(Location):
    """A folder created by this run, and therefore the only kind that the library may delete."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent._spark, f"{parent.path}/{self.name}")
        self._system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the Spark application ends."""
        self._system.deleteOnExit(self._hadoop_path)
