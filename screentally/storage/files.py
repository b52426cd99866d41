"""File and folder operations on any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Parquet writer options. Format v2 delta-encodes increasing values such as IDs and timestamps.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
# Spark configs that let row counts be read from Parquet footers. Only the DataSource V2 reader supports this,
# and the reader is chosen when the DataFrame is created.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Location:
    """A path or URI, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of this file or folder tree, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_atomically(self, text: str) -> None:
        """Create a small text file by renaming a temporary file, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.uri}.pending")
        temp_file.create(text)
        if not self._system.rename(temp_file._path, self._path):
            raise OSError(f"could not create {self.uri}")


class OwnedFolder(Location):
    """A new folder created by this process. This is the only kind of location that can be deleted."""

    def __init__(self, location: Location):
        super().__init__(location.spark, location.uri)
        if self.exists():
            raise FileExistsError(self.uri)
        (self / "_STARTED").create()

    def hand_over(self, name: str, target: Location) -> None:
        """Move one of this folder's files to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(
            (self / name)._path, target._path
        ):
            raise OSError(f"could not create {target.uri}")

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
