"""File and directory operations through the Hadoop FileSystem API."""

from pyspark.sql import SparkSession

# For hashes and numeric data, zstd level 1 is as fast as snappy and produces files half the size.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class Location:
    """A path resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including its scheme."""
        return self._filesystem.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._filesystem.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether this directory contains an entry with the given name."""
        return self._filesystem.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return (
            [
                entry.getPath().getName()
                for entry in self._filesystem.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each directory entry, keyed by name."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._filesystem.listStatus(self._path)
        }

    def count_entries(self) -> int:
        """Count the directory entries without fetching each name from the JVM."""
        return len(self._filesystem.listStatus(self._path)) if self.exists() else 0

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._filesystem.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._filesystem.create(self._path).close()

    def remove(self) -> None:
        """Recursively delete this path if it exists. Intended for scratch space created by the current run."""
        self._filesystem.delete(self._path, True)

    def rename_to(self, name: str) -> None:
        """Rename the file within its parent directory."""
        if not self._filesystem.rename(
            self._path, self._path.getParent().suffix(f"/{name}")
        ):
            raise OSError(f"Could not rename {self.uri} to {name}")

    def move_to(self, target: "Location") -> None:
        """Move the file to `target`, which must be on the same file system and must not already exist."""
        if target.exists() or not self._filesystem.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")
