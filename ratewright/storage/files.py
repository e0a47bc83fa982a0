"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system, resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write a short string to the file, overwriting any existing content."""
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(text.encode())


class ManagedDirectory(HadoopPath):
    """A directory created and owned by this process. These are the only paths the process ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._fs.exists(self._path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory and its contents when the application exits."""
        self._fs.deleteOnExit(self._path)
