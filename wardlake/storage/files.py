"""List folders and read and write small text files on any Hadoop file system that Spark is configured for."""

from uuid import uuid4

from pyspark.sql import SparkSession

# For writes whose completion is recorded elsewhere: skipping the _SUCCESS marker saves a storage request.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Folder:
    """A folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._folder = self._fs.makeQualified(hadoop_path)

    @property
    def path(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._folder.toString()

    @property
    def exists(self) -> bool:
        return self._fs.exists(self._folder)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden entries that Spark's readers also skip."""
        if not self.exists:
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._folder)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def contents(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        if not self.exists:
            return 0, 0
        summary = self._fs.getContentSummary(self._folder)
        return summary.getFileCount(), summary.getLength()

    def read(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` rather than overwriting an existing file."""
        temp_path = self._child(f"_{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._folder, True)

    def _child(self, name: str):
        return self._path_type(self._folder, name)
