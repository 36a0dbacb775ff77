"""Read and write small metadata files on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed via the Hadoop FileSystem API with the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self._files.getContentSummary(self._path_class(self.uri)).getLength()

    def names(self, subfolder: str = ".") -> list[str]:
        """List the sorted child names of the folder or a subfolder, or ``[]`` if it is missing."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._child(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or subfolder to its final name, which must not exist."""
        if self.has(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by someone else.")

    def _child(self, name: str):
        return self._path_class(f"{self.uri}/{name}")
