"""Small-file access on any Hadoop-compatible file system, using the Spark session's credentials."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the fully qualified URI that tasks use to access the directory through PyArrow."""
        return self.uri().replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last matching name in sort order, without fetching the other entries from the JVM."""
        sorted_statuses = self._files.globStatus(self._child(pattern))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Fails if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def remove(self, name: str) -> None:
        """Delete a file or directory recursively."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)
