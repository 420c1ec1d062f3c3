"""File operations missing from the DataFrame API, for any file system Spark supports."""

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop's FileSystem API with the session config, for local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        return sorted(self.names_from_last(directory))

    def names_from_last(self, directory: str) -> Iterator[str]:
        """Iterate over non-hidden entry names in reverse sort order.

        Names are fetched lazily, so getting the last one in a large directory is cheap.
        """
        escaped_dir = re.sub(r"[][*?{}\\]", r"\\\g<0>", directory)
        fs, glob_pattern = self.locate(f"{escaped_dir}/[^_.]*")
        return (
            status.getPath().getName()
            for status in reversed(fs.globStatus(glob_pattern))
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        fs, hadoop_path = self.locate(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"Another job has created {path}")

    def remove(self, owned_dir: str) -> None:
        """Recursively delete a directory that the caller created in this run."""
        fs, hadoop_path = self.locate(owned_dir)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self, owned_dir: str) -> None:
        """Mark a directory that the caller created in this run for deletion on JVM exit."""
        fs, hadoop_path = self.locate(owned_dir)
        fs.deleteOnExit(hadoop_path)

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
