"""Small-file access on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._system.makeQualified(self._hadoop_path(self.path)).depth()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._system.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._child(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file without overwriting an existing one."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Atomically rename a file or folder, failing if the target already exists."""
        self._system.mkdirs(self._child(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._child(source), self._child(target)
        ):
            raise FileExistsError(f"Cannot create {self.path}/{target}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
