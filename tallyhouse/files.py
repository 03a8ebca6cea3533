"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Methods accept relative paths, including nested ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def full_path(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def sizes(self, subdir: str) -> dict[str, int]:
        """Return entry sizes in bytes by name, or an empty dict if ``subdir`` does not exist."""
        entries = self._fs.listStatus(self._child(subdir)) if self.has(subdir) else []
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a file via a temporary file and rename, so readers never see a partial write."""
        temp_name = f"{name}.{uuid4().hex}"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{target.toString()} was created by another writer")

    def _child(self, name: str):
        return self._new_path(self._path, name)


class NewFolder(Folder):
    """A newly created, uniquely named directory. Only these directories support deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")
        self._fs.mkdirs(self._path)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


class ScratchFolder(NewFolder):
    """A temporary directory that is deleted on application exit, unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._fs.deleteOnExit(self._path)
