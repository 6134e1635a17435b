"""Folder operations on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


class Folder:
    """A folder that may not exist yet. Intended only for metadata operations and small text files."""

    def __init__(self, spark: SparkSession, path: str, parent: Folder | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._location.getFileSystem(hadoop_conf)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including the scheme."""
        return self._file_system.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._location)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = (self / f".{name}.{uuid.uuid4().hex}")._location
        target_path = (self / name)._location
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def new_child(self, prefix: str) -> Folder:
        """Return a uniquely named subfolder and register it as owned by this run."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        _made_in_this_run.add(child.path)
        return child

    def remove_if_own(self) -> bool:
        """Delete the folder if this run registered it, or its parent, with :meth:`new_child`.

        The library never deletes any other folder. Returns whether this run owned the folder.
        """
        is_owned = not _made_in_this_run.isdisjoint(
            [self.path, self.path.rpartition("/")[0]]
        )
        if is_owned:
            self._file_system.delete(self._location, True)
        return is_owned
