"""Folder operations on any file system Spark is configured for: local, HDFS or an object store."""

import re

from pyspark.sql import DataFrameWriter, SparkSession


class Folder:
    """A path accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def _locate(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def children(self) -> list["Folder"]:
        """List non-hidden direct children, sorted by name. Return an empty list if the folder is missing."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        names = sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )
        return [self / name for name in names if not name.startswith((".", "_"))]

    def names(self, glob_pattern: str) -> list[str]:
        """Return the names of entries matching ``glob_pattern``, including hidden ones."""
        file_system, glob_path = Folder(
            self.spark, f"{self.pattern}/{glob_pattern}"
        )._locate()
        return [
            status.getPath().getName()
            for status in file_system.globStatus(glob_path) or ()
        ]

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        file_system, path = (self / name)._locate()
        file_system.createNewFile(path)

    def create(self) -> "Folder":
        file_system, path = self._locate()
        file_system.mkdirs(path)
        return self

    def create_temporary(self) -> "Folder":
        """Create the folder, which must not already exist, and register it for deletion on application exit."""
        file_system, path = self._locate()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return self

    def move_into(self, parent: "Folder") -> None:
        file_system, path = self._locate()
        if not file_system.rename(path, (parent.create() / self.name)._locate()[1]):
            raise OSError(f"Could not move {self.path} into {parent.path}.")


class ManagedFolder(Folder):
    """A folder created by a write in the current run. Only managed folders support ``remove``."""

    def __init__(self, target: Folder, writer: DataFrameWriter):
        super().__init__(target.spark, target.path)
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer_with_marker.mode("errorifexists").save(self.path)

    def remove(self) -> None:
        file_system, path = self._locate()
        file_system.delete(path, True)
