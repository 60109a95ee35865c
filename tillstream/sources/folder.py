"""Folder operations on any Hadoop-compatible file system."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path or URI, paired with the session whose Hadoop configuration is used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, posixpath.dirname(self.path.rstrip("/")) or ".")

    def hadoop(self):
        """Return the Hadoop `FileSystem` and `Path` objects for this folder."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self.hadoop()
        file_system.mkdirs(path)

    def remove(self) -> None:
        """Recursively delete the folder. Intended only for folders created by the current run."""
        file_system, path = self.hadoop()
        file_system.delete(path, True)

    def size(self) -> int:
        file_system, path = self.hadoop()
        return file_system.getContentSummary(path).getLength()

    def set_time(self, mtime_ms: int) -> None:
        file_system, path = self.hadoop()
        file_system.setTimes(path, mtime_ms, -1)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        file_system, path = self.hadoop()
        statuses = file_system.globStatus(path.suffix(f"/{pattern}"))
        if not statuses:
            return []
        # Format the matches as "{path,path}" to fetch thousands of them from the JVM in a single Py4J call.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            match[:-1]
            for match in listing.split(f"{file_system.makeQualified(path)}/")[1:]
        )

    def rename_to(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not already exist."""
        (file_system, path), (_, new_path) = self.hadoop(), target.hadoop()
        file_system.mkdirs(new_path.getParent())
        if file_system.exists(new_path) or not file_system.rename(path, new_path):
            raise OSError(
                f"cannot rename {self.path} to {target.path}; is another job writing there?"
            )
