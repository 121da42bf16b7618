"""Folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A path wrapper providing file system operations that the DataFrame API lacks."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} cannot name a folder inside {self.path}")
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system().exists(self._hadoop_path())

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system().isFile(self._hadoop_path())

    def uri(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        return self._file_system().makeQualified(self._hadoop_path()).toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system().mkdirs(self._hadoop_path())

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system().listStatus(self._hadoop_path())
        ]

    def until_exit(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        subfolder = self._new_subfolder(prefix)
        self._file_system().deleteOnExit(subfolder._hadoop_path())
        return subfolder

    @contextmanager
    def temporary(self, prefix: str) -> Iterator["Folder"]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        subfolder = self._new_subfolder(prefix)
        try:
            yield subfolder
        finally:
            subfolder.remove()

    def commit(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[str], None] | None = None,
    ) -> "OwnFolder":
        """Atomically write ``df`` as Parquet to a new subfolder.

        The files are staged under a name that Spark's readers ignore, then renamed. A failed write
        is therefore never visible, and a retry needs no cleanup. ``check`` is called with the
        staging path and can abort the commit by raising.
        """
        staging = self / f"_staging-{uuid.uuid4().hex}"
        target = self / name
        df.write.partitionBy(*partition_by).parquet(staging.path)
        if check:
            check(staging.path)
        if target.exists() or not self._file_system().rename(
            staging._hadoop_path(), target._hadoop_path()
        ):
            raise FileExistsError(
                f"could not commit {target.path}: is another job writing there?"
            )
        return OwnFolder(self.spark, target.path)

    def _new_subfolder(self, prefix: str) -> "OwnFolder":
        subfolder = OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        subfolder.create()
        return subfolder

    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Folder):
    """A folder created by the current run. Only these folders can be deleted."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system().delete(self._hadoop_path(), True)
