"""Binary file I/O for tasks on shared storage: a mounted path, HDFS, S3, GCS or Azure."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from ridetally.sources.folders import Folder

_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder. An existing folder must be empty, so that nothing is overwritten."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return Folder(spark, folder.uri())


@contextmanager
def committed_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a file for writing and commit it atomically on success.

    Each task attempt writes to its own hidden staging file and renames it at the end. A failed attempt leaves nothing
    visible to readers, and a retry is idempotent because it writes the same bytes again.
    """
    fs, folder = _resolve_filesystem(folder_uri)
    staging_path = f"{folder}/.attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        staging_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(staging_path, f"{folder}/{name}")


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reads, without decompression."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_stream(path, compression=None, buffer_size=_BUFFER_BYTES)


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and the path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else uri)
