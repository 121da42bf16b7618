"""Limit Python worker memory usage. Spark reuses workers across jobs, and their memory counts towards the executor's."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa


def release_freed_memory() -> None:
    """Release freed pages to the OS. The Arrow and libc allocators would otherwise each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch unchanged, releasing freed memory before reading the next one."""
    for batch in batches:
        yield batch
        release_freed_memory()
