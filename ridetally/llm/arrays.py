"""Small array idioms for the work inside a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridetally.llm.memory import release_freed_memory, iter_with_memory_release

MAX_CHUNK_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mix of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each start and size, end to end."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of rows that are equal in all columns."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def count_per_segment(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of true flags between each bound and the next."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to at most ``limit``. A larger item is a run of its own."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The UTF-8 length of each text; 0 for a missing one."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recut batches by the bytes of their ``text`` column, which bounds a task's working memory."""
    for batch in iter_with_memory_release(batches):
        for portion in chunk_by_size(byte_lengths(batch["text"]), limit):
            yield batch[portion]


def map_portions(
    function: Callable[..., pa.Array], texts: pa.Array, *others: pa.Array
) -> pa.Array:
    """Apply a row-wise function of texts and further columns to a bounded number of bytes at a time."""
    cuts = list(chunk_by_size(byte_lengths(texts), MAX_CHUNK_BYTES)) or [slice(0, 0)]
    results = pa.concat_arrays(
        [function(texts[cut], *(other[cut] for other in others)) for cut in cuts]
    )
    release_freed_memory()
    return results


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Flat values as consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_bounds(sizes).astype(np.int32), values)


class HashLookup:
    """Finds well-mixed 64-bit hashes among a fixed set of them. A table of flags turns most misses away unsearched."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        bits = min(len(hashes).bit_length() + 6, 24)
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[hashes >> self._shift] = True

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``probes`` and in the set of all equal pairs."""
        likely = np.flatnonzero(
            self._occupied.take((probes >> self._shift).view(np.int64))
        )
        first = np.searchsorted(self._sorted, probes[likely], "left")
        equal = np.searchsorted(self._sorted, probes[likely], "right") - first
        return np.repeat(likely, equal), self._order[concat_ranges(first, equal)]

    def contains(self, probes: np.ndarray) -> np.ndarray:
        """Whether each probe is in the set."""
        found = np.zeros(len(probes), bool)
        found[self.matches(probes)[0]] = True
        return found
