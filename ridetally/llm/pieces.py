"""Generate candidates for an edit-distance similarity join by matching rare segments, with no false negatives.

If a text is split into n consecutive segments, k edits leave at least n - k intact. The number of segments read minus
the number of edits rises from 0 to n - k in unit steps at intact segments. The segments where it first reaches each
value form a chain: before, between and after them there are no more edits than segments, which also bounds the change
in shift. This extends the multi-match selection of Pass-Join (Li et al., 2011) from one intact segment to n - k.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np

from ridetally.llm.arrays import sizes_to_bounds, chunk_by_size, concat_ranges

_HASH_BITS = 16
_NUM_ZONES = 48
_MAX_SEGMENTATION_LENGTH = (1 << 16) - 1
_NUM_SEGMENT_SIZES = 4
_SEGMENTS_PER_SECTION = 16
_SECTIONS_PER_BATCH = 2048
_ENTRIES_PER_ROW = 8
_CHARACTERS_PER_BATCH = 1 << 17
_CACHED_HITS = 1 << 15
_HITS_PER_BATCH = 1 << 19
_CACHED_FLAGS = 1 << 24


def edit_budget(lengths: np.ndarray, similarity: float) -> np.ndarray:
    """Return the maximum edit distance allowed by ``similarity``, given the length of the longer text."""
    return ((1 - similarity) * lengths + 1e-9).astype(np.int64)


def _segment_layout(
    lengths: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return segment counts and minimum sizes. Fewer, longer segments match less often but require fewer matches."""
    budgets = edit_budget(lengths, similarity)
    counts = np.minimum(lengths, budgets + 3 + budgets // 20)
    min_sizes = (
        (lengths / counts.clip(1) - 1.25)
        .astype(np.int64)
        .clip(1, 9 - _NUM_SEGMENT_SIZES)
    )
    return counts * (lengths <= _MAX_SEGMENTATION_LENGTH), min_sizes


def _text_lengths(texts: Sequence[str | bytes]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def _pack_8grams(texts: Sequence[str]) -> np.ndarray:
    """Pack the low bytes of the character 8-gram at each position of the concatenated texts into a uint64."""
    codes = np.frombuffer(
        "".join([*texts, "\0" * 8]).encode("utf-32-le"), "<u4"
    ).astype(np.uint8)
    return np.ndarray(len(codes) - 8, "<u8", codes, strides=1)


def _hashes(ngrams: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Hash the first ``sizes`` characters of each 8-gram; the rest overflow. Collisions only add candidates."""
    hashes = ngrams * (np.uint64(0x9E3779B97F4A7C15) << 64 - 8 * np.uint8(sizes))
    hashes >>= 64 - _HASH_BITS
    return hashes.view(np.int64)


def choose_rare_segments(texts: Sequence[str], similarity: float) -> list[bytes]:
    """Return each text's segment sizes, chosen so that its segments are rare among ``texts``.

    Inaccurate frequency estimates affect performance only.
    """
    texts = [text if len(text) <= _MAX_SEGMENTATION_LENGTH else "" for text in texts]
    lengths = _text_lengths(texts)
    ngrams = _pack_8grams(texts).copy()
    counts, min_sizes = _segment_layout(lengths, similarity)
    sizes = np.repeat(min_sizes.astype(np.uint8), counts)

    # Split texts into sections with similar segment counts so that texts of any length can be batched together.
    n_sections = -(-counts // _SEGMENTS_PER_SECTION)
    covered = np.minimum(lengths, counts * (min_sizes + _NUM_SEGMENT_SIZES - 1))
    text_idx = np.repeat(np.arange(len(texts)), n_sections)
    section_idx = concat_ranges(np.zeros_like(n_sections), n_sections)
    first, stop = (
        counts[text_idx] * bound // n_sections[text_idx]
        for bound in (section_idx, section_idx + 1)
    )
    start, end = (
        covered[text_idx] * segment // counts[text_idx] for segment in (first, stop)
    )
    n_segments = stop - first
    slack = end - start - (stop - first) * min_sizes[text_idx]
    first, start = (
        first + sizes_to_bounds(counts)[text_idx],
        start + sizes_to_bounds(lengths)[text_idx],
    )
    for size in np.unique(min_sizes[text_idx]).tolist():
        candidate_sizes, sections = range(
            size, size + _NUM_SEGMENT_SIZES
        ), np.flatnonzero(min_sizes[text_idx] == size)
        frequencies = {
            n: np.bincount(_hashes(ngrams, n)).astype(np.float32)
            for n in candidate_sizes
        }
        for batch in np.array_split(sections, len(sections) // _SECTIONS_PER_BATCH + 1):
            batch_ngrams = ngrams.take(
                start[batch]
                + np.arange(size * _SEGMENTS_PER_SECTION + slack[batch].max())[:, None],
                mode="clip",
            )
            costs = [
                frequencies[n].take(_hashes(batch_ngrams, n)) for n in candidate_sizes
            ]
            sizes[
                concat_ranges(first[batch], n_segments[batch])
            ] += _allocate_extra_characters(
                costs, size, n_segments[batch], slack[batch]
            )
    packed = sizes.tobytes()
    return [
        packed[start:stop] for start, stop in pairwise(sizes_to_bounds(counts).tolist())
    ]


def _allocate_extra_characters(
    costs: list[np.ndarray], min_size: int, n_segments: np.ndarray, slack: np.ndarray
) -> np.ndarray:
    """Allocate each section's ``slack`` characters to its segments, minimising total ``costs[extra][position, section]``."""
    best_costs = np.zeros((1, len(n_segments)), np.float32)
    choices = []
    max_slack = int(slack.max())
    for segment in range(n_segments.max()):
        prev_costs = best_costs[: max_slack + 1]
        best_costs = np.full(
            (len(prev_costs) + _NUM_SEGMENT_SIZES - 1, len(n_segments)),
            np.inf,
            np.float32,
        )
        choices.append(
            np.zeros((max_slack + _NUM_SEGMENT_SIZES, len(n_segments)), np.uint8)
        )
        for extra, cost in enumerate(costs):
            total = prev_costs + cost[min_size * segment :][: len(prev_costs)]
            target = slice(extra, extra + len(prev_costs))
            np.maximum(
                choices[-1][target],
                (total < best_costs[target]).view(np.uint8) * extra,
                out=choices[-1][target],
            )
            np.minimum(best_costs[target], total, out=best_costs[target])
    is_valid = np.arange(len(choices)) < n_segments[:, None]
    extras = np.zeros((len(n_segments), len(choices)), np.uint8)
    for segment in reversed(range(len(choices))):
        extras[:, segment] = (
            choices[segment][slack, np.arange(len(n_segments))] * is_valid[:, segment]
        )
        slack = slack - extras[:, segment]
    return extras[is_valid]


class SegmentIndex:
    """Inverted index of every substring that could match a segment of a similar, longer text.

    Texts must be sorted by ascending length. Entries are sorted by size, hash and zone (position bucket), so the
    postings for a segment near a given position form one contiguous run.
    """

    def __init__(self, texts: Sequence[str], similarity: float) -> None:
        self.similarity = similarity
        self.lengths = _text_lengths(texts)
        lengths = self.lengths[self.lengths <= _MAX_SEGMENTATION_LENGTH]
        max_length = int(lengths.max(initial=0))
        bounds = sizes_to_bounds(lengths)
        query_lengths = np.arange(
            lengths.min(initial=max_length), _MAX_SEGMENTATION_LENGTH + 1
        )
        min_sizes = _segment_layout(
            query_lengths[
                query_lengths - edit_budget(query_lengths, similarity) <= max_length
            ],
            similarity,
        )[1]
        self.sizes = range(min_sizes.min(), min_sizes.max() + _NUM_SEGMENT_SIZES)
        total_chars = int(bounds[-1])
        self.zones = min(_NUM_ZONES, (4 * total_chars >> _HASH_BITS) + 1)
        self.zone_of = np.arange(max_length + 1) * self.zones // (max_length + 1)

        n_buckets = self.zones << _HASH_BITS
        n_rows = len(self.sizes) * total_chars // _ENTRIES_PER_ROW + 1
        self.runs = np.zeros(len(self.sizes) * n_buckets + 1, np.uint32)
        self.owners = np.zeros(
            n_rows * _ENTRIES_PER_ROW, np.min_scalar_type(len(texts))
        )
        self.places = np.zeros(n_rows * _ENTRIES_PER_ROW, np.uint16)
        keys = np.empty(total_chars, np.int64)
        for size_idx, size in enumerate(self.sizes):
            for batch in chunk_by_size(lengths, _CHARACTERS_PER_BATCH):
                postings = concat_ranges(
                    np.arange(batch.start, batch.stop) << 16, lengths[batch]
                )
                buckets = _hashes(
                    _pack_8grams(texts[batch]), size
                ) * self.zones + self.zone_of.take(postings & 0xFFFF)
                keys[bounds[batch.start] : bounds[batch.stop]] = (
                    buckets << 40 | postings
                )
            keys.sort()
            entries = slice(size_idx * total_chars, (size_idx + 1) * total_chars)
            self.places[entries] = keys
            keys >>= 16
            np.bitwise_and(keys, 0xFFFFFF, out=self.owners[entries], casting="unsafe")
            keys >>= 24
            np.add.at(self.runs[1 + size_idx * n_buckets :], keys, np.uint32(1))
        np.cumsum(self.runs, dtype=np.uint32, out=self.runs)
        self._flags = lru_cache(_CACHED_FLAGS // (len(texts) + 1024))(
            partial(_flags, self.owners, len(texts))
        )

    def holders(
        self, texts: Sequence[str], segment_sizes: Sequence[bytes], stops: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the indices of candidate matches for each query text, up to its exclusive bound in ``stops``.

        Indexed texts before that bound must be no longer than the query.
        """
        lengths = _text_lengths(texts)
        budgets = edit_budget(lengths, self.similarity)
        starts = np.searchsorted(self.lengths, lengths - budgets)
        use_index = (starts < stops) & (_text_lengths(segment_sizes) > budgets + 1)
        for batch in chunk_by_size(lengths, _CHARACTERS_PER_BATCH):
            queries = (batch.start + np.flatnonzero(use_index[batch])).tolist()
            candidates = self._look_up(
                [texts[i] for i in queries],
                [segment_sizes[i] for i in queries],
                starts[queries],
                stops[queries],
            )
            for text_idx in range(batch.start, batch.stop):
                yield (
                    next(candidates)
                    if use_index[text_idx]
                    else np.arange(starts[text_idx], stops[text_idx])
                )

    def _look_up(
        self,
        texts: list[str],
        segment_sizes: list[bytes],
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """For each query text, yield the indexed texts in ``[start, stop)`` that match enough of its segments."""
        lengths = _text_lengths(texts)
        n_segments = _text_lengths(segment_sizes)
        min_hits = n_segments - edit_budget(lengths, self.similarity)
        bounds = sizes_to_bounds(n_segments)
        text_idx = np.repeat(np.arange(len(texts)), n_segments)
        ordinals = concat_ranges(np.zeros_like(n_segments), n_segments)
        sizes = np.frombuffer(b"".join(segment_sizes), np.uint8)
        positions = sizes_to_bounds(sizes)
        positions = positions[:-1] - positions[bounds[:-1]][text_idx]
        buckets = _hashes(
            _pack_8grams(texts)[positions + sizes_to_bounds(lengths)[text_idx]], sizes
        )
        buckets = (
            buckets + (sizes - np.int64(self.sizes[0]) << _HASH_BITS)
        ) * self.zones

        # If the indexed text is shorter by gap, a shift s costs |s| edits before the segment and |s + gap| after it.
        min_shift = np.maximum(
            -ordinals,
            ordinals - (n_segments - 1 + lengths - self.lengths[starts])[text_idx],
        )
        max_shift = np.minimum(
            ordinals,
            (n_segments - 1 - lengths + self.lengths[stops - 1])[text_idx] - ordinals,
        )
        run_starts = self.runs.take(
            buckets + self.zone_of.take(positions + min_shift, mode="clip")
        ).astype(np.int64)
        run_ends = self.runs.take(
            buckets + self.zone_of.take(positions + max_shift, mode="clip") + 1
        ).astype(np.int64)
        # Read runs in whole rows, which is much faster and can only add false positives.
        start_rows = run_starts // _ENTRIES_PER_ROW
        row_counts = (-(-run_ends // _ENTRIES_PER_ROW) - start_rows) * (
            run_starts < run_ends
        )

        # Large clusters of near-duplicates hit the same long runs repeatedly, so cached membership flags are cheaper.
        hits = np.diff(sizes_to_bounds(row_counts)[bounds]) * _ENTRIES_PER_ROW
        is_sparse = hits <= np.minimum(
            n_segments * (128 + len(self.lengths) // 32), _HITS_PER_BATCH
        )
        hits = hits * is_sparse
        row_counts = row_counts * is_sparse[text_idx]
        for batch in chunk_by_size(hits, _HITS_PER_BATCH):
            segments = slice(bounds[batch.start], bounds[batch.stop])
            rows = concat_ranges(start_rows[segments], row_counts[segments])
            counter = _PairHitCounter(
                self.owners,
                len(self.lengths),
                rows,
                hits[batch],
                int(min_hits[batch].min()),
            )
            queries = batch.start + counter.text
            candidates = counter.owner
            hit_counts = counter.count
            passed = (
                (hit_counts >= min_hits[queries])
                & (starts[queries] <= candidates)
                & (candidates < stops[queries])
            )
            # With min_hits ** 2 hits or more, a chain is likely to occur by chance, so skip the check.
            needs_check = passed & (
                hit_counts < np.minimum(min_hits[queries] ** 2, 2 * n_segments[queries])
            )
            if needs_check.any():
                row, column = np.divmod(counter.hits_of(needs_check), _ENTRIES_PER_ROW)
                segment_idx = np.repeat(
                    np.arange(segments.start, segments.stop), row_counts[segments]
                )[row]
                shifts = (
                    self.places[rows[row] * _ENTRIES_PER_ROW + column]
                    - positions[segment_idx]
                )
                passed[needs_check] = _has_hit_chain(
                    min_hits[queries[needs_check]],
                    hit_counts[needs_check],
                    ordinals[segment_idx],
                    shifts,
                )
            candidates = candidates[passed]
            offsets = np.searchsorted(
                queries[passed], np.arange(batch.start, batch.stop + 1)
            )
            for query_idx, (start, stop) in enumerate(
                pairwise(offsets.tolist()), batch.start
            ):
                if is_sparse[query_idx]:
                    yield candidates[start:stop]
                else:
                    runs = slice(bounds[query_idx], bounds[query_idx + 1])
                    match_counts = self._held(
                        run_starts[runs],
                        run_ends[runs],
                        slice(starts[query_idx], stops[query_idx]),
                    )
                    yield starts[query_idx] + np.flatnonzero(
                        match_counts >= int(min_hits[query_idx])
                    )

    def _held(self, starts: np.ndarray, ends: np.ndarray, owners: slice) -> np.ndarray:
        """Count how many of the given runs contain each indexed text in ``owners``."""
        counts = np.zeros(owners.stop - owners.start, np.min_scalar_type(len(starts)))
        for start, end in zip(starts.tolist(), ends.tolist()):
            counts += self._flags(start, end)[owners]
        return counts


def _flags(owners: np.ndarray, n_owners: int, start: int, end: int) -> np.ndarray:
    flags = np.zeros(n_owners, np.uint8)
    flags[owners[start:end]] = 1
    return flags


class _PairHitCounter:
    """Count hits per (query, indexed text) pair, keeping pairs with at least ``min_hits``, which must be 2 or more.

    Results are exposed as ``text``, ``owner`` and ``count``. The entries in ``rows`` are grouped by query, and
    ``hits`` gives the size of each group. Counts may be overestimated but are never underestimated.
    """

    def __init__(
        self,
        owners: np.ndarray,
        n_owners: int,
        rows: np.ndarray,
        hits: np.ndarray,
        min_hits: int,
    ) -> None:
        bounds = sizes_to_bounds(hits)
        max_hits = max(_CACHED_HITS, int(hits.max()))
        self._bits = max_hits.bit_length()
        self._origins = np.zeros_like(hits)
        self._keys = keys = np.empty(
            bounds[-1], np.uint32 if n_owners << self._bits <= 1 << 32 else np.uint64
        )
        hit_indices = np.arange(max_hits, dtype=keys.dtype)
        has_min_hits = np.zeros(len(keys) + 1, bool)
        offsets = bounds.tolist()
        for batch in chunk_by_size(hits, _CACHED_HITS):
            start = offsets[batch.start]
            stop = offsets[batch.stop]
            batch_keys, self._origins[batch] = keys[start:stop], start
            batch_rows = rows[start // _ENTRIES_PER_ROW : stop // _ENTRIES_PER_ROW]
            batch_keys[:] = (
                owners.reshape(-1, _ENTRIES_PER_ROW).take(batch_rows, axis=0).ravel()
            )
            batch_keys <<= self._bits
            batch_keys |= hit_indices[: len(batch_keys)]
            for text_idx in range(batch.start, batch.stop):
                keys[offsets[text_idx] : offsets[text_idx + 1]].sort()
            lead_keys = batch_keys[min_hits - 1 :]
            np.less(
                lead_keys ^ batch_keys[: len(lead_keys)],
                1 << self._bits,
                out=has_min_hits[start + 1 :][: len(lead_keys)],
            )
        has_min_hits[bounds] = False
        # Transitions are sparse, so scan the flags eight at a time.
        transitions = (has_min_hits[1:] != has_min_hits[:-1]).view(np.uint64)
        nonzero_words = np.flatnonzero(transitions != 0)
        word_idx, flag_idx = np.divmod(
            np.flatnonzero(transitions[nonzero_words].view(bool)), 8
        )
        self._first, last = (8 * nonzero_words[word_idx] + flag_idx).reshape(-1, 2).T
        self.text = np.searchsorted(bounds, self._first, "right") - 1
        self.owner = (keys[self._first] >> self._bits).astype(np.int64)
        self.count = (
            np.minimum(last + min_hits - 1, bounds[self.text + 1]) - self._first
        )

    def hits_of(self, pairs: np.ndarray) -> np.ndarray:
        """Return the hit indices for the selected pairs, concatenated in pair order."""
        hit_indices = (
            self._keys[concat_ranges(self._first[pairs], self.count[pairs])]
            & (1 << self._bits) - 1
        )
        return hit_indices.astype(np.int64) + np.repeat(
            self._origins[self.text[pairs]], self.count[pairs]
        )


def _has_hit_chain(
    min_hits: np.ndarray, counts: np.ndarray, ordinals: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Check whether each pair has a chain of at least ``min_hits`` hits. A hit is a segment ordinal and its shift.

    Both their sum and their difference increase along a chain, so this is a longest increasing subsequence problem.
    """
    pair_idx = np.repeat(np.arange(len(counts)), counts)
    offset = 2 * _MAX_SEGMENTATION_LENGTH
    keys = np.sort(
        pair_idx << 40 | ordinals + shifts + offset << 20 | shifts - ordinals + offset
    )
    differences = -(keys & 0xFFFFF).astype(np.int32)
    order = np.argsort(-counts)
    starts = sizes_to_bounds(counts)[order]
    columns = np.arange(len(counts))
    # Track the smallest final difference for each chain length. All are below 1, the sentinel for no chain.
    tails = np.ones((min_hits.max() + 1, len(counts)), np.int32)
    for depth, n_active in enumerate(
        np.searchsorted(-counts[order], -np.arange(counts.max())).tolist()
    ):
        value = differences[starts[:n_active] + depth]
        tails[
            (tails[:-1, :n_active] < value).sum(axis=0, dtype=np.int16),
            columns[:n_active],
        ] = value
    return tails[min_hits - 1, np.argsort(order)] < 1
