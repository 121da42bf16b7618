"""Cluster one task's texts by edit similarity. Two lossless filters prune most pairs before the exact check.

1. Segment filter: of any n disjoint segments of a text, k edits leave at least n - k intact and near their original
   offset. Texts are split into rare segments, which are looked up in an index of the shorter texts, so a pair that
   shares none costs nothing.
2. Longest common subsequence (LCS) filter: every character of the longer text outside the LCS costs an edit. The LCS is
   also vectorised across pairs, and computed only within a machine word of the diagonal band that k edits allow.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from ridetally.llm.arrays import concat_ranges
from ridetally.llm.edit_distance import within_edits
from ridetally.llm.pieces import SegmentIndex, edit_budget, choose_rare_segments
from ridetally.llm.tiles import merge_groups

# The LCS takes quadratic time even for near-duplicates, which the exact check handles in roughly linear time.
_MAX_LCS_LENGTH = 1 << 16
# With fewer pairs than this, the exact check is faster than a full-text LCS.
_MIN_FULL_LCS_PAIRS = 16
_MAX_PENDING_PAIRS = 1 << 18
_LCS_BATCH_WORDS = 1 << 14
_ALPHABET_SIZE = 64
# The top bit of each machine word is reserved for the carry.
_WORD_BITS = 63


def edit_groups(
    texts: Sequence[str],
    similarity: float,
    split: int = 0,
    index: SegmentIndex | None = None,
    segments: Sequence[bytes] = (),
) -> np.ndarray:
    """Return, for each text, the lowest index connected to it through similar pairs. Texts must be sorted shortest first.

    With a ``split``, only pairs between ``texts[:split]`` and ``texts[split:]`` are compared. Callers may pass a
    precomputed ``index`` of the former or ``segments`` of the latter; without a split, both cover all texts.
    """
    groups = np.arange(len(texts))
    budgets = edit_budget(np.array([len(text) for text in texts], np.int64), similarity)
    for queries, candidates in _batch_unconnected_pairs(
        candidate_pairs(texts, similarity, split, index, segments), groups
    ):
        passed = share_subsequence(texts, queries, candidates, budgets[queries])
        # Skip the full LCS when nearly all pairs pass: they are near-duplicates, and each merge saves many checks.
        if _MIN_FULL_LCS_PAIRS <= np.count_nonzero(passed) <= 0.9 * len(passed):
            queries = queries[passed]
            candidates = candidates[passed]
            passed = share_subsequence(
                texts, queries, candidates, budgets[queries], whole=True
            )
        for query, candidate in zip(
            queries[passed].tolist(), candidates[passed].tolist()
        ):
            if groups[query] != groups[candidate] and within_edits(
                texts[query], texts[candidate], int(budgets[query])
            ):
                merge_groups(groups, query, candidate)
    return groups


def _batch_unconnected_pairs(
    query_candidates: Iterable[tuple[int, int, np.ndarray]], groups: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of pairs with similar edit budgets, skipping pairs that the caller has since merged in ``groups``."""
    pending, num_pending, max_budget = [], 0, 0
    for query, budget, candidates in query_candidates:
        if num_pending >= _MAX_PENDING_PAIRS or budget > max_budget:
            yield from _batch_round_robin(pending, max_budget, groups)
            pending = []
            num_pending = 0
            max_budget = budget * 5 // 4 + 8
        candidates = candidates[groups[candidates] != groups[query]]
        if len(candidates):
            pending.append((query, candidates))
            num_pending += len(candidates)
    yield from _batch_round_robin(pending, max_budget, groups)


def _batch_round_robin(
    pending: list[tuple[int, np.ndarray]], budget: int, groups: np.ndarray
) -> Iterator[np.ndarray]:
    """Batch pairs round-robin across texts, since one match resolves all of a text's pairs within a cluster."""
    if not pending:
        return
    queries, candidates = zip(*pending)
    counts = np.array([len(indices) for indices in candidates])
    batch_size = _LCS_BATCH_WORDS * _WORD_BITS // _prefix_length(budget) + 1
    pairs = np.stack([np.repeat(queries, counts), np.concatenate(candidates)])
    pairs = pairs[
        :, np.argsort(concat_ranges(np.zeros_like(counts), counts), kind="stable")
    ]
    while pairs.size:
        yield pairs[:, np.argsort(pairs[0, :batch_size], kind="stable")]
        pairs = pairs[:, batch_size:]
        pairs = pairs[:, groups[pairs[0]] != groups[pairs[1]]]


def candidate_pairs(
    texts: Sequence[str],
    similarity: float,
    split: int = 0,
    index: SegmentIndex | None = None,
    segments: Sequence[bytes] = (),
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(text index, edit budget, candidates)``. The candidates are a superset of the earlier texts within budget."""
    index = index or SegmentIndex(texts[: split or None], similarity)
    query_texts = texts[split:]
    budgets = edit_budget(
        np.array([len(text) for text in query_texts], np.int64), similarity
    )
    stops = np.minimum(np.arange(split, len(texts)), split or len(texts))
    for i, candidates in enumerate(
        index.holders(
            query_texts,
            segments or choose_rare_segments(query_texts, similarity),
            stops,
        )
    ):
        if len(candidates):
            yield split + i, int(budgets[i]), candidates


def _to_code_point_matrix(
    texts: Iterable[str], width: int, pad_char: str = "\0"
) -> np.ndarray:
    """Return one row of code points per text, right-padded to ``width``."""
    joined = "".join(text.ljust(width, pad_char) for text in texts)
    return np.frombuffer(joined.encode("utf-32-le"), "<u4").reshape(-1, width)


def _prefix_length(budget: int) -> int:
    """Estimate the prefix length at which unrelated texts exceed the edit budget."""
    return 9 * budget // 4 + 16


def share_subsequence(
    texts: Sequence[str],
    longer: np.ndarray,
    shorter: np.ndarray,
    budgets: np.ndarray,
    whole: bool = False,
) -> np.ndarray:
    """Return a mask of the text index pairs that pass the LCS filter. Pairs within their edit budget always pass.

    Trimming equal-length suffixes from both texts never increases their distance, so only prefixes are compared
    unless ``whole`` is set.
    """
    unique_longer, inverse = np.unique(longer, return_inverse=True)
    lengths = np.array([len(texts[i]) for i in unique_longer.tolist()])[inverse]
    if lengths.min() > _MAX_LCS_LENGTH:
        return np.ones(len(longer), bool)
    shorter_texts = [texts[i] for i in shorter.tolist()]
    max_prefix = (
        int(lengths.max(initial=1)) if whole else _prefix_length(int(budgets.max()))
    )
    prefix_lengths = np.minimum(lengths, max_prefix)
    length_diffs = lengths - [len(text) for text in shorter_texts]
    num_words = -(-max_prefix // _WORD_BITS)

    longer_symbols = (
        _to_code_point_matrix(
            (texts[i][:max_prefix] for i in unique_longer.tolist()),
            num_words * _WORD_BITS,
        ).T
        % _ALPHABET_SIZE
    )
    mask_offsets = (
        np.arange(num_words * len(unique_longer)).reshape(num_words, -1)
        * _ALPHABET_SIZE
    )
    symbol_masks = np.zeros(mask_offsets.size * _ALPHABET_SIZE, np.uint64)
    for bit in range(_WORD_BITS):
        symbol_masks[mask_offsets + longer_symbols[bit::_WORD_BITS]] |= np.uint64(
            1 << bit
        )
    prefixes = (
        text[:size]
        for text, size in zip(shorter_texts, (prefix_lengths - length_diffs).tolist())
    )
    shorter_symbols = (
        np.ascontiguousarray(
            _to_code_point_matrix(prefixes, max_prefix + 2 * num_words, "\1")
            .astype(np.uint8)
            .T
        )
        & _ALPHABET_SIZE - 1
    )
    max_lag = int((budgets + length_diffs).max()) // 2
    max_lead = int((budgets - length_diffs).max()) // 2
    return (
        prefix_lengths
        - _compute_lcs_lengths(
            symbol_masks,
            mask_offsets.take(inverse, axis=1),
            shorter_symbols,
            max_lag,
            max_lead,
        )
        <= budgets
    )


def _compute_lcs_lengths(
    symbol_masks: np.ndarray,
    mask_offsets: np.ndarray,
    symbols: np.ndarray,
    max_lag: int,
    max_lead: int,
) -> np.ndarray:
    """Compute the banded, bit-parallel LCS length (Hyyrö, 2004) of each pair.

    The band covers at least the shifts allowed by ``max_lag`` and ``max_lead``.
    ``symbol_masks[mask_offsets[word, pair] + symbol]`` marks a symbol's positions in the longer text, and
    ``symbols[position, pair]`` holds the shorter text. Each machine word runs one position behind the word below it,
    whose carry it needs, so all words can advance in the same step.
    """
    full_mask = np.uint64((1 << _WORD_BITS) - 1)
    num_words = len(mask_offsets)
    reversed_symbols = symbols[::-1].copy()
    unmatched = np.full(mask_offsets.shape, full_mask)
    carries = np.zeros((num_words + 1, mask_offsets.shape[1]), np.uint64)
    for step in range(len(symbols) - num_words):
        low = max(0, step - max_lead) // (_WORD_BITS + 1)
        high = min(num_words - 1, step, (step + max_lag) // (_WORD_BITS + 1))
        band = unmatched[low : high + 1]
        mask_indices = reversed_symbols[
            len(symbols) - 1 - step + low : len(symbols) - step + high
        ].astype(np.int64)
        mask_indices += mask_offsets[low : high + 1]
        matched = symbol_masks.take(mask_indices, mode="wrap")
        matched &= band
        total = band + matched
        total += carries[low : high + 1]
        carries[low] = 0
        np.right_shift(total, _WORD_BITS, out=carries[low + 1 : high + 2])
        band ^= matched
        band |= total
        band &= full_mask
    return num_words * _WORD_BITS - np.bitwise_count(unmatched).sum(
        axis=0, dtype=np.int64
    )
