"""Levenshtein distance using Myers' bit-parallel algorithm (1999), with Python integers as unbounded bit vectors."""

from collections.abc import Hashable, Iterator, Sequence
from os.path import commonprefix

_ANCHOR_LENGTH = 12
_SMALL_TABLE_CELLS = 1 << 20


def _iter_last_row_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], skip_cost: int
) -> Iterator[int]:
    """Yield the edit distance of the full pattern after each symbol of the text. The pattern must be non-empty.

    ``skip_cost`` is the cost of each text symbol before the match: 0 for substring search, 1 for global alignment.
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    distance = len(pattern)
    last_bit = 1 << len(pattern) - 1
    full_mask = vert_pos = (1 << len(pattern)) - 1
    vert_neg = 0
    for symbol in text:
        equal = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((equal & vert_pos) + vert_pos ^ vert_pos) | equal
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        horiz_pos = horiz_pos << 1 | skip_cost
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos))
        vert_neg = full_mask & diag_zero & horiz_pos
        yield distance


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best substring match for a non-empty pattern."""
    distances = [len(pattern), *_iter_last_row_distances(pattern, text, skip_cost=0)]
    return min(distances), distances.index(min(distances))


def edit_distance(left: str, right: str) -> int:
    """Return the minimum number of character insertions, deletions and substitutions between two strings."""
    for _ in range(2):
        prefix_len = len(commonprefix([left, right]))
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    return (
        [len(left), *_iter_last_row_distances(left, right, skip_cost=1)][-1]
        if left
        else len(right)
    )


def within_edits(left: str, right: str, budget: int) -> bool:
    """Return whether ``edit_distance(left, right) <= budget``.

    Near-duplicates are accepted in roughly linear time. Trimming equal-length suffixes from both strings never
    increases their distance, so unrelated strings are rejected by their prefixes. Only the remaining cases need the
    full dynamic programming table.
    """
    if abs(len(left) - len(right)) > budget:
        return False
    if _distance_upper_bound(left, right) <= budget:
        return True
    trim_lengths = {max(0, min(len(left), len(right)) - 3 * budget // 2), 0}
    return all(
        edit_distance(left[: len(left) - n], right[: len(right) - n]) <= budget
        for n in sorted(trim_lengths)[::-1]
    )


def _distance_upper_bound(left: str, right: str) -> int:
    """Return the cost of an alignment anchored on substrings that occur at similar offsets in both strings."""
    if left == right:
        return 0
    if min(len(left), len(right)) > 4 * _ANCHOR_LENGTH:
        radius = abs(len(left) - len(right)) + 2 * _ANCHOR_LENGTH + len(left) // 64
        for eighths in (4, 3, 5, 2, 6):
            left_pos = len(left) * eighths // 8
            anchor = left[left_pos : left_pos + _ANCHOR_LENGTH]
            start = max(0, left_pos - radius)
            stop = left_pos + radius + _ANCHOR_LENGTH
            if matches := {
                right.find(anchor, left_pos, stop),
                right.rfind(anchor, start, left_pos + _ANCHOR_LENGTH),
            } - {-1}:
                right_pos = min(matches, key=lambda pos: abs(pos - left_pos))
                return _distance_upper_bound(
                    left[:left_pos], right[:right_pos]
                ) + _distance_upper_bound(left[left_pos:], right[right_pos:])
    return (
        edit_distance(left, right)
        if len(left) * len(right) <= _SMALL_TABLE_CELLS
        else max(len(left), len(right))
    )
