"""Tokenize and hash batches of text directly from Arrow buffers, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridetally.llm.arrays import sizes_to_bounds, concat_ranges, mix64

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_HASH_BASE = 0xD6E8FEB86659FD93
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Match symbols outside ASCII and the Latin letter blocks, and scripts written without spaces.
_NON_ASCII_SYMBOL_PATTERN = r"[^\pL\pN\pM\x00-\x7f\x{c0}-\x{27f}]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte offsets of each text. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`utf8_bytes`, but append a newline to each text so that tokens cannot span two texts."""
    texts = texts.cast(pa.string()).fill_null("")
    return utf8_bytes(pc.binary_join_element_wise(texts, "", "\n"))


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or part of a non-ASCII character."""
    return between(data | 0x20, "a", "z") | (data >= 0x80)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of ``characters``."""
    return np.logical_or.reduce([data == character for character in characters])


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    Text ``t`` spans bytes ``byte_bounds[t]:byte_bounds[t + 1]`` of ``data``, including an appended newline,
    and words ``bounds[t]:bounds[t + 1]``. Word ``w`` is ``data[starts[w]:ends[w]]``; ``heads[w]`` holds its
    first eight bytes as a little-endian integer and ``hashes[w]`` is a 64-bit hash of the full word.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    heads: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` (at most seven) bytes of each word."""
        return mix64(self.heads & _LOW_BYTE_MASKS[length] | np.uint64(length << 56))

    def joined(self, text_index: int) -> str:
        """Return the words of one text joined by single spaces."""
        span = slice(self.bounds[text_index], self.bounds[text_index + 1])
        data = self.data.data
        return b" ".join(
            data[a:b]
            for a, b in zip(self.starts[span].tolist(), self.ends[span].tolist())
        ).decode()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalisation."""
    data, byte_bounds = terminated_bytes(texts)
    return _hash_words(data, byte_bounds, ~is_whitespace(data))


def normalised_words(texts: pa.Array, replacements: bytes | None = None) -> Words:
    """Split texts into lowercase alphanumeric words. In scripts written without spaces, each character is a word.

    ``replacements`` is an ASCII translation table from :meth:`bytes.maketrans`, applied before splitting.
    """
    texts = pc.utf8_lower(texts)
    data, byte_bounds = terminated_bytes(texts)
    if (
        (data == 0xC2) | (data > 0xC9)
    ).any():  # Neither pattern can match without one of these lead bytes.
        texts = pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " ")
        data, byte_bounds = terminated_bytes(
            pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
    if replacements:
        data = np.frombuffer(data.tobytes().translate(replacements), np.uint8)
    return _hash_words(data, byte_bounds, is_letter(data) | between(data, "0", "9"))


def _hash_words(
    data: np.ndarray, byte_bounds: np.ndarray, word_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    lengths = ends - starts
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    heads = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(heads + lengths.view(np.uint64) * _GOLDEN_RATIO_64)

    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        tail_sizes = (lengths[long_idx] - 1) // 8
        chunk_idx = concat_ranges(np.ones_like(long_idx), tail_sizes)
        offsets = np.repeat(starts[long_idx], tail_sizes) + 8 * chunk_idx
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS.take(
            np.repeat(ends[long_idx], tail_sizes) - offsets, mode="clip"
        )
        tails = np.add.reduceat(
            mix64(chunks + chunk_idx.view(np.uint64) * _HASH_BASE),
            sizes_to_bounds(tail_sizes)[:-1],
        )
        hashes[long_idx] = mix64(hashes[long_idx] + tails)
    return Words(
        data,
        byte_bounds,
        np.searchsorted(starts, byte_bounds),
        starts,
        ends,
        heads,
        hashes,
    )


class SpanHashes:
    """A 64-bit polynomial rolling hash that uses prefix sums to hash any span of words in constant time."""

    def __init__(self, words: Words) -> None:
        num_words = len(words.hashes)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            words.hashes * np.full(num_words, _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            num_words + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Hash the spans with the given start indices and sizes, both in words."""
        return mix64(
            (self._sums[starts + sizes] - self._sums[starts])
            * self._inverse_powers[starts]
        )

    def of_all(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
        return mix64(
            (self._sums[size:] - self._sums[:-size]) * self._inverse_powers[:-size]
        )
