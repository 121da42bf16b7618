"""Encode texts with the tokenizers library, caching token ids to avoid re-encoding repeated words."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ridetally.llm.arrays import sizes_to_bounds
from ridetally.llm.words import between, is_any_of, utf8_bytes

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 64
_PUNCTUATION = ".,"
_MAX_CACHE_BYTES = 32 << 20
_CHUNK_BYTES = 1 << 20
_WORD_IDS_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.large_list(pa.uint32())}
)


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            set(token["content"]) & {" ", *_PUNCTUATION}
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The contents of ``tokenizer.json`` are embedded, so executors do not need the file. In a plain byte-level BPE,
    neither a token nor its context crosses a space followed by non-whitespace, or the boundary from a letter to a
    period or comma. For these tokenizers, texts are split into words at those boundaries and each word's ids are kept
    in a bounded cache. Other tokenizers encode texts without splitting.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        vocab = Tokenizer.from_str(self._definition).get_vocab()
        self.size = max(vocab.values()) + 1
        self._by_word = _supports_per_word_encoding(config)
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[_WHITESPACE_LEAD_BYTES] = False
        for token in config["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]], self._opens_word[content[0]] = (
                len(content),
                False,
            )
        self._known: list[pa.RecordBatch] = []
        self._loaded: Tokenizer | None = None

    @property
    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            os.environ.setdefault(
                "TOKENIZERS_PARALLELISM", "false"
            )  # Spark already runs a task on every core.
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds within them. Null texts produce no tokens."""
        if not self._by_word:
            return self._encode_each(texts.fill_null(""))
        data, text_bounds = utf8_bytes(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = _to_string_array(data, word_bounds).dictionary_encode()
        ids = self._recall_or_encode(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)],
        )

    def _recall_or_encode(self, words: pa.Array) -> pa.LargeListArray:
        """Return token ids for distinct words, encoding only the cache misses.

        Frequent words tend to appear early, so a full cache skips new entries instead of evicting old ones.
        """
        cache = pa.Table.from_batches(self._known, _WORD_IDS_SCHEMA)
        hit_indices = pc.index_in(cache["word"], words)
        cached_ids = cache["ids"].filter(hit_indices.is_valid())
        positions = np.full(len(words), -1)
        positions[hit_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        misses = words.filter(positions < 0)
        positions[positions < 0] = len(cached_ids) + np.arange(len(misses))
        new_entries = pa.record_batch(
            [misses, self._encode_words(misses)], schema=_WORD_IDS_SCHEMA
        )
        if len(new_entries) and cache.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES:
            self._remember(new_entries)
        return pa.concat_arrays([*cached_ids.chunks, new_entries["ids"]]).take(
            positions
        )

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        """Append entries to the cache, which is chunked so that at most one small trailing chunk is copied."""
        partial_chunks = (
            [self._known.pop()]
            if self._known and self._known[-1].nbytes < _CHUNK_BYTES
            else []
        )
        self._known.append(pa.concat_batches([*partial_chunks, new_entries]))

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode concatenated words to reduce tokenizer call overhead, then split the ids per word by byte length."""
        data, word_bounds = utf8_bytes(words)
        is_string_start = ~self._word_starts(data)[word_bounds]
        is_string_start[:-1] |= np.diff(word_bounds) < 2
        is_string_start[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_each(_to_string_array(data, word_bounds[is_string_start]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), word_bounds), ids
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = between(data[:-1], "a", "z") & is_any_of(
            data[1:], _PUNCTUATION.encode()
        )
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_start[space_positions] = self._opens_word[data[1:][space_positions]]
        return is_start

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, np.uint32)], []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL].to_pylist()
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            sizes.extend(map(len, id_lists))
        return np.concatenate(ids), sizes_to_bounds(np.array(sizes, np.int64))


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
