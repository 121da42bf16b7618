"""Tests for Python worker memory usage during and after batch processing."""

import multiprocessing
import random
import re
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridetally.llm.arrays import map_portions, rebatch_by_text_bytes
from ridetally.llm.tokenizing import Encoder


def run_in_subprocess(func, *args):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(func, *args).result()


def resident_megabytes() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def through_batches(work, texts):
    for batch in rebatch_by_text_bytes([pa.record_batch({"text": texts})]):
        work(batch["text"])


def megabytes_left_by(run) -> int:
    texts = pa.array(["one text"])
    retained_blocks = []

    def allocate_blocks(batch):
        """Allocate 200 MB and keep 2% of the blocks alive after the call."""
        blocks = [(np.ones(1 << 13), pa.repeat(1.0, 1 << 13)) for _ in range(1_600)]
        retained_blocks.extend(blocks[49::50])
        return batch

    baseline_mb = resident_megabytes()
    run(allocate_blocks, texts)
    return resident_megabytes() - baseline_mb


@pytest.mark.parametrize("run", [through_batches, map_portions])
def test_worker_releases_memory_after_batch(run):
    assert run_in_subprocess(megabytes_left_by, run) < 50


def generate_rare_words(seed: int, count: int) -> str:
    """Words made up for the test, nearly all different."""
    return random.Random(seed).randbytes(6 * count).hex(" ", 6)


def remembered_and_allocated_bytes(vocabulary: str) -> tuple[int, int]:
    encoder = Encoder(vocabulary)
    pool = pa.default_memory_pool()
    for seed in range(8):
        encoder.encode(pa.array([generate_rare_words(seed, 10_000)]))
    cached_bytes = pool.bytes_allocated()
    baseline_bytes = pool.total_bytes_allocated()
    encoder.encode(pa.array([generate_rare_words(8, 10)]))
    return cached_bytes, pool.total_bytes_allocated() - baseline_bytes


def test_encoding_short_text_does_not_copy_entire_word_cache(tokenizer_dir):
    cached_bytes, allocated_bytes = run_in_subprocess(
        remembered_and_allocated_bytes, str(tokenizer_dir / "byte_bpe_50k.json")
    )
    assert allocated_bytes < cached_bytes / 2


def test_cached_words_keep_their_token_ids_across_calls(tokenizer_dir):
    vocabulary = str(tokenizer_dir / "byte_bpe_50k.json")
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = [generate_rare_words(seed, 10_000) for seed in range(6)]
    mixed_text = " ".join(random.Random(0).sample(" ".join(texts).split(), 5_000))
    for text in [*texts[:-1], "", mixed_text, mixed_text]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
