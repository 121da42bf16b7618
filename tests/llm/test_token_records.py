"""Test token records against the reference tokenizer and the expected binary format."""

import random
import struct
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ridetally.llm.queries import token_record_digests
from ridetally.llm.token_records import read_token_records, write_token_records
from ridetally.llm.tokenizing import Encoder
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / "byte_bpe_50k.json")


def expected_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_with_word_deduplication_matches_tokenizer(tokenizer_dir, name):
    rng = random.Random(7)
    path = str(tokenizer_dir / name)
    fragments = [
        *"     \n\n\t\r\x85\xa0 　\x1c\x00a1.,<é🚲数",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5_000)),
    ]
    encoder = Encoder(path)
    for batch in (texts[:3_000], [None, ""], texts[2_000:]):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected_token_ids(path, batch)


def test_sample_round_trips_in_doc_id_order(
    spark, sample_dir, sample_texts, vocabulary_file
):
    expected = []
    start = 0
    doc_ids = sorted(sample_texts)
    for doc_id, ids in zip(
        doc_ids,
        expected_token_ids(
            vocabulary_file, [sample_texts[doc_id] for doc_id in doc_ids]
        ),
    ):
        expected.append(
            (
                doc_id,
                start,
                len(ids) + 1,
                zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 0)),
            )
        )
        start += len(ids) + 1
    assert_same_rows(token_record_digests(spark, sample_dir), expected)


def test_framing_index_shuffled_reads_and_corruption_detection(
    spark, tmp_path, vocabulary_file
):
    def masked_crc32c(data: bytes) -> bytes:
        crc = brute_force.crc32c(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)

    rng = random.Random(8)
    path = tmp_path / "token records"
    large_eos_id = 70_000
    texts = [generate_text(rng, rng.randrange(40)) for _ in range(60)]
    ids = [
        [*token_ids, large_eos_id]
        for token_ids in expected_token_ids(vocabulary_file, texts)
    ]
    index = write_token_records(
        make_documents(spark, texts), str(path), vocabulary_file, large_eos_id, shards=3
    ).collect()
    shards = sorted(path.glob("*.records"))
    assert len(shards) == 3 and sum(entry.length for entry in index) == sum(
        shard.stat().st_size for shard in shards
    )
    for entry in index:
        payload = struct.pack(
            f"<qBB{entry.n_tokens}I", entry.doc_id, 1, 4, *ids[entry.doc_id]
        )
        length = struct.pack("<Q", len(payload))
        stored = shards[entry.shard].read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        assert stored == length + masked_crc32c(length) + payload + masked_crc32c(
            payload
        )

    stored, shuffled, shuffled_again = (
        read_token_records(spark, str(path), seed).collect() for seed in (None, 1, 1)
    )
    assert [row.ids for row in stored] == ids and stored == sorted(
        shuffled
    ) != shuffled == shuffled_again

    with pytest.raises(FileExistsError):
        write_token_records(make_documents(spark, texts), str(path), vocabulary_file)
    corrupted = bytearray(shards[1].read_bytes())
    corrupted[20] ^= 1
    shards[1].write_bytes(corrupted)
    with pytest.raises(PythonException, match="corrupt record"):
        read_token_records(spark, str(path)).collect()


def test_writes_all_edge_case_rows(spark, odd_docs, tmp_path, vocabulary_file):
    rows = [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[-1], *EDGE_CASE_ROWS[1:-1]]
    expected = [
        (row[0], [*ids, 0])
        for row, ids in zip(
            rows, expected_token_ids(vocabulary_file, [row[1] for row in rows])
        )
    ]
    write_token_records(odd_docs, str(tmp_path), vocabulary_file)
    assert [
        (row.doc_id, row.ids)
        for row in read_token_records(spark, str(tmp_path)).collect()
    ] == expected


def test_handles_empty_table(spark, no_docs, tmp_path, vocabulary_file):
    assert write_token_records(no_docs, str(tmp_path), vocabulary_file).isEmpty()
    assert read_token_records(spark, str(tmp_path)).isEmpty()
