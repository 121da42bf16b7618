"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A dataset is a folder of shards ``part-<n>.records`` in ascending ``doc_id`` order, and a Parquet table ``index``.
Each record uses TFRecord framing, with all numbers little-endian::

    uint64 payload length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload

The payload is ``int64 doc_id | uint8 has_id flag | uint8 bytes per token id (2 or 4) | token ids``.
The index is committed last, so its presence marks the dataset as complete.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    chunk_by_size,
    run_bounds,
    rebatch_by_text_bytes,
)
from ridetally.llm.checksums import Crc32c
from ridetally.llm.files import committed_file, create_output_folder, open_seekable
from ridetally.llm.memory import iter_with_memory_release
from ridetally.llm.stages import StagedWorkspace, broadcast, get_shuffle_partitions
from ridetally.llm.tokenizing import Encoder
from ridetally.sources.folders import Folder

_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<q?B"
_PAYLOAD_SLICE = slice(
    struct.calcsize(_LENGTH) + struct.calcsize(_CHECKSUM), -struct.calcsize(_CHECKSUM)
)
_INDEX_SCHEMA = (
    "doc_id long, shard long, offset long, length long, start long, n_tokens long"
)
_READ_BATCH_BYTES = 2 << 20


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``end_id``, and write one record per row to the empty folder ``path``.

    Returns the index: each record's ``doc_id``, ``shard``, byte ``offset`` and ``length``, global token offset
    (``start``) and ``n_tokens``. If ``shards`` is not set, Spark chooses the number of shards.

    A null or empty text produces only ``end_id``. Rows are not deduplicated; null ids sort first, and rows with the
    same id are ordered by text. Other columns are ignored. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_file)
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"end_id must be a non-negative 32-bit integer, not {end_id}")
    folder = create_output_folder(spark, path)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    range_keys = F.col("doc_id"), F.substring(
        "text", 1, 64
    )  # The text prefix spreads a skewed id across partitions.
    partitioned = (
        texts.repartitionByRange(shards, *range_keys)
        if shards
        else texts.repartitionByRange(*range_keys)
    )
    write = partial(_write_shard, folder.path, broadcast(spark, encoder), end_id)
    with StagedWorkspace() as workspace:
        entries = workspace.store(
            partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
                write, _INDEX_SCHEMA
            )
        )
        shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
        tokens_before = F.sum("tokens").over(Window.orderBy("shard")) - F.col(
            "tokens"
        )  # Only one row per shard.
        shard_starts = workspace.store(
            shard_totals.select("shard", tokens_before.alias("base"))
        )
        index = entries.join(shard_starts, "shard").withColumn(
            "start", F.col("start") + F.col("base")
        )
        folder.commit("index", index.select(*entries.columns))
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset's index, as returned by :func:`write_token_records`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        (Folder(spark, path) / "index").path
    )


def read_token_records(
    spark: SparkSession,
    path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record's ``doc_id``, ``start`` and ``ids``. A length or checksum mismatch fails the job.

    Without a seed, the partitions hold the records in stored order. With a seed, they hold a reproducible permutation:
    only the index is shuffled, and each record is fetched by offset. ``ids`` is an array of integers or, if
    ``packed``, a binary column of little-endian unsigned 32-bit integers.
    """
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )
    index = read_index(spark, path).select(
        "shard", "offset", "length", "start", sort_key.alias("order")
    )
    partitioned = index.repartitionByRange(
        get_shuffle_partitions(index), "order"
    ).sortWithinPartitions("order")
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return partitioned.mapInArrow(
        partial(_read_entries, Folder(spark, path).uri(), packed), schema
    )


def _shard_name(shard: int) -> str:
    return f"part-{shard:06d}.records"


def _frame_records(payloads: list[bytes], crc: Crc32c) -> list[bytes]:
    lengths = [struct.pack(_LENGTH, len(payload)) for payload in payloads]
    return [
        b"".join(
            [
                length,
                struct.pack(_CHECKSUM, length_crc),
                payload,
                struct.pack(_CHECKSUM, payload_crc),
            ]
        )
        for length, length_crc, payload, payload_crc in zip(
            lengths, crc.masked(lengths), payloads, crc.masked(payloads)
        )
    ]


def _write_shard(
    folder: str,
    load_encoder: Callable[[], Encoder],
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = rebatch_by_text_bytes(batches)
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    encoder = load_encoder()
    crc = Crc32c()
    width = 2 if max(encoder.size, end_id + 1) <= 1 << 16 else 4
    end_token = end_id.to_bytes(width, "little")
    offset = 0
    start = 0
    with committed_file(folder, _shard_name(shard)) as stream:
        for batch in iter_with_memory_release(chain([first_batch], batches)):
            ids, bounds = encoder.encode(batch["text"])
            ids = ids.astype(f"<u{width}")
            payloads = [
                struct.pack(_HEADER, doc_id or 0, doc_id is not None, width)
                + ids[lo:hi].tobytes()
                + end_token
                for doc_id, (lo, hi) in zip(
                    batch["doc_id"].to_pylist(), pairwise(bounds.tolist())
                )
            ]
            lengths = np.array(
                [stream.write(record) for record in _frame_records(payloads, crc)]
            )
            n_tokens = np.diff(bounds) + 1
            offsets, starts = offset + sizes_to_bounds(
                lengths
            ), start + sizes_to_bounds(n_tokens)
            offset, start = offsets[-1], starts[-1]
            columns = [
                batch["doc_id"],
                np.full(len(batch), shard),
                offsets[:-1],
                lengths,
                starts[:-1],
                n_tokens,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "shard", "offset", "length", "start", "n_tokens"]
            )


def _read_entries(
    folder: str, packed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    crc = Crc32c()
    for batch in iter_with_memory_release(batches):
        for chunk in chunk_by_size(batch["length"].to_numpy(), _READ_BATCH_BYTES):
            entries, doc_ids, ids = batch[chunk], [], []
            records = _fetch_records(folder, entries)
            payloads = [record[_PAYLOAD_SLICE] for record in records]
            for row, (record, payload, expected) in enumerate(
                zip(records, payloads, _frame_records(payloads, crc))
            ):
                if record != expected:
                    name = _shard_name(entries["shard"][row].as_py())
                    offset = entries["offset"][row]
                    raise ValueError(
                        f"corrupt record in {folder}/{name} at byte {offset}"
                    )
                doc_id, has_id, width = struct.unpack_from(_HEADER, payload)
                doc_ids.append(doc_id if has_id else None)
                ids.append(
                    np.frombuffer(
                        payload, f"<u{width}", offset=struct.calcsize(_HEADER)
                    ).astype("<i4")
                )
            sizes = np.array(list(map(len, ids)))
            column = (
                [tokens.tobytes() for tokens in ids]
                if packed
                else to_list_array(np.concatenate(ids), sizes)
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": entries["start"],
                    "ids": column,
                }
            )


def _fetch_records(folder: str, entries: pa.RecordBatch) -> list[bytes]:
    """Fetch the raw record for each index entry, opening each shard once and coalescing adjacent reads."""
    shards, offsets, lengths = (
        entries[name].to_numpy() for name in ("shard", "offset", "length")
    )
    records = [b""] * len(entries)
    order = np.lexsort([offsets, shards])
    for rows in np.split(order, run_bounds(shards[order])[1:-1]):
        with open_seekable(f"{folder}/{_shard_name(shards[rows[0]])}") as file:
            gaps = offsets[rows] - sizes_to_bounds(lengths[rows])[:-1]
            for contiguous_rows in np.split(rows, run_bounds(gaps)[1:-1]):
                bounds = sizes_to_bounds(lengths[contiguous_rows]).tolist()
                data = file.read_at(bounds[-1], offsets[contiguous_rows[0]])
                for row, (lo, hi) in zip(contiguous_rows.tolist(), pairwise(bounds)):
                    records[row] = data[lo:hi]
    return records
