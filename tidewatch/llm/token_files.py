"""Token-id tables: each id in as few bits as the vocabulary needs.

The tokenised corpus is one long sequence of ids, cut into blocks of whole
documents. A block is one row: its ids packed side by side in a fixed number of
bits, and where each document begins. A fixed width lets NumPy unpack a block in
a few vector operations, and lets a reader compute where any id lies.

Blocks are stored as Parquet, so that they can live in any store Spark writes to,
a failed task leaves nothing behind, and readers skip blocks by their positions.
Documents lie in ascending order of their id. ``shards.parquet`` says at which
position of the whole sequence each shard (one writing task) begins.

Null texts are empty; rows with a null or repeated document id are kept, nulls
first. An empty corpus gives empty tables. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.tokens import default_tokenizer, encoder
from tidewatch.session import shuffle_partitions, work_root

BLOCK_IDS = 1 << 18
END_ID = 2

_BLOCKS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int64()), ("start", pa.int64()), ("n_ids", pa.int64()),
    ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
    ("packed", pa.binary())])
_BLOCKS_DDL = ("shard int, block bigint, start bigint, n_ids bigint, bits int, doc_ids array<bigint>, "
               "doc_lengths array<bigint>, packed binary")


def id_bits(vocabulary_size: int) -> int:
    """Bits that hold every id of a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids side by side, ``bits`` each, lowest bit first. Eight ids fill ``bits`` whole bytes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()[:-(-len(ids) * bits // 8)]


def unpack_ids(packed: bytes, bits: int, start: int, n: int) -> np.ndarray:
    """The ids at positions ``start`` to ``start + n`` of a packed block."""
    group = start // 8
    groups = -(-(start + n) // 8) - group
    raw = np.frombuffer(packed, np.uint8)[group * bits:(group + groups) * bits]
    data = np.zeros(groups * bits, np.uint8)
    data[:len(raw)] = raw
    data = data.reshape(groups, bits)
    lanes = np.zeros((groups, 8), np.uint64)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        for k in range(-(-(shift + bits) // 8)):
            lanes[:, lane] |= data[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        lanes[:, lane] = (lanes[:, lane] >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return lanes.reshape(-1)[start - group * 8:start - group * 8 + n].astype("<u4")


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None,
                      end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``text`` of every document, append ``end_id``, and write the ids below ``path``."""
    tokenizer = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        bits = id_bits(max(words.vocabulary_size, end_id + 1))
        end = np.array([end_id], "<u4").tobytes()
        block, start = 0, 0
        shard, doc_ids, pieces, size = None, [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pieces), "<u4")
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "start": start, "n_ids": len(ids), "bits": bits, "doc_ids": doc_ids,
                "doc_lengths": [len(p) // 4 for p in pieces], "packed": pack_ids(ids, bits)}], _BLOCKS)

        for batch in batches:
            for k in range(0, len(batch), 64):
                some = batch.slice(k, 64)
                shard = some.column("shard")[0].as_py()
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), words.encode(some.column("text").to_pylist())):
                    doc_ids.append(doc_id)
                    pieces.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= block_ids:
                        yield row()
                        block, start, doc_ids, pieces, size = block + 1, start + size, [], [], 0
        if pieces:
            yield row()

    # The sort is by range of document ids, so that shards follow each other in that order.
    ordered = (documents.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange(shuffle_partitions(documents.sparkSession), "doc_id")
               .sortWithinPartitions("doc_id").withColumn("shard", F.spark_partition_id()))
    ordered.mapInArrow(pack, _BLOCKS_DDL).write.parquet(f"{path}/blocks.parquet")
    blocks = documents.sparkSession.read.parquet(f"{path}/blocks.parquet")
    # One row per shard, so a single task can sum them up.
    (blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
     .withColumn("first", F.coalesce(F.sum("n_ids").over(
         Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
     .write.parquet(f"{path}/shards.parquet"))


def _located(spark, path: str) -> DataFrame:
    """Blocks with ``first``, their position in the whole sequence."""
    shards = spark.read.parquet(f"{path}/shards.parquet").select("shard", "first")
    return (spark.read.parquet(f"{path}/blocks.parquet").join(F.broadcast(shards), "shard")
            .withColumn("first", F.col("first") + F.col("start")))


def read_documents(spark, path: str) -> DataFrame:
    """``doc_id, start, ids`` per document: its first position in the whole
    sequence, and its ids as little-endian unsigned 32-bit bytes."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = unpack_ids(block["packed"], block["bits"], 0, block["n_ids"]).tobytes()
                ends = np.cumsum(block["doc_lengths"])
                starts = ends - block["doc_lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["first"]),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["doc_id", "start", "ids"])

    return (_located(spark, path).select("first", "n_ids", "bits", "doc_ids", "doc_lengths", "packed")
            .mapInArrow(unpack, "doc_id bigint, start bigint, ids binary"))


def read_ids(spark, path: str, start: int, n: int) -> np.ndarray:
    """``n`` ids from position ``start`` of the whole sequence on, such as one training window.
    Only the blocks that hold them are read, and only those bytes unpacked."""
    rows = (_located(spark, path).where((F.col("first") < start + n) & (F.col("first") + F.col("n_ids") > start))
            .orderBy("first").select("first", "n_ids", "bits", "packed").toLocalIterator())
    parts = [np.empty(0, "<u4")]
    for r in rows:
        a, b = max(start - r["first"], 0), min(start + n - r["first"], r["n_ids"])
        parts.append(unpack_ids(bytes(r["packed"]), r["bits"], a, b - a))
    return np.concatenate(parts)


def token_file_digests(spark, sf_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back, and return the place,
    length and CRC-32 of each document's ids."""
    path = work_root(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_documents(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
