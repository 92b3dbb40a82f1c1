"""Packing of documents into training sequences of a fixed length, by column generation.

Each document is encoded, closed with an end id, and cut only where it is longer
than a sequence. What fills a sequence together is a cutting-stock problem over
piece lengths, and lengths need no more than a histogram, however large the corpus:

1. pieces are counted by length class (a few hundred numbers reach the driver);
2. a linear program over patterns, each a mix of classes that fits a sequence,
   finds how often to use each; new patterns come from a knapsack over its prices;
3. uses are rounded down, and the few pieces left over are placed first-fit;
4. every piece has a rank within its class, which says which copy of which pattern it fills.

A common length is no hot key: ranks are counted per writing task and offset by the
tasks before it. Null texts are empty and become a single end id. Repeated rows are
packed as often as they occur; an empty corpus gives no sequence. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.token_files import END_ID
from tidewatch.llm.tokens import default_tokenizer, encoder
from tidewatch.session import work_root

SEQUENCE_TOKENS = 4096
LENGTH_CLASSES = 256
# The search for patterns ends when no plan can use this share fewer sequences.
TOLERANCE = 1e-3


def size_class(length, capacity: int):
    """Length in steps of capacity / LENGTH_CLASSES, rounded up, so that what fits by class fits by length."""
    return -(-length * LENGTH_CLASSES // capacity)


def _best_pattern(price: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The mix of sizes 1..capacity with the highest total price that fits: an unbounded knapsack."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        values = price[1:room + 1] + best[room - 1::-1]
        k = int(values.argmax())
        best[room], last[room] = values[k], k + 1
    pattern, room = np.zeros(capacity + 1, int), capacity
    while room > 0:
        pattern[last[room]] += 1
        room -= last[room]
    return float(best[capacity]), pattern


def cutting_plan(demand: np.ndarray, tolerance: float = TOLERANCE) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, covering ``demand[i]`` pieces of size i in bins of size ``len(demand) - 1``."""
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes).astype(float)
    price = np.zeros(capacity + 1)
    while True:
        uses = np.maximum(np.linalg.solve(basis, demand[sizes].astype(float)), 0)
        price[sizes] = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(np.maximum(price, 0), capacity)
        if value <= 1 + tolerance:
            break
        pattern[price <= 0] = 0
        change = np.linalg.solve(basis, pattern[sizes].astype(float))
        ratio = np.divide(uses, change, out=np.full(len(uses), np.inf), where=change > 1e-9)
        basis[:, int(ratio.argmin())] = pattern[sizes]
    plan, left = [], demand.astype(int).copy()
    for k in np.argsort(-uses):
        pattern = np.zeros(capacity + 1, int)
        pattern[sizes] = np.rint(basis[:, k])
        times = min(int(uses[k] + 1e-6), *(left[pattern > 0] // pattern[pattern > 0]))
        if times > 0:
            plan.append((pattern, times))
            left -= times * pattern
    room, bins = np.zeros(0, int), []
    for size in np.repeat(np.arange(capacity + 1), left)[::-1]:
        fits = np.flatnonzero(room >= size)
        if not len(fits):
            fits = [len(room)]
            room = np.append(room, capacity)
            bins.append(np.zeros(capacity + 1, int))
        bins[fits[0]][size] += 1
        room[fits[0]] -= size
    return plan + [(pattern, 1) for pattern in bins]


def write_pieces(documents: DataFrame, path: str, tokenizer: str | None = None,
                 capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encode every document and write its pieces: ``doc_id, start, length, doc_tokens``,
    their ``ids`` as little-endian unsigned 32-bit bytes, and their rank within their length class and task."""
    tokenizer = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        seen = np.zeros(LENGTH_CLASSES + 1, int)
        for batch in batches:
            for k in range(0, len(batch), 256):
                some, rows = batch.slice(k, 256), []
                for doc_id, task, ids in zip(some.column("doc_id").to_pylist(), some.column("task").to_pylist(),
                                             words.encode(some.column("text").to_pylist())):
                    ids += end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start:start + 4 * capacity]
                        kind = size_class(len(piece) // 4, capacity)
                        rows.append((doc_id, start // 4, len(piece) // 4, len(ids) // 4, piece, task, kind, seen[kind]))
                        seen[kind] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary()), ("task", pa.int32()),
                        ("size_class", pa.int32()), ("class_rank", pa.int64())])
    (documents.select(F.col("doc_id").cast("bigint"), "text", F.spark_partition_id().alias("task"))
     .mapInArrow(cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
                      "task int, size_class int, class_rank bigint")
     .write.option("compression", "zstd").parquet(path))
    return documents.sparkSession.read.parquet(path)


def place_pieces(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the piece's place in its sequence, to pieces as
    :func:`write_pieces` returns them. Columns such as ``ids`` pass through."""
    spark = pieces.sparkSession
    # One row per task and length class.
    counts = pieces.groupBy("size_class", "task").agg(F.count("*").alias("n"))
    demand = np.zeros(LENGTH_CLASSES + 1, int)
    for r in counts.groupBy("size_class").agg(F.sum("n").alias("n")).collect():
        demand[r["size_class"]] = r["n"]
    rows, used, sequences = [], np.zeros(LENGTH_CLASSES + 1, int), 0
    for pattern, times in cutting_plan(demand):
        for kind in np.flatnonzero(pattern).tolist():
            each = int(pattern[kind])
            rows.append((kind, int(used[kind]), int(used[kind]) + each * times, each, sequences))
            used[kind] += each * times
        sequences += times
    slots = spark.createDataFrame(rows, "size_class int, rank_from bigint, rank_to bigint, each bigint, first bigint")
    before = counts.select("size_class", "task", F.coalesce(F.sum("n").over(
        Window.partitionBy("size_class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    ranked = (pieces.join(F.broadcast(before), ["size_class", "task"])
              .withColumn("_rank", F.col("class_rank") + F.col("_before")))
    # At most LENGTH_CLASSES patterns and the leftovers, whatever the corpus.
    placed = (ranked.join(F.broadcast(slots), "size_class")
              .where((F.col("_rank") >= F.col("rank_from")) & (F.col("_rank") < F.col("rank_to")))
              .withColumn("sequence_id", F.expr("first + (_rank - rank_from) div each")))
    within = Window.partitionBy("sequence_id").orderBy(F.desc("size_class"), "_rank")
    return (placed.withColumn("offset", F.coalesce(F.sum("length").over(
        within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("size_class", "task", "class_rank", "_before", "_rank", "rank_from", "rank_to", "each", "first"))


def padded_length(tokens: Column, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Length that a sequence of so many tokens is stored at: a power of two stays as it is."""
    return F.when(tokens.bitwiseAND(tokens - 1) == 0, tokens).otherwise(F.lit(capacity))


def padded_sequences(placed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0) -> DataFrame:
    """``sequence_id, n_tokens, ids`` ready for training, from placed pieces with their ids. One
    sequence holds at most ``capacity`` tokens, so gathering its pieces is bounded."""
    gathered = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    pad = F.lit(np.array([pad_id], "<u4").tobytes())
    return gathered.select("sequence_id", "n_tokens", F.rpad(
        joined, (padded_length(F.col("n_tokens"), capacity) * 4).cast("int"), pad).alias("ids"))


def packed_piece_digests(spark, sf_dir: str) -> DataFrame:
    """Pack all documents, and return each piece's place with the CRC-32 of its ids."""
    pieces = write_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), work_root(spark, "pieces"))
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
