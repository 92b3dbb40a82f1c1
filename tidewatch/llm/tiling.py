"""Removal of benchmark passages from training texts, by greedy string tiling.

A text leaks a test item if most of the item's words stand in it in runs, in any
order: passages that were cut up or put in another order still count. For each
document and item that share a run of words, tiles are laid as in greedy string
tiling: the longest common run first, then the longest one that doesn't overlap it,
and so on. Common runs are found by their rolling hashes: hashes of SEED_WORDS words
that the item and the document share, joined where they follow each other.

Case and ASCII punctuation don't count. An item shorter than SEED_WORDS words is leaked only by
a text that has the same words and no others, since such short runs stand in many texts by chance.
Empty and null items never match, nor do null or empty texts. Repeated items and documents are each
reported. Items are sent to the tasks in slices of bounded size, so the benchmark may
be of any size; each slice is one pass over the documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm import words as W

SEED_WORDS = 5
MIN_COVERAGE = 0.8
# Bytes of test items that one pass over the documents looks for.
SLICE_BYTES = 32 << 20

_FILTER_BITS = 22
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


class Items(NamedTuple):
    """Test items by their shared seeds: ``seeds`` is sorted, and seed k stands at word ``place[k]``
    of item ``item[k]``, which has ``words[item[k]]`` words. ``maybe`` is a quick first test of a hash."""

    ids: list
    words: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    maybe: np.ndarray


class Leak(NamedTuple):
    """``tiles`` holds for each tile its first word in the text, its first word in the item, and its words."""

    row: int
    item: int
    coverage: float
    tiles: list[tuple[int, int, int]]


def _seeds(texts: W.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each run of SEED_WORDS words, the bounds of each text's runs, and its number of words."""
    keep = ~_PUNCTUATION[texts.data]
    bounds = np.concatenate(([0], np.cumsum(keep)))[texts.bounds]
    words = W.split(texts._replace(data=texts.data[keep], bounds=bounds))
    return *W.shingles(words, SEED_WORDS), np.diff(words.first)


def index_items(ids: list, texts: list[str | None]) -> Items:
    """Prepare lower-cased test items for :func:`find_leaks`."""
    seeds, item, place, counts = [], [], [], []
    for block in W.blocks(pa.array(texts, pa.string())):
        hashes, first, words = _seeds(block)
        runs = np.diff(first)
        seeds.append(hashes)
        item.append(np.repeat(np.arange(len(words)) + block.first_row, runs))
        place.append(np.arange(len(hashes)) - np.repeat(first[:-1], runs))
        counts.append(words)
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    hashes = join(seeds).astype(np.uint64)
    order = np.argsort(hashes, kind="stable")
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return Items(ids, join(counts), hashes[order], join(item)[order], join(place)[order], maybe)


def lay_tiles(text_at: np.ndarray, item_at: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy string tiling of one text and one item from the places of their common seeds."""
    order = np.lexsort((item_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(item_at) != 1) | (np.diff(text_at) != 1)) + 1
    begins, ends = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(order)]))
    runs = [(-(e - b + SEED_WORDS - 1), int(text_at[b]), int(item_at[b])) for b, e in zip(begins.tolist(), ends.tolist())]
    heapq.heapify(runs)
    in_text, in_item, tiles = set(), set(), []
    while runs:
        size, t, i = heapq.heappop(runs)
        free = [t + k not in in_text and i + k not in in_item for k in range(-size)]
        if all(free):
            tiles.append((t, i, -size))
            in_text.update(range(t, t - size))
            in_item.update(range(i, i - size))
            continue
        start = 0
        for k in range(-size + 1):
            if k == -size or not free[k]:
                if k - start >= SEED_WORDS:
                    heapq.heappush(runs, (start - k, t + start, i + start))
                start = k + 1
    return tiles


def find_leaks(texts: pa.Array, items: Items, min_coverage: float = MIN_COVERAGE) -> Iterator[Leak]:
    """Each text (by its row) and item of which at least ``min_coverage`` of the words is tiled."""
    for block in W.blocks(texts):
        hashes, first, _ = _seeds(block)
        at = np.flatnonzero(items.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(items.seeds, hashes[at], side) for side in ("left", "right"))
        n = high - low
        at = np.repeat(at, n)
        seed = np.arange(len(at)) - np.repeat(np.cumsum(n) - n - low, n)
        row, item = np.searchsorted(first, at, "right") - 1, items.item[seed]
        order = np.lexsort((items.place[seed], item, row))
        row, item, text_at, item_at = row[order], item[order], (at - first[row])[order], items.place[seed][order]
        new_pair = (np.diff(row, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)
        cuts = np.flatnonzero(new_pair)
        if not len(cuts):
            continue
        ends = np.append(cuts[1:], len(row))
        places = np.add.reduceat((new_pair | (np.diff(item_at, prepend=-1) != 0)).astype(int), cuts)
        # Seeds at too few places of an item can't cover enough of it. Most pairs only share a common phrase, and end here.
        enough = places * SEED_WORDS >= min_coverage * items.words[item[cuts]]
        for a, b in zip(cuts[enough].tolist(), ends[enough].tolist()):
            words = int(items.words[item[a]])
            if words < SEED_WORDS:
                yield Leak(block.first_row + int(row[a]), int(item[a]), 1.0, [(0, 0, words)])
                continue
            tiles = lay_tiles(text_at[a:b], item_at[a:b])
            coverage = sum(t[2] for t in tiles) / words
            if coverage >= min_coverage:
                yield Leak(block.first_row + int(row[a]), int(item[a]), coverage, tiles)


def item_slices(benchmark: DataFrame, size: int = SLICE_BYTES) -> Iterator[Items]:
    """The benchmark in parts of about ``size`` bytes, each indexed."""
    ids, texts, total = [], [], 0
    for r in benchmark.select("item_id", F.lower("text").alias("text")).where("text is not null").toLocalIterator():
        ids.append(r["item_id"])
        texts.append(r["text"])
        total += len(r["text"]) * 2
        if total >= size:
            yield index_items(ids, texts)
            ids, texts, total = [], [], 0
    if texts:
        yield index_items(ids, texts)


def leaked_items(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for each document and each test item that it leaks."""
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                        ("tiles", pa.list_(pa.struct([("text_word", pa.int64()), ("item_word", pa.int64()),
                                                      ("words", pa.int64())])))])
    ddl = "doc_id bigint, item_id bigint, coverage double, tiles array<struct<text_word: bigint, item_word: bigint, words: bigint>>"
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), F.lower("text").alias("text"))
    found = spark.createDataFrame([], ddl)
    for items in item_slices(benchmark):
        sent = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names = [f.name for f in schema.field("tiles").type.value_type]
            for batch in batches:
                yield pa.RecordBatch.from_pylist([
                    {"doc_id": batch.column("doc_id")[leak.row].as_py(), "item_id": sent.value.ids[leak.item],
                     "coverage": leak.coverage, "tiles": [dict(zip(names, t)) for t in leak.tiles]}
                    for leak in find_leaks(batch.column("text"), sent.value, min_coverage)], schema)

        found = found.unionByName(texts.mapInArrow(search, ddl))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents that leak no test item, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    kept = documents.select(row, F.lower("text").alias("text"))
    ddl = f"row {kept.schema['row'].dataType.simpleString()}, text string"
    for items in item_slices(benchmark):
        sent = documents.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[leak.row for leak in find_leaks(batch.column("text"), sent.value, min_coverage)]] = False
                yield batch.filter(pa.array(keep))

        kept = kept.mapInArrow(clean, ddl)
    return kept.select("row.*")


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or in parts, with the item and its coverage."""
    return leaked_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
