"""Phrases that occur together more often than their parts would by chance, per language.

A phrase is two to five neighbouring words with no punctuation between them. Only phrases with at least
``LEAST`` occurrences count, and every part of such a phrase is as frequent. So the search goes by steps,
each a pass over the ids of the words that looks only where the one before it left a chance:

1. give each word an id, save these, count them, and spell out the frequent ones;
2. count the pairs of frequent words by their hashes, keep the frequent ones, and do the same for three
   words whose pairs are frequent;
3. take a pointer to every place where a frequent pair or three frequent words begin, send the pointers
   in packets to tasks by their first three words, and sort them there by three-way quicksort, word by word to the
   greatest depth. The parts equal to a pivot are as large as the phrase is frequent, and infrequent
   parts are given up at once.

What a step keeps reaches the next one as a bitmap of fixed size, whatever the corpus. A wrongly set bit
lets a rare word or pair through, which the exact counts then drop. Tasks add up equal words, pairs and
pointers before sending them, so a phrase that fills a third of the corpus is one row per task.

Null texts are empty, a null language is ``und``, and other columns are ignored. Rows count each on its
own, whatever their ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm import words as W
from tidewatch.session import saved

LEAST = 100
LONGEST = 5
TOP = 2000
BITMAP_BITS = 26

# Words that are looked at together, keys and pointers that a task counts before it sends them, the
# ranges of keys they are sent in, and pointers that are sorted together.
BLOCK_WORDS = 1 << 18
HELD_KEYS = 1 << 21
HELD_POINTERS = 1 << 20
PART_BITS = 10
PARTS = 1 << PART_BITS
SORTED_POINTERS = 1 << 19

_BREAK = 10
_CHARS = W.LOWER.copy()
_CHARS[[*b".,;:!?", *range(10, 14)]] = _BREAK


def _salt(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Blocks of texts with their words, the ids of these (which differ between languages) and the
    languages of the rows."""
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        salts = {x: _salt(x) for x in set(languages)}
        salt = np.array([salts[x] for x in languages], np.uint64)
        for texts in W.blocks(batch.column("text")):
            texts = texts._replace(data=_CHARS[texts.data])
            words = W.split(texts)
            rows = slice(texts.first_row, texts.first_row + len(texts.bounds) - 1)
            yield texts, words, W.mix(words.hashes + np.repeat(salt[rows], np.diff(words.first))).view(np.int64), languages[rows]


def word_ids(documents: DataFrame) -> DataFrame:
    """A row per text: ``ids`` of its words (64 bits each), and ``follows``, a byte per word that tells
    whether the next word follows it without punctuation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, words, ids, _ in _read(batches):
            follows = np.ones(len(ids) + 1, bool)
            follows[np.searchsorted(words.start, np.flatnonzero(texts.data == _BREAK)) - 1] = False
            follows[words.first[1:] - 1] = False
            columns = [pa.Array.from_buffers(pa.large_binary(), len(words.first) - 1, [
                None, pa.py_buffer((words.first * values.itemsize).astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())
                for values in (ids, follows[:len(ids)])]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "follows"])

    return documents.mapInArrow(run, "ids binary, follows binary")


def _flat(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in one array, and where each row's begin."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    values = np.frombuffer(data[bounds[0]:bounds[-1]] if data is not None else b"", kind)
    return values, (bounds - bounds[0]) // np.dtype(kind).itemsize


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of whole texts from :func:`word_ids`: the ids, and whether the next word follows."""
    for batch in batches:
        (ids, bounds), (follows, _) = _flat(batch.column("ids"), np.int64), _flat(batch.column("follows"), bool)
        row = 0
        while row < len(bounds) - 1:
            last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_WORDS, "right")) - 1)
            block = slice(bounds[row], bounds[last])
            yield ids[block], follows[block]
            row = last


def _distinct(keys: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key, in the order of the keys, and its number of places or their weight."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), ranked[1:] != ranked[:-1])))
    if weight is None:
        return order[new], np.diff(np.append(new, len(keys)))
    return order[new], np.add.reduceat(weight[order], new) if len(new) else new


def _packets(part: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row per range of keys, with the bytes of its items. ``part`` is the range of each item, in order."""
    cuts = np.searchsorted(part, np.arange(parts + 1))
    packed = [pa.Array.from_buffers(pa.binary(), parts, [None, pa.py_buffer((cuts * x[:1].nbytes).astype(np.int32)), pa.py_buffer(x)])
              for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), *packed], ["part", *columns])


def count_keys(stored: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray], least: int) -> DataFrame:
    """``run, n``: every key with at least ``least`` occurrences, where ``keys`` takes the ids of a block of
    texts and whether words follow each other.

    Sorted keys are sent in packets, one for each of ``PARTS`` ranges of keys, and a range is added up at once."""

    def packets(held: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        part = (found >> 64 - PART_BITS) + PARTS // 2
        return _packets(part, PARTS, {"keys": found, "n": n.astype(np.uint32)})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for ids, follows in _stored(batches):
            held.append(keys(ids, follows))
            size += len(held[-1])
            if size >= HELD_KEYS:
                yield packets(held)
                held, size = [], 0
        if size:
            yield packets(held)

    def add(packets: pa.Table) -> pa.Table:
        found, n = _flat(packets["keys"], np.int64)[0], _flat(packets["n"], np.uint32)[0]
        one, total = _distinct(found, n.astype(np.int64))
        often = total >= least
        return pa.table({"run": found[one[often]], "n": total[often]})

    return (stored.mapInArrow(send, "part int, keys binary, n binary").where(F.length("keys") > 0)
            .groupBy("part").applyInArrow(add, "run bigint, n bigint"))


def spell_words(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, id, word, n`` of every word in ``counts`` (``run, n``), and for each language a row without a
    word that counts all of its words."""
    sent = documents.sparkSession.sparkContext.broadcast(bitmap(counts, "run"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words that were sent: each in its slot of the first row or, where that is taken, of the second.
        # A task sends only those twice that lose both.
        slots = np.zeros((2, 1 << 20), np.int64)
        mask = slots.shape[1] - 1
        totals: dict[str, int] = {}
        for texts, words, ids, languages in _read(batches):
            for language, size in zip(languages, np.diff(words.first).tolist()):
                totals[language] = totals.get(language, 0) + size
            new = np.flatnonzero((slots[0, ids & mask] != ids) & (slots[1, ids >> 20 & mask] != ids))
            new = new[_in(sent.value, ids[new])]
            at = new[_distinct(ids[new])[0]]
            free = slots[0, ids[at] & mask] == 0
            slots[0, ids[at[free]] & mask] = ids[at[free]]
            slots[1, ids[at[~free]] >> 20 & mask] = ids[at[~free]]
            row = np.searchsorted(words.first, at, "right") - 1
            word = [texts.data[a:b].tobytes() for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([languages[r] for r in row.tolist()], pa.string()), pa.array(ids[at]),
                 pa.array(word, pa.binary()).cast(pa.string()), pa.array(np.zeros(len(at), np.int64))], ["lang", "id", "word", "total"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array([0] * len(totals), pa.int64()), pa.nulls(len(totals), pa.string()),
             pa.array(list(totals.values()), pa.int64())], ["lang", "id", "word", "total"])

    found = (documents.mapInArrow(run, "lang string, id bigint, word string, total bigint")
             .groupBy("lang", "id", "word").agg(F.sum("total").alias("total")))
    return (found.join(counts.withColumnRenamed("run", "id"), "id", "left").where("word IS NULL OR n IS NOT NULL")
            .select("lang", "id", "word", F.when(F.col("word").isNull(), F.col("total")).otherwise(F.col("n")).alias("n")))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return W.mix(first.view(np.uint64) * np.uint64(3) + second.view(np.uint64)).view(np.int64)


def bitmap(keys: DataFrame, key: str) -> np.ndarray:
    """Which of 2^26 slots the lowest bits of some key fall into: 8 MB, whatever the number of keys."""
    slot = F.col(key).bitwiseAND((1 << BITMAP_BITS) - 1) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("b")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
    out = np.zeros((1 << BITMAP_BITS - 15, 4096), np.uint8)
    for b, bits in zip(parts["b"].to_pylist(), parts["bits"].to_pylist()):
        out[b - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & ((1 << BITMAP_BITS) - 1)
    return bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0


def _runs(ids: np.ndarray, follows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each place on, and whether no punctuation parts them."""
    whole, linked = ids, np.ones(len(ids), bool)
    for k in range(1, size):
        whole, linked = _pair(whole[:-1], ids[k:]), linked[:-1] & follows[k - 1:-1]
    return whole, linked


def count_runs(stored: DataFrame, frequent: np.ndarray, size: int, least: int = LEAST) -> DataFrame:
    """``run, n``: hash and number of every run of ``size`` words with at least ``least`` occurrences.
    ``frequent`` is the bitmap of the runs with a word less."""
    sent = stored.sparkSession.sparkContext.broadcast(frequent)

    def runs(ids: np.ndarray, follows: np.ndarray) -> np.ndarray:
        common = _in(sent.value, _runs(ids, follows, size - 1)[0])
        whole, linked = _runs(ids, follows, size)
        return whole[linked & common[:-1] & common[1:]]

    return count_keys(stored, runs, least)


def pointers(stored: DataFrame, pairs: np.ndarray, triples: np.ndarray, longest: int = LONGEST, part_bits: int = PART_BITS) -> DataFrame:
    """Every place where three frequent words begin: the words that go on in such threes (up to
    ``longest``, then 0) and the number of equal places. Places of frequent pairs come with their two
    words alone, so that their numbers count the pair.

    They are sent in packets, ``part, words, n``, one for each of 2^``part_bits`` ranges, which the first
    three words decide."""
    sent = stored.sparkSession.sparkContext.broadcast((pairs, triples))

    def places(ids: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        two, three = (np.flatnonzero(linked & _in(bits, whole)) for bits, (whole, linked) in
                      zip(sent.value, (_runs(ids, follows, size) for size in (2, 3))))
        ids = np.append(ids, np.zeros(longest, np.int64))
        linked = np.zeros(len(ids), bool)
        linked[three] = True
        at = np.concatenate((two, three))
        goes_on = np.arange(len(at)) >= len(two)
        words = np.zeros((len(at), longest), np.int64)
        words[:, 0], words[:, 1] = ids[at], ids[at + 1]
        whole = _pair(words[:, 0], words[:, 1])
        for k in range(2, longest):
            goes_on &= linked[at + k - 2]
            words[:, k] = np.where(goes_on, ids[at + k], 0)
            whole = _pair(whole, words[:, k])
            if k == 2:
                route = whole
        # The range leads the key, so that sorted keys lie range by range.
        key = (route >> 64 - part_bits << 64 - part_bits) | (whole.view(np.uint64) >> np.uint64(part_bits)).view(np.int64)
        one, n = _distinct(key)
        return key[one], words[one], n

    def packets(held: list[tuple]) -> pa.RecordBatch:
        key, words, n = map(np.concatenate, zip(*held))
        one, n = _distinct(key, n)
        part = (key[one] >> 64 - part_bits) + (1 << part_bits - 1)
        return _packets(part, 1 << part_bits, {"words": words[one], "n": n.astype(np.uint32)})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for ids, follows in _stored(batches):
            held.append(places(ids, follows))
            size += len(held[-1][0])
            if size >= HELD_POINTERS:
                yield packets(held)
                held, size = [], 0
        if size:
            yield packets(held)

    return stored.mapInArrow(send, "part int, words binary, n binary").where(F.length("n") > 0)


def frequent_prefixes(words: np.ndarray, weight: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three-way quicksort of pointers by several keys, down to the last: for every beginning with a
    weight of at least ``least``, one of its pointers, its number of words and its weight.

    ``words[k]`` holds the (k + 1)-th word of each pointer, 0 after its end. All parts are split in the
    same step. A part's pointers are less than, equal to or greater than its pivot; the equal ones go on
    with the next word, and parts that are too light are given up."""
    pointer = np.random.default_rng(0).permutation(len(weight))
    part, depth = np.zeros(len(pointer), np.int64), np.zeros(1, np.int64)
    found = []
    while len(pointer):
        value = words[depth[part], pointer]
        pivot = np.zeros(len(depth), np.int64)
        pivot[part] = value
        side = part * 3 + (value > pivot[part]) + 2 * (value == pivot[part])
        total = np.bincount(side, weight[pointer], 3 * len(depth)).astype(np.int64)
        equal = np.arange(3 * len(depth)) % 3 == 2
        level = np.repeat(depth, 3) + equal
        heavy = (total >= least) & ~(equal & np.repeat(pivot == 0, 3))
        one = np.zeros(3 * len(depth), np.int64)
        one[side] = pointer
        new = np.flatnonzero(heavy & equal)
        found.append((one[new], level[new], total[new]))
        heavy &= level < len(words)
        number = np.cumsum(heavy) - 1
        stays = heavy[side]
        pointer, part, depth = pointer[stays], number[side[stays]], level[heavy]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3


def frequent_phrases(packets: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``words, a`` of every phrase of two or more words with at least ``least`` occurrences."""
    together = SORTED_POINTERS

    def phrases(words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Pointers of two words count these alone; the others count phrases from three words on.
        found = []
        for chosen, shortest, deepest in ((words[:, 2] == 0, 2, 2), (words[:, 2] != 0, 3, longest)):
            rows = np.flatnonzero(chosen)
            one, depth, total = frequent_prefixes(words[rows, :deepest].T, n[rows], least)
            keep = depth >= shortest
            found.append((words[rows[one[keep]]], depth[keep], total[keep]))
        return tuple(map(np.concatenate, zip(*found)))

    def run(packets: pa.Table) -> pa.Table:
        words = _flat(packets["words"], np.int64)[0].reshape(-1, longest)
        n = _flat(packets["n"], np.uint32)[0].astype(np.int64)
        # All pointers that begin alike are sorted together; a cut is made between their beginnings.
        route = _pair(_pair(words[:, 0], words[:, 1]), words[:, 2])
        order = np.argsort(route)
        route = route[order]
        found, start = [], 0
        while start < len(order):
            end = int(np.searchsorted(route, route[min(start + together, len(order)) - 1], "right"))
            found.append(phrases(words[order[start:end]], n[order[start:end]]))
            start = end
        taken, depth, total = map(np.concatenate, zip(*found))
        offsets = np.concatenate(([0], np.cumsum(depth))).astype(np.int32)
        return pa.table({"words": pa.ListArray.from_arrays(pa.array(offsets), pa.array(taken[np.arange(longest) < depth[:, None]])),
                         "a": total})

    return packets.groupBy("part").applyInArrow(run, "words array<bigint>, a bigint")


def scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Score each phrase by its weakest cut, and drop those that occur only within a longer one.

    Cut into parts with l and r occurrences among n words, a phrase of a occurrences scores
    floor(1000 a n / (l r)). A phrase lies only within longer ones if one with a single word more is as
    frequent."""
    size = F.size("words")
    counts = phrases.select(F.col("words").alias("part"), F.col("a").alias("f")).unionByName(
        words.where("word IS NOT NULL").select(F.array("id").alias("part"), F.col("n").alias("f")))
    inner = phrases.where(size > 2).select("a", F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"))
    within = inner.groupBy("words").agg(F.max("a").alias("longer"))
    kept = phrases.join(within, "words", "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    # The id of a word belongs to one language, so the first word tells the phrase's.
    totals = F.broadcast(words.where("word IS NULL").select("lang", F.col("n").alias("total")))    # one row per language
    languages = words.where("word IS NOT NULL").select(F.col("id").alias("first"), "lang").join(totals, "lang")
    cuts = (kept.withColumn("first", F.col("words")[0]).join(languages, "first")
            .withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, size))
            .join(counts.select(F.col("part").alias("left"), F.col("f").alias("l")), "left")
            .join(counts.select(F.col("part").alias("right"), F.col("f").alias("r")), "right"))
    # Exact in whole numbers of up to 38 digits.
    big = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"CAST({big('a')} * {big('total')} AS DECIMAL(34, 0)) * 1000BD div ({big('l')} * {big('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (cuts.groupBy("lang", "words", "a", "total").agg(weakest)
            .select("lang", "words", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def collocations(documents: DataFrame, least: int = LEAST, top: int = TOP, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    stored = saved(word_ids(texts), "word-ids")
    words = saved(spell_words(texts, saved(count_keys(stored, lambda ids, _: ids, least), "word-counts")), "phrase-words")
    pairs = bitmap(count_runs(stored, bitmap(words.where("word IS NOT NULL"), "id"), 2, least), "run")
    triples = bitmap(count_runs(stored, pairs, 3, least), "run")
    # A range holds the pointers of about a million words, however many there are in all.
    total = words.where("word IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    part_bits = max(PART_BITS, (total >> 20).bit_length())
    phrases = saved(frequent_phrases(pointers(stored, pairs, triples, longest, part_bits), least, longest), "phrases")
    # Only phrases that can be among the first, ties included, are spelled out.
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    best = scored(phrases, words).withColumn("place", place).where(F.col("place") <= top)
    found = best.select("*", F.posexplode("words").alias("at", "id"))
    columns = ["lang", "words", "a", "l", "r", "n", "score"]
    spelled = (found.join(words.where("word IS NOT NULL").select("id", "word"), "id").groupBy(*columns)
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
