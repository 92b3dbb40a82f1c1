"""Scores of texts by a language model learned from the corpus itself.

Texts are coded word by word, and each bit is predicted by logistic context mixing. Frequent words
have codes of their own, predicted from the words before them (see :mod:`word_contexts`). Any other
word has one code in common with its like, and then a probability of its own with two sources: how
often it occurs in the training documents, and how it is spelled. For each bit of each letter, several
predictors look up how often a 0 or a 1 followed the last one to six letters, and a mixer weighs their
votes. How much of the probability is kept for spelling is the share of words that a corpus of this
size shows for the first time.

Spelling depends on the word alone, so each distinct word is spelled once, however often it occurs.
Those scores reach the texts by a join on the word. Frequent words, a table of bounded size, are sent
to every task instead: they make up most of any text, and no key of the join is hot without them.

Letters A-Z count as lower case. A word is a run of characters other than white space, and
every text ends with an end token. Null texts are empty. Rows with a null or repeated document
id are scored each on its own; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm import mixing as M
from tidewatch.llm import word_contexts as C
from tidewatch.llm import words as W
from tidewatch.llm.folds import held_out
from tidewatch.session import saved

ORDERS = (1, 2, 3, 4, 6)
SLOTS = 1 << 18
# At most so many words are sent to every task.
FREQUENT_WORDS = 1 << 18

_END = 32
_GATES = 8 * 4
_BLOCK_BYTES = 16 << 20
_WORDS_AT_ONCE = 50_000
_FIT_WORDS_AT_ONCE = 2_000


class Spelling(NamedTuple):
    """``votes`` are log odds by order and slot; the mixer has a gate for each place in letter and word."""

    votes: np.ndarray
    mixer: M.Mixer


def letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words in a row, each word closed by an end mark; their places in their
    words; and where each word begins."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    length = np.diff(offsets)
    begin = offsets[:-1] - offsets[0] + np.arange(len(words))
    letters = np.full(len(data) + len(words), _END, np.uint8)
    place = np.arange(len(letters)) - np.repeat(begin, length + 1)
    letters[place < np.repeat(length, length + 1)] = data
    return letters, place, begin


def _contexts(letters: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """Per order, a hash of the letters before each letter, no further back than its word's beginning."""
    out, h = [], np.full(len(letters), 0x811C9DC5, np.uint32)
    for back in range(1, max(ORDERS) + 1):
        before = np.concatenate((np.zeros(min(back, len(letters)), np.uint8), letters[:-back]))
        h = (h ^ np.where(place >= back, before, _END)) * np.uint32(0x01000193)
        if back in ORDERS:
            out.append(h ^ (h >> np.uint32(15)))
    return out


def _bits(letters: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For each of a letter's eight bits, highest first: its number, its value, and its slot per order."""
    shift = np.uint32(32 - SLOTS.bit_length() + 1)
    for bit in range(8):
        node = (letters.astype(np.uint32) | np.uint32(256)) >> np.uint32(8 - bit)
        salt = node * np.uint32(0x9E3779B1)
        yield bit, (letters >> np.uint8(7 - bit)) & 1, [((c ^ salt) * np.uint32(0x85EBCA6B)) >> shift for c in contexts]


def _gate(bit: int, place: np.ndarray) -> np.ndarray:
    return bit + 8 * np.minimum(place, 3)


def spelling_scores(words: pa.Array, spelling: Spelling) -> np.ndarray:
    """Natural log probability of each word's letters and end."""
    letters, place, begin = letters_of(words)
    total = np.zeros(len(letters))
    for bit, value, slots in _bits(letters, _contexts(letters, place)):
        gate = _gate(bit, place)
        mixed = M.mixed_vote([spelling.votes[o][slot] for o, slot in enumerate(slots)], spelling.mixer.weights, gate)
        total += M.log_probability(mixed, gate, value, spelling.mixer.refined)
    return np.add.reduceat(total, begin) if len(begin) else np.empty(0)


def count_words(documents: DataFrame) -> DataFrame:
    """``word, letters, n, uses``: hash and letters of every distinct word of the documents, how often
    it occurs where the column ``learn`` is true, and how often in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for texts in W.blocks(batch.column("text"), _BLOCK_BYTES):
                data = W.LOWER[texts.data]
                words = W.split(texts._replace(data=data))
                if not len(words.hashes):
                    continue
                rows = np.repeat(learn[texts.first_row:texts.first_row + len(texts.bounds) - 1], np.diff(words.first))
                order = np.argsort(words.hashes)
                hashes = words.hashes[order]
                new = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
                # Words and the gaps between them in turn, so that Arrow can pick words from the text itself.
                cuts = np.append(np.stack((words.start, words.end), 1).reshape(-1), len(data))
                spans = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[new].astype(np.int64)), spans.take(pa.array(order[new] * 2)).cast(pa.binary()),
                    pa.array(np.add.reduceat(rows[order].astype(np.int64), new)),
                    pa.array(np.diff(np.append(new, len(order))))], ["word", "letters", "n", "uses"])

    return (documents.select("text", "learn").mapInArrow(run, "word bigint, letters binary, n bigint, uses bigint")
            .groupBy("word").agg(F.any_value("letters").alias("letters"), F.sum("n").alias("n"), F.sum("uses").alias("uses")))


def learn_spelling(words: DataFrame) -> Spelling:
    """Count the bits of all distinct words with ``n > 0``, and learn from the same words how to mix the orders."""
    known = words.where("n > 0").select("letters")

    def count(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> None:
        for batch in batches:
            for k in range(0, len(batch), _WORDS_AT_ONCE):
                letters, place, _ = letters_of(batch.column("letters").slice(k, _WORDS_AT_ONCE))
                for _, value, slots in _bits(letters, _contexts(letters, place)):
                    for o, slot in enumerate(slots):
                        counts[o] += np.bincount(slot.astype(np.int64) * 2 + value, minlength=2 * SLOTS).astype(np.int32)

    counts = M.sum_tables(known, (len(ORDERS), 2 * SLOTS), count).reshape(len(ORDERS), SLOTS, 2)
    sent = words.sparkSession.sparkContext.broadcast(counts)

    def bits_of(batches: Iterator[pa.RecordBatch]) -> Iterator[M.Bits]:
        for batch in batches:
            for k in range(0, len(batch), _FIT_WORDS_AT_ONCE):
                letters, place, _ = letters_of(batch.column("letters").slice(k, _FIT_WORDS_AT_ONCE))
                for bit, value, slots in _bits(letters, _contexts(letters, place)):
                    # A word's own bits are taken out of the counts, so that it stands for a new word.
                    found = [sent.value[o][slot] - np.stack((1 - value, value), 1) for o, slot in enumerate(slots)]
                    yield M.Bits([np.log((f[:, 1] + 0.4) / (f[:, 0] + 0.4)) for f in found], _gate(bit, place), value)

    mixer = M.fit_mixer(known, _GATES, len(ORDERS), bits_of)
    return Spelling(np.log((counts[..., 1] + np.float32(0.4)) / (counts[..., 0] + np.float32(0.4))), mixer)


def frequent_words(words: DataFrame, most: int = FREQUENT_WORDS) -> tuple[DataFrame, int]:
    """The words used at least so often that there are at most ``most`` of them, and that number of uses."""
    level = F.floor(F.log2("uses") * 4)
    levels = words.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("uses").alias("uses")).orderBy(F.desc("level"))
    total, least = 0, 2**62
    for r in levels.collect():
        total += r["words"]
        if total > most:
            break
        least = r["uses"]
    return words.where(F.col("uses") >= least), least


def score_documents(documents: DataFrame) -> DataFrame:
    """Learn from the documents where ``learn`` is true and score them all: ``doc_id, learn, n_tokens,
    n_known, train_tokens, base_score, score, n_bytes``. Scores are log10 probabilities, ``base_score``
    by smoothed word counts alone."""
    context = documents.sparkSession.sparkContext
    documents = documents.select(F.col("doc_id").cast("bigint"), "text", "learn")
    lexicon = saved(count_words(documents))
    ends = documents.where("learn").count()
    total, distinct, once = lexicon.where("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    total, distinct = total + ends, distinct + (ends > 0)
    spelled = (once + 1) / (total + 1)
    sent = context.broadcast(learn_spelling(lexicon))

    def base_of(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), _WORDS_AT_ONCE):
                some = batch.slice(k, _WORDS_AT_ONCE)
                n = some.column("n").to_numpy()
                own = (1 - spelled) * n / max(total, 1) + spelled * np.exp(spelling_scores(some.column("letters"), sent.value))
                yield pa.RecordBatch.from_arrays(
                    [*(some.column(c) for c in ("word", "n", "uses")), pa.array(base_of(n)), pa.array(np.log10(own + 1e-300))],
                    ["word", "n", "uses", "base", "score"])

    scored = saved(lexicon.mapInArrow(score, "word bigint, n bigint, uses bigint, base double, score double"))
    frequent, least = frequent_words(scored)
    word, n, base, own = (c.to_numpy() for c in frequent.select("word", "n", "base", "score").toArrow().sort_by("word").columns)
    # Words that are frequent only outside the training documents have no code. Nor have those that
    # occur once: they show how often, and after which words, a new one is to be expected.
    coded = n >= max(least, 2)
    codes = C.assign_codes(word[coded], n[coded], total - ends - int(n[coded].sum()), ends)
    contexts = context.broadcast(C.learn_contexts(documents.where("learn"), codes))
    # What a word without a code adds to the code of rare words: its share among them.
    others = np.log10(max(1 - (10 ** own[coded]).sum() - ends / max(total, 1), spelled / 2))
    table = context.broadcast((word, n > 0, base, np.where(coded, 0, np.minimum(own - others, 0))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, *values = table.value
        for batch in batches:
            for texts in W.blocks(batch.column("text")):
                words = W.split(texts._replace(data=W.LOWER[texts.data]))
                hashes, rows = words.hashes.astype(np.int64), len(texts.bounds) - 1
                text = np.repeat(np.arange(rows), np.diff(words.first))
                at = np.minimum(np.searchsorted(word, hashes), max(len(word) - 1, 0))
                found = word[at] == hashes if len(word) else np.zeros(len(hashes), bool)
                known, base, own = (np.bincount(text[found], x[at[found]], rows) for x in values)
                rest = np.flatnonzero(~found)
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").slice(texts.first_row, rows), pa.array(np.diff(words.first) + 1),
                    pa.array(known.astype(np.int64) + (ends > 0)), pa.array(base + base_of(ends)),
                    pa.array(own + C.context_scores(words, contexts.value) / np.log(10)), pa.array(np.diff(texts.bounds)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rest, words.first).astype(np.int32)), pa.array(hashes[rest])),
                ], ["row", "n_tokens", "n_known", "base_score", "score", "n_bytes", "rare"])

    row = "struct<id: bigint, doc_id: bigint, learn: boolean>"
    sums = ["n_tokens", "n_known", "base_score", "score", "n_bytes"]
    texts = saved(documents.select(F.struct(F.monotonically_increasing_id().alias("id"), "doc_id", "learn").alias("row"), "text")
                  .mapInArrow(look_up, f"row {row}, n_tokens bigint, n_known bigint, base_score double, score double, "
                                       "n_bytes bigint, rare array<bigint>"))
    rare = (texts.select("row", F.explode("rare").alias("word")).join(scored, "word")
            .select("row", F.lit(0).cast("bigint").alias("n_tokens"), (F.col("n") > 0).cast("bigint").alias("n_known"),
                    F.col("base").alias("base_score"), F.least(F.col("score") - float(others), F.lit(0.0)).alias("score"),
                    F.lit(0).cast("bigint").alias("n_bytes")))
    return (texts.select("row", *sums).unionByName(rare).groupBy("row").agg(*[F.sum(c).alias(c) for c in sums])
            .select("row.doc_id", "row.learn", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
                    "base_score", "score", "n_bytes"))


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Learn from four of five documents and score them all, with the bits that each byte takes."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(documents.withColumn("learn", ~held_out(1, 5))).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        (-F.col("score") * np.log2(10) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
