"""Language identification of whole texts, with the spans of mixed ones.

Every word gets a score per language from its letter sequences, learned from
labelled documents. The script of a word (told by the ranges its letters lie in)
first narrows the languages down to those that use it. The most likely labelling
of the whole text is then found by the Viterbi algorithm, where a change of
language costs a fixed penalty: single odd words don't break a span, while a
quotation of some words in another language does.

The model is a table of fixed size, so it can be sent to every task whatever the
size of the corpus it was learned from. A text that is null or has no letter gets ``und``
with score 0. Any other text gets the best learned language; how much of it is written in
scripts that none of them uses is told by a share of its own. Rows with a null or repeated document id are labelled each on its own; other columns are ignored.
Without any labelled text everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm import words as W
from tidewatch.llm.folds import held_out

UNKNOWN = "und"
BUCKETS = 1 << 17
SWITCH_PENALTY = 12.0
# A language is a candidate for a script if at least this share of its words is written in it.
SCRIPT_SHARE = 0.001
# Bytes of text that are labelled together. The work arrays of a task are about 30 times as large.
BLOCK_BYTES = 2 << 20

# First bytes of UTF-8 letters that begin each script's ranges, in order.
SCRIPTS = {
    "none": 0x00, "latin": 0x41, "greek": 0xCE, "cyrillic": 0xD0, "armenian": 0xD5, "hebrew": 0xD7, "arabic": 0xD8,
    "indic": 0xE0, "georgian": 0xE1, "symbols": 0xE2, "kana": 0xE3, "han": 0xE4, "hangul": 0xEA, "other": 0xEE,
}

# Scripts whose words tell that a text is in another language; the rest are mostly signs.
_TELLING = ~np.isin(list(SCRIPTS), ["none", "symbols", "other"])

_LETTERS = W.LOWER.copy()
_LETTERS[:128][~np.array([chr(b).isalpha() for b in range(128)])] = 32
_SCRIPT_OF = (np.searchsorted(list(SCRIPTS.values()), np.arange(256), "right") - 1).astype(np.uint8)
_SCRIPT_OF[_LETTERS == 32] = 0
_SCRIPT_OF[128:192] = 0
# By place in the word: the bytes of a four-byte window that belong to it, and a space before them.
_OWN = np.array([0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
_EDGE = np.array([32 << 8, 32 << 16, 32 << 24, 0], np.uint32)


class LanguageModel(NamedTuple):
    """``scores[bucket, language]`` are log probabilities; ``allowed[script, language]`` are candidates."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


class _Features(NamedTuple):
    buckets: np.ndarray
    word_bucket: np.ndarray
    scripts: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _features(texts: W.Texts) -> _Features:
    """Buckets of the letter sequences of each word: up to four bytes, ending at each byte and at the word's end."""
    data = _LETTERS[texts.data]
    start, end, first = W.spans(texts._replace(data=data))
    length = end - start
    at = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
    place = np.minimum(at - np.repeat(start, length), 3)
    padded = np.concatenate((np.full(3, 32, np.uint8), data)).astype(np.uint32)
    window = padded[3:] | padded[2:-1] << np.uint32(8) | padded[1:-2] << np.uint32(16) | padded[:-3] << np.uint32(24)
    grams = window[at] & _OWN[place] | _EDGE[place]
    last = grams[np.cumsum(length) - 1] << np.uint32(8) | np.uint32(32) if len(length) else grams
    bucket = lambda g: (g * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    scripts = np.maximum.reduceat(_SCRIPT_OF[texts.data], start) if len(start) else np.empty(0, np.uint8)
    return _Features(bucket(grams), bucket(last), scripts, start, end, first)


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the given documents; rows without either teach nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for texts in W.blocks(batch.column("text")):
                f = _features(texts)
                sizes = np.concatenate(([0], np.cumsum(f.end - f.start)))[f.first]
                for i in range(len(texts.bounds) - 1):
                    language = languages[texts.first_row + i]
                    if language not in counts:
                        counts[language] = np.zeros(BUCKETS + len(SCRIPTS), np.int64)
                    words = slice(f.first[i], f.first[i + 1])
                    found = np.concatenate((f.buckets[sizes[i]:sizes[i + 1]], f.word_bucket[words],
                                            f.scripts[words].astype(np.uint32) + np.uint32(BUCKETS)))
                    np.add.at(counts[language], found, 1)
        for language, n in counts.items():
            slots = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(slots), pa.string()), pa.array(slots),
                                              pa.array(n[slots])], ["lang", "slot", "n"])

    # At most BUCKETS rows per language reach the driver, whatever the corpus.
    table = (documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
             .mapInArrow(count, "lang string, slot bigint, n bigint")
             .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    names = table.column("lang").combine_chunks().dictionary_encode()
    if isinstance(names, pa.ChunkedArray):
        names = names.combine_chunks()
    languages = sorted(names.dictionary.to_pylist())
    column = np.array([languages.index(x) for x in names.dictionary.to_pylist()], int)
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    if languages:
        counts[table.column("slot").to_numpy(), column[names.indices.to_numpy()]] = table.column("n").to_numpy()
    grams, scripts = counts[:BUCKETS], counts[BUCKETS:]
    seen = max(np.count_nonzero(grams.any(axis=1)), 1)
    scores = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * seen))
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)
    return LanguageModel(languages, scores.astype(np.float32), allowed)


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each item of many sequences at once, where a change of label costs
    ``penalty``. Sequence i has the rows ``first[i]:first[i + 1]`` of ``scores``."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    steps = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(steps), "left")
    labels = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(order), scores.shape[1]))
    back = np.empty(scores.shape, np.int16)
    for t in range(steps):
        n = active[t]
        now = total[:n]
        best = now.argmax(1)
        switch = now[np.arange(n), best][:, None] - penalty
        at = start[:n] + t
        back[at] = np.where(now >= switch, labels, best[:, None])
        np.maximum(now, switch, out=now)
        now += scores[at]
    out = np.zeros(len(scores), np.int16)
    label = total.argmax(1)
    for t in range(steps - 1, -1, -1):
        at = start[:active[t]] + t
        out[at] = label[:active[t]]
        label[:active[t]] = back[at, label[:active[t]]]
    return out


def word_scores(model: LanguageModel, f: _Features) -> np.ndarray:
    """Score of each word in each language. Languages that don't use the word's script are out,
    unless none does: then the word says nothing."""
    if not len(f.start):
        return np.empty((0, len(model.languages)), np.float32)
    begins = np.concatenate(([0], np.cumsum(f.end - f.start)[:-1]))
    scores = np.add.reduceat(model.scores[f.buckets], begins, axis=0) + model.scores[f.word_bucket]
    allowed = model.allowed[f.scripts]
    scores -= scores.max(axis=1, keepdims=True)
    return np.where(allowed, scores, np.where(allowed.any(axis=1, keepdims=True), np.float32(-100), 0))


def identify_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id",
                       penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The column ``key`` with ``lang_pred, score, foreign, spans``: the language of most letters, its
    share of them, the share of characters in words of untaught scripts, and each stretch of one
    language as ``start, end, lang`` in code points. A key can be a struct of all columns, to keep
    them beside the labels."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
    names = np.array([*model.languages, UNKNOWN], object)

    def label(texts: W.Texts, lettered: np.ndarray) -> list[pa.Array]:
        model, f = sent.value, _features(texts)
        n, k = len(texts.bounds) - 1, max(len(model.languages), 1)
        found = best_labels(word_scores(model, f), f.first, penalty) if model.languages else np.zeros(len(f.start), int)
        text = np.repeat(np.arange(n), np.diff(f.first))
        chars = np.concatenate(([0], np.cumsum(texts.data & 0xC0 != 0x80)))
        size, length = f.end - f.start, chars[f.end] - chars[f.start]
        foreign = (_TELLING & ~model.allowed.any(axis=1))[f.scripts]
        letters = np.bincount(text * k + found, size * ~foreign, n * k).reshape(n, k)
        total = np.bincount(text, size, n)
        untaught = np.bincount(text, length * foreign, n) / np.maximum(np.bincount(text, length, n), 1)
        known = lettered & (total > 0) & bool(model.languages)
        best = np.where(known, letters.argmax(1), len(model.languages))
        score = np.where(known, letters.max(1) / np.maximum(total, 1), 0.0)
        changes = np.flatnonzero(np.diff(text * k + found, prepend=-1)) if len(text) else np.empty(0, int)
        changes = changes[known[text[changes]]]
        until = np.minimum(np.append(changes, len(text))[1:] - 1, f.first[text[changes] + 1] - 1)
        origin = chars[texts.bounds[text[changes]]]
        runs = pa.StructArray.from_arrays(
            [pa.array(chars[f.start[changes]] - origin), pa.array(chars[f.end[until]] - origin),
             pa.array(names[found[changes]], pa.string())], fields=list(spans_type))
        offsets = np.searchsorted(text[changes], np.arange(n + 1)).astype(np.int32)
        return [pa.array(names[best], pa.string()), pa.array(score), pa.array(untaught), pa.ListArray.from_arrays(pa.array(offsets), runs)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            for texts in W.blocks(batch.column("text"), BLOCK_BYTES):
                rows = slice(texts.first_row, texts.first_row + len(texts.bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key)[rows], *label(texts, lettered[rows])], [key, "lang_pred", "score", "foreign", "spans"])

    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(key, "text",
                             F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
            .mapInArrow(run, f"{key} {kind}, lang_pred string, score double, foreign double, "
                             "spans array<struct<start: bigint, end: bigint, lang: string>>"))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Learn from three of four documents and label them all."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(documents.where(~held_out(2, 4)))
    return identify_languages(documents, model).select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score", "foreign", "spans")
