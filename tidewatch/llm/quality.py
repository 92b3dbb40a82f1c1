"""Quality rules for documents: counts that mark junk, and compression bands.

Prose compresses within a narrow band that depends on its length. Text far above
the band repeats itself; text far below it is noise, such as encoded binaries. The
ratio of the whole text finds repetition at any distance; the ratios of fixed
chunks find long documents of which most is junk, whatever the rest looks like.

A null or empty text has no words and is not kept. Rows with a null or repeated
document id are judged each on its own, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm import words as W

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

CHUNK_BYTES = 4096
# From this many bytes on: the lowest and the highest ratio of size to compressed size that prose has.
# Short texts carry the compressor's fixed overhead, and long ones give it more to refer back to.
RATIO_BANDS = [
    (0, 0.0, 3.0),
    (256, 1.05, 3.2),
    (512, 1.2, 3.2),
    (1024, 1.35, 3.4),
    (4096, 1.45, 3.6),
    (65536, 1.5, 4.5),
]
MAX_BAD_CHUNKS = 0.5

_SIGNALS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "ratio double, ratio_in_band boolean, bad_chunks double")


def in_band(n_bytes: int, ratio: float) -> bool:
    """Whether a text of this size compresses as prose does."""
    _, low, high = next(band for band in reversed(RATIO_BANDS) if n_bytes >= band[0])
    return low <= ratio <= high


def _duplicate_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(lines) == 1 or len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_words(words: W.Words) -> np.ndarray:
    """Per word, whether it lies in a window of WINDOW_WORDS words that its text has more than once."""
    windows, first = W.shingles(words, WINDOW_WORDS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    key = W.mix(windows + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    repeated = np.zeros(len(key), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    at = np.flatnonzero(repeated)
    at += (words.first[:-1] - first[:-1])[text[at]]
    change = np.zeros(len(words.hashes) + WINDOW_WORDS + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + WINDOW_WORDS, -1)
    return np.cumsum(change)[:len(words.hashes)] > 0


def _ratios(compress, text: bytes) -> tuple[float, float]:
    """Ratio of the whole text, and the share of its chunks outside the band."""
    if not text:
        return 0.0, 0.0
    ratio = len(text) / len(compress(text))
    chunks = [text[k:k + CHUNK_BYTES] for k in range(0, len(text), CHUNK_BYTES)]
    if len(chunks) == 1:
        return ratio, float(not in_band(len(text), ratio))
    bad = sum(len(c) for c in chunks if not in_band(len(c), len(c) / len(compress(c))))
    return ratio, bad / len(text)


def quality_signals(documents: DataFrame) -> DataFrame:
    """``doc_id`` with the counts and compression ratios of its text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=3).compress
        symbol = np.zeros(256, bool)
        symbol[list(SYMBOLS)] = True
        for batch in batches:
            for texts in W.blocks(batch.column("text")):
                words, data = W.split(texts), texts.data
                per_text = lambda flags, bounds: np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])
                whole = [data[a:b].tobytes() for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
                ratios = [_ratios(compress, t) for t in whole]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(texts.first_row, len(whole)),
                    pa.array(np.diff(words.first)),
                    pa.array(per_text(~W.SPACE[data] & (data & 0xC0 != 0x80), texts.bounds)),
                    pa.array(per_text(symbol[data], texts.bounds)),
                    pa.array([_duplicate_lines(t) for t in whole], pa.int64()),
                    pa.array(per_text(_repeated_words(words), words.first)),
                    pa.array([r[0] for r in ratios], pa.float64()),
                    pa.array([in_band(len(t), r[0]) for t, r in zip(whole, ratios)], pa.bool_()),
                    pa.array([r[1] for r in ratios], pa.float64()),
                ], ["doc_id", *(c.split()[0] for c in _SIGNALS.split(", "))])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(measure, f"doc_id bigint, {_SIGNALS}")


def judge_quality(documents: DataFrame) -> DataFrame:
    """The signals of each document with ``base_failed`` (too short or repeating itself)
    and ``kept``: neither that nor outside the compression bands."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (quality_signals(documents).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.col("ratio_in_band") & (F.col("bad_chunks") <= MAX_BAD_CHUNKS)))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Judge every document by counts of its words, lines and symbols and by how well it compresses."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "ratio", "bad_chunks")
