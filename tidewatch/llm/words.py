"""Hashes of the words of many texts at once.

Word-based jobs look at every word of a corpus. Splitting each text into Python
strings costs more than the job itself, so this module works on the byte buffer
that Arrow hands over: it finds the runs of non-space bytes and gives each a
64-bit hash, with a handful of NumPy passes over a block of many texts.

A word is a run of bytes other than space and the control characters 9 to 13.
Two equal words always have equal hashes; two different ones practically never.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """A block of consecutive texts: ``data[bounds[i]:bounds[i + 1]]`` is text i."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Word j has ``hashes[j]`` and the bytes ``start[j]:end[j]`` of its block;
    text i has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into blocks of about ``size`` bytes; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield Texts(row, data[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row])
        row = last


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        out = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base]


def _span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span that lies in ``data``; a long text is taken in pieces that end between spans."""
    out = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        at = int(start[done])
        last = max(done + 1, int(np.searchsorted(end, at + BLOCK_BYTES, "right")))
        piece = data[at:int(end[last - 1])]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * _power(_BASE, len(piece))[:len(piece)], out=sums[1:])
        s, e = start[done:last] - at, end[done:last] - at
        out[done:last] = (sums[e] - sums[s]) * _power(_INVERSE, len(piece) + 1)[s]
        done = last
    return mix(out)


def spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start``, ``end`` and ``first`` of the words of a block of texts."""
    data, bounds = texts.data, texts.bounds
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~SPACE[data]
    starts, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    edge = bounds[:-1][np.diff(bounds) > 0]
    starts[edge] = word[1:-1][edge]
    ends[edge[1:] - 1] = word[1:-1][edge[1:] - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, bounds)


def split(texts: Texts) -> Words:
    """The words of a block of texts."""
    start, end, first = spans(texts)
    return Words(_span_hashes(texts.data, start, end), start, end, first)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words of one text: ``(hashes, first)``, where text i has
    the hashes ``first[i]:first[i + 1]``. A text of fewer words has one hash, of all its words;
    an empty text has none."""
    counts = np.diff(words.first)
    long = np.maximum(counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(long)))
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], long)
    padded = np.concatenate((words.hashes, np.zeros(n, np.uint64)))
    out = np.zeros(len(at), np.uint64)
    short = np.repeat(counts, long) < n
    until = np.repeat(words.first[1:], long)[short]
    for k in range(n):
        term = padded[at + k]
        if short.any():
            term[short] = np.where(at[short] + k < until, term[short], 0)
        out = out * np.uint64(_BASE) + term
    return mix(out), first
