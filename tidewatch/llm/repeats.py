"""Periodic runs of words, found on a grammar of the texts instead of the texts themselves.

A run is a stretch of words that repeats with some period at least four times over and can't be
extended: a menu printed again and again, a stuck generator, a table of equal rows. The search has
three steps on each block of texts, all on NumPy arrays.

1. Pairs of neighbouring symbols that occur more than once are replaced by a new symbol, round after
   round and the most frequent first (Re-Pair). Copied passages, also of other texts in the block,
   become one symbol, and a long run becomes a few.
2. Every run lies across the border between the two halves of some symbol. So each symbol is searched
   at its border once, however often it occurs. What remains of a text after the last round is joined
   in pairs up to the whole text, and searched at those borders.
3. The runs of a symbol are carried to all places where it stands, and pieces of one run are merged.

Whether two stretches are equal is told by their hashes, modulo two primes of 31 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm import words as W

MIN_COPIES = 4
MIN_WORDS = 6

_PRIMES = ((2147483647, 1103515245), (2147483629, 1664525))
# Candidates that are tested together, which bounds the memory for a very long text.
_AT_ONCE = 1 << 22


class Rules(NamedTuple):
    """Symbols made of two: rule r stands for ``length[r]`` words, the first ``half[r]`` of which are its
    first half. ``places[first[r]:first[r + 1]]`` are the positions where it was put."""

    length: np.ndarray
    half: np.ndarray
    first: np.ndarray
    places: np.ndarray


class Runs(NamedTuple):
    """Words ``start`` to ``end`` repeat with ``period``; positions count over the whole block."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def _ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes one after the other: the group of each member, and its number there."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def compress(ids: np.ndarray, text: np.ndarray) -> tuple[Rules, np.ndarray]:
    """Re-Pair on many texts at once: the rules, and where the remaining symbols start.

    ``ids`` are word numbers from 0, ``text`` the number of the text that each belongs to. A round
    replaces every pair that is more frequent than the two pairs it overlaps with. A pair that occurs
    once will never occur twice, so later rounds count only pairs that repeat or are new."""
    symbol, start = ids.astype(np.int64), np.arange(len(ids))
    length = np.ones(len(ids), np.int64)
    alive = np.ones(max(len(ids) - 1, 0), bool)
    lengths, halves, counts, places = [], [], [], []
    fresh = int(ids.max(initial=-1)) + 1
    while True:
        at = np.flatnonzero(alive & (text[start[:-1]] == text[start[1:]]))
        if not len(at):
            break
        key = symbol[at] << 32 | symbol[at + 1]
        # In a stretch of one repeated symbol only every other pair can be replaced.
        same = (np.diff(at, prepend=-2) == 1) & (np.diff(key, prepend=-1) == 0)
        since = np.arange(len(at)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(at))))
        usable = since % 2 == 0
        _, pair, n = np.unique(key, return_inverse=True, return_counts=True)
        n = np.bincount(pair, usable, len(n)).astype(np.int64)
        rank = np.full(len(symbol) + 1, -1, np.int64)
        often = n[pair] > 1
        rank[at[often]] = (n[pair] << 32 | pair)[often]
        rank[at[~usable]] = -1
        chosen = often & usable & (rank[at] > rank[at - 1]) & (rank[at] > rank[at + 1])
        found = np.bincount(pair[chosen], minlength=len(n))
        chosen &= found[pair] > 1
        alive[at] = often
        if not chosen.any():
            break
        order = np.argsort(pair[chosen], kind="stable")
        here = at[chosen][order]
        rule = np.unique(pair[chosen][order], return_index=True)[1]
        lengths.append((length[here] + length[here + 1])[rule])
        halves.append(length[here][rule])
        counts.append(np.diff(np.append(rule, len(here))))
        places.append(start[here])
        symbol[here] = fresh + np.repeat(np.arange(len(rule)), counts[-1])
        fresh += len(rule)
        length[here] += length[here + 1]
        alive[here[here > 0] - 1] = True
        keep = np.ones(len(symbol), bool)
        keep[here + 1] = False
        alive = np.append(alive, True)
        alive[here] = True
        symbol, start, length, alive = symbol[keep], start[keep], length[keep], alive[keep][:-1]
    lengths, halves, counts, places = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (lengths, halves, counts, places))
    return Rules(lengths, halves, np.concatenate(([0], np.cumsum(counts))), places), start


class _Equality:
    """Tells how far two places of a sequence agree, forwards and backwards."""

    def __init__(self, ids: np.ndarray):
        self.tables = []
        for prime, base in _PRIMES:
            powers = np.ones(len(ids) + 1, np.uint64)
            n, step = 1, base
            while n < len(powers):
                powers[n:2 * n] = powers[:min(n, len(powers) - n)] * np.uint64(step) % np.uint64(prime)
                n, step = 2 * n, step * step % prime
            sums = np.zeros(len(ids) + 1, np.uint64)
            np.cumsum((ids.astype(np.uint64) + np.uint64(7)) * powers[:-1] % np.uint64(prime), out=sums[1:])
            self.tables.append((np.uint64(prime), powers, sums % np.uint64(prime)))

    def equal(self, a: np.ndarray, shift: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the ``n`` words from ``a`` are those from ``a + shift``."""
        out = np.ones(len(a), bool)
        for prime, powers, sums in self.tables:
            one = (sums[a + n] + prime - sums[a]) * powers[shift] % prime
            other = (sums[a + shift + n] + prime - sums[a + shift]) % prime
            out &= one == other
        return out

    def extent(self, at: np.ndarray, shift: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """Largest n up to ``room`` such that n words agree, from ``at`` on (step 1) or before it (step -1)."""
        low, high = np.zeros(len(at), np.int64), room.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_] + 1) // 2
            begin = at[open_] if step > 0 else at[open_] - middle
            same = self.equal(begin, shift[open_], middle)
            low[open_[same]] = middle[same]
            high[open_[~same]] = middle[~same] - 1
        return low


def _across(ids: np.ndarray, equality: _Equality, low: np.ndarray, border: np.ndarray, high: np.ndarray):
    """Runs within the words ``low`` to ``high`` that lie across ``border``: their window, start, end and period.

    A run of period q across the border holds a word that equals the one q further on either at the
    border or q words before it, and its neighbours agree too. Only such places are measured."""
    most = (high - low) // MIN_COPIES
    found = []
    windows = np.flatnonzero(most > 0)
    cuts = np.searchsorted(np.cumsum(most[windows]), np.arange(_AT_ONCE, most.sum() + _AT_ONCE, _AT_ONCE))
    for some in np.split(windows, np.unique(np.minimum(cuts + 1, len(windows)))):
        window, period = _ragged(most[some])
        window, period = some[window], period + 1
        for back in (0, 1):
            at = border[window] - back * period
            inside = np.flatnonzero((at >= low[window]) & (at + period < high[window]))
            inside = inside[ids[at[inside]] == ids[at[inside] + period[inside]]]
            a, q, w = at[inside], period[inside], window[inside]
            after = ids[np.minimum(a + 1, len(ids) - 1)] == ids[np.minimum(a + 1 + q, len(ids) - 1)]
            before = ids[np.maximum(a - 1, 0)] == ids[np.maximum(a - 1, 0) + q]
            a, q, w = a[after | before], q[after | before], w[after | before]
            start = a - equality.extent(a, q, a - low[w], -1)
            end = a + q + equality.extent(a, q, high[w] - a - q, 1)
            long = end - start >= np.maximum(MIN_WORDS, MIN_COPIES * q)
            found.append((w[long], start[long], end[long], q[long]))
    if not found:
        return (np.empty(0, np.int64),) * 4
    window, start, end, period = map(np.concatenate, zip(*found))
    # A run also repeats with the multiples of its period; these say nothing new.
    order = np.lexsort((period, end, start, window))
    smallest = np.append(True, np.any([np.diff(x[order]) != 0 for x in (window, start, end)], axis=0))[:len(order)]
    return tuple(x[order][smallest] for x in (window, start, end, period))


def _merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> Runs:
    """Join pieces of one run, and keep each run's smallest period."""
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    if not len(start):
        return Runs(start, end, period)
    # Pieces of one period belong together if they share as many words as the period.
    size = np.int64(end.max() + 1)
    reach = np.maximum.accumulate(end + period * size) - period * size
    begins = np.append(True, (np.diff(period) > 0) | (start[1:] > reach[:-1] - period[1:]))
    first = np.flatnonzero(begins)
    start, end, period = start[first], np.maximum.reduceat(end, first), period[first]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (np.diff(start) > 0) | (np.diff(end) > 0))
    return Runs(start[smallest], end[smallest], period[smallest])


def find_runs(ids: np.ndarray, first: np.ndarray) -> Runs:
    """All runs of texts of word numbers, sorted by start and period; text i has ``ids[first[i]:first[i + 1]]``."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    rules, left = compress(ids, text)
    equality = _Equality(ids)
    low = rules.places[rules.first[:-1]]
    rule, start, end, period = _across(ids, equality, low, low + rules.half, low + rules.length)
    copies = np.diff(rules.first)[rule]
    source, number = _ragged(copies)
    move = rules.places[rules.first[rule[source]] + number] - low[rule[source]]
    found = [(start[source] + move, end[source] + move, period[source])]
    # Join what is left of each text in pairs, then the pairs, and so on.
    begin, until, owner = left, np.append(left, len(ids))[1:], text[left]
    while len(begin) > 1:
        place = np.arange(len(begin)) - np.searchsorted(owner, owner)
        head = np.flatnonzero((place[:-1] % 2 == 0) & (owner[:-1] == owner[1:]))
        if not len(head):
            break
        found.append(_across(ids, equality, begin[head], begin[head + 1], until[head + 1])[1:])
        until[head] = until[head + 1]
        keep = np.ones(len(begin), bool)
        keep[head + 1] = False
        begin, until, owner = begin[keep], until[keep], owner[keep]
    return _merged(*map(np.concatenate, zip(*found)))


def collapsed(text: bytes, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> bytes:
    """The text's words with one copy of each run's repeated part, joined by single spaces."""
    words = text.split()
    if len(start):
        kept = np.ones(len(words), bool)
        for s, e, q in zip(start, end, period):
            kept[s + q:e] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def collapse_repeats(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, runs, collapsed``: each text's runs as ``start, length, period`` in words, by start and
    period, and the text with every run cut down to its first period.

    A null or blank text has no runs and an empty result. Rows are handled each on its own, so null or
    repeated keys do no harm, and other columns are ignored."""
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in W.blocks(batch.column("text")):
                words = W.split(texts)
                runs = find_runs(np.unique(words.hashes, return_inverse=True)[1], words.first)
                rows = len(texts.bounds) - 1
                at = np.searchsorted(runs.start, words.first)
                start = runs.start - np.repeat(words.first[:-1], np.diff(at))
                end = start + runs.end - runs.start
                data = texts.data.tobytes()
                short = [collapsed(data[texts.bounds[i]:texts.bounds[i + 1]], *(x[at[i]:at[i + 1]] for x in (start, end, runs.period)))
                         for i in range(rows)]
                spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end - start), pa.array(runs.period)], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key)[texts.first_row:texts.first_row + rows],
                     pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), spans),
                     pa.array(short, pa.binary()).cast(pa.string())], [key, "runs", "collapsed"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(
        run, f"{key} {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def repeat_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """What :func:`collapse_repeats` found as one row of numbers and digests per text: the number of
    runs, the run with most copies (the first of equals), and digests of all runs and of the result."""
    # Exact comparison of length / period: a run beats the best so far only by the cross-product.
    best = F.aggregate("runs", F.element_at("runs", 1), lambda b, r: F.when(
        r["length"] * b["period"] > b["length"] * r["period"], r).otherwise(b))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    with_best = found.withColumn("_best", F.when(F.size("runs") > 0, best))
    return with_best.select(
        key, F.size("runs").cast("bigint").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.floor(F.col("_best.length") * 1000 / F.col("_best.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
