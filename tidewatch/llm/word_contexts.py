"""Probability of each word after the words before it, bit by bit.

Every frequent word has a binary code, short for frequent ones; one more code stands for all
rare words and one for the end of a text. For each bit of a code, three predictors look up how
often a 0 or a 1 stood there: anywhere, after the last word, and after the last two. A mixer
weighs their votes by how well the last word and the last two are known. While a text is scored,
the mixer goes on learning from it, at first after 128 words, then after twice as many each time.
Every text starts from the same mixer, so its score doesn't depend on its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.llm import mixing as M
from tidewatch.llm import words as W

PREDICTORS = 3
SLOTS = 1 << 21
FIRST_WORDS = 128
# A count of 0, 1 or 2, up to 15, and more.
LEVELS = np.array([1, 3, 16])
GATES = (len(LEVELS) + 1) ** 2

_FIT_WORDS_AT_ONCE = 2_000
_END_HASH = np.uint64(0x9E3779B97F4A7C15)


class Codes(NamedTuple):
    """``words`` are the sorted hashes of the frequent words. Word k has ``bits[k]``, its code behind a
    leading 1, of ``length[k]`` bits. The last two codes are those of rare words and of the end."""

    words: np.ndarray
    bits: np.ndarray
    length: np.ndarray


class Tokens(NamedTuple):
    """Words and ends of a block of texts in order: text i has ``first[i]:first[i + 1]``."""

    symbol: np.ndarray
    contexts: list[np.ndarray]
    first: np.ndarray


def assign_codes(words: np.ndarray, n: np.ndarray, rare: int, ends: int) -> Codes:
    """A prefix code for sorted word hashes that occur ``n`` times each. A code takes as many bits
    as the word's share of all words calls for, rounded up."""
    n = np.maximum(np.append(n, (rare, ends)), 1).astype(float)
    length = np.maximum(np.ceil(np.log2(n.sum() / n)), 1).astype(np.uint64)
    order = np.argsort(length, kind="stable")
    unused = length.max() - length[order]
    width = np.uint64(1) << unused
    bits = np.empty(len(n), np.uint64)
    bits[order] = (np.cumsum(width) - width) >> unused
    return Codes(words, bits | (np.uint64(1) << length), length.astype(np.int64))


def tokens_of(words: W.Words, codes: Codes) -> Tokens:
    texts = len(words.first) - 1
    first = words.first + np.arange(texts + 1)
    is_end = np.zeros(first[-1], bool)
    is_end[first[1:] - 1] = True
    hashes = np.full(len(is_end), _END_HASH)
    hashes[~is_end] = words.hashes
    signed = words.hashes.astype(np.int64)
    at = np.minimum(np.searchsorted(codes.words, signed), max(len(codes.words) - 1, 0))
    known = codes.words[at] == signed if len(codes.words) else np.zeros(len(at), bool)
    symbol = np.full(len(is_end), len(codes.words) + 1)
    symbol[~is_end] = np.where(known, at, len(codes.words))
    # An end stands before each text's first word.
    last = np.concatenate(([_END_HASH], hashes[:-1]))[:len(hashes)]
    before = np.concatenate(([_END_HASH], last[:-1]))[:len(hashes)]
    before[first[:-1]] = _END_HASH
    return Tokens(symbol, [np.zeros(len(last), np.uint64), W.mix(last), W.mix(last * np.uint64(3) + before)], first)


def _bits(tokens: Tokens, codes: Codes, part: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each bit of the given tokens' codes: its token's place among them, its value, and its slot per predictor."""
    symbol = tokens.symbol[part]
    length = codes.length[symbol]
    token = np.repeat(np.arange(len(symbol)), length)
    left = (np.cumsum(length)[token] - np.arange(len(token)) - 1).astype(np.uint64)
    node = codes.bits[symbol][token] >> left
    value = (node & np.uint64(1)).astype(np.int64)
    salt = (node >> np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    return token, value, [(((c[part][token] ^ salt) * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64) for c in tokens.contexts]


def _token_blocks(batches: Iterator[pa.RecordBatch], codes: Codes) -> Iterator[Tokens]:
    for batch in batches:
        for texts in W.blocks(batch.column("text")):
            yield tokens_of(W.split(texts._replace(data=W.LOWER[texts.data])), codes)


def _slices(size: int, step: int) -> Iterator[slice]:
    return (slice(k, k + step) for k in range(0, size, step))


def _gate(levels: list[np.ndarray]) -> np.ndarray:
    return levels[0] * (len(LEVELS) + 1) + levels[1]


class ContextModel(NamedTuple):
    """``votes`` and ``levels`` (how often seen) by predictor and slot, and the mixer that texts start from."""

    codes: Codes
    votes: np.ndarray
    levels: np.ndarray
    mixer: M.Mixer


def learn_contexts(texts: DataFrame, codes: Codes) -> ContextModel:
    """Count the codes' bits in all ``texts``, and learn from all of them the mixer that texts start from."""
    context = texts.sparkSession.sparkContext
    sent_codes = context.broadcast(codes)

    def count(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> None:
        for tokens in _token_blocks(batches, sent_codes.value):
            for part in _slices(len(tokens.symbol), 1 << 15):
                _, value, slots = _bits(tokens, sent_codes.value, part)
                for k, slot in enumerate(slots):
                    np.add.at(counts[k], slot * 2 + value, np.int32(1))

    counts = M.sum_tables(texts.select("text"), (PREDICTORS, 2 * SLOTS), count).reshape(PREDICTORS, SLOTS, 2)
    sent = context.broadcast(counts)

    def bits_of(batches: Iterator[pa.RecordBatch]) -> Iterator[M.Bits]:
        # The last texts count most, so they are taken in random order: copies often lie together.
        rng = np.random.default_rng(0)
        mingled = (batch.take(pa.array(rng.permutation(len(batch)))) for batch in batches)
        for tokens in _token_blocks(mingled, sent_codes.value):
            for part in _slices(len(tokens.symbol), _FIT_WORDS_AT_ONCE):
                _, value, slots = _bits(tokens, sent_codes.value, part)
                # A bit's own occurrence is taken out, so that the text stands for a new one.
                found = [sent.value[k][slot] - np.stack((1 - value, value), 1) for k, slot in enumerate(slots)]
                yield M.Bits([np.log((f[:, 1] + 0.4) / (f[:, 0] + 0.4)).astype(np.float32) for f in found],
                             _gate([np.searchsorted(LEVELS, f.sum(1), "right") for f in found[1:]]), value)

    mixer = M.fit_mixer(texts.select("text"), GATES, PREDICTORS, bits_of)
    sent.unpersist()
    votes = np.log((counts[..., 1] + np.float32(0.4)) / (counts[..., 0] + np.float32(0.4)))
    return ContextModel(codes, votes, np.searchsorted(LEVELS, counts[1:].sum(-1), "right").astype(np.uint8), mixer)


def context_scores(words: W.Words, model: ContextModel) -> np.ndarray:
    """Natural log probability of each text's codes."""
    tokens = tokens_of(words, model.codes)
    sizes = np.diff(tokens.first)
    out = np.zeros(len(sizes))
    begin, step = 0, FIRST_WORDS
    rows = np.arange(len(sizes))
    weights = np.tile(model.mixer.weights, (len(rows), 1))
    while len(rows):
        n = np.minimum(sizes[rows] - begin, step)
        text = np.repeat(np.arange(len(rows)), n)
        places = np.arange(len(text)) + np.repeat(tokens.first[rows] + begin - (np.cumsum(n) - n), n)
        goes_on = sizes[rows] > begin + step
        change = np.zeros_like(weights)
        seen = np.zeros(len(weights))
        for part in _slices(len(places), 1 << 16):
            token, value, slots = _bits(tokens, model.codes, places[part])
            votes = [model.votes[k][slot] for k, slot in enumerate(slots)]
            gate = _gate([model.levels[k][slot].astype(np.int64) for k, slot in enumerate(slots[1:])])
            at = text[part][token]
            own = at * GATES + gate
            mixed = M.mixed_vote(votes, weights, own)
            out[rows] += np.bincount(at, M.log_probability(mixed, gate, value, model.mixer.refined), len(rows))
            if goes_on.any():
                learns = goes_on[at]
                own, error = own[learns], (value - M.sigmoid(mixed))[learns]
                seen += np.bincount(own, minlength=len(weights))
                for k, vote in enumerate(votes):
                    change[:, k] += np.bincount(own, error * vote[learns], len(weights))
        weights += M.LEARNING_RATE * change / np.sqrt(np.maximum(seen, 1))[:, None]
        weights = weights.reshape(len(rows), GATES, -1)[goes_on].reshape(-1, PREDICTORS)
        rows, begin, step = rows[goes_on], begin + step, step * 2
    return out
