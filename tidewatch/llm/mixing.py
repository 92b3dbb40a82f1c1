"""Logistic mixing: several predictors of a bit vote, and learned weights combine their votes.

A vote is the log odds of a 1. Each bit falls under a gate, for example how well its context is
known, and each gate has weights of its own. A last table refines the answer by how such answers
have turned out under that gate. Weights and table are learned online, a small batch after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNING_RATE = 0.02
STEPS, REACH = 33, 8.0


class Mixer(NamedTuple):
    """``weights`` by gate and predictor; ``refined``, the final probability by gate and mixed vote."""

    weights: np.ndarray
    refined: np.ndarray


class Bits(NamedTuple):
    """What the predictors say of some bits: one array of votes per predictor, each bit's gate, and its value."""

    votes: list[np.ndarray]
    gate: np.ndarray
    value: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_mixer(gates: int, predictors: int) -> Mixer:
    return Mixer(np.full((gates, predictors), 1.2 / predictors, np.float32),
                 np.tile(sigmoid(np.linspace(-REACH, REACH, STEPS)), (gates, 1)).astype(np.float32))


def mixed_vote(votes: list[np.ndarray], weights: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return sum(vote * weights[:, k][gate] for k, vote in enumerate(votes))


def _step(mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = (np.clip(mixed, -REACH, REACH) + np.float32(REACH)) * np.float32((STEPS - 1) / (2 * REACH) * 0.99999)
    low = at.astype(np.int64)
    return low, at - low


def log_probability(mixed: np.ndarray, gate: np.ndarray, value: np.ndarray, refined: np.ndarray) -> np.ndarray:
    """Natural log of the probability that the mixer gave to the bits' values."""
    low, part = _step(mixed)
    at, table = gate * STEPS + low, refined.reshape(-1)
    p = (sigmoid(mixed) + table[at] * (1 - part) + table[at + 1] * part) / 2
    return np.log(np.clip(np.where(value, p, 1 - p), 1e-7, None))


def learn(mixer: Mixer, bits: Bits) -> None:
    """Adapt the mixer, in place, to how its answers to these bits turned out."""
    gates = len(mixer.weights)
    mixed = mixed_vote(bits.votes, mixer.weights, bits.gate)
    error = bits.value - sigmoid(mixed)
    pace = LEARNING_RATE / np.sqrt(np.maximum(np.bincount(bits.gate, minlength=gates), 1))
    for k, vote in enumerate(bits.votes):
        mixer.weights[:, k] += pace * np.bincount(bits.gate, error * vote, gates)
    low, part = _step(mixed)
    at = bits.gate * STEPS + low + (part > 0.5)
    n = np.bincount(at, minlength=mixer.refined.size)
    hits = np.bincount(at, bits.value, mixer.refined.size)
    table = mixer.refined.reshape(-1)
    table += ((hits - n * table) / (n + 200)).astype(np.float32)
    np.clip(table, 1e-6, 1 - 1e-6, out=table)


def fit_mixer(rows: DataFrame, gates: int, predictors: int,
              bits_of: Callable[[Iterator[pa.RecordBatch]], Iterator[Bits]]) -> Mixer:
    """Learn a mixer from all rows. Every task learns from its own, and the mixers are averaged,
    each gate by the bits that the task saw under it."""
    start = new_mixer(gates, predictors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, seen = Mixer(*(a.copy() for a in start)), np.zeros(gates)
        for bits in bits_of(batches):
            learn(mixer, bits)
            seen += np.bincount(bits.gate, minlength=gates)
        cells = np.concatenate(mixer, axis=1)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(cells.size)), pa.array((cells * seen[:, None]).reshape(-1)),
            pa.array(np.repeat(seen, cells.shape[1]))], ["cell", "total", "seen"])

    cells = np.concatenate(start, axis=1).reshape(-1)
    for r in (rows.mapInArrow(run, "cell bigint, total double, seen double").groupBy("cell")
              .agg(F.sum("total").alias("total"), F.sum("seen").alias("seen")).where("seen > 0").collect()):
        cells[r["cell"]] = r["total"] / r["seen"]
    weights, refined = np.split(cells.reshape(gates, -1), [predictors], axis=1)
    return Mixer(np.ascontiguousarray(weights), np.ascontiguousarray(refined))


def table_parts(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of a table that aren't all 0, one by one, so that no task holds its table several times over."""
    for k, values in enumerate(counts):
        if values.any():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([values.tobytes()], pa.binary())], ["part", "counts"])


def sum_tables(rows: DataFrame, shape: tuple[int, ...], count: Callable[[Iterator[pa.RecordBatch], np.ndarray], None]) -> np.ndarray:
    """Let every task ``count`` its rows into a table of a fixed shape, and add up the tables."""
    size = int(np.prod(shape))
    part = size // 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int32)
        count(batches, counts)
        yield from table_parts(counts.reshape(-1, part))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    out = np.zeros((size // part, part), np.float32)
    ddl = "part bigint, counts binary"
    # The tables have a fixed size, whatever the corpus.
    for r in rows.mapInArrow(run, ddl).repartition("part").mapInArrow(add, ddl).toArrow().to_batches():
        for at, counts in zip(r.column("part").to_pylist(), r.column("counts")):
            out[at] = np.frombuffer(counts.as_buffer(), np.float32)
    return out.reshape(shape)
