"""Byte-level BPE by replaying all merges over the vocabulary of a block of texts.

Encoding word by word repeats the same merges millions of times. Here the distinct pieces of a block
of texts lie side by side in one array of tokens, and an index lists the places of each possible
merge. The merges are taken in the order of their ranks, and only the neighbours of a merged pair
get new entries in the index. Every piece is thus encoded once, with all others at the same time.

The result is that of the public ``tiktoken`` library for the same rank file and pattern, without
special tokens. A null text is an empty one; rows are handled each on its own, so null or repeated
ids do no harm, and other columns are ignored.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cuts a text into pieces that are encoded each on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces that a Python worker remembers, and the longest one worth it: at most about 100 MB.
KEPT_PIECES = 500_000
KEPT_LENGTH = 40
# Bytes up to which pieces are encoded side by side.
SHORT_PIECE = 64
# Characters of text that are encoded together.
BLOCK_CHARS = 1 << 20


def default_ranks() -> str:
    """Path of the rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token of a rank file; ids that it leaves out are empty."""
    with open(path, "rb") as lines:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [found.get(i, b"") for i in range(max(found) + 1)]


class BytePairs:
    """Encodes with the rank file at ``path``. Ids are kept as the bytes of 32-bit numbers, which take a
    quarter of the memory of lists."""

    def __init__(self, path: str, pattern: str = PATTERN):
        import regex

        self.tokens = token_bytes(path)
        self.ranks = {token: rank for rank, token in enumerate(self.tokens) if token}
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        # Every way to put a token together from two others, as one number for the pair.
        self.base = len(self.tokens) + 1
        pairs = np.fromiter((x for t, rank in self.ranks.items() for k in range(1, len(t))
                             if t[:k] in self.ranks and t[k:] in self.ranks
                             for x in (self.ranks[t[:k]] * self.base + self.ranks[t[k:]], rank)), np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.pairs, self.merged = np.append(pairs[:, 0], 1 << 62), np.append(pairs[:, 1], 0)
        self.bytes = np.array([self.ranks[bytes((b,))] for b in range(256)], np.int64)

    def _entries(self, token: np.ndarray, after: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Index entries of the merges that are possible at some positions: rank first, then position."""
        pair = token[at] * self.base + token[after[at]]
        slot = np.searchsorted(self.pairs, pair)
        found = self.pairs[slot] == pair
        return self.merged[slot[found]] << 32 | at[found]

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, by replaying the merges on all pieces at once.

        The index holds the places of every possible merge in the order of ranks. Pieces don't
        influence each other, so a step takes the first entry of every piece, and then replaces the
        entries of the neighbours."""
        size = np.array([len(p) for p in pieces], np.int64)
        first = np.concatenate(([0], np.cumsum(size)))
        end = int(first[-1])
        piece = np.repeat(np.arange(len(pieces)), size)
        # A last position stands for "no neighbour": its token is part of no pair.
        token = np.append(self.bytes[np.frombuffer(b"".join(pieces), np.uint8)], self.base - 1)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        after[first[1:] - 1], before[first[:-1]] = end, end
        after[end] = before[end] = end
        index = np.sort(self._entries(token, after, np.arange(end)))
        next_of, changed = np.empty(len(pieces), np.int64), np.zeros(end + 1, bool)
        while len(index):
            at = index & 0xFFFFFFFF
            owner = piece[at]
            next_of[owner[::-1]] = at[::-1]
            chosen = next_of[owner] == at
            here = at[chosen]
            right, left = after[here], before[here]
            token[here], token[right] = index[chosen] >> 32, -1
            after[here] = after[right]
            before[after[here]] = here
            changed[here] = changed[right] = changed[left] = True
            kept = index[~changed[at]]
            changed[here] = changed[right] = changed[left] = False
            new = self._entries(token, after, np.concatenate((here, left[left < end])))
            index = np.sort(np.concatenate((kept, new)), kind="stable")
        alive = token[:-1] >= 0
        ids = token[:-1][alive].astype("<i4").tobytes()
        ends = (np.cumsum(np.bincount(piece[alive], minlength=len(pieces))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def replay_one(self, piece: bytes) -> bytes:
        """The same for a single long piece, where one merge a step would take too many steps."""
        token: list[bytes | None] = [bytes((b,)) for b in piece]
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        index: list[tuple[int, int]] = []

        def note(at: int) -> None:
            if at >= 0 and after[at] < len(token):
                rank = self.ranks.get(token[at] + token[after[at]])
                if rank is not None:
                    heapq.heappush(index, (rank, at))

        for at in range(len(token)):
            note(at)
        while index:
            rank, at = heapq.heappop(index)
            right = after[at]
            # An earlier merge may have taken a token of the pair.
            if token[at] is None or right == len(token) or token[at] + token[right] != self.tokens[rank]:
                continue
            token[at], token[right], after[at] = self.tokens[rank], None, after[right]
            if after[at] < len(token):
                before[after[at]] = at
            note(at)
            note(before[at])
        return np.array([self.ranks[t] for t in token if t is not None], "<i4").tobytes()

    def learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces that are not known yet. Those that are a token themselves need no merge."""
        data = [p.encode() for p in pieces]
        found = {p: self.ranks[d].to_bytes(4, "little") for p, d in zip(pieces, data) if d in self.ranks}
        rest = [(p, d) for p, d in zip(pieces, data) if d not in self.ranks]
        short = [(p, d) for p, d in rest if len(d) <= SHORT_PIECE]
        found.update(zip((p for p, _ in short), self.replay([d for _, d in short])))
        found.update((p, self.replay_one(d)) for p, d in rest if len(d) > SHORT_PIECE)
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [self.pieces(t) if t else [] for t in texts]
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        self.known.update(self.learn(new))
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<i4") for parts in split]
        for piece in new:
            if len(piece) > KEPT_LENGTH:
                del self.known[piece]
        return out


def decode(ids: list[int], tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def codec(path: str) -> BytePairs:
    """The codec of this Python worker, shared by its tasks."""
    return BytePairs(path)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Rows of about ``BLOCK_CHARS`` bytes together, with the number of the first."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(size, (size[row - 1] if row else 0) + BLOCK_CHARS, "right")))
        yield row, texts[row:last].to_pylist()
        row = last


def encode_texts(documents: DataFrame, ranks: str | None = None, key: str = "doc_id") -> DataFrame:
    """``key, ids``: the token ids of each text."""
    path = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in _blocks(batch.column("text")):
                ids = codec(path).encode(texts)
                offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key)[row:row + len(texts)],
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))], [key, "ids"])

    return documents.select(key, "text").mapInArrow(run, f"{key} {documents.schema[key].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for."""
    path = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, offsets = lists.values.to_numpy(), lists.offsets.to_pylist()
            texts = [decode(ids[a:b].tolist(), token_bytes(path)) for a, b in zip(offsets, offsets[1:])]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def byte_pair_digests(spark, sf_dir: str) -> DataFrame:
    """Encode all documents and decode them again: number of ids and digests of both."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return decode_ids(encode_texts(documents)).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
