"""The merge replay against the public library for the same rank file."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from tidewatch.llm import byte_pairs
from tidewatch.llm.byte_pairs import PATTERN, BytePairs, default_ranks

# Made-up texts, with characters that trip encoders, and pieces too long to be kept.
ODD = [None, "", " ", " \n\n  x", "it's IT'S 12345 don't", "é é 日本語 🙂🙂‍", "<|endoftext|>", "a\x00b\x1c\x85\xa0c",
       "xyzzy" * 500 + " ok", "a" * 3000, " " * 300 + "b", "ok", "ok"]


@pytest.fixture(scope="module")
def codec():
    return BytePairs(default_ranks())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_ids_equal_those_of_the_library(codec, library):
    rng = random.Random(4)
    alphabets = ["ab", "aAbB ", "the andio", "\n \t x", "éüñ a", "ab1 '.,", "日本 語", "sS'tT"]
    texts = ODD + ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 300))) for _ in range(600)]
    texts += [f"a{chr(c)}a {chr(c)}1{chr(c)}  {chr(c)}" for c in [*range(0x3000), *range(0x3000, 0x110000, 97)] if not 0xD800 <= c < 0xE000]
    expected = library.encode_ordinary_batch([t or "" for t in texts])
    for _ in range(2):
        assert [ids.tolist() for ids in codec.encode(texts)] == expected
    assert [byte_pairs.decode(ids, codec.tokens) for ids in expected] == [(t or "").encode() for t in texts]


def test_both_ways_to_encode_a_piece_agree(codec):
    rng = random.Random(5)
    pieces = [bytes(rng.choices(b"etaoin \xc3\xa9", k=rng.randint(1, 60))) for _ in range(500)]
    assert codec.replay(pieces) == [codec.replay_one(p) for p in pieces]
    assert codec.replay([]) == []


def test_a_full_store_of_pieces_changes_nothing(codec, monkeypatch):
    texts = ["some words", "other words", "some words"]
    expected = [ids.tolist() for ids in codec.encode(texts)]
    monkeypatch.setattr(byte_pairs, "KEPT_PIECES", 0)
    assert [ids.tolist() for ids in codec.encode(texts)] == expected


def test_digests_of_a_table(spark, tmp_path, library):
    rows = [(i if i != 4 else None, t, -i) for i, t in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id bigint, text string, ids int").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in byte_pairs.byte_pair_digests(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for key, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        assert got[key]["n_tokens"] == len(ids)
        assert got[key]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[key]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(empty)).collect() == []
