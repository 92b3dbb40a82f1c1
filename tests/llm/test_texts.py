"""Operators on single texts, on made-up rows with odd ones among them."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm import language, language_model, packing, personal_data, quality, tiling, token_files, words
from tidewatch.llm.tokens import WordEncoder, default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: empty, blank, repeated, very long, and with characters that trip encoders.
ODD = [None, "", " \n", "one", "A b.\x0bc", "İstanbul ΟΔΟΣ.", "<|endoftext|> <|ENDOFTEXT|>", "x\x00y \x00", "é é",
       "a　b\x1cc", "one", "to be or not " * 3000, "IT'S 12.5%, isn't it?"]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i if i != 3 else None, t, "en" if t else None, i) for i, t in enumerate(ODD)] + [(1, "", None, 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score int")


def exact_ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_hashes_tell_words_apart():
    seen = {}
    for block in words.blocks(pa.array(ODD), 64):
        found = words.split(block)
        for i in range(len(block.bounds) - 1):
            expected = WORD.findall(ODD[block.first_row + i] or "")
            hashes = found.hashes[found.first[i]:found.first[i + 1]].tolist()
            assert len(hashes) == len(expected)
            for word, h in zip(expected, hashes):
                assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)


def test_encoder_equals_the_tokenizer():
    for kept in (1_000_000, 2):
        encoder = WordEncoder(default_tokenizer(), cached_words=kept)
        for _ in range(2):
            assert encoder.encode(ODD) == exact_ids(ODD)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1003 * bits // 8)
    for start, n in ((0, 1003), (5, 0), (17, 400), (1002, 1)):
        assert (token_files.unpack_ids(packed, bits, start, n) == ids[start:start + n]).all()


def test_token_files_hold_every_document_in_order(spark, odd_documents, tmp_path):
    token_files.write_token_files(odd_documents, str(tmp_path / "ids"), block_ids=50)
    rows = sorted(token_files.read_documents(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in rows), key=lambda i: -1 if i is None else i)
    end = np.array([token_files.END_ID], "<u4").tobytes()
    assert Counter(bytes(r["ids"]) for r in rows) == Counter(i + end for i in exact_ids([*ODD, ""]))
    everything = b"".join(bytes(r["ids"]) for r in rows)
    assert token_files.read_ids(spark, str(tmp_path / "ids"), 3, 90).tobytes() == everything[12:372]


def test_packing_places_each_id_once(spark, odd_documents, tmp_path):
    placed = packing.place_pieces(packing.write_pieces(odd_documents, str(tmp_path / "pieces")))
    rows = placed.orderBy("sequence_id", "offset").collect()
    ids = exact_ids([*ODD, ""])
    assert sum(r["length"] for r in rows) == sum(len(i) // 4 + 1 for i in ids)
    at = Counter()
    for r in rows:
        assert r["offset"] == at[r["sequence_id"]] and len(r["ids"]) == 4 * r["length"]
        at[r["sequence_id"]] += r["length"]
    assert max(at.values()) <= packing.SEQUENCE_TOKENS
    for r in packing.padded_sequences(placed).collect():
        assert len(r["ids"]) // 4 in (packing.SEQUENCE_TOKENS, r["n_tokens"])


def test_cutting_plan_covers_demand_with_little_waste():
    demand = np.bincount(np.random.default_rng(1).integers(1, 257, 20_000), minlength=257)
    plan = packing.cutting_plan(demand)
    assert (sum(p * n for p, n in plan) == demand).all()
    assert max(p @ np.arange(257) for p, _ in plan) <= 256
    assert sum(n for _, n in plan) <= 1.02 * (demand @ np.arange(257)) / 256
    assert packing.cutting_plan(np.zeros(257, int)) == []


def test_quality_counts_and_verdicts(spark):
    prose = " ".join(f"{a}{b}" for a in ("stone", "river", "cloud", "market", "letter") for b in "abcdefghij")
    noise = np.random.default_rng(2).integers(33, 126, 9000, np.uint8).tobytes().decode()
    texts = {1: prose, 2: "spam and eggs " * 200, 3: noise[:4000] + " " + " ".join(noise[4000 + 9 * i:4008 + 9 * i] for i in range(500)),
             4: "same line\nsame line\n\n\n# x", 5: None}
    rows = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [i for i in texts if rows[i]["kept"]] == [1]
    assert not rows[3]["base_failed"] and rows[2]["n_repeat_words"] == 600
    assert (rows[4]["n_dup_lines"], rows[4]["n_symbols"], rows[4]["word_chars"]) == (1, 1, 18)


def test_languages_and_their_spans(spark, odd_documents):
    # Made-up documents of a few common words each.
    english, german = "the river and the house with a garden ", "der Fluss und das Haus mit einem Garten "
    teach = spark.createDataFrame([("en", english * 5), ("de", german * 5), ("ru", "река и дом " * 9), (None, "x")], "lang string, text string")
    model = language.learn_languages(teach)
    texts = spark.createDataFrame([(1, english), (2, german * 2), (3, english * 3 + german), (4, "12 - 3"), (5, None), (6, "дом")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify_languages(texts, model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["en", "de", "en", "und", "und", "ru"]
    assert [s["lang"] for s in found[3]["spans"]] == ["en", "de"] and found[3]["spans"][1]["start"] == 3 * len(english)
    assert language.identify_languages(odd_documents, language.learn_languages(teach.where("false"))).where("lang_pred <> 'und'").count() == 0


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(3)
    scores, first = rng.normal(size=(11, 3)), np.array([0, 5, 5, 11])
    found = language.best_labels(scores, first, 1.0)
    value = lambda path, s: sum(s[np.arange(len(path)), path]) - (np.diff(path) != 0).sum()
    for a, b in zip(first, first[1:]):
        paths = np.array(np.meshgrid(*[range(3)] * (b - a))).reshape(b - a, -1).T if b > a else []
        assert b == a or np.isclose(value(found[a:b], scores[a:b]), max(value(p, scores[a:b]) for p in paths))


def test_tiling_finds_reordered_passages(spark):
    item = [f"w{i}" for i in range(30)]
    moved = " ".join(["start", *item[15:], "Middle.", *item[:15], "end"]).upper()
    documents = spark.createDataFrame([(1, moved), (2, " ".join(item[:20])), (3, None), (4, ""), (5, "x " + ", ".join(item))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "w1 w2")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): len(r["tiles"]) for r in tiling.leaked_items(documents, items).collect()}
    assert found == {(1, 7): 2, (5, 7): 1}
    kept = tiling.without_leaks(documents.withColumn("row", F.lit("kept")), items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4] and kept.columns == ["doc_id", "text", "row"]


def test_short_items_match_whole_texts_only(spark):
    documents = spark.createDataFrame([(1, "Yes, it is!"), (2, "yes it is so"), (3, "I say yes it is and mean it"), (4, "...")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "yes it is"), (8, "!")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in tiling.leaked_items(documents, items).collect()] == [(1, 7, 1.0)]


def test_tiling_agrees_with_a_naive_version():
    rng = np.random.default_rng(8)
    draw = lambda n: [f"w{k}" for k in rng.integers(0, 3, n)]

    def naive(text, item):
        """Words of the item that are covered, marking one longest free common run after the other."""
        in_text, in_item, covered = [False] * len(text), [False] * len(item), 0
        while True:
            best = (0, 0, 0)
            for i, j in np.ndindex(len(text), len(item)):
                k = 0
                while i + k < len(text) and j + k < len(item) and text[i + k] == item[j + k] and not in_text[i + k] and not in_item[j + k]:
                    k += 1
                best = max(best, (k, -i, -j))
            size, i, j = best[0], -best[1], -best[2]
            if size < tiling.SEED_WORDS:
                return covered
            in_text[i:i + size] = in_item[j:j + size] = [True] * size
            covered += size

    opening = draw(6)
    items = [opening + draw(10) for _ in range(8)] + [draw(12)]
    texts = [opening + draw(20) for _ in range(8)] + [items[0][8:] + draw(4) + items[0][:8], items[8] * 2]
    found = {(leak.row, leak.item): leak.coverage for leak in tiling.find_leaks(
        pa.array([" ".join(t) for t in texts]), tiling.index_items(list(range(9)), [" ".join(i) for i in items]), 0.6)}
    expected = {(t, i): naive(texts[t], items[i]) / len(items[i]) for t in range(len(texts)) for i in range(9)}
    assert found == {pair: c for pair, c in expected.items() if c >= 0.6} and len(found) >= 2


def test_word_scores_match_counts(spark, odd_documents):
    documents = odd_documents.withColumn("learn", F.coalesce(F.col("doc_id") != 12, F.lit(True)))
    rows = {r["doc_id"]: r for r in language_model.score_documents(documents).where("doc_id > 1").collect()}
    lower = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None]
    counts = Counter(w for i, t in enumerate([*ODD, ""]) if i != 12 for w in lower(t))
    total = sum(counts.values())
    for i in range(4, len(ODD)):
        expected = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in lower(ODD[i]))
        assert np.isclose(rows[i]["base_score"], expected) and rows[i]["train_tokens"] == total
        assert rows[i]["n_known"] == sum(counts[w] > 0 for w in lower(ODD[i])) and rows[i]["score"] < 0


def test_personal_data_is_found_and_masked(spark):
    # Made-up addresses and numbers.
    text = "é mail a.b@example.org, host 10.0.0.7 not 10.0.0.700, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, base string")
    nobody = personal_data.ProposalJudge([], 1.0)
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(rows.select("doc_id", "text"), nobody).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]] == [
        ("email", "a.b@example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    clean = {r["doc_id"]: r for r in personal_data.redact(rows, nobody).collect()}
    assert clean[1]["text"] == "é mail [EMAIL], host [IP] not 10.0.0.700, card [CARD], call [PHONE]."
    assert clean[2]["text"] is None and clean[3]["text"] == "" and clean[1]["base"] == "x"


def test_spreading_proposals_searches_each_text_once(spark):
    # Made-up texts with made-up numbers.
    rows = spark.createDataFrame([(1, "call (555) 010-0199 or 555-010-0142"), (2, "nothing here"), (3, None)], "id long, text string")
    spread = personal_data.one_per_proposal(personal_data.with_proposals(rows), "id")
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == len(personal_data.RULES) + len(personal_data.PROPOSALS)
    found = {(r["id"], r["p"]["hit"]) for r in spread.collect()}
    assert {(1, "(555) 010-0199"), (1, "555-010-0142")} <= found and {i for i, _ in found} == {1}


def test_unusual_forms_are_found_and_look_alikes_left(spark):
    # Made-up addresses and numbers, in words and forms that the trees were not shown.
    unusual = {"write to jo.doe [at] mail-host [dot] info today": "jo.doe [at] mail-host [dot] info", "call me: (212) 555-0188 ok": "(212) 555-0188",
               "my phone 212-555-0143 10.0.0.7": "212-555-0143", "fax 0171 5550123": "0171 5550123"}
    alike = ["invoice 8812345670 was paid", "born 1987-11-23 in", "book 978-3-16-148410-0", "id=7f3a99120045be", "ratio 3.14159265", "in 12 500 000 homes"]
    rows = spark.createDataFrame(list(enumerate([*unusual, *alike])), "doc_id long, text string")
    found = {r["text"]: {r["text"][s["start"]:s["end"]] for s in r["spans"]}
             for r in personal_data.find_personal_data(rows, personal_data.learn_judge(spark)).collect()}
    assert {t: found[t] - {"10.0.0.7"} for t in found} == {t: {v} for t, v in unusual.items()} | {t: set() for t in alike}


def test_hash_of_ids_is_unsigned(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"\x02\0\0\0"))).first()[0] == zlib.crc32(b"\x02\0\0\0")
