"""The language model: codes, the order of words, and the table of frequent words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidewatch.llm import language_model, mixing, word_contexts, words


def test_codes_can_be_told_apart():
    n = np.random.default_rng(4).zipf(1.3, 500).clip(1, 10**9)
    codes = word_contexts.assign_codes(np.arange(500), n, 7, 0)
    written = {format(int(b), "b")[1:] for b in codes.bits}
    assert len(written) == 502 and [len(format(int(b), "b")) - 1 for b in codes.bits] == codes.length.tolist()
    assert not any(code[:k] in written for code in written for k in range(1, len(code)))
    assert codes.length[:-2] @ n <= (np.log2(n.sum() / n) + 1.1) @ n


def test_tables_are_sent_in_small_parts():
    counts = np.arange(64 * 1000, dtype=np.int32).reshape(64, 1000)
    counts[5] = 0
    sent = list(mixing.table_parts(counts))
    assert max(batch.nbytes for batch in sent) < 2 * counts[0].nbytes
    found = {batch["part"][0].as_py(): np.frombuffer(batch["counts"][0].as_buffer(), np.int32) for batch in sent}
    assert sorted(found) == [k for k in range(64) if k != 5] and all((counts[k] == found[k]).all() for k in found)


def test_a_text_scores_alike_whatever_stands_beside_it():
    # Made-up texts, one of them long enough for the mixer to learn from it.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in rng.zipf(1.5, size) % 50) for size in (3, 900, 0, 40)]
    split = lambda some: words.split(next(words.blocks(pa.array(some))))
    known, n = np.unique(split(texts).hashes.astype(np.int64), return_counts=True)
    shape = (word_contexts.PREDICTORS, word_contexts.SLOTS)
    model = word_contexts.ContextModel(
        word_contexts.assign_codes(known[n > 1], n[n > 1], 5, 4), rng.normal(size=shape).astype(np.float32),
        rng.integers(0, 4, (2, shape[1]), np.uint8), word_contexts.M.new_mixer(word_contexts.GATES, word_contexts.PREDICTORS))
    together = word_contexts.context_scores(split(texts), model)
    assert np.allclose(together, [word_contexts.context_scores(split([t]), model)[0] for t in texts], rtol=1e-5)
    assert (together < 0).all()


def test_the_order_of_words_counts(spark):
    # Made-up sentences that always keep one order.
    rng = np.random.default_rng(6)
    sentence = lambda: " ".join(f"{part}{rng.integers(4)}" for part in ("the", "old", "river", "runs", "past", "every", "house"))
    learnt = [(i, " ".join(sentence() for _ in range(10)), True) for i in range(300)]
    text = " ".join(sentence() for _ in range(10))
    mixed = " ".join(rng.permutation(text.split()))
    documents = spark.createDataFrame([*learnt, (1000, text, False), (1001, mixed, False)], "doc_id long, text string, learn boolean")
    scores = {r["doc_id"]: r for r in language_model.score_documents(documents).where("not learn").collect()}
    assert scores[1000]["score"] > scores[1001]["score"] + 10
    assert np.isclose(scores[1000]["base_score"], scores[1001]["base_score"])


def test_frequent_words_are_bounded(spark):
    table = spark.range(1, 2001).selectExpr("id as word", "2000 div id as uses")
    chosen, least = language_model.frequent_words(table, 100)
    assert 50 < chosen.count() <= 100 and chosen.agg({"uses": "min"}).first()[0] == least
    assert language_model.frequent_words(table, 5000)[0].count() == 2000
    assert language_model.frequent_words(table.where("false"))[0].count() == 0


def test_every_training_text_teaches_the_mixer(spark, monkeypatch):
    # Made-up texts, every fifth of them held out.
    documents = spark.createDataFrame([(i, f"red w{i % 7} fox", i % 5 > 0) for i in range(100)], "doc_id bigint, text string, learn boolean")
    taught, fit = [], word_contexts.M.fit_mixer
    monkeypatch.setattr(word_contexts.M, "fit_mixer", lambda rows, *rest: taught.append((rows.columns, rows.count())) or fit(rows, *rest))
    assert language_model.score_documents(documents).count() == 100
    assert (["text"], 80) in taught
