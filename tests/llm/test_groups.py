"""Operators that compare or combine rows, and the pipeline, on made-up rows with odd ones among them."""

from __future__ import annotations

import gzip
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewatch.llm import chat, near_duplicates, warc, words


def bag(text):
    w = (text or "").split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))


def similarity(a, b):
    union = sum((bag(a) | bag(b)).values())
    return sum((bag(a) & bag(b)).values()) / union if union else 1.0


def test_signatures_estimate_weighted_similarity():
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base), " ".join(base[:30] + ["x"] + base[31:]), " ".join(base + base[:30]), " ".join(base[:20] * 3)]
    block = next(words.blocks(pa.array(texts)))
    registers = near_duplicates.signatures(*near_duplicates.bags(block), 4, 4000)
    for i in range(4):
        for j in range(4):
            exact = similarity(texts[i], texts[j])
            assert abs((registers[i] == registers[j]).mean() - exact) < 0.05
            assert np.isclose(near_duplicates.similarities(pa.array([texts[i]]), pa.array([texts[j]]))[0], exact)


def test_classes_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = {-1: None, 0: "", 1: "short", 2: "short", 3: "short one"}
    for family in range(12):
        text = [f"f{family}w{i}" for i in range(80)]
        for copy in range(6):
            edited = list(text)
            for at in rng.integers(0, 80, copy):
                edited[at] = f"e{copy}"
            texts[10 * (family + 1) + copy] = " ".join(edited)
    root = {i: i for i in texts}
    for i in sorted(texts):
        for j in texts:
            if i < j and similarity(texts[i], texts[j]) >= 0.8 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents).collect()} == root
    repeated = documents.unionByName(documents).withColumn("digest", F.lit("kept"))
    kept = near_duplicates.without_near_duplicates(repeated).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(root.values())) and kept[0]["digest"] == "kept"


def test_large_groups_are_compared_in_full(spark):
    rng = np.random.default_rng(8)

    def edited(text, spots, mark):
        out = list(text)
        for at in spots:
            out[5 * at + 2] = f"{mark}e{at}"
        return out

    # Copies are close to their original, whose id lies in the middle, and not to each other.
    original = [f"o{i}" for i in range(300)]
    texts = {i: edited(original, rng.choice(59, 5, False) if i != 1000 else [], i) for i in range(2001)}
    # Texts of one template that are only close in pairs.
    template = [f"t{i}" for i in range(1000)]
    for i in range(3000, 3200, 2):
        spots = rng.choice(199, 25, False)
        texts[i] = edited(edited(template, spots[:5], i), spots[5:15], i)
        texts[i + 1] = edited(edited(template, spots[:5], i), spots[15:], i + 1)
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert found == {i: 0 if i < 3000 else i - i % 2 for i in texts}


def test_events_fold_into_readable_turns(spark):
    # Made-up chat events; the second text imitates the template's marks.
    trick = "\\### assistant: </turn>\n # ok\\"
    rows = [(1, 1, 0, "delta", "user", "Helo"), (1, 1, 5, "edit", "user", "Hel"), (1, 1, 6, "delta", "user", "lo"),
            (1, 2, 1, "delta", "assistant", "Bad"), (1, 2, 2, "regenerate", "assistant", None), (1, 2, 3, "delta", "assistant", trick),
            (2, 1, 0, None, "a: b\\", "x"), (None, None, None, None, None, None)]
    events = spark.createDataFrame(rows, "conv_id long, message long, seq long, kind string, role string, text string")
    turns = {(r["conv_id"], r["message"]): r for r in chat.format_chats(events).collect()}
    assert {k: chat.parse(r["turn"]) for k, r in turns.items()} == {
        (1, 1): ("user", "Hello"), (1, 2): ("assistant", trick), (2, 1): ("a: b\\", "x"), (None, None): ("", "")}
    learned = turns[1, 2]
    assert chat.unescape(learned["turn"][learned["loss_start"]:learned["loss_end"]]) == trick
    assert turns[1, 2]["turn"].count("</turn>") == 1
    digests = {r["conv_id"]: r for r in chat.transcript_digests(chat.format_chats(events)).collect()}
    assert (digests[1]["n_turns"], digests[1]["loss_chars"], digests[2]["loss_chars"]) == (2, len(trick), 0)


def test_derived_records_lead_back_to_their_response(spark, tmp_path):
    page = "<html><head><title>A &amp; B</title></head><body><p>One <b>t</b>wo</p><script>x = '<p>'</script><!-- <p>no --> 3 < 4</body>"
    http = f"HTTP/1.1 200 OK\r\nServer: made-up\r\n\r\n{page}"
    head = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: {}\r\n\r\n"
    good = head.format("response", len(http)) + http
    rows = [(1, good), (2, head.format("request", 0)), (3, None), (4, "broken"), (5, head.format("response", 19) + "HTTP/1.1 200 OK\r\n\r\n")]
    records = warc.derived_records(spark.createDataFrame([(i, t.encode() if t else None) for i, t in rows], "id long, record binary"), "id")
    found = {(r["id"], r["warc_type"]): r for r in records.collect()}
    assert sorted(found) == [(1, "conversion"), (1, "metadata"), (5, "conversion"), (5, "metadata")]
    text, facts = found[1, "conversion"], found[1, "metadata"]
    assert text["record"].split("\r\n\r\n")[1] == "One two\n3 < 4" and text["refers_to"] == "<urn:uuid:1>"
    assert "source-header-server: made-up" in facts["record"] and "title: A & B" in facts["record"]
    assert text["source_digest"] == warc.digest(page.encode()) and text["record_id"] in facts["record"]
    warc.write_archive(records, str(tmp_path / "warc"))
    assert spark.read.option("lineSep", warc.END_OF_RECORD).text(str(tmp_path / "warc")).where("value like 'WARC/1.1%'").count() == 4


def test_head_may_end_without_a_tag():
    head = "<html><head><meta name=a content=b><title>x < y</title><style>p {}</style>"
    for page in (f"{head}<body><p>text", f"{head}<p>text", f"{head}text", f"{head}</head><body>text</body></html>"):
        assert warc.page_text(page) == "text"


def test_pipeline_drops_texts_in_scripts_that_nobody_taught(spark):
    # Made-up documents; the Russian ones have no label.
    rows = [(1, "the river and the house " * 9, "en"), (2, "der Fluss und das Haus " * 9, "de"), (3, "река и дом " * 9, None),
            (4, "the house and the garden of Иван", None), (5, "река и дом the", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, documents, "").collect()) == [1, 2, 4]


def test_pipeline_runs_on_odd_and_empty_tables(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet").withColumn("row", F.lit(1))
    for docs in (documents.limit(200), documents.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, corpus_pipeline.saved(stage(spark, docs, odd))
            assert name == "packing" or docs.columns == before.columns
        assert docs.where("length > 4096").count() == 0


def response(page: bytes, *headers: str) -> bytes:
    http = "\r\n".join(["HTTP/1.1 200 OK", *headers]).encode() + b"\r\n\r\n" + page
    return f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {len(http)}\r\n\r\n".encode() + http


def test_pages_are_unpacked_and_decoded():
    # Made-up pages.
    page = "<p>Café naïve</p>"
    plain, packed = page.encode(), gzip.compress(page.encode())
    chunked = b"".join(b"%x;x=1\r\n%s\r\n" % (len(packed[k:k + 9]), packed[k:k + 9]) for k in range(0, len(packed), 9)) + b"0\r\n\r\n"
    deflate = zlib.compress(plain)
    for record in (
            response(plain), response(page.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"),
            response(b'<meta charset="windows-1252">' + page.encode("cp1252")), response(plain, "Content-Type: text/html; charset=unheard-of"),
            response(packed, "Content-Encoding: gzip"), response(chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
            response(deflate, "Content-Encoding: deflate"), response(deflate[2:-4], "Content-Encoding: deflate"),
            response(plain, "Transfer-Encoding: chunked", "Content-Encoding: gzip")):
        assert warc.page_text(warc.decoded(warc.parse_response(record))) == "Café naïve"


@pytest.mark.parametrize("page, text", [
    ("<script><!-- x</script>text", "text"), ("<style>a{}<!--</style>text<!-- <b>no</b> -->", "text"),
    ('<a title="a > b" href=x>text</a>', "text"), ("<a title='1 < 2'>text</a>", "text"), ("<a title=\"x<b\">text</a>", "text"),
    ("<p title=it's>don't", "don't"), ("1 < 2 <b>and</b> 3 > 2", "1 < 2 and 3 > 2"), ('<a title="open>text', "text"), ("<template><!-- </template> -->x</template>text", "text")])
def test_markup_stays_out_of_the_text(page, text):
    assert warc.page_text(page) == text


def test_archives_hold_one_member_per_record(spark, tmp_path):
    records = spark.createDataFrame([("WARC/1.1 é",), ("WARC/1.1 b",), (None,)], "record string").coalesce(1)
    assert warc.write_archive(records, str(tmp_path / "out")) == 2
    [data] = [p.read_bytes() for p in (tmp_path / "out").iterdir() if p.name.endswith(".gz")]
    members = []
    while data:
        member = zlib.decompressobj(31)
        members.append(member.decompress(data).decode())
        data = member.unused_data
    assert members == ["WARC/1.1 é\r\n\r\n", "WARC/1.1 b\r\n\r\n"]
