"""Near-duplicate documents by weighted MinHash over runs of five words.

Documents are compared as bags: a run of words that occurs three times weighs three.
Signatures follow BagMinHash. Every (word run, unit of weight) owns a random process
of points in time, each falling on one register of the signature; a register keeps its
earliest point, and two bags agree on a register with the probability of their weighted
Jaccard similarity. Units of weight are grouped in doubling intervals (1, 2, 3-4, 5-8,
...) that share one process, so a heavy run costs no more than the logarithm of its
weight, and processes stop at the time by which all registers are filled.

Exact copies are collapsed first. Texts that agree on a whole band of registers become
candidates, and the exact similarity of two candidates decides whether they are linked.
Groups of linked texts are connected components, found by repeated joins.

Members of one component need no further comparison, so a band's group is first compared
with few of its texts: the first and the last one, then, if several components are left,
the one that shares most bands with others, such as the original of many edited copies.
Groups that still hold several components are compared in full, in blocks of bounded size.

Texts of fewer than five words match on all their words; null, empty and blank texts form
one class. Rows with a repeated id are each returned; a null id is kept, and the class of
texts that only null ids carry is null. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm import words as W
from tidewatch.session import saved

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# A pair at MIN_SIMILARITY shares no band with probability (1 - 0.8 ** 5) ** 25 = 0.00005.
BANDS, BAND_REGISTERS = 25, 5

_BLOCK_BYTES = 4 << 20
# A block of a group that is compared in full: bytes of its texts, where each text counts as TEXT_BYTES more.
GROUP_BYTES, TEXT_BYTES = 4 << 20, 500


def bags(texts: W.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, shingle, count`` for each distinct run of words of each text, sorted. Text number
    and 44 bits of the hash share one sort key."""
    shingles, first = W.shingles(W.split(texts), SHINGLE_WORDS)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = np.sort(text << np.uint64(44) | shingles >> np.uint64(20))
    new = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    count = np.diff(np.append(new, len(keys)))
    return (keys[new] >> np.uint64(44)).astype(np.int64), keys[new] & np.uint64((1 << 44) - 1), count


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int,
               registers: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """BagMinHash registers of each text; infinite where a text has no words."""
    out = np.full((n_texts, registers), np.inf)
    weight = np.bincount(text, count, n_texts)
    # Each register gets points at the rate of the text's weight. By this time an empty one is rare.
    horizon = np.divide(np.log(registers) + 5, weight, out=np.zeros(n_texts), where=weight > 0)
    todo = weight > 0
    while todo.any():
        out[todo] = np.inf
        low, high = 0, 1
        while True:
            at = np.flatnonzero((count > low) & todo[text])
            if not len(at):
                break
            state = W.mix(shingle[at] + np.uint64(high * 0x9E3779B97F4A7C15 & 2**64 - 1))
            time = np.zeros(len(at))
            while len(at):
                state = W.mix(state + np.uint64(0xD1B54A32D192ED03))
                time = time - np.log(_uniform(state)) / (registers * (high - low))
                alive = time < horizon[text[at]]
                at, state, time = at[alive], state[alive], time[alive]
                where = W.mix(state)
                register = ((where >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
                unit = low + 1 + ((where & np.uint64(0xFFFFFFFF)) * np.uint64(high - low) >> np.uint64(32)).astype(np.int64)
                real = unit <= count[at]
                np.minimum.at(out.reshape(-1), text[at[real]] * registers + register[real], time[real])
            low, high = high, 2 * high
        todo = todo & np.isinf(out).any(axis=1)
        horizon = horizon * 2
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash per text and band."""
    bits = registers.view(np.uint64).reshape(len(registers), BANDS, BAND_REGISTERS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(registers), BANDS))
    for k in range(BAND_REGISTERS):
        key = W.mix(key * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
    return key.astype(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in W.blocks(batch.column("text"), _BLOCK_BYTES):
            n = len(texts.bounds) - 1
            keys = band_keys(signatures(*bags(texts), n))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(texts.first_row, n), batch.column("digest").slice(texts.first_row, n),
                pa.array(np.diff(texts.bounds)),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1))),
            ], ["doc_id", "digest", "size", "bands"])


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the texts in each row. Two texts without words are equal."""
    n = len(left)
    both = pa.concat_arrays([left.cast(pa.large_string()), right.cast(pa.large_string())])
    sides, hashes, counts = [], [], []
    for texts in W.blocks(both, _BLOCK_BYTES):
        text, shingle, count = bags(texts)
        sides.append(text + texts.first_row)
        hashes.append(shingle)
        counts.append(count)
    side, shingle, count = map(np.concatenate, (sides, hashes, counts))
    total = np.bincount(side, count, 2 * n)
    row = side % n
    key = row.astype(np.uint64) << np.uint64(44) | shingle
    order = np.argsort(key)
    row, key, count = row[order], key[order], count[order]
    same = np.flatnonzero(key[1:] == key[:-1])
    shared = np.bincount(row[same], np.minimum(count[same], count[same + 1]), n)
    union = total[:n] + total[n:] - shared
    return np.divide(shared, union, out=np.ones(n), where=union > 0)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 500):
            some = batch.slice(k, 500)
            close = similarities(some.column("text_a"), some.column("text_b")) >= MIN_SIMILARITY
            yield some.select(["a", "b"]).filter(pa.array(close))


def close_pairs(texts: pa.Array, group: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all groups which similar texts connect. Every text is compared
    with all texts outside its group, as far as the group reaches by then."""
    parts = [(text + block.first_row, shingle, count)
             for block in W.blocks(texts, _BLOCK_BYTES) for text, shingle, count in [bags(block)]]
    text, shingle, count = map(np.concatenate, zip(*parts))
    total = np.bincount(text, count, len(texts)).astype(np.int64)
    # By size, so that the texts that can be similar to one stand next to it.
    order = np.argsort(total, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    by_rank = np.argsort(rank[text], kind="stable")
    text, count = rank[text][by_rank], count[by_rank]
    shingle = np.unique(shingle, return_inverse=True)[1][by_rank]
    first = np.searchsorted(text, np.arange(len(order) + 1))
    total, group = total[order], np.unique(group, return_inverse=True)[1][order]
    until = np.searchsorted(total, total / MIN_SIMILARITY + 1e-6, "right")
    own, pairs = np.zeros(len(shingle) + 1, np.int64), []
    for i in range(len(order)):
        others = slice(i + 1, until[i])
        if not (group[others] != group[i]).any():
            continue
        mine, theirs = slice(first[i], first[i + 1]), slice(first[i + 1], first[until[i]])
        own[shingle[mine]] = count[mine]
        shared = np.bincount(text[theirs] - i - 1, np.minimum(own[shingle[theirs]], count[theirs]), until[i] - i - 1)
        own[shingle[mine]] = 0
        union = total[i] + total[others] - shared
        similarity = np.divide(shared, union, out=np.ones(len(union)), where=union > 0)
        for j in np.flatnonzero((similarity >= MIN_SIMILARITY) & (group[others] != group[i])) + i + 1:
            if group[j] != group[i]:
                pairs.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return pairs


def _compare_block(table: pa.Table) -> pa.Table:
    ids = table.column("id").to_numpy()
    pairs = np.array(close_pairs(table.column("text"), table.column("root").to_numpy()), np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def connected_components(links: DataFrame) -> DataFrame:
    """``id, root`` for every id in ``links`` (``a, b``): the smallest id that links lead to.

    Alternates between joining each id's larger neighbours and its smaller ones to the
    smallest id it knows, which halves the depth of the forest in each round.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        edges = saved(edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, digest, class_id`` per document: the hash of its text, and the smallest
    document id among the texts that it is linked with, its own if there are none."""
    documents = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = documents.withColumn("digest", F.md5("text"))
    signed = saved(hashed.mapInArrow(_sign, "doc_id bigint, digest string, size bigint, bands array<bigint>"))
    texts = signed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.any_value("size").alias("size"), F.any_value("bands").alias("bands"))
    keys = saved(texts.where("id is not null").select("id", "size", F.explode("bands").alias("key")))
    ends = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).where("low < high")
    members = saved(keys.join(ends, "key"))

    def with_texts(rows: DataFrame, *names: str) -> DataFrame:
        # Only the texts asked for are read again and moved. An id with several texts stands for the one it leads.
        wanted = rows.select(F.explode(F.array(*names)).alias("id")).distinct()
        leaders = texts.select("id", "digest").join(wanted, "id", "left_semi")
        bodies = (hashed.join(leaders, (hashed["doc_id"] == leaders["id"]) & (hashed["digest"] == leaders["digest"]), "left_semi")
                  .select(F.col("doc_id").alias("id"), "text"))
        for name in names:
            rows = rows.join(bodies.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}")), name)
        return rows

    def linked(pairs: DataFrame) -> DataFrame:
        return saved(with_texts(saved(pairs.where("a <> b").distinct()), "a", "b").mapInArrow(_verify, "a bigint, b bigint"))

    def unsettled(roots: DataFrame) -> DataFrame:
        """Members of the groups that hold several components. All pairs of up to three texts are compared by then."""
        rows = (members.where("n > 3").select("key", "id", "size", "n").join(roots, "id", "left")
                .withColumn("root", F.coalesce("root", "id")))
        several = rows.groupBy("key").agg(F.min("root").alias("one"), F.max("root").alias("other"),
                                          F.sum(F.col("size") + TEXT_BYTES).alias("bytes")).where("one < other")
        return saved(rows.join(several.select("key", "bytes"), "key"))

    links = linked(members.select(F.explode(F.array(
        F.struct(F.col("low").alias("a"), F.col("id").alias("b")),
        F.struct(F.col("id").alias("a"), F.col("high").alias("b")))).alias("p")).select("p.*"))
    roots = saved(connected_components(links))
    rows = unsettled(roots)
    if not rows.isEmpty():
        reach = rows.groupBy("id").agg(F.sum("n").alias("reach"))
        central = (rows.join(reach, "id").groupBy("key")
                   .agg(F.max(F.struct("reach", "id", "root")).alias("c")).select("key", "c.id", "c.root"))
        links = links.unionByName(linked(rows.alias("r").join(central.alias("c"), "key").where("r.root <> c.root").select(
            F.least("r.id", "c.id").alias("a"), F.greatest("r.id", "c.id").alias("b"))))
        roots = saved(connected_components(links))
        rows = unsettled(roots)
    if not rows.isEmpty():
        # Each two blocks of a group meet once.
        parts = F.ceil(F.col("bytes") / GROUP_BYTES).cast("int")
        blocks = (rows.withColumn("own", F.pmod(F.xxhash64("id"), parts).cast("int"))
                  .select("key", "id", "root", "own", F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
                  .select("key", "id", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
        links = links.unionByName(with_texts(blocks, "id").withColumnRenamed("text_id", "text")
                                  .groupBy("key", "i", "j").applyInArrow(_compare_block, "a bigint, b bigint"))
        roots = connected_components(links)
    classes = (texts.select("digest", "id").join(roots, "id", "left")
               .select("digest", F.coalesce("root", "id").alias("class_id")))
    return signed.select("doc_id", "digest").join(classes, "digest")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The first document of each class, with all its columns."""
    row = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                           F.col("doc_id").cast("bigint"), F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    # Copies without an id are told apart by nothing, so the last step keeps one of each text.
    others = near_duplicate_classes(documents).where("doc_id <> class_id").select("doc_id", "digest")
    return (row.join(others, ["doc_id", "digest"], "left_anti")
            .dropDuplicates(["doc_id", "digest"]).select("row.*"))


def document_classes(spark, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "class_id")
