"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept, and its result is written before the next one
reads it. All but the last return the columns of ``documents``; the last one returns the
pieces of the sequences. Texts of unknown language, near copies, and texts that leak a
benchmark item go; personal data is masked; the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.language import UNKNOWN, identify_languages, learn_languages
from tidewatch.llm.near_duplicates import without_near_duplicates
from tidewatch.llm.packing import place_pieces, write_pieces
from tidewatch.llm.personal_data import learn_judge, redact
from tidewatch.llm.tiling import without_leaks
from tidewatch.session import saved, work_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those mostly in scripts of languages that the labelled
    documents don't teach."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    labelled = identify_languages(rows, learn_languages(docs), key="row")
    return labelled.where((F.col("lang_pred") != UNKNOWN) & (F.col("foreign") <= 0.5)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put marks in place of addresses and numbers of persons."""
    return redact(docs, learn_judge(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and place them in sequences: each piece with its ids and its place."""
    return place_pieces(write_pieces(docs, work_root(spark, "pieces")))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
