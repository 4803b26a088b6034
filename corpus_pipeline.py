"""Prepare documents for training: filter, deduplicate, mask and pack them.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables, and returns
a table; all but the last return documents with the same columns as they got. Documents need ``doc_id`` and ``text``;
``n_chars``, where it is there, follows the text. ``run`` keeps each stage's result as
Parquet in the shared checkpoint folder, so that a failed stage starts from the last finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm import near_duplicates, packing, quality_rules, repeats, secrets
from lapse.llm.batches import read_table
from lapse.llm.jobs import vocabulary
from lapse.session import scratch_path


def _apart(docs: DataFrame) -> DataFrame:
    """Each row's text, with its other columns together in place of the id."""
    return docs.select(F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")]).alias("doc_id"), "text")


def _joined(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows like those of ``docs`` from what ``_apart`` gave, without documents of which no word is left."""
    left = texts.where(F.col("text").rlike(r"[^ \t-\r]")).select("doc_id.*", "text")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    return quality_rules.judged(rows).where("kept").select("doc_id.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Documents are told apart by their id and text, so different texts under one id, or without an id, are judged each
    for itself. Of rows alike in both, one stays.
    """
    rows = docs.withColumn("row of stage", F.xxhash64("doc_id", "text"))
    first = near_duplicates.grouped(rows, id_col="row of stage").where("kept").select(F.col("doc_id").alias("row of stage"))
    return rows.join(first, "row of stage", "left_semi").dropDuplicates(["row of stage"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share: strings of 240 bytes, which fifty words hardly stay under.

    Where a cut falls within a character, the character goes.
    """
    rest = repeats.without_repeats(_apart(docs), length=240)
    text = F.replace(F.make_valid_utf8(F.col("left").cast("string")), F.lit("\ufffd"), F.lit(""))
    return _joined(docs, rest.select("doc_id", text.alias("text")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    return _joined(docs, secrets.masked(_apart(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in training sequences."""
    return packing.packed_places(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus", name.replace(" ", "-"), unique=True)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
