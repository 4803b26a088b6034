"""The text operators as jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapse.llm import (
    bpe,
    collocations,
    licenses,
    mixing,
    near_duplicates,
    packing,
    perplexity,
    quality_rules,
    repeats,
    secrets,
    sharding,
    vector_search,
    whitening,
)
from lapse.llm.batches import read_table


def vocabulary(name: str) -> str:
    """Path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, to compare tokenizers and their versions by digests."""
    return bpe.digests(read_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.packed_places(read_table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.listed(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without passages of 400 bytes or more that occur elsewhere too."""
    return repeats.digests(read_table(spark, sf_dir, "documents"))


def rule_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    return quality_rules.judged(read_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their shingles of four words."""
    return near_duplicates.grouped(read_table(spark, sf_dir, "documents"), size=4)


def perplexity_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good, and whether it is usual for the language."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    return perplexity.judged(read_table(spark, sf_dir, "documents"), trusted)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best inner products among all vectors for one vector in 20, to measure approximate indexes against."""
    return vector_search.nearest_of_sample(read_table(spark, sf_dir, "embeddings"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shard and a slot for every document, equal texts together where room allows."""
    return sharding.assigned(read_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices and texts in every document."""
    return licenses.found(read_table(spark, sf_dir, "documents"))


def whitened_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 16 strongest components of every vector without correlations, for fair distances and smaller indexes."""
    return whitening.components(read_table(spark, sf_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together, for vocabularies and for finding boilerplate."""
    return collocations.collocations(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a training mix takes, so that each source has its target share."""
    return mixing.mixed(read_table(spark, sf_dir, "documents"))
