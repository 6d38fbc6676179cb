"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.llm import alignment, bpe, copies, mixture, pii, quality, shards, simhash, topk, toxicity, warc, whitening


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone numbers, disguised ones included."""
    return pii.personal_data_report(_table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector, exactly."""
    return topk.similar_vectors_report(_table(spark, root, "embeddings"))


def uniform_shards(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of all documents into 16 shards of equal row counts."""
    return shards.shard_report(_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives, and what reading them back gives."""
    return warc.archive_report(_table(spark, root, "pages"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    return toxicity.toxicity_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixture.mixture_report(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and a keep-or-drop verdict for every document."""
    return quality.quality_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded into token ids and decoded again."""
    return bpe.token_report(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whitening.whitened_vectors(_table(spark, root, "embeddings"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how common their pairs are."""
    return alignment.alignment_report(_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which document stays of it."""
    return copies.copies_report(_table(spark, root, "documents"))
