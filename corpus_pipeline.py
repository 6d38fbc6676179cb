"""Turn raw documents into token ids for training, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame. run() writes it as Parquet to the shared
folder and reads it again for the next stage, so that a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.bpe import decode_ids, encode_texts
from ludex.llm.mixture import mix_sources, repeated_documents
from ludex.llm.pii import mask_personal_data
from ludex.llm.simhash import keep_one_of_each
from ludex.llm.toxicity import drop_toxic
from ludex.session import ensure_checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic by the labels table."""
    return drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return keep_one_of_each(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return with_length(mask_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or cut the sources to their target weights; a document taken twice gives two rows."""
    return with_length(repeated_documents(mix_sources(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text; round_trip says whether its ids decode to the same bytes."""
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decode_ids(encode_texts(docs)).select("doc_id", "source", "lang", "ids", same.alias("round_trip"))


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("personal data", mask_private_data),
    ("source mixture", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; the result of the last."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
