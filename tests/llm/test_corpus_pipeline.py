"""The pipeline over the smallest tables: each stage takes effect on all that the one before kept."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, seen = docs.columns, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(str(tmp_path / str(number)))
        docs = seen[name] = spark.read.parquet(str(tmp_path / str(number)))
    assert all(seen[name].columns == columns for name, _ in corpus_pipeline.STAGES[:-1])
    labels = spark.read.parquet(f"{root}/labels.parquet")
    clean = labels.filter("toxic = 0").join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", "left_semi")
    assert clean.join(seen["toxicity"], "doc_id", "left_anti").count() <= 0.02 * clean.count()
    unique = seen["near duplicates"]
    assert unique.count() == unique.select("text").distinct().count() <= seen["toxicity"].select("text").distinct().count()
    assert seen["personal data"].filter(F.col("text").rlike("[a-z0-9]@[a-z0-9]+[.]example")).count() == 0
    assert seen["personal data"].count() == unique.count()
    assert docs.count() == seen["source mixture"].count() and docs.filter("not round_trip").count() == 0
