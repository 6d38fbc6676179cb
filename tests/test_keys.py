"""Ids stay, are never shared, and published tables keep an account together."""

from pyspark.sql import functions as F

from ludex.operators.keys import assign_ids
from ludex.operators.snapshot import commit_snapshot, read_snapshot


def test_colliding_keys_get_ids_of_their_own(spark):
    """Hashes cut to 500 values for 300 keys, so that many collide."""
    narrow = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(500))
    keys = spark.range(300).select((F.col("id") % 7).alias("a"), F.when(F.col("id") > 0, F.col("id")).alias("b"))
    first = {(r.a, r.b): r.id for r in assign_ids(keys.where("b < 200").union(keys.where("b < 50")), hashed=narrow).collect()}
    known = assign_ids(keys.where("b < 200"), hashed=narrow)
    every = {(r.a, r.b): r.id for r in assign_ids(keys, known, hashed=narrow).collect()}
    assert len(first) == 199 and len(set(first.values())) == 199
    assert len(every) == len(set(every.values())) == 300 and first.items() <= every.items()


def test_plain_hashes_where_nothing_collides(spark):
    keys = spark.createDataFrame([(1, "x"), (1, None), (1, "x")], "a int, b string")
    expected = {r[0] for r in keys.select(F.xxhash64("a", "b")).collect()}
    assert {r.id for r in assign_ids(keys).collect()} == expected and assign_ids(keys.limit(0)).count() == 0


def test_an_account_lies_in_few_files(spark, tmp_path):
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "20"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    rows = spark.range(20_000).select(F.pmod(F.xxhash64("id"), F.lit(500)).alias("account_id"), "id").repartition(16)
    commit_snapshot(spark, str(tmp_path), {"rows": rows})
    found = read_snapshot(spark, str(tmp_path), "rows").select("account_id", F.input_file_name().alias("file")).toPandas()
    assert len(found) == 20_000 and found["file"].nunique() > 10 and found.groupby("account_id")["file"].nunique().max() <= 2
    for k, v in before.items():
        spark.conf.set(k, v)
