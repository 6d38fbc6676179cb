"""Write operators on small tables (made-up rows), including duplicate keys inside one batch."""

from pyspark.sql import functions as F

from ludex.operators import upsert as U


def test_upsert_update_columns_and_batch_order(spark):
    target = spark.createDataFrame([(1, "old", 5), (2, "two", 7)], "k int, name string, mins int")
    batch = spark.createDataFrame([(1, "renamed", 9, 2), (3, "first", 1, 1), (3, "second", None, 2),
                                   (1, "again", 11, 3)], "k int, name string, mins int, seq int")
    out = {r.k: (r.name, r.mins) for r in U.upsert(target, batch, ["k"], ["mins"], ["seq"]).collect()}
    assert out == {1: ("old", 11), 2: ("two", 7), 3: ("first", None)}
    full = {r.k: (r.name, r.mins) for r in U.upsert(target, batch, ["k"], None, ["seq"]).collect()}
    assert full[1] == ("again", 11) and full[3] == ("second", None)


def test_insert_ignore_fill_delete_update(spark):
    target = spark.createDataFrame([(1, None), (2, "b")], "k int, cover string")
    batch = spark.createDataFrame([(2, "x", 1), (3, "c2", 2), (3, "c1", 1)], "k int, cover string, seq int")
    ins = {r.k: r.cover for r in U.insert_ignore(target, batch, ["k"], ["seq"]).collect()}
    assert ins == {1: None, 2: "b", 3: "c1"}
    src = spark.createDataFrame([(1, "f1"), (2, "f2")], "k int, cover string")
    filled = {r.k: r.cover for r in U.fill_from(target, src, ["k"], "cover").collect()}
    assert filled == {1: "f1", 2: "b"}
    assert [r.k for r in U.delete_keys(target, spark.createDataFrame([(2,)], "k int"), ["k"]).collect()] == [1]
    upd = {r.k: r.cover for r in U.update_where(target, F.col("k") == 1, {"cover": F.lit("set")}).collect()}
    assert upd == {1: "set", 2: "b"}


def test_dimension_and_bridge(spark):
    dim = spark.createDataFrame([(7, "RPG")], "id long, name string")
    rows = spark.createDataFrame([("g1", "RPG"), ("g1", "Action"), ("g2", "Action"), ("g2", None)],
                                 "game string, genre string")
    dim2 = U.upsert_dimension(dim, rows, name_col="genre")
    names = {r.name: r.id for r in dim2.collect()}
    assert set(names) == {"RPG", "Action"} and names["RPG"] == 7
    assert U.upsert_dimension(dim2, rows, name_col="genre").count() == 2
    bridge = spark.createDataFrame([("g1", 7)], "game string, id long")
    out = U.build_bridge(bridge, rows, dim2, "game", "genre")
    assert sorted((r.game, r.id) for r in out.collect()) == sorted(
        [("g1", 7), ("g1", names["Action"]), ("g2", names["Action"])])
