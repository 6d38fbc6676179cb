"""Operators: pointer closure, literal search, request dispatch, preference patches."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from ludex.functions.text import contains_literal, match_key
from ludex.operators.closure import resolve_roots
from ludex.plans.sync import sync_dispatch


def test_closure_chains_missing_parents_and_cycles(spark):
    nodes = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6)], "catalog_id long, version_parent long")
    got = {r.catalog_id: (r.root_id, r.depth) for r in resolve_roots(nodes, "catalog_id", "version_parent").collect()}
    assert got[1] == (1, 0) and got[2] == (1, 1) and got[4] == (1, 3)
    assert got[5] == (5, 0)
    assert got[6] == (None, None) and got[7] == (None, None) and got[8] == (None, None)


def test_literal_search_and_match_key(spark):
    df = spark.createDataFrame([("100% Lantern",), ("lantern_x",), ("Other",)], "t string")
    assert df.where(contains_literal(F.col("t"), "0% l")).count() == 1
    assert df.where(contains_literal(F.col("t"), "N_X")).count() == 1
    assert df.where(contains_literal(F.col("t"), "")).count() == 3
    keys = spark.createDataFrame([("  Foo\t  BAR ",)], "t string").select(match_key(F.col("t"))).first()[0]
    assert keys == "foo bar"


def test_dispatch_order_and_permutation_law(spark):
    tokens = ["steam:wishlist", " gog ", "Steam", "igdb", "", "steam:library"]
    rows = []
    for i, perm in enumerate(itertools.permutations(tokens, len(tokens))):
        if i > 40:
            break
        rows.append((i, 1, ",".join(perm), False, dt.datetime(2024, 1, 1)))
    rows.append((1000, 1, None, True, dt.datetime(2024, 1, 1)))
    rows.append((1001, 1, "steam,steam:library,xbox,steam", False, dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(rows, "run_id long, account_id long, sources string, full_refresh boolean, "
                                     "requested_at timestamp")
    out = {r.run_id: r for r in sync_dispatch(df).collect()}
    steps = {tuple(out[i].steps) for i in range(len(rows) - 2)}
    assert steps == {("steam:library", "steam:wishlist", "gog", "igdb")}
    assert sorted(out[0].ignored_tokens) == ["", "Steam"]
    assert out[1000].steps == [] and out[1000].ignored_tokens == []
    assert out[1001].steps == ["steam", "xbox"]
