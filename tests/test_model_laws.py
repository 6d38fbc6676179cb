"""Laws and brute-force checks of model jobs that have no SQL statement."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ludex.plans import identity, profile
from ludex.plans.model import Model
from ludex.sources.tables import load_inputs


@pytest.fixture(scope="module")
def model(spark, data_root):
    return Model(load_inputs(spark, os.path.join(data_root, "sf0.01")))


def test_recommendations_equal_brute_force(model):
    fast = sorted(tuple(r) for r in profile.recommend_topk(model).collect())
    weights = profile.preference_profile(model).select("account_id", "genre", F.col("weighted_minutes").alias("w"))
    genres = profile.catalog_genres(model)
    owned = model.entities.where(F.col("catalog_id").isNotNull()).select("account_id", "catalog_id")
    scores = (weights.join(genres, "genre").groupBy("account_id", "catalog_id").agg(F.round(F.sum("w"), 6).alias("score"))
              .where(F.col("score") > 0).join(owned, ["account_id", "catalog_id"], "left_anti"))
    ranked = scores.withColumn("rank", F.row_number().over(
        Window.partitionBy("account_id").orderBy(F.col("score").desc(), "catalog_id"))).where("rank <= 10")
    brute = sorted(tuple(r) for r in ranked.select("account_id", "rank", "catalog_id", "score").collect())
    assert [r[:3] for r in fast] == [r[:3] for r in brute]
    assert all(abs(a[3] - b[3]) < 1e-6 for a, b in zip(fast, brute))


def test_scores_of_genre_sets_are_not_shuffled(model, monkeypatch):
    frame, plans = type(model.entities), []
    checkpoint = frame.checkpoint

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **kwargs)

    model.prepare()
    profile.preference_profile(model), profile.catalog_genres(model)
    monkeypatch.setattr(frame, "checkpoint", noted)
    profile.recommend_topk(model)
    after_scoring, found, _ = plans[-1].partition("BroadcastNestedLoopJoin")
    assert found and "Exchange" not in after_scoring


def test_owner_estimates_within_tolerance(model):
    est = {r.catalog_id: r.owners_estimate for r in profile.approx_distinct_owners(model).collect()}
    exact = {r.catalog_id: r.n for r in model.entities.where(F.col("catalog_id").isNotNull())
             .groupBy("catalog_id").agg(F.count_distinct("account_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= max(0.05 * v, 1.0) for k, v in exact.items())


def test_ids_links_and_merges(model):
    links = model.promoted_links
    ids = links.select(F.xxhash64("account_id", "platform", "external_id").alias("l"),
                       F.xxhash64("account_id", "entity_title").alias("e"), "account_id", "entity_title")
    assert ids.select("l").distinct().count() == links.count()
    assert ids.groupBy("account_id", "entity_title").agg(F.count_distinct("e").alias("n")).where("n > 1").count() == 0
    final = model.links
    assert final.count() == links.count()
    assert final.select("account_id", "platform", "external_id").distinct().count() == links.count()
    # One canonical entity per (account, catalogue id).
    per_catalog = final.where(F.col("catalog_id").isNotNull()).groupBy("account_id", "catalog_id").agg(
        F.count_distinct("entity_title").alias("n"))
    assert per_catalog.where("n > 1").count() == 0


def test_quiz_pairs_are_admissible(model):
    pairs = identity.quiz_pairs(model).collect()
    low = {(r.account_id, r.entity_title) for r in identity.low_signal_entities(model).collect()}
    per_account = {}
    for p in pairs:
        assert p.entity_a < p.entity_b
        assert (p.account_id, p.entity_a) in low and (p.account_id, p.entity_b) in low
        per_account.setdefault(p.account_id, []).append(p.pair_no)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in per_account.values())
