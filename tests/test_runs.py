"""Full runs publish all tables together, rerun idempotently and survive a failed write."""

import os

import pytest
from pyspark.sql import functions as F

from ludex.operators.snapshot import commit_snapshot, current_version, read_snapshot
from ludex.plans.model import Model
from ludex.plans.runs import run_full_sync
from ludex.sources.tables import load_inputs


def test_rerun_is_idempotent_and_atomic(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "model")
    assert run_full_sync(spark, root, out) == 1
    counts = {t: read_snapshot(spark, out, t).count() for t in ("entities", "links", "library", "achievements",
                                                                "store_availability", "user_prefs")}
    assert run_full_sync(spark, root, out) == 2
    again = {t: read_snapshot(spark, out, t).count() for t in counts}
    assert again == counts
    # The second run found every availability row fresh and checked nothing new.
    model = Model(load_inputs(spark, root), availability_before=read_snapshot(spark, out, "store_availability"))
    assert model.availability_worklist.count() == 0

    failing = spark.range(3).select(F.raise_error(F.lit("write failed on purpose")).alias("x"))
    with pytest.raises(Exception):
        commit_snapshot(spark, out, {"links": read_snapshot(spark, out, "links"), "broken": failing})
    assert current_version(spark, out) == 2
    assert read_snapshot(spark, out, "links").count() == counts["links"]


def test_library_export_round_trip(spark, data_root, tmp_path):
    import json

    from ludex import jobs
    from ludex.sources.sinks import write_library_json

    root = os.path.join(data_root, "sf0.001")
    rows = jobs.library_export(spark, root)
    write_library_json(rows, str(tmp_path / "export"))
    back = {}
    for folder in os.listdir(tmp_path / "export"):
        if not folder.startswith("account_id="):
            continue
        for f in os.listdir(tmp_path / "export" / folder):
            if f.startswith("part-"):
                text = (tmp_path / "export" / folder / f).read_text().strip()
                if text:
                    back[int(folder.split("=")[1])] = json.loads(text)
    expected = {}
    for r in rows.collect():
        expected.setdefault(r.account_id, []).append(
            {"name": r.name, "app_id": r.app_id, "playtime_mins": r.playtime_mins, "genres": list(r.genres),
             "tags": list(r.tags), "cover_url": r.cover_url})
    for acc in expected:
        expected[acc].sort(key=lambda d: d["app_id"])
        got = [{k: d.get(k) for k in expected[acc][0]} for d in back[acc]]
        assert got == expected[acc]


def test_refresh_replaces_only_targeted_pairs(spark, data_root):
    import datetime as dt

    from ludex.plans.selected import refresh_links

    inputs = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    current = Model(inputs).promoted_links.select("account_id", "platform", "external_id", "link_title")
    acc = current.where(F.col("platform") == "steam").first().account_id
    targets = spark.createDataFrame([(acc, "steam", dt.datetime(2000, 1, 1))],
                                    "account_id long, platform string, requested_at timestamp")
    after = refresh_links(inputs, current, targets)
    untouched = current.where(~((F.col("account_id") == acc) & (F.col("platform") == "steam")))
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, untouched.collect()))
    same_day = targets.withColumn("requested_at", F.lit(dt.datetime(2030, 1, 1)))
    assert sorted(map(tuple, refresh_links(inputs, current, same_day).collect())) == sorted(
        map(tuple, current.collect()))


def test_views_from_published_snapshot(spark, data_root, tmp_path):
    from ludex.plans import profile, views
    from ludex.plans.published import PublishedModel

    root = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "model")
    run_full_sync(spark, root, out)
    built, published = Model(load_inputs(spark, root)), PublishedModel(spark, out)

    def rows(df):
        return sorted(repr(tuple(r)) for r in df.collect())

    assert rows(views.grid_view(published)) == rows(views.grid_view(built))
    assert rows(views.list_view(published)) == rows(views.list_view(built))
    assert rows(profile.top_genres(published)) == rows(profile.top_genres(built))
