"""Merge and unmerge requests on a small made-up entity model, and the laws of the merged views."""

import datetime as dt
import os
from collections import defaultdict
from types import SimpleNamespace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from ludex import jobs
from ludex.plans import merges
from ludex.plans.merges import apply_merge_requests, merged_grid
from ludex.plans.published import PublishedModel
from ludex.plans.runs import run_full_sync
from ludex.sources.tables import read_merge_requests


def _model(spark):
    order = "struct<rank:int, ext:string>"
    return SimpleNamespace(
        entities=spark.createDataFrame(
            [(1, "Alpha", None, None, (1, "1")), (1, "alpha ", "c.jpg", 77, (3, "P")), (1, "Gamma", None, None, (5, "X"))],
            f"account_id long, title string, cover_url string, catalog_id long, first_order {order}"),
        links=spark.createDataFrame(
            [(1, "steam", "1", None, "Alpha", (1, "1")), (1, "gog", "9", None, "Alpha", (2, "9")),
             (1, "psn", "P", 77, "alpha ", (3, "P")), (1, "xbox", "X", None, "Gamma", (5, "X"))],
            f"account_id long, platform string, external_id string, catalog_id long, entity_title string, order {order}"),
        genres=spark.createDataFrame([(1, "Alpha", "RPG"), (1, "alpha ", "RPG"), (1, "alpha ", "Indie")],
                                     "account_id long, entity_title string, genre string"),
        availability=spark.createDataFrame(
            [(1, "alpha ", "gog", True, "g1", dt.datetime(2026, 1, 1))],
            "account_id long, entity_title string, target_platform string, available boolean, external_id string, "
            "checked_at timestamp"),
        prefs=spark.createDataFrame(
            [(1, "alpha ", "up", False, dt.datetime(2025, 1, 1))],
            "account_id long, entity_title string, rating string, hidden boolean, updated_at timestamp"))


def _requests(spark, *rows):
    """Rows of (action, a, b, preferred title), a day apart."""
    return spark.createDataFrame(
        [(i, 1, action, *a, *b, preferred, dt.datetime(2025, 1, i)) for i, (action, a, b, preferred) in enumerate(rows, 1)],
        "request_id long, account_id long, action string, a_platform string, a_external_id string, "
        "b_platform string, b_external_id string, preferred_title string, requested_at timestamp")


ALPHA, OTHER, GAMMA = ("steam", "1"), ("psn", "P"), ("xbox", "X")
MERGE = ("merge", OTHER, ALPHA, "  Alpha Prime ")


def _entities(state):
    rows = state.entities.collect()
    names = {r.entity_id: r.entry for r in rows}
    return {r.entry: r for r in rows}, names


def test_merge_then_unmerge_and_rejects(spark):
    s = apply_merge_requests(_model(spark), _requests(spark, MERGE))
    ents, names = _entities(s)
    alpha = ents["steam:1"]
    assert alpha.title == "Alpha Prime" and alpha.cover_url == "c.jpg" and alpha.catalog_id == 77
    assert names[ents["psn:P"].merged_into] == "steam:1"
    assert sorted((names[r.entity_id], r.genre) for r in s.genres.collect()) == [("steam:1", "Indie"), ("steam:1", "RPG")]
    assert [(names[r.entity_id], r.target_platform) for r in s.availability.collect()] == [("steam:1", "gog")]
    assert [(names[r.entity_id], r.rating) for r in s.prefs.collect()] == [("steam:1", "up")]

    s = apply_merge_requests(_model(spark), _requests(
        spark, MERGE, ("unmerge", OTHER, GAMMA, None), ("unmerge", OTHER, ALPHA, None), ("merge", GAMMA, GAMMA, None),
        ("merge", ("xbox", "nope"), ALPHA, None)))
    ents, _ = _entities(s)
    assert ents["psn:P"].merged_into is None
    outcome = {r.request_id: (r.status, r.reason) for r in s.outcomes.collect()}
    assert outcome == {1: ("applied", None), 2: ("rejected", "not_merged"), 3: ("applied", None),
                       4: ("rejected", "same_entity"), 5: ("rejected", "unknown_link")}


def test_requests_on_merged_entries_reach_the_topmost(spark):
    chain = [MERGE, ("merge", GAMMA, OTHER, None)]
    ents, names = _entities(apply_merge_requests(_model(spark), _requests(spark, *chain)))
    assert names[ents["xbox:X"].merged_into] == "steam:1"
    undone = _requests(spark, *chain, ("unmerge", OTHER, GAMMA, None))
    ents, names = _entities(apply_merge_requests(_model(spark), undone))
    assert ents["xbox:X"].merged_into is None and names[ents["psn:P"].merged_into] == "steam:1"


def test_every_link_is_in_one_header(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    headers = jobs.entity_header(spark, root).collect()
    listed = [(r.account_id, link) for r in headers for link in r.links]
    links = jobs.full_sync(spark, root).select("account_id", "platform", "external_id").collect()
    assert sorted(listed) == sorted((r.account_id, f"{r.platform}:{r.external_id}") for r in links)
    grid = [(r.account_id, r.entry) for r in jobs.merged_grid(spark, root).collect()]
    assert grid and len(grid) == len(set(grid)) and set(grid) <= {(r.account_id, r.entry) for r in headers}


def _one_after_another(links, requests):
    """(title, entry merged into) per entry, and the requests that were applied, by a walk through all requests."""
    rank = {"steam": 1, "gog": 2, "psn": 3, "switch": 4, "xbox": 5}
    entry_of, held = {}, defaultdict(list)
    for r in links:
        entry_of[r.account_id, r.platform, r.external_id] = (r.account_id, r.entity_title)
        held[r.account_id, r.entity_title].append((rank[r.platform], r.external_id, r.platform))
    title, above, merged_at, applied = {e: e[1] for e in held}, {}, {}, set()

    def line(entry):
        return [entry] + (line(above[entry]) if entry in above else [])

    for number, r in enumerate(sorted(requests, key=lambda r: (r.requested_at, r.request_id))):
        a, b = (entry_of.get((r.account_id, *link)) for link in (
            (r.a_platform, r.a_external_id), (r.b_platform, r.b_external_id)))
        if a is None or b is None:
            continue
        tops = {line(a)[-1], line(b)[-1]}
        if r.action == "merge" and len(tops) == 2:
            survivor, other = sorted(tops, key=lambda e: (-len(held[e]), min(held[e])))
            title[survivor] = (r.preferred_title or "").strip() or title[survivor]
            above[other], merged_at[other] = survivor, number
        elif r.action == "unmerge" and len(tops) == 1 and a != b:
            between = set(line(a)) ^ set(line(b))  # the way from one to the other; its latest merge joined them
            del above[max(between, key=merged_at.get)]
        else:
            continue
        applied.add(r.request_id)
    name = {e: "{2}:{1}".format(*min(own)) for e, own in held.items()}
    return {(e[0], name[e]): (title[e], name.get(above.get(e))) for e in held}, applied


def test_a_run_publishes_the_library_after_merges(spark, data_root, tmp_path):
    root, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "model")
    run_full_sync(spark, root, out)
    published = PublishedModel(spark, out)
    expected, applied = _one_after_another(published.links.collect(), read_merge_requests(spark, root).collect())
    rows = published.merged.entities.collect()
    names = {r.entity_id: r.entry for r in rows}
    assert {(r.account_id, r.entry): (r.title, names.get(r.merged_into)) for r in rows} == expected
    assert {r.request_id for r in published.merged.outcomes.where("status = 'applied'").collect()} == applied
    chains = {e for e, (_, up) in expected.items() if up and expected[e[0], up][1]}
    assert applied and chains

    def as_text(grid):
        return sorted(repr(tuple(r)) for r in grid.collect())

    assert as_text(merged_grid(published, published.merged)) == as_text(jobs.merged_grid(spark, root))


def test_unrelated_requests_are_dealt_to_many_tasks(spark, monkeypatch):
    """Forty accounts made up for the test, each merging two entries of its own; however small they are."""
    def where(requests):
        task = TaskContext.get().partitionId()
        return pa.table({"request_id": requests["request_id"], "reason": [str(task)] * requests.num_rows} | {
            c: pa.nulls(requests.num_rows, pa.int64()) for c in ("survivor_id", "other_id", "entity_id")} | {
            c: pa.nulls(requests.num_rows, pa.string()) for c in ("title", "cover_url")} | {
            c: pa.nulls(requests.num_rows, pa.int64()) for c in ("catalog_id", "merged_into", "top_id", "holder_id")} | {
            "place": pa.nulls(requests.num_rows, pa.int32())})

    def everyone(table):
        return table.drop("account_id").crossJoin(spark.range(40).withColumnRenamed("id", "account_id"))

    monkeypatch.setattr(merges, "_work_off", where)
    model = SimpleNamespace(**{name: everyone(table) for name, table in vars(_model(spark)).items()})
    requests = everyone(_requests(spark, MERGE)).withColumn("request_id", F.col("account_id"))
    tasks = {r.reason for r in apply_merge_requests(model, requests).outcomes.collect()}
    assert len(tasks) > 1
