"""Cases in which rows or pairs once went missing."""

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ludex.functions.titles import norm_text
from ludex.plans import identity, profile, purchases, runs, views
from ludex.plans.model import Model, join_entities
from ludex.session import ensure_checkpoint_dir
from ludex.sources.payloads import reject_reason
from ludex.sources.tables import PURCHASES_SCHEMA, SCHEMAS, load_inputs
from tests.payload_rows import payload, payload_df


@pytest.fixture(scope="module")
def model(spark, data_root):
    return Model(load_inputs(spark, os.path.join(data_root, "sf0.01")))


def test_only_whole_documents_are_usable(spark):
    """Bodies made up for the test."""
    xml = "<gamesList><steamID64>1</steamID64><games><game><appID>1</appID></game></games></gamesList>"
    cases = [("owned_games", b, ok) for b, ok in (
        ('{"a": [1]}', True), (" [1, 2] \n", True), ('{"a": 1} x', False), ('{"a": 1}{"b": 2}', False), ('{"a": 1', False),
        ('{"a": 1, "a": 2}', True), ("1, 2", False), ("[1],[2]", False), ('"text"', True))] + [("games_xml", b, ok) for b, ok in (
            (xml, True), (f'<?xml version="1.0" encoding="UTF-8"?>\n{xml}\n', True), (xml + xml, False), (xml + "text", False),
            (xml[:-12], False), ("<other/>", False))]
    rows = spark.createDataFrame(cases, "endpoint string, body string, ok boolean").select(
        "*", reject_reason(F.lit(200), F.col("endpoint"), F.col("body")).alias("reason"))
    assert [(r.body, r.reason) for r in rows.collect() if (r.reason is None) != r.ok] == []


def test_entities_without_title_keep_their_links(spark):
    links = spark.createDataFrame([(1, None, "a"), (1, "t", "b"), (2, None, "c")], "account_id long, entity_title string, link string")
    entities = links.select("account_id", "entity_title", F.lit(1).alias("n"))
    assert {r.link for r in join_entities(links, entities).collect()} == {"a", "b", "c"}


def test_quiz_pairs_are_as_many_as_there_are(spark):
    rng = random.Random(1)
    rows = [(a, f"t{i}", f"s{rng.randrange(1 + a % 7)}", rng.choice([None, 1, 2, 3])) for a in range(60) for i in range(a % 13)]
    rows += [(99, f"t{i:02}", f"s{i % 8}", 1 if i % 8 < 7 else 2) for i in range(40)]  # one root in seven series
    chosen = defaultdict(list)
    df = spark.createDataFrame(rows, "account_id long, entity_title string, series string, root_id long")
    for r in identity.choose_pairs(df, 5).collect():
        chosen[r.account_id].append((r.entity_a, r.entity_b))
    per_account = defaultdict(list)
    for account, *entity in rows:
        per_account[account].append(entity)
    for account, entities in per_account.items():
        fit = {tuple(sorted((a[0], b[0]))) for a, b in combinations(entities, 2)
               if a[1] != b[1] and (a[2] is None or a[2] != b[2])}
        assert set(chosen[account]) <= fit and len(set(chosen[account])) == len(chosen[account]) == min(5, len(fit))


def test_every_scored_link_gets_a_row(model):
    links = model.resolved.select("account_id", "platform", "external_id", "title")
    scored = identity.score_links(model, links)
    assert scored.count() == links.count()
    assert scored.where("score is null and decision <> 'rejected'").count() == 0


def test_similar_titles_equal_all_pairs(spark):
    rng = random.Random(2)
    titles = sorted({" ".join(rng.choice("a b c d e f g".split()) for _ in range(rng.randint(1, 6))) for _ in range(120)})
    overlap = lambda x, y: len(set(x.split()) & set(y.split())) / len(set(x.split()) | set(y.split()))
    left, right = titles[::2], titles[1::2]
    found = identity.similar_titles(spark.createDataFrame([(t,) for t in left], "norm string"),
                                    spark.createDataFrame([(t,) for t in right], "cnorm string"), 0.5).collect()
    assert {(r.norm, r.cnorm) for r in found} == {(x, y) for x in left for y in right if overlap(x, y) >= 0.5}


def test_merge_suggestions_equal_plain_grouping(model):
    links = defaultdict(list)
    for r in model.links.collect():
        if r.entity_title is not None:
            links[r.account_id, norm_text(r.entity_title)].append((r.entity_title, r.platform, r.order))
    expected = {}
    for (account, key), rows in links.items():
        titles, stores = sorted({r[0] for r in rows}, key=str.encode), sorted({r[1] for r in rows})
        if key and len(titles) > 1 and len(stores) > 1:
            first = {t: min(r[2] for r in rows if r[0] == t) for t in titles}
            survivor = min(titles, key=lambda t: (-sum(r[0] == t for r in rows), first[t]))
            expected[account, key] = (titles, stores, survivor)
    found = identity.duplicate_title_merge(model).collect()
    assert {(r.account_id, r.match_key): (r.titles, r.platforms, r.survivor) for r in found} == expected


def test_purchase_facts_take_the_strongest_record(spark):
    library = spark.createDataFrame([(1, "psn", k, "subscription", None, None) for k in "abc"],
                                    "account_id long, platform string, external_id string, purchase_source string, "
                                    "purchased_at timestamp, first_played_at timestamp")
    stamp = "2024-01-0{} 00:00:00".format
    rows = [(1, "a", "subscription", stamp(1), stamp(5)), (2, "a", "purchased", stamp(4), None), (3, "a", "purchased", stamp(3), stamp(6)),
            (4, "b", "Subscription", stamp(2), None), (5, "b", None, stamp(1), None), (6, "z", "purchased", stamp(1), None)]
    records = spark.createDataFrame(rows, "purchase_id long, external_id string, acquisition_type string, p string, f string").select(
        "purchase_id", F.lit(1).cast("long").alias("account_id"), F.lit("psn").alias("platform"), "external_id", "acquisition_type",
        F.to_timestamp("p").alias("purchased_at"), F.to_timestamp("f").alias("first_played_at"))
    assert records.schema.simpleString() == spark.createDataFrame([], PURCHASES_SCHEMA).schema.simpleString()
    text = F.date_format("purchased_at", "d"), F.date_format("first_played_at", "d")
    found = purchases.purchase_facts(library, records).select("external_id", "purchase_source", *text).collect()
    assert {tuple(r) for r in found} == {("a", "purchased", "3", "5"), ("b", "unknown", "1", None), ("c", "subscription", None, None)}


def test_acquisition_type_can_be_listed(model):
    assert "acquisition_type" in views.list_view(model, "psn", columns=("acquisition_type",)).columns


def test_report_counts_only_metadata_that_was_found(model):
    value = {r.metric: r.value for r in runs.run_report(model).collect()}
    assert value["metadata_fetched"] == model.metadata.count()


def test_cluster_needs_a_shared_folder():
    """A stand-in for a session: only what the function asks of it."""
    class Context:
        master, folder = "spark://host:7077", None
        getCheckpointDir = lambda self: self.folder

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(Session())
    Session.sparkContext.folder = "hdfs://shared/run"
    assert ensure_checkpoint_dir(Session()) == "hdfs://shared/run"


def test_titles_without_name_stay_in_every_view(spark, data_root):
    """A steam game and a trophy title without a name, made up for the test, share the account's nameless entity."""
    rows = [payload(1, "trophy_titles", '{"trophyTitles":[{"npCommunicationId":"N1"},{"npCommunicationId":"N2","trophyTitleName":"Two"}]}', 1,
                    "trophy:0", source="psn")]
    inputs = load_inputs(spark, os.path.join(data_root, "sf0.001")).with_payloads(payload_df(spark, rows))
    inputs.pref_events = spark.createDataFrame(
        [(1, 1, "psn", "N1", "rating", "up", dt.datetime(2024, 1, 1))], SCHEMAS["pref_events"])
    m = Model(inputs)
    assert {(r.title, r.rating) for r in views.grid_view(m).collect()} == {(None, "up"), ("Two", None)}
    assert {(r.title, r.rating) for r in views.list_view(m).collect()} == {(None, "up"), ("Two", None)}
    assert {r.entity_title for r in views.entity_prefs(m).where("rating = 'up'").collect()} == {None}
    assert [r.total_owned for r in profile.profile_totals(m).collect()] == [2]
