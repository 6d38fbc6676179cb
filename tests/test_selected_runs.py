"""Selected runs against a replay of the requests one after another."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ludex.plans import selected
from ludex.plans.model import Model
from ludex.sources.tables import SCHEMAS, load_inputs
from tests.payload_rows import payload, payload_df


def at(hours):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


def games(**minutes):
    return '{"response":{"games":[%s]}}' % ",".join(f'{{"appid":{a[1:]},"name":"{a}","playtime_forever":{m}}}' for a, m in minutes.items())


def trophies(*titles):
    return '{"trophyTitles":[%s]}' % ",".join(
        f'{{"npCommunicationId":"{t}","trophyTitleName":"{t}","earnedTrophies":{{"gold":{n}}},"definedTrophies":{{"gold":9}}}}' for t, n in titles)


def unlocked(n):
    return '{"playerstats":{"success":true,"achievements":[%s]}}' % ",".join('{"apiname":"x","achieved":%d}' % (k < n) for k in range(4))


# Fetches and requests made up for the test. Account 1 drops a psn title, account 2 never lists its games.
FETCHES = [
    payload(1, "owned_games", games(a10=5, a11=0), 1), payload(1, "owned_games", games(a10=50, a12=7), 20),
    payload(1, "player_achievements", unlocked(1), 2, "10"), payload(1, "player_achievements", unlocked(3), 21, "10"),
    payload(1, "player_achievements", unlocked(2), 21, "12"), payload(1, "wishlist", '{"10":{"added":5},"12":{"added":6}}', 3),
    payload(1, "trophy_titles", trophies(("A", 1), ("B", 2)), 4, "trophy:0", source="psn"),
    payload(1, "trophy_titles", trophies(("B", 5)), 22, "trophy:0", source="psn"),
    payload(2, "player_achievements", unlocked(1), 2, "10"), payload(2, "owned_games", games(a10=5), 30),
]
REQUESTS = [
    (1, 1, "steam, psn", False, at(10)), (2, 1, "steam:achievements,psn ,nonsense", False, at(25)),
    (3, 1, "steam:library", True, at(26)), (4, 1, "igdb", False, at(27)), (5, 2, "steam:achievements", False, at(9)),
    (6, 2, "steam:library", False, at(9)), (8, 1, "steam:wishlist", False, at(26)), (7, 1, "gog", False, at(26)), (9, 2, None, False, at(40)),
]


def replayed(inputs):
    """Each request by itself, with a model of what was fetched until then."""
    steps = {r.run_id: r for r in selected.runs_with_steps(inputs).collect()}
    library, counts, wished = {}, {}, set()
    for run in sorted(steps.values(), key=lambda r: (r.requested_at, r.run_id)):
        if not set(run.steps) - {"igdb", "gog"}:
            continue
        known = inputs.payloads.where((F.col("account_id") == run.account_id) & (F.col("fetched_at") <= F.lit(run.requested_at)))
        model = Model(inputs.with_payloads(known))
        new = {(r.account_id, r.platform, r.external_id): r for r in model.library.collect()}
        achieved = {(r.account_id, r.platform, r.external_id): r for r in model.achievements.collect()}
        for platform in ("steam", "psn"):
            ours = lambda k: k[:2] == (run.account_id, platform)
            if {platform, f"{platform}:library"} & set(run.steps):
                library = {k: v for k, v in library.items() if not ours(k)} | {k: (run.run_id, v) for k, v in new.items() if ours(k)}
            if {platform, f"{platform}:achievements"} & set(run.steps):
                counts = {k: v for k, v in counts.items() if not ours(k)} | {k: v for k, v in achieved.items() if ours(k) and k in library}
        if {"steam", "steam:wishlist"} & set(run.steps):
            on_list = {(r.account_id, "steam", str(r.app_id)) for r in model.stg_steam_wishlist.collect()}
            wished = {k for k in wished if k[0] != run.account_id} | (on_list & set(library))
    rows = {(*k, run_id, v.playtime_mins, v.last_played_at, v.never_launched, *((c.unlocked_count, c.total_count) if (c := counts.get(k)) else (None, None)))
            for k, (run_id, v) in library.items()}
    return rows, wished


def test_library_equals_a_replay(spark, data_root):
    inputs = load_inputs(spark, os.path.join(data_root, "sf0.001")).with_payloads(payload_df(spark, FETCHES))
    inputs.sync_requests = spark.createDataFrame(REQUESTS, SCHEMAS["sync_requests"])
    tables = selected.selected_tables(inputs)
    expected, wished = replayed(inputs)
    assert {tuple(r) for r in selected.library_after(tables).collect()} == expected
    assert {(r.account_id, r.platform, r.external_id) for r in tables["wishlist"].collect()} == wished
    assert len(expected) == 4 and {r[3] for r in expected} == {2, 3}


def test_full_refreshes_count_what_was_fetched_by_then(spark, data_root):
    inputs = load_inputs(spark, os.path.join(data_root, "sf0.001")).with_payloads(payload_df(spark, FETCHES))
    inputs.sync_requests = spark.createDataFrame(
        [(1, 1, "steam:wishlist,psn", True, at(5)), (2, 1, "psn,gog", True, at(22)), (3, 1, "steam", False, at(30)), (4, 2, "steam", True, at(30))],
        SCHEMAS["sync_requests"])
    assert {tuple(r) for r in selected.source_refresh(inputs).collect()} == {
        (1, "steam", 2, 1), (1, "psn", 2, 2), (2, "psn", 1, 1), (2, "gog", 0, 0), (4, "steam", 1, 1)}
