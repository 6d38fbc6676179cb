"""Staging semantics on small hand-built payloads (made up for the tests), including odd rows."""

import json

from ludex.sources import payloads as P
from ludex.sources import steam, switch
from tests.payload_rows import payload, payload_df

XML = ('<?xml version="1.0"?><gamesList><games>'
       '<game><appID>10</appID><name><![CDATA[Alpha & Co ]]></name><hoursOnRecord>10.5</hoursOnRecord>'
       '<hoursLast2Weeks>1,234.5</hoursLast2Weeks></game>'
       '<game><appID></appID><name>No id</name><hoursOnRecord>1.0</hoursOnRecord></game>'
       '<game><appID>20</appID><name>Beta &amp; Gamma</name><hoursOnRecord>n/a</hoursOnRecord>'
       '<hoursLast2Weeks>0</hoursLast2Weeks></game>'
       '</games></gamesList>')


def test_games_xml_hours_and_names(spark):
    df = payload_df(spark, [payload(1, "games_xml", XML, 1), payload(1, "games_xml", XML[:60], 2)])
    rows = {r.app_id: r for r in steam.flatten_games_xml(df).collect()}
    assert set(rows) == {10, 20}
    assert rows[10].playtime_forever_mins == 630 and rows[10].playtime_2weeks_mins == 74070
    assert rows[10].name == "Alpha & Co " and rows[10].ordinal == 1
    assert rows[20].name == "Beta & Gamma" and rows[20].playtime_forever_mins == 0
    assert rows[20].playtime_2weeks_mins is None and rows[20].ordinal == 3


def owned(games):
    return json.dumps({"response": {"game_count": len(games), "games": games}})


def test_stage_library_first_name_last_values(spark):
    df = payload_df(spark, [
        payload(7, "owned_games", owned([{"appid": 5, "name": "Old", "playtime_forever": 3,
                                          "playtime_2weeks": 2, "rtime_last_played": 1700000000}]), 1),
        payload(7, "owned_games", owned([{"appid": 5, "name": "New", "playtime_forever": 9}]), 3),
        payload(7, "owned_games", owned([{"appid": 6, "playtime_forever": 0, "rtime_last_played": 0}]), 2),
        payload(7, "owned_games", owned([{"appid": 5, "name": "Broken"}])[:-3], 4),
        payload(8, "owned_games", json.dumps({"response": {}}), 1),
        payload(8, "games_xml", XML, 2),
    ])
    rows = {(r.account_id, r.app_id): r for r in steam.stage_steam_library(df).collect()}
    assert rows[(7, 5)].name == "Old" and rows[(7, 5)].playtime_forever_mins == 9
    assert rows[(7, 5)].playtime_2weeks_mins is None and rows[(7, 5)].last_played_at is None
    assert rows[(7, 6)].name == "" and rows[(7, 6)].last_played_at is None
    assert {k for k in rows if k[0] == 8} == {(8, 10), (8, 20)}
    fallback = {r.account_id: (r.used_endpoint, r.n_apps) for r in steam.owned_games_fallback(df).collect()}
    assert fallback == {7: ("owned_games", 2), 8: ("games_xml", 2)}


def test_rejects_first_reason(spark):
    df = payload_df(spark, [
        payload(1, "wishlist", None, 1, status=500, payload_id=100),
        payload(1, "wishlist", "  \n", 2, payload_id=101),
        payload(1, "wishlist", '{"1": {"added": 5}', 3, payload_id=102),
        payload(1, "wishlist", '{"1": {"added": 5}}', 4, payload_id=103),
        payload(1, "wishlist", '{"1": {"added": 5}}', 4, payload_id=103),
        payload(1, "games_xml", "<gamesList><games>", 5, payload_id=104),
    ])
    got = {r.payload_id: r.reason for r in P.payload_rejects(df).collect()}
    assert got == {100: "http_status", 101: "empty_body", 102: "malformed", 104: "malformed"}


def test_achievement_rollup_and_wishlist(spark):
    ach = {"playerstats": {"success": True, "achievements": [{"achieved": 1}, {"achieved": 0}, {"achieved": 1}]}}
    df = payload_df(spark, [
        payload(1, "player_achievements", json.dumps(ach), 1, request_key="570"),
        payload(1, "player_achievements", json.dumps({"playerstats": {"success": False}}), 1, request_key="571"),
        payload(1, "player_achievements", json.dumps({"playerstats": {"success": True, "achievements": []}}), 1,
                request_key="572"),
        payload(1, "wishlist", json.dumps({"570": {"added": 1700000000}, "x1": {"added": 1}, "9": {"added": 0}}), 1),
    ])
    rows = steam.summarise_achievements(df).collect()
    assert [(r.app_id, r.unlocked_count, r.total_count, r.completion_pct) for r in rows] == [(570, 2, 3, 66.67)]
    wish = {r.app_id: r.added_at for r in steam.flatten_wishlist(df).collect()}
    assert set(wish) == {570, 9} and wish[9] is None


def test_play_summaries_fallbacks(spark):
    monthly = [{"monthlySummary": {"applications": [
        {"applicationId": "A", "applicationName": "Game A", "playingTime": 300, "imageUri": "a.jpg"},
        {"name": "No id", "playtime": 5}]}}]
    daily = {"items": [{"dailySummary": {"applications": [{"id": "B", "name": "Game B", "playtime": 7}]}}]}
    df = payload_df(spark, [
        payload(1, "devices", json.dumps({"items": [{"deviceId": "d1"}, {"label": "x"}, {"id": "d2"}]}), 1,
                source="switch"),
        payload(1, "monthly_summaries", json.dumps(monthly), 2, request_key="d1", source="switch"),
        payload(1, "monthly_summaries", json.dumps(monthly), 2, request_key="d2", source="switch"),
        payload(1, "daily_summaries", json.dumps(daily), 2, request_key="d1", source="switch"),
        payload(1, "monthly_summaries", json.dumps([]), 2, request_key="d3", source="switch"),
    ])
    devices = [(r.ordinal, r.device_id) for r in switch.flatten_devices(df).orderBy("ordinal").collect()]
    assert devices == [(1, "d1"), (2, "d2")]
    agg = {r.ns_uid: (r.title, r.image_url, r.play_time_mins) for r in switch.aggregate_play(df).collect()}
    assert agg == {"A": ("Game A", "a.jpg", 600)}


def test_json_bodies_are_parsed_once_and_must_be_one_document(spark):
    """Bodies made up for the test, most of them deliberately broken."""
    whole = ['{"id":1}', ' {"id":1} ', "[1,2]", "null", '"a"']
    broken = ["", " ", "1,2", "1],[2", '1,"d":2', '{"id":1}}', '{"id":1}{"id":2}', '{"id":', "]", '1}{"d":2']
    df = payload_df(spark, [payload(i, "product", body, i) for i, body in enumerate(whole + broken)])
    docs = P.documents(df, "product")
    assert {r.account_id for r in docs.select("account_id").collect()} == set(range(len(whole)))
    assert {r.account_id for r in P.payload_rejects(df).collect()} == set(range(len(whole), len(whole + broken)))
    fields = docs.select("account_id", P.in_doc("$.id", "int").alias("id"))
    assert [r.id for r in fields.orderBy("account_id").collect()] == [1, 1, None, None, None]
    assert fields._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1
