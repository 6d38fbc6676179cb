"""Promoted tables and details worked out from small raw payloads (all bodies are made up for the tests)."""

import datetime as dt
import json
from types import SimpleNamespace

import pytest

from ludex.plans.model import Model
from ludex.sources import steam, xbox
from tests.payload_rows import payload, payload_df


def _details(app, *genres):
    data = {"name": f"Game {app}", "genres": [{"id": str(i), "description": g} for i, g in enumerate(genres)]}
    return json.dumps({str(app): {"success": True, "data": data}})


@pytest.fixture(scope="module")
def model(spark):
    owned = {"response": {"game_count": 3, "games": [
        {"appid": 10, "name": "Alpha", "playtime_forever": 5}, {"appid": 20, "name": "Alpha", "playtime_forever": 0},
        {"appid": 30, "name": "Beta", "playtime_forever": 7}]}}
    rows = [
        payload(1, "owned_games", json.dumps(owned), 1),
        payload(1, "app_details", _details(10, "RPG", "Indie"), 1, "10"),
        payload(1, "app_details", _details(20, "RPG", "rpg"), 1, "20"),
        payload(1, "app_details", _details(40, "Racing"), 1, "40"),   # not owned
        payload(2, "app_details", _details(10, "Puzzle"), 1, "10"),   # another account without links
        payload(1, "wishlist", json.dumps({"30": {"name": "Beta", "priority": 1, "added": 86400},
                                           "99": {"name": "Unowned", "priority": 2, "added": 5}}), 2),
    ]
    return Model(SimpleNamespace(payloads=payload_df(spark, rows)), materialize=False)


def test_genres_of_all_links_of_an_entity_come_together(model):
    assert sorted(map(tuple, model.promoted_genres.collect())) == [(1, "Alpha", "Indie"), (1, "Alpha", "RPG"), (1, "Alpha", "rpg")]


def test_only_linked_apps_leave_the_wishlist(model):
    assert [(r.account_id, r.external_id, r.added_at) for r in model.wishlist.collect()] == [(1, "30", dt.datetime(1970, 1, 2))]


def test_achievement_details_join_states_and_texts(spark):
    def player(success, *states):
        achievements = [{"apiname": n, "achieved": a, "unlocktime": t} for n, a, t in states]
        return json.dumps({"playerstats": {"success": success, "achievements": achievements}})

    schema = {"game": {"gameName": "g", "availableGameStats": {"achievements": [
        {"name": "WIN", "displayName": "Winner", "description": "Win", "icon": "i", "icongray": "g"},
        {"displayName": "nameless"}]}}}
    rows = [
        payload(1, "player_achievements", player(True, ("WIN", 0, 0)), 1, "10"),
        payload(1, "player_achievements", player(True, ("WIN", 0, 0), ("ODD", 0, 0), ("WIN", 1, 86400)), 2, "10"),
        payload(1, "player_achievements", player(False), 3, "10"),
        payload(1, "achievement_schema", json.dumps(schema), 1, "10"),
        payload(1, "player_achievements", player(True, ("WIN", 1, 5)), 1, "20"),  # no schema
    ]
    got = sorted(map(tuple, steam.achievement_details(payload_df(spark, rows)).select(
        "account_id", "app_id", "api_name", "display_name", "description", "icon_url", "icon_gray_url", "achieved",
        "unlock_time").collect()))
    assert got == [(1, 10, "ODD", "", "", "", "", False, None),
                   (1, 10, "WIN", "Winner", "Win", "i", "g", True, dt.datetime(1970, 1, 2))]


def test_title_history_keeps_the_last_of_repeated_titles(spark):
    counters = {"current_achievements": 2, "total_achievements": None, "current_gamerscore": 30, "total_gamerscore": 100}
    titles = [{"title_id": 7, "name": "Old", "achievement": None, "title_history": None},
              {"title_id": 8, "name": "Solo", "achievement": None},
              {"title_id": 7, "name": "New", "achievement": counters, "title_history": {"last_time_played": "2024-05-01T02:00:00+02:00"}}]
    rows = [payload(1, "title_history", json.dumps({"xuid": "1", "titles": titles}), 1, source="xbox", payload_id=5)]
    got = sorted(map(tuple, xbox.flatten_title_history(payload_df(spark, rows)).select(
        "payload_id", "title_id", "title", "last_played", "achievements_earned", "achievements_total", "gamerscore_earned",
        "gamerscore_total").collect()))
    assert got == [(5, "7", "New", dt.datetime(2024, 5, 1), 2, None, 30, 100), (5, "8", "Solo", None, None, None, None, None)]
