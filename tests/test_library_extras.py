"""Play time per month, games owned together, sorted lists, tags and reviews against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ludex import jobs
from ludex.operators.ranks import with_place
from ludex.plans import playtime, sorting, together
from ludex.sources import steam
from tests.payload_rows import payload, payload_df


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def walked_months(payloads):
    """Gains by going through each account's fetches in order."""
    lists = defaultdict(lambda: defaultdict(dict))
    for endpoint, rows in (("json", steam.flatten_owned_games(payloads)), ("xml", steam.flatten_games_xml(payloads))):
        for r in sorted(rows.collect(), key=lambda r: r.ordinal):
            lists[r.account_id][endpoint].setdefault((r.fetched_at, r.payload_id), {})[r.app_id] = r.playtime_forever_mins
    for account, by_endpoint in lists.items():
        fetches, totals, gains = by_endpoint["json"] or by_endpoint["xml"], {}, defaultdict(Counter)
        for n, (fetch, games) in enumerate(sorted(fetches.items())):
            if n:
                month = gains[fetch[0].date().replace(day=1)]
                month.update({app: max(0, mins - totals.get(app, 0)) for app, mins in games.items()})
            totals |= games
        for month, by_game in gains.items():
            yield account, month, sum(by_game.values()), sum(g > 0 for g in by_game.values())


def test_monthly_minutes_equal_a_walk(spark, root):
    payloads = jobs._payloads(spark, root)
    expected = set(walked_months(payloads))
    assert {tuple(r) for r in playtime.monthly_playtime(payloads.repartition(7)).collect()} == expected and expected


def test_minutes_of_made_up_fetches(spark):
    """Several fetches a day, a falling total, a new game, a game listed twice, over the end of a month."""
    def games(*pairs):
        return '{"response":{"games":[%s]}}' % ",".join('{"appid":%d,"playtime_forever":%d}' % p for p in pairs)

    hours = [(700, ((1, 10),)), (741, ((1, 15), (2, 5))), (742, ((1, 12),)), (743, ((1, 20), (1, 30))), (745, ((1, 31), (2, 9))),
             (2000, ((2, 9),)), (1500, ())]
    rows = [payload(1, "owned_games", games(*pairs), at) for at, pairs in hours] + [payload(2, "owned_games", games((1, 5)), 1)]
    df = payload_df(spark, rows + rows[:2])
    expected = {(1, dt.date(2024, 1, 1), 5 + 5 + 0 + 18, 2), (1, dt.date(2024, 2, 1), 1 + 4, 2), (1, dt.date(2024, 3, 1), 0, 0)}
    assert {tuple(r) for r in playtime.monthly_playtime(df).collect()} == expected == set(walked_months(df))


@pytest.mark.parametrize("block", [256, 3])
def test_games_owned_together_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(together, "BLOCK", block)
    rows = [(a, (a * g * 7) % 31) for a in range(25) for g in range(1, 2 + a)] + [(99, g) for g in range(31)] * 2 + [(5, None)]
    libraries = defaultdict(set)
    for account, game in rows:
        if game is not None:
            libraries[account].add(game)
    owners = Counter(g for games in libraries.values() for g in games)
    both = Counter(p for games in libraries.values() for p in combinations(sorted(games), 2))
    scored = defaultdict(list)
    for (a, b), n in both.items():
        if n >= 2:
            for x, y in ((a, b), (b, a)):
                scored[x].append((-n / (owners[a] + owners[b] - n), -n, y))
    expected = {(x, rank, y, -n, -s) for x, found in scored.items() for rank, (s, n, y) in enumerate(sorted(found)[:10], 1)}
    df = spark.createDataFrame(rows, "account_id bigint, catalog_id bigint")
    assert {tuple(r) for r in together.owned_together(df).collect()} == expected


def test_places_in_the_sorted_list(spark, root):
    listed = jobs.list_view(spark, root).collect()
    lower = lambda text: "".join("i" if c == "İ" else c.lower() for c in text).encode()

    def key(value):
        if isinstance(value, list):
            return lower(", ".join(value)) if value else None
        return lower(value) if isinstance(value, str) else value

    expected = {}
    for column in jobs.LIST_COLS[1:]:
        for account in {r.account_id for r in listed}:
            rows = sorted((r for r in listed if r.account_id == account), key=lambda r: (lower(r.title), r.title.encode()))
            for down in (False, True):  # ties keep their order both ways
                there = sorted((r for r in rows if key(r[column]) is not None), key=lambda r: key(r[column]), reverse=down)
                for place, r in enumerate(there + [r for r in rows if key(r[column]) is None], 1):
                    expected.setdefault((account, r.title, column), []).append(place)
    got = {(r.account_id, r.title, r.sort_column): [r.asc_position, r.desc_position] for r in jobs.list_any_sort(spark, root).collect()}
    assert got == expected


def test_places_of_a_large_group(spark):
    """One group holds most rows, so that it falls into several ranges."""
    df = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("g"), F.xxhash64("id").alias("v"), "id")
    places = defaultdict(list)
    for r in with_place(df, ["g"], [F.col("v").desc()], "place").collect():
        places[r.g].append((-r.v, r.place))
    assert all([p for _, p in sorted(rows)] == list(range(1, len(rows) + 1)) for rows in places.values()) and len(places) == 2000


def test_list_rows_are_made_once_for_all_sort_columns(spark):
    """Three list rows made up for the test; the accumulator counts how often one is made."""
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def title(number):
        made.add(1)
        return f"Game {number}"

    rows = spark.range(3).select(F.lit(1).alias("account_id"), title("id").alias("title"), (-F.col("id")).alias("playtime_mins"))
    places = {(r.title, r.sort_column): (r.asc_position, r.desc_position) for r in sorting.list_positions(rows).collect()}
    assert places == {(f"Game {i}", c): (i + 1, 3 - i) if c == "title" else (3 - i, i + 1)
                      for i in range(3) for c in ("title", "playtime_mins")}
    assert made.value == 3
