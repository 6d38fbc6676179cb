"""List, profile and detail jobs re-computed in plain Python from the model's tables."""

import os
import re

import pytest

from ludex.plans import profile, views
from ludex.plans.model import Model
from ludex.sources.tables import load_inputs


@pytest.fixture(scope="module")
def model(spark, data_root):
    return Model(load_inputs(spark, os.path.join(data_root, "sf0.01")))


@pytest.fixture(scope="module")
def facts(model):
    lib = {(r.account_id, r.platform, r.external_id): r for r in model.library.collect()}
    ach = {(r.account_id, r.platform, r.external_id): r for r in model.achievements.collect()}
    genres = {}
    for r in model.genres.collect():
        genres.setdefault((r.account_id, r.entity_title), set()).add(r.genre)
    prefs = {(r.account_id, r.entity_title): (r.rating, r.hidden) for r in model.prefs.collect()}
    per = {}
    for r in model.links.collect():
        per.setdefault((r.account_id, r.entity_title), []).append(r)
    return lib, ach, genres, prefs, per


def _mx(values):
    values = [v for v in values if v is not None]
    return max(values) if values else None


def test_list_view_default_and_steam(model, facts):
    lib, ach, genres, prefs, per = facts
    for platform in (None, "steam"):
        expected = set()
        for ent, links in per.items():
            links = [r for r in links if platform is None or r.platform == platform]
            rating, hidden = prefs.get(ent, (None, False))
            if not links or hidden:
                continue
            k = [(r.account_id, r.platform, r.external_id) for r in links]
            expected.add((ent[0], ent[1], tuple(sorted({r.platform for r in links})), rating, False,
                          _mx(lib[x].playtime_mins for x in k), _mx(lib[x].last_played_at for x in k),
                          tuple(sorted(genres.get(ent, set()))),
                          _mx(ach[x].completion_pct for x in k if x in ach)))
        got = {tuple(tuple(v) if isinstance(v, list) else v for v in r[:9])
               for r in views.list_view(model, platform=platform).collect()}
        assert got == expected


def test_profile_totals_and_top_genres(model, facts):
    lib, ach, genres, prefs, per = facts
    totals, weights = {}, {}
    for (acc, title), links in per.items():
        w = 0.0
        for r in links:
            f = lib[(r.account_id, r.platform, r.external_id)]
            t = totals.setdefault(acc, [set(), 0, 0])
            t[0].add(title)
            t[1] += f.playtime_mins or 0
            t[2] += 1 if f.never_launched else 0
            a = ach.get((r.account_id, r.platform, r.external_id))
            w += (f.playtime_mins or 0) * (1 + ((a.completion_pct if a else None) or 0) / 100)
        for g in genres.get((acc, title), ()):
            weights[(acc, g)] = weights.get((acc, g), 0.0) + w
    got = {r.account_id: (r.total_owned, r.total_hours, r.never_launched)
           for r in profile.profile_totals(model).collect()}
    assert got == {a: (len(t[0]), round(t[1] / 60.0, 1), t[2]) for a, t in totals.items()}
    ranked = {}
    for (acc, g), w in weights.items():
        ranked.setdefault(acc, []).append((-round(w / 60.0, 1), g))
    expected = {(acc, i + 1, g, -h) for acc, lst in ranked.items() for i, (h, g) in enumerate(sorted(lst)[:5])}
    got = {(r.account_id, r.rank, r.genre, r.weighted_hours) for r in profile.top_genres(model).collect()}
    assert got == expected


def test_tabs_multi_platform_and_title_keys(model, facts):
    lib, ach, genres, prefs, per = facts
    tabs = {}
    for ent, links in per.items():
        ps = {r.platform for r in links}
        t = [p for p in ("steam", "psn", "gog") if p in ps]
        tabs[ent] = (tuple(t), "steam" if "steam" in t else (t[0] if t else None))
    got = {(r.account_id, r.entity_title): (tuple(r.tabs), r.default_tab) for r in views.platform_tabs(model).collect()}
    assert got == tabs
    multi = {(ent[0], ent[1], tuple(sorted({r.platform for r in links})))
             for ent, links in per.items() if len({r.platform for r in links}) >= 2}
    got = {(r.account_id, r.title, tuple(r.platforms)) for r in profile.multi_platform(model).collect()}
    assert got == multi
    groups = {}
    for acc, title in per:
        groups.setdefault((acc, re.sub(r"\s+", " ", title.lower()).strip()), []).append(title)
    expected = {(k[0], k[1], tuple(sorted(v, key=lambda s: s.encode("utf-8"))), len(v))
                for k, v in groups.items() if len(v) >= 2}
    got = {(r.account_id, r.match_key, tuple(r.titles), r.n) for r in profile.merge_candidate_titles(model).collect()}
    assert got == expected
