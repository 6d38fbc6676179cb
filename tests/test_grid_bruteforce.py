"""The grid view re-aggregated in plain Python from the model's per-link tables."""

import os

from ludex.plans.model import Model
from ludex.plans.views import grid_view
from ludex.sources.tables import load_inputs


def key(r):
    return (r.account_id, r.platform, r.external_id)


def test_grid_equals_plain_aggregation(spark, data_root):
    model = Model(load_inputs(spark, os.path.join(data_root, "sf0.01")))
    lib = {key(r): r for r in model.library.collect()}
    ach = {key(r): r.completion_pct for r in model.achievements.collect()}
    trophy = {(r.account_id, "psn", r.np_communication_id): r.trophy_progress for r in model.stg_psn_library.collect()}
    wished = {(r.account_id, "steam", r.external_id) for r in model.wishlist.collect()}
    genres, avail, prefs, ents = {}, {}, {}, {}
    for r in model.genres.collect():
        genres.setdefault((r.account_id, r.entity_title), set()).add(r.genre)
    for r in model.availability.collect():
        if r.available:
            avail.setdefault((r.account_id, r.entity_title), set()).add(r.target_platform)
    for r in model.prefs.collect():
        prefs[(r.account_id, r.entity_title)] = (r.rating, r.hidden)
    for r in model.entities.collect():
        ents[(r.account_id, r.title)] = (r.cover_url, r.catalog_id)
    per = {}
    for r in model.links.collect():
        if key(r) in lib:
            per.setdefault((r.account_id, r.entity_title), []).append(r)
    expected = set()
    for ent, links in per.items():
        rating, hidden = prefs.get(ent, (None, False))
        if hidden:
            continue
        facts = [lib[key(r)] for r in links]
        mins = [f.playtime_mins for f in facts if f.playtime_mins is not None]

        def of(p):
            vals = [lib[key(r)].playtime_mins for r in links if r.platform == p and lib[key(r)].playtime_mins
                    is not None]
            return max(vals) if vals else None
        pcts = [ach[key(r)] for r in links if ach.get(key(r)) is not None]
        trophies = [trophy[key(r)] for r in links if trophy.get(key(r)) is not None]
        cover, cid = ents[ent]
        expected.add((ent[0], ent[1], cover, tuple(sorted({r.platform for r in links})),
                      max(mins) if mins else None, of("steam"), of("switch"),
                      all(f.never_launched for f in facts), max(pcts) if pcts else 0.0,
                      max(trophies) if trophies else 0, any(key(r) in wished for r in links),
                      tuple(sorted(genres.get(ent, set()))), "steam" in avail.get(ent, set()),
                      "gog" in avail.get(ent, set()), rating, False, cid is not None))
    got = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in grid_view(model).collect()}
    assert got == expected
