"""Preferences and availability compared with plain re-statements over the model's links."""

import datetime as dt
import os

import pytest

from ludex.plans.model import Model
from ludex.sources.tables import load_inputs

PAIRS = [("steam", "gog"), ("gog", "steam"), ("psn", "steam"), ("psn", "gog")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def model(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip("no tables")
    return Model(load_inputs(spark, root))


def test_prefs_equal_sequential(model):
    target = {(r.account_id, r.platform, r.external_id): r.entity_title for r in model.links.collect()}
    events = {r.event_id: r for r in model.inputs.pref_events.collect()}
    best = {}
    for e in events.values():
        ok = (e.field == "rating" and e.value in (None, "up", "down")) or (e.field == "hidden" and e.value in
                                                                          ("true", "false"))
        ent = target.get((e.account_id, e.platform, e.external_id))
        if not ok or ent is None:
            continue
        key = (e.account_id, ent, e.field)
        if key not in best or (e.ts, e.event_id) > (best[key].ts, best[key].event_id):
            best[key] = e
    expected = {}
    for (acc, ent, field), e in best.items():
        rating, hidden, ts = expected.get((acc, ent), (None, False, None))
        if field == "rating":
            rating = e.value
        else:
            hidden = e.value == "true"
        expected[(acc, ent)] = (rating, hidden, e.ts if ts is None else max(ts, e.ts))
    got = {(r.account_id, r.entity_title): (r.rating, r.hidden, r.updated_at) for r in model.prefs.collect()}
    assert got == expected


def test_availability_equals_sequential(model):
    by_game = {}
    for r in model.inputs.catalog_external_ids.collect():
        if r.external_game_source in (1, 5):
            slug = "steam" if r.external_game_source == 1 else "gog"
            key = (r.game, slug)
            by_game[key] = min(by_game.get(key, r.uid), r.uid, key=lambda u: u.encode("utf-8"))
    platforms, catalog = {}, {}
    for r in model.links.collect():
        if r.catalog_id is None:
            continue
        platforms.setdefault((r.account_id, r.entity_title), set()).add(r.platform)
        catalog[(r.account_id, r.entity_title)] = r.catalog_id
    expected = set()
    for ent, owned in platforms.items():
        for src, tgt in PAIRS:
            if src in owned and tgt not in owned:
                uid = by_game.get((catalog[ent], tgt))
                expected.add((ent[0], ent[1], tgt, uid is not None, uid, dt.datetime(2026, 1, 1)))
    got = {tuple(r) for r in model.availability.collect()}
    assert got == expected
