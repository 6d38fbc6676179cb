"""Catalogue matching and merging compared with a plain sequential re-statement over staged rows."""

import os

from ludex.plans.model import Model
from ludex.plans.sync import full_sync
from ludex.sources.tables import load_inputs

RUN_ORDER = ["steam", "gog", "psn", "switch", "xbox"]
SOURCE_CODE = {"steam": 1, "gog": 5, "psn": 36}


def _sequential_full_sync(model):
    links = []
    for r in model.stg_steam_library.collect():
        links.append((r.account_id, "steam", str(r.app_id), r.name))
    for r in model.stg_gog_library.collect():
        links.append((r.account_id, "gog", r.product_id, r.title))
    for r in model.stg_psn_library.collect():
        links.append((r.account_id, "psn", r.np_communication_id, r.title))
    for r in model.stg_switch_library.collect():
        links.append((r.account_id, "switch", r.ns_uid, r.title))
    for r in model.stg_xbox_library.collect():
        links.append((r.account_id, "xbox", r.title_id, r.title))
    links.sort(key=lambda x: (x[0], RUN_ORDER.index(x[1]), x[2].encode("utf-8")))

    by_key = {}
    for r in model.inputs.catalog_external_ids.collect():
        k = (r.external_game_source, r.uid)
        by_key[k] = min(by_key.get(k, r.game), r.game)
    by_title = {}
    for r in model.inputs.catalog_games.collect():
        if r.version_parent is None:
            by_title[r.name] = min(by_title.get(r.name, r.catalog_id), r.catalog_id)

    entity_first = {}   # (account, title) -> position of its first link
    entity_match = {}   # (account, title) -> catalog id of its first matched link
    for pos, (acc, platform, ext, title) in enumerate(links):
        entity_first.setdefault((acc, title), pos)
        if platform == "switch":
            continue
        found = None
        if platform != "xbox":
            found = by_key.get((SOURCE_CODE[platform], ext))
        if found is None:
            found = by_title.get(title)
        if found is not None:
            entity_match.setdefault((acc, title), found)

    winner = {}  # (account, catalog id) -> title of the entity whose first link comes first
    for ent, cid in entity_match.items():
        key = (ent[0], cid)
        if key not in winner or entity_first[ent] < entity_first[(ent[0], winner[key])]:
            winner[key] = ent[1]
    out = set()
    for acc, platform, ext, title in links:
        cid = entity_match.get((acc, title))
        canon = winner[(acc, cid)] if cid is not None else title
        out.add((acc, platform, ext, canon, cid))
    return out


def test_full_sync_equals_sequential_matching(spark, data_root):
    for table_set in ("sf0.01", "odd"):
        root = os.path.join(data_root, table_set)
        if not os.path.isdir(root):
            continue
        model = Model(load_inputs(spark, root))
        got = {tuple(r) for r in full_sync(model).collect()}
        assert got == _sequential_full_sync(model), table_set
