"""Updates of a published library equal full runs, however payloads are split."""

import os

import pytest
from pyspark.sql import functions as F

from ludex.functions.epoch import utc
from ludex.operators.snapshot import read_snapshot
from ludex.plans import incremental
from ludex.plans.model import Model
from ludex.sources.tables import load_inputs
from tests.payload_rows import payload, payload_df

KEY = incremental.LINK_KEY


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def published(spark, out, version=None):
    tables = ["links", "library", "achievements", "wishlist", "entity_genres", "stg_steam_library", "stg_switch_library"]
    return {t: rows(df, *sorted(df.columns)) for t in tables for df in [read_snapshot(spark, out, t, version)]}


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return load_inputs(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def two_steps(spark, inputs, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("two") / "library")
    incremental.sync_landed(inputs, out, before=utc(2025, 1, 1))
    incremental.sync_landed(inputs, out)
    return out


def test_updates_equal_a_full_run(spark, inputs, two_steps):
    full = Model(inputs)
    got = published(spark, two_steps)
    for name, df in (("links", full.links.drop("order")), ("library", full.library), ("achievements", full.achievements),
                     ("wishlist", full.wishlist), ("entity_genres", full.genres)):
        assert got[name] == rows(df, *sorted(df.columns)), name


def test_late_payloads_in_many_updates_give_the_same(spark, inputs, two_steps, tmp_path):
    """Split by a hash, so that fetches of one key come in any order; the last part comes twice."""
    out = str(tmp_path / "library")
    for part in (2, 0, 1, 1):
        incremental.apply_payloads(inputs.payloads.where(F.pmod(F.xxhash64("payload_id"), F.lit(3)) == part), inputs, out)
    assert published(spark, out) == published(spark, two_steps)
    assert published(spark, out, 3) == published(spark, out, 4)


def test_changes_equal_a_comparison_of_full_runs(spark, inputs, two_steps):
    def facts(model):
        library = {tuple(r[c] for c in KEY): r for r in model.library.collect()}
        counts = {tuple(r[c] for c in KEY): r for r in model.achievements.collect()}
        return {k: (r.entity_title, r.catalog_id, library[k], counts.get(k))
                for r in model.links.collect() for k in [tuple(r[c] for c in KEY)]}

    old = facts(Model(inputs.with_payloads(inputs.payloads.where(F.col("landed_at") < F.lit(utc(2025, 1, 1))))))
    new = facts(Model(inputs))
    expected = {(*k, "new" if k not in old else "same" if old[k] == v else "changed",
                 old[k][2].playtime_mins if k in old else None, v[2].playtime_mins) for k, v in new.items()}
    assert {tuple(r) for r in incremental.link_changes(spark, two_steps, 1, 2).collect()} == expected
    assert {e[3] for e in expected} == {"new", "same"}


def test_later_fetches_change_links_and_late_ones_do_not(spark, inputs, tmp_path):
    """Game lists made up for the test: (fetched at, minutes of game 10)."""
    def lands(*fetches):
        bodies = [(at, '{"response":{"games":[{"appid":10,"name":"Made Up","playtime_forever":%d},{"appid":11}]}}' % minutes)
                  for at, minutes in fetches]
        return incremental.apply_payloads(payload_df(spark, [payload(7, "owned_games", b, at) for at, b in bodies]), inputs, out)

    out = str(tmp_path / "library")
    versions = [lands((5, 100)), lands((9, 130), (7, 120)), lands((2, 40))]
    changes = [{(r.external_id, r.change, r.playtime_mins_before, r.playtime_mins)
                for r in incremental.link_changes(spark, out, a, b).collect()} for a, b in zip(versions, versions[1:])]
    assert changes == [{("10", "changed", 100, 130), ("11", "same", 0, 0)}, {("10", "same", 130, 130), ("11", "same", 0, 0)}]


def test_nothing_new_changes_nothing(spark, inputs, two_steps):
    version = incremental.sync_landed(inputs, two_steps)
    assert {r.change for r in incremental.link_changes(spark, two_steps, version - 1, version).collect()} == {"same"}


def test_folded_fetches_are_made_once_per_update(spark, inputs, tmp_path, monkeypatch):
    """Writing a table by account reads it twice, so what is written must not be folded anew each time."""
    written, commit = [], incremental.commit_snapshot

    def noted(session, root, tables):
        written.append({name: tables[name]._jdf.queryExecution().optimizedPlan().toString() for name in incremental.ROWS})
        return commit(session, root, tables)

    monkeypatch.setattr(incremental, "commit_snapshot", noted)
    for _ in range(2):
        incremental.apply_payloads(inputs.payloads.where(F.col("account_id") == 42), inputs, str(tmp_path / "library"))
    assert len(written) == 2 and not [name for plans in written for name, plan in plans.items() if "Aggregate" in plan]
