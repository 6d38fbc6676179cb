"""Fuzzy catalogue matching: plain re-statement of title normalisation, held-out accuracy of scoring."""

import os

import pytest
from pyspark.sql import functions as F

from ludex.functions.titles import main_text, norm_text
from ludex.plans.identity import normalised_title_match, score_links
from ludex.plans.model import Model
from ludex.sources.tables import load_inputs


@pytest.fixture(scope="module")
def model(spark, data_root):
    return Model(load_inputs(spark, os.path.join(data_root, "sf0.01")))


def test_norm_text_rules():
    assert norm_text("Howling  Thicket™: GOTY-Edition ") == "howling thicket goty edition"
    assert norm_text("Ｆｕｌｌ Ｗｉｄｔｈ") == "full width"
    assert main_text("Golden Orchard: Remastered") == "golden orchard"
    assert main_text("Velvet Tides 4 - Deluxe Edition") == "velvet tides 4"


def test_normalised_match_equals_plain_lookup(model):
    by_norm, by_main = {}, {}
    for r in model.inputs.catalog_games.where(F.col("version_parent").isNull()).collect():
        n, m = norm_text(r.name), main_text(r.name)
        by_norm[n] = min(by_norm.get(n, r.catalog_id), r.catalog_id)
        by_main[m] = min(by_main.get(m, r.catalog_id), r.catalog_id)
    expected = set()
    for r in model.resolved.where(F.col("catalog_id").isNull()).collect():
        n, m = norm_text(r.title), main_text(r.title)
        if n in by_norm:
            expected.add((r.account_id, r.platform, r.external_id, r.title, by_norm[n], "normalised"))
        elif m in by_main:
            expected.add((r.account_id, r.platform, r.external_id, r.title, by_main[m], "main_title"))
        else:
            expected.add((r.account_id, r.platform, r.external_id, r.title, None, None))
    assert {tuple(r) for r in normalised_title_match(model).collect()} == expected


def test_scoring_recovers_held_out_title_matches(model):
    known = model.resolved.where(F.col("matched_by") == "title")
    scored = score_links(model, known.select("account_id", "platform", "external_id", "title"))
    truth = {(r.account_id, r.platform, r.external_id): r.catalog_id for r in known.collect()}
    accepted = [r for r in scored.collect() if r.decision == "accepted"]
    assert len(accepted) >= 0.5 * len(truth)
    right = sum(1 for r in accepted if truth[(r.account_id, r.platform, r.external_id)] == r.catalog_id)
    assert right >= 0.95 * len(accepted)
