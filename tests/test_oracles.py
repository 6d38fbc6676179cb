"""Jobs compared with independent DuckDB statements over the sf0.01 and odd table sets."""

import os

import pytest

from ludex import jobs
from ludex.functions.text import SUMMARY_PREVIEW_SQL
from ludex.plans.identity import CATALOG_VERSION_ROOTS_SQL
from ludex.plans.sync import SYNC_DISPATCH_SQL
from ludex.sources.catalog import CATALOG_METADATA_SQL
from ludex.sources.gog import FLATTEN_OWNED_PRODUCTS_SQL, FLATTEN_PRODUCTS_SQL
from ludex.sources.psn import FLATTEN_TROPHY_TITLES_SQL
from ludex.sources.steam import (
    FLATTEN_APP_DETAILS_SQL,
    FLATTEN_OWNED_GAMES_SQL,
    FLATTEN_WISHLIST_SQL,
    SUMMARISE_ACHIEVEMENTS_SQL,
)
from ludex.sources.switch import FLATTEN_DEVICES_SQL
from tests.compare import assert_same

CASES = [
    ("sync_dispatch", SYNC_DISPATCH_SQL, 6),
    ("summary_preview", SUMMARY_PREVIEW_SQL, 6),
    ("flatten_catalog_metadata", CATALOG_METADATA_SQL, 6),
    ("catalog_version_roots", CATALOG_VERSION_ROOTS_SQL, 6),
    ("flatten_wishlist", FLATTEN_WISHLIST_SQL, 6),
    ("summarise_achievements", SUMMARISE_ACHIEVEMENTS_SQL, 1),
    ("flatten_products", FLATTEN_PRODUCTS_SQL, 6),
    ("flatten_owned_games", FLATTEN_OWNED_GAMES_SQL, 6),
    ("flatten_trophy_titles", FLATTEN_TROPHY_TITLES_SQL, 6),
    ("flatten_owned_products", FLATTEN_OWNED_PRODUCTS_SQL, 6),
    ("flatten_devices", FLATTEN_DEVICES_SQL, 6),
    ("flatten_app_details", FLATTEN_APP_DETAILS_SQL, 6),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,digits", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, table_set, name, sql, digits):
    root = os.path.join(data_root, table_set)
    if not os.path.isdir(root):
        pytest.skip(f"no {table_set} tables")
    assert_same(getattr(jobs, name)(spark, root), root, sql, digits)
