"""Job entry points: each takes (spark, root) and returns the job's result DataFrame.

``root`` is the folder holding the landed tables (one ``<name>.parquet`` per table). Every job
reads the tables it needs, builds one lazy plan and returns it; callers decide whether to
show, count, write or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.epoch import iso_utc, utc
from ludex.functions.text import summary_preview as preview_expr
from ludex.plans import identity, incremental, merges, playtime, profile, purchases, quality, runs, selected, sorting, store_pages, sync, taste, together, views
from ludex.plans.model import Model, join_entities
from ludex.sources import catalog, gog, psn, steam, switch, xbox
from ludex.sources import payloads as P
from ludex.sources.tables import PURCHASES_SCHEMA, load_inputs, read_merge_requests, stream_source, table_path
from ludex.operators.evolve import read_snapshots
from ludex.operators.keys import assign_ids
from ludex.operators.snapshot import commit_snapshot, read_snapshot
from ludex.streaming import pref_stream, stage_upsert
from ludex.streaming.state import run_folder


def _model(spark: SparkSession, root: str) -> Model:
    return Model(load_inputs(spark, root))


def _canonical(spark: SparkSession, root: str) -> Model:
    """A model whose canonical tables are materialised up front (views, profiles, reports)."""
    return Model(load_inputs(spark, root)).prepare()


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return load_inputs(spark, root).payloads


# ---- payloads and flatteners -----------------------------------------------------------------
def payload_rejects(spark, root):
    return P.payload_rejects(_payloads(spark, root))


def latest_payloads(spark, root):
    return P.latest_payloads(_payloads(spark, root))


def flatten_owned_games(spark, root):
    return steam.flatten_owned_games(_payloads(spark, root)).select(*steam.LIBRARY_COLS)


def flatten_games_xml(spark, root):
    return steam.flatten_games_xml(_payloads(spark, root)).select(*steam.LIBRARY_COLS)


def owned_games_fallback(spark, root):
    return steam.owned_games_fallback(_payloads(spark, root))


def stage_steam_library(spark, root):
    return steam.stage_steam_library(_payloads(spark, root))


def flatten_app_details(spark, root):
    return steam.flatten_app_details(_payloads(spark, root)).select(
        "account_id", "app_id", "name", "genres", "categories", "content_descriptors", "tags", "header_image",
        "release_date")


def summarise_achievements(spark, root):
    return steam.summarise_achievements(_payloads(spark, root))


def achievement_details(spark, root):
    return steam.achievement_details(_payloads(spark, root))


def flatten_wishlist(spark, root):
    return steam.flatten_wishlist(_payloads(spark, root))


def flatten_owned_products(spark, root):
    return gog.flatten_owned_products(_payloads(spark, root))


def flatten_products(spark, root):
    return gog.flatten_products(_payloads(spark, root)).select(
        "account_id", "product_id", "title", "cover_url", "release_date")


def flatten_trophy_titles(spark, root):
    return psn.flatten_trophy_titles(_payloads(spark, root))


def flatten_devices(spark, root):
    return switch.flatten_devices(_payloads(spark, root))


def flatten_play_summaries(spark, root):
    return switch.flatten_play_summaries(_payloads(spark, root))


def aggregate_play(spark, root):
    return switch.aggregate_play(_payloads(spark, root))


def flatten_title_history(spark, root):
    return xbox.flatten_title_history(_payloads(spark, root))


def flatten_catalog_metadata(spark, root):
    return catalog.flatten_catalog_metadata(load_inputs(spark, root).catalog_games)


def summary_preview(spark, root):
    games = load_inputs(spark, root).catalog_games.where(F.coalesce(F.col("summary"), F.lit("")) != "")
    preview, truncated = preview_expr(F.col("summary"))
    return games.select("catalog_id", preview.alias("preview"), truncated.alias("truncated"))


def catalog_version_roots(spark, root):
    return identity.catalog_version_roots(load_inputs(spark, root).catalog_games)


# ---- sync and promotion ----------------------------------------------------------------------
def sync_dispatch(spark, root):
    return sync.sync_dispatch(load_inputs(spark, root).sync_requests)


def sync_steam(spark, root):
    return sync.sync_steam(_model(spark, root))


def sync_gog(spark, root):
    return sync.sync_gog(_model(spark, root))


def sync_psn(spark, root):
    return sync.sync_psn(_model(spark, root))


def sync_switch(spark, root):
    return sync.sync_switch(_model(spark, root))


def sync_xbox(spark, root):
    return sync.sync_xbox(_model(spark, root))


def full_sync(spark, root):
    return sync.full_sync(_model(spark, root))


def promote_entities(spark, root):
    m = _model(spark, root)
    covers = m.promoted_entities.select("account_id", "entity_title", F.col("cover_url").alias("entity_cover"))
    return join_entities(m.promoted_links, covers).select(
        "account_id", "platform", "external_id", "entity_title", "entity_cover")


def library_facts(spark, root):
    return _model(spark, root).library


def purchase_facts(spark, root):
    records = spark.read.schema(PURCHASES_SCHEMA).parquet(table_path(root, "purchases"))
    return purchases.purchase_facts(_model(spark, root).library, records)


def monthly_playtime(spark, root):
    """Steam minutes per account and month, from the rising totals of successive fetches."""
    return playtime.monthly_playtime(_payloads(spark, root))


def review_facts(spark, root):
    """The latest version of every review of a linked steam game."""
    reviews = spark.read.schema(store_pages.REVIEWS_SCHEMA).parquet(table_path(root, "reviews"))
    return store_pages.review_facts(_model(spark, root).promoted_links_of("steam"), reviews)


def game_tags(spark, root):
    """The store's user tags of every entity, published as a tag table and a bridge."""
    listings = spark.read.schema(store_pages.LISTINGS_SCHEMA).parquet(table_path(root, "store_listings"))
    out = run_folder(spark, "tags")
    store_pages.publish_tags(store_pages.entity_tags(_model(spark, root).links, listings), out)
    return store_pages.published_tags(spark, out)


def taste_profile(spark, root):
    """What each account likes, written as one JSON document per account and read back."""
    listings = spark.read.schema(store_pages.LISTINGS_SCHEMA).parquet(table_path(root, "store_listings"))
    reviews = spark.read.schema(store_pages.REVIEWS_SCHEMA).parquet(table_path(root, "reviews"))
    out = run_folder(spark, "taste") + "/profiles"
    taste.write_profiles(taste.taste_profile(_model(spark, root), listings, reviews), out)
    return taste.read_profiles(spark, out)


def achievement_facts(spark, root):
    return _model(spark, root).achievements.select(
        "account_id", "platform", "external_id", "unlocked_count", "total_count", "completion_pct",
        "gamerscore_earned", "gamerscore_total")


def genre_bridge(spark, root):
    return _model(spark, root).promoted_genres


def wishlist_facts(spark, root):
    return _model(spark, root).wishlist


def stable_entity_ids(spark, root):
    """Every link with an id of its own and the id of its entity."""
    links = _model(spark, root).promoted_links.select("account_id", "platform", "external_id", "entity_title")
    link_ids = assign_ids(links.drop("entity_title"), name="link_id")
    entity_ids = assign_ids(links.select("account_id", "entity_title"), name="entity_id")
    return (join_entities(links, entity_ids).join(link_ids, ["account_id", "platform", "external_id"])
            .select("account_id", "platform", "external_id", "link_id", "entity_id"))


def incremental_sync(spark, root):
    """Publish the library of what landed before 2025, add all later payloads as one update, and tell per link
    what that changed."""
    inputs, out = load_inputs(spark, root), run_folder(spark, "incremental-sync")
    first = incremental.sync_landed(inputs, out, before=utc(2025, 1, 1))
    return incremental.link_changes(spark, out, first, incremental.sync_landed(inputs, out))


def incremental_enrichment(spark, root):
    return sync.incremental_enrichment(load_inputs(spark, root))


def source_refresh(spark, root):
    return selected.source_refresh(load_inputs(spark, root))


def selected_sync(spark, root):
    """Library rows after every sync request ran the sources that it names; the tables are published together."""
    out = run_folder(spark, "selected-sync")
    tables = selected.selected_tables(load_inputs(spark, root))
    commit_snapshot(spark, out, tables)
    return selected.library_after({name: read_snapshot(spark, out, name) for name in tables})


# ---- catalogue matching and enrichment -------------------------------------------------------
def match_candidates(spark, root):
    return _model(spark, root).match_candidates.drop("order")


def resolve_catalog_ids(spark, root):
    return _model(spark, root).resolved.select("account_id", "platform", "external_id", "catalog_id", "matched_by")


def match_conflicts(spark, root):
    return _model(spark, root).match_conflicts


def catalog_match(spark, root):
    m = _model(spark, root)
    links = m.links.groupBy("account_id", "entity_title").agg(
        F.array_sort(F.collect_list(F.concat_ws(":", "platform", "external_id"))).alias("links"))
    entities = m.matched_entities.select("account_id", F.col("title").alias("entity_title"), "catalog_id")
    return join_entities(entities, links).withColumnRenamed("entity_title", "title")


def metadata_enrichment(spark, root):
    return _model(spark, root).metadata


def metadata_worklist(spark, root):
    inputs = load_inputs(spark, root)
    first = Model(inputs.with_payloads(inputs.payloads.where(F.col("fetched_at") < F.lit(utc(2025, 1, 1)))))
    return Model(inputs, metadata_before=first.metadata).metadata_worklist


def cover_backfill(spark, root):
    m = _model(spark, root)
    return m.entities.select("account_id", F.col("title").alias("entity_title"), "cover_url",
                             (F.col("own_cover").isNull() & F.col("cover_url").isNotNull()).alias("filled"))


def availability_worklist(spark, root):
    return _model(spark, root).availability_worklist.select(
        "account_id", "entity_title", "catalog_id", "target_platform")


def check_availability(spark, root):
    return _model(spark, root).availability_checks


def availability_refresh(spark, root):
    return _model(spark, root).availability


def normalised_title_match(spark, root):
    return identity.normalised_title_match(_model(spark, root))


def scored_match(spark, root):
    return identity.scored_match(_model(spark, root))


def quiz_pairs(spark, root):
    return identity.quiz_pairs(_model(spark, root))


def owned_together(spark, root):
    """Per catalogue game the ten others that the same accounts typically own."""
    return together.owned_together(_model(spark, root).matched_entities.select("account_id", "catalog_id"))


def approx_distinct_owners(spark, root):
    return profile.approx_distinct_owners(_model(spark, root))


def merge_candidate_titles(spark, root):
    return profile.merge_candidate_titles(_model(spark, root))


# ---- preferences -----------------------------------------------------------------------------
def apply_pref_events(spark, root):
    return _model(spark, root).prefs


# ---- views -----------------------------------------------------------------------------------
LIST_COLS = ["account_id", "title", "platforms", "rating", "hidden", "playtime_mins", "last_played_at", "genres",
             "achievement_pct"]


def grid_view(spark, root):
    return views.grid_view(_canonical(spark, root))


def list_view(spark, root):
    return views.list_view(_canonical(spark, root)).select(*LIST_COLS)


def list_search(spark, root):
    return views.list_view(_canonical(spark, root), q="lantern").select(*LIST_COLS)


def list_platform_columns(spark, root):
    cols = ("playtime_mins", "last_played_at", "playtime_2weeks", "release_date", "genres", "steam_categories",
            "achievement_pct", "achievements_count")
    return views.list_view(_canonical(spark, root), platform="steam", columns=cols).drop("matched")


def list_match_filter(spark, root):
    return views.list_view(_canonical(spark, root)).select("account_id", "title", "platforms", "playtime_mins",
                                                       "matched")


def rating_filter(spark, root):
    return views.list_view(_canonical(spark, root), platform="steam", rating="up").select(
        "account_id", "title", "platforms", "rating", "playtime_mins")


def search_any_sort(spark, root):
    return profile.search_any_sort(_canonical(spark, root))


def list_any_sort(spark, root):
    """Every row's place when the list is sorted up or down by each of its columns."""
    return sorting.list_positions(views.list_view(_canonical(spark, root)).select(*LIST_COLS))


def enabled_sources_filter(spark, root):
    m = _canonical(spark, root)
    accounts = m.inputs.accounts.select("account_id", "enabled_sources")
    slugs = F.array(*[F.lit(s) for s in ("steam", "psn", "gog", "switch", "xbox")])
    enabled = (m.links.select("account_id").distinct()
               .join(accounts, "account_id", "left")
               .select("account_id", "enabled_sources", F.explode(slugs).alias("platform"))
               .where(F.col("enabled_sources").isNull() | F.array_contains("enabled_sources", F.col("platform")))
               .select("account_id", "platform"))
    return views.grid_view(m, enabled=enabled).select("account_id", "title", "platforms", "playtime_mins",
                                                      "never_launched")


def entity_platforms(spark, root):
    return views.entity_platforms(_canonical(spark, root))


def platform_tabs(spark, root):
    return views.platform_tabs(_canonical(spark, root))


def entity_source_details(spark, root):
    return views.entity_source_details(_model(spark, root))


def entity_genres_tags(spark, root):
    return views.entity_genres_tags(_canonical(spark, root))


def entity_availability(spark, root):
    return views.entity_availability(_model(spark, root))


def entity_prefs(spark, root):
    return views.entity_prefs(_model(spark, root))


def entity_metadata(spark, root):
    return views.entity_metadata(_model(spark, root))


def entity_achievements(spark, root):
    return views.entity_achievements(_model(spark, root))


def content_filter(spark, root):
    return profile.content_filter(_model(spark, root))


def tag_and_genre_filter(spark, root):
    return profile.tag_and_genre_filter(_canonical(spark, root))


def multi_platform(spark, root):
    return profile.multi_platform(_model(spark, root))


def profile_totals(spark, root):
    return profile.profile_totals(_canonical(spark, root))


def top_genres(spark, root):
    return profile.top_genres(_canonical(spark, root))


def preference_profile(spark, root):
    return profile.preference_profile(_canonical(spark, root))


def engagement_depth(spark, root):
    return profile.engagement_depth(_canonical(spark, root))


def recommend_topk(spark, root):
    return profile.recommend_topk(_canonical(spark, root))


def wishlist_genres(spark, root):
    return profile.wishlist_genres(_model(spark, root))


def last_synced(spark, root):
    inputs = load_inputs(spark, root)
    last = (P.usable_payloads(inputs.payloads, dedupe=False).groupBy("account_id")
            .agg(F.max("fetched_at").alias("ts")))
    return (inputs.accounts.select("account_id").join(last, "account_id", "left")
            .select("account_id", iso_utc(F.col("ts")).alias("last_synced")))


def library_export(spark, root):
    m = _model(spark, root)
    det = m.stg_steam_app_details.select("account_id", "app_id", "genres", "tags", "header_image")
    empty = F.array().cast("array<string>")
    return (m.stg_steam_library.join(det, ["account_id", "app_id"], "left")
            .select("account_id", "app_id", "name", F.col("playtime_forever_mins").alias("playtime_mins"),
                    F.coalesce("genres", empty).alias("genres"), F.coalesce("tags", empty).alias("tags"),
                    F.col("header_image").alias("cover_url")))


# ---- data quality ----------------------------------------------------------------------------
def constraint_report(spark, root):
    return quality.constraint_report(_model(spark, root))


def staging_profile(spark, root):
    return quality.staging_profile(_model(spark, root))


# ---- user merges -----------------------------------------------------------------------------
def apply_merge_requests(spark, root):
    return merges.merge_outcomes(merges.apply_merge_requests(_model(spark, root)))


def duplicate_title_merge(spark, root):
    return identity.duplicate_title_merge(_model(spark, root))


def merged_entries(spark, root):
    return merges.merged_entries(merges.apply_merge_requests(_model(spark, root)))


def entity_header(spark, root):
    return merges.entity_header(merges.apply_merge_requests(_canonical(spark, root), read_merge_requests(spark, root)))


def merged_grid(spark, root):
    m = _canonical(spark, root)
    return merges.merged_grid(m, merges.apply_merge_requests(m, read_merge_requests(spark, root)))


# ---- streams ---------------------------------------------------------------------------------
def stream_stage_upsert(spark, root):
    return stage_upsert.stream_stage_upsert(spark, root)


def stream_pref_events(spark, root):
    return pref_stream.stream_pref_events(spark, _model(spark, root), stream_source(root, "pref_events"))


# ---- schema evolution ------------------------------------------------------------------------
# Library columns added after the first table version.
LATER_LIBRARY_COLUMNS = ("purchased_at", "purchase_source", "first_played_at")


def schema_evolution(spark, root):
    """Library facts written as an old snapshot (without the later columns) and as a current one,
    read back together in the current schema: old rows carry NULLs in the added columns."""
    m = _model(spark, root)
    library = m.library
    run = run_folder(spark, "schema-evolution")
    old = library.where(F.col("platform").isin("steam", "gog"))
    new = library.where(~F.col("platform").isin("steam", "gog"))
    old.drop(*LATER_LIBRARY_COLUMNS).write.parquet(f"{run}/library/v=1")
    new.write.parquet(f"{run}/library/v=2")
    return read_snapshots(spark, [f"{run}/library/v=1", f"{run}/library/v=2"], library.schema)


def run_report(spark, root):
    """Counts of one full run: catalogue matches, misses, conflicts, metadata fetched, pairs checked,
    payloads and preference events rejected."""
    return runs.run_report(_model(spark, root))
