"""Sync runs: source selection, per-store sync results, full sync, refresh and incremental plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.fold import fold_at
from ludex.plans.model import Model
from ludex.sources import steam
from ludex.sources.payloads import fetch_order, usable_payloads
from ludex.sources.tables import Inputs

# Source tokens of a sync request, in the order their steps run (catalogue passes last).
STEP_ORDER = ["steam", "steam:library", "steam:achievements", "steam:wishlist", "gog", "psn", "switch", "xbox",
              "igdb"]
STEAM_SUBSTEPS = ["steam:library", "steam:achievements", "steam:wishlist"]


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def sync_dispatch(sync_requests: DataFrame) -> DataFrame:
    """Ordered, de-duplicated steps and ignored tokens of every sync request."""
    tokens = F.transform(F.split(F.col("sources"), ","), _strip)
    known = F.array(*[F.lit(s) for s in STEP_ORDER])
    has_steam = F.array_contains(tokens, "steam")
    steps = F.filter(known, lambda s: F.array_contains(tokens, s)
                     & ~(has_steam & s.isin(*STEAM_SUBSTEPS)))
    ignored = F.filter(tokens, lambda t: ~F.array_contains(known, t))
    empty = F.array().cast("array<string>")
    return sync_requests.select(
        "run_id", "account_id",
        F.coalesce(steps, empty).alias("steps"),
        F.coalesce(ignored, empty).alias("ignored_tokens"),
        "full_refresh")


def _links_of(model: Model, platform: str) -> DataFrame:
    return model.links.where(F.col("platform") == platform).select(
        "account_id", "external_id", F.col("entity_title").alias("title"))


def _promoted_links_of(model: Model, platform: str) -> DataFrame:
    return model.promoted_links_of(platform).select("account_id", "external_id", F.col("entity_title").alias("title"))


def sync_steam(model: Model) -> DataFrame:
    """One row per steam link: staged play facts and achievement summary."""
    lib = model.stg_steam_library.select(
        "account_id", F.col("app_id").cast("string").alias("external_id"),
        F.col("playtime_forever_mins").alias("playtime_mins"), "last_played_at")
    ach = model.stg_steam_achievements.select(
        "account_id", F.col("app_id").cast("string").alias("external_id"),
        "unlocked_count", "total_count", "completion_pct")
    return (_promoted_links_of(model, "steam").join(lib, ["account_id", "external_id"])
            .join(ach, ["account_id", "external_id"], "left")
            .select("account_id", "external_id", "title", "playtime_mins", "last_played_at",
                    (F.col("playtime_mins") == 0).alias("never_launched"),
                    "unlocked_count", "total_count", "completion_pct"))


def sync_gog(model: Model) -> DataFrame:
    """One row per gog link: staged cover and release date, fixed library facts."""
    stg = model.stg_gog_library.select("account_id", F.col("product_id").alias("external_id"), "cover_url",
                                       "release_date")
    return (_promoted_links_of(model, "gog").join(stg, ["account_id", "external_id"])
            .select("account_id", "external_id", "title", "cover_url", "release_date",
                    F.lit(0).alias("playtime_mins"), F.lit(None).cast("timestamp").alias("last_played_at"),
                    F.lit(False).alias("never_launched")))


def sync_psn(model: Model) -> DataFrame:
    """One row per psn link: library facts and trophy-based achievements."""
    stg = model.stg_psn_library.select("account_id", F.col("np_communication_id").alias("external_id"),
                                       "platform", "acquisition_type", "trophies_earned", "trophies_defined",
                                       "trophy_progress")
    has = F.col("trophies_defined") > 0
    return (_promoted_links_of(model, "psn").join(stg, ["account_id", "external_id"])
            .select("account_id", "external_id", "title", "platform",
                    F.lit(0).alias("playtime_mins"), F.lit(False).alias("never_launched"),
                    F.col("acquisition_type").alias("purchase_source"),
                    F.when(has, F.col("trophies_earned")).alias("unlocked_count"),
                    F.when(has, F.col("trophies_defined")).alias("total_count"),
                    F.when(has, F.col("trophy_progress").cast("double")).alias("completion_pct")))


def sync_switch(model: Model) -> DataFrame:
    """One row per switch link: summed minutes over listed devices."""
    stg = model.stg_switch_library.select("account_id", F.col("ns_uid").alias("external_id"), "image_url",
                                          "play_time_mins")
    return (_promoted_links_of(model, "switch").join(stg, ["account_id", "external_id"])
            .select("account_id", "external_id", "title", "image_url",
                    F.col("play_time_mins").cast("int").alias("playtime_mins"),
                    (F.col("play_time_mins") == 0).alias("never_launched")))


def sync_xbox(model: Model) -> DataFrame:
    """One row per xbox link: last played, achievements with gamerscore."""
    stg = model.stg_xbox_library.select(F.col("title_id").alias("external_id"), "*")
    has = F.coalesce(F.col("achievements_total"), F.lit(0)) > 0
    earned = F.coalesce(F.col("achievements_earned"), F.lit(0))
    return (_promoted_links_of(model, "xbox").join(stg.drop("title"), ["account_id", "external_id"])
            .select("account_id", "external_id", "title", F.lit(0).alias("playtime_mins"),
                    F.col("last_played").alias("last_played_at"),
                    F.col("last_played").isNull().alias("never_launched"),
                    F.lit("unknown").alias("purchase_source"),
                    F.when(has, earned).cast("int").alias("unlocked_count"),
                    F.when(has, F.col("achievements_total")).alias("total_count"),
                    F.when(has, earned * 100.0 / F.col("achievements_total")).alias("completion_pct"),
                    F.when(has, F.col("gamerscore_earned")).alias("gamerscore_earned"),
                    F.when(has, F.col("gamerscore_total")).alias("gamerscore_total")))


def full_sync(model: Model) -> DataFrame:
    """Every link with its canonical entity title and catalogue id after matching."""
    return model.links.select("account_id", "platform", "external_id", "entity_title", "catalog_id")


def runs_with_steps(inputs: Inputs) -> DataFrame:
    """sync_dispatch with the time of each request."""
    return sync_dispatch(inputs.sync_requests).join(
        inputs.sync_requests.select("run_id", "requested_at"), "run_id")


def incremental_enrichment(inputs: Inputs, max_age_days: int = 30) -> DataFrame:
    """Per steam sync request: how many owned apps need their details fetched, how many are skipped.

    Owned apps and the last fetch of their details are folded at the time of each request.
    """
    runs = (runs_with_steps(inputs)
            .where(F.array_contains("steps", "steam") | F.array_contains("steps", "steam:library"))
            .select("run_id", "account_id", "requested_at", "full_refresh"))
    moments = runs.select("account_id", F.col("run_id").alias("moment"), F.col("requested_at").alias("at"))
    games = fold_at(steam.game_rows(inputs.payloads), moments).withColumnRenamed("moment", "account_id")
    owned = steam.used_games(games).select(F.col("account_id").alias("run_id"), F.col("app_id").cast("string").alias("app_key"))
    fetches = usable_payloads(inputs.payloads, ("app_details",), dedupe=False).select(
        "account_id", F.col("request_key").alias("app_key"), F.struct(fetch_order().alias("order")).alias("last"))
    last_fetch = fold_at(fetches, moments).select(
        F.col("moment").alias("run_id"), "app_key", F.col("last.order.fetched_at").alias("last_fetch"))
    oldest = F.col("requested_at") - F.expr(f"INTERVAL {max_age_days * 24} HOURS")
    fetch = F.col("full_refresh") | F.col("last_fetch").isNull() | (F.col("last_fetch") < oldest)
    counts = (owned.join(last_fetch, ["run_id", "app_key"], "left").join(runs.drop("account_id"), "run_id")
              .groupBy("run_id").agg(F.count_if(fetch).alias("fetched"), F.count_if(~fetch).alias("skipped")))
    return (runs.join(counts, "run_id", "left")
            .select("run_id", "account_id", F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
                    F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped")))


def refresh_runs(inputs: Inputs) -> DataFrame:
    """(run_id, account_id, requested_at, platform) for each store a full-refresh request rebuilds."""
    runs = runs_with_steps(inputs).where(F.col("full_refresh"))
    platform = F.when(F.col("step").startswith("steam"), F.lit("steam")).otherwise(F.col("step"))
    return (runs.select("run_id", "account_id", "requested_at", F.explode("steps").alias("step"))
            .where(F.col("step") != "igdb")
            .select("run_id", "account_id", "requested_at", platform.alias("platform"))
            .distinct())


# Independent DuckDB statement of sync_dispatch, used to check it.
SYNC_DISPATCH_SQL = r"""
WITH t AS (
  SELECT run_id, account_id, full_refresh, sources,
         list_transform(string_split(sources, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS toks
  FROM sync_requests
), k AS (
  SELECT ['steam', 'steam:library', 'steam:achievements', 'steam:wishlist', 'gog', 'psn', 'switch', 'xbox',
          'igdb'] AS known
)
SELECT run_id, account_id,
       CASE WHEN sources IS NULL THEN []::VARCHAR[]
            ELSE list_filter(known, lambda s: list_contains(toks, s)
                 AND NOT (list_contains(toks, 'steam')
                          AND s IN ('steam:library', 'steam:achievements', 'steam:wishlist'))) END AS steps,
       CASE WHEN sources IS NULL THEN []::VARCHAR[]
            ELSE list_filter(toks, lambda x: NOT list_contains(known, x)) END AS ignored_tokens,
       full_refresh
FROM t, k
"""
