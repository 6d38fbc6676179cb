"""The canonical model built from landed inputs: staging, promotion, matching, enrichment.

``Model`` memoises each derived DataFrame so a job that needs a table twice plans it once.
Everything stays lazy: a job's result is one Catalyst plan from the parquet scans to the
output, and nothing is collected to the driver.

Entities are identified by (account_id, title): promotion links every staged key to the
entity of its exact title. Catalogue matching may fold several entities of an account into
one canonical entity; ``links`` then carries the canonical title.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.epoch import utc
from ludex.plans.platforms import AVAILABILITY_PAIRS, CATALOG_SOURCE, RUN_ORDER, link_order
from ludex.session import ensure_checkpoint_dir
from ludex.sources import catalog, gog, psn, steam, switch, xbox
from ludex.sources.tables import Inputs

# Reference time of enrichment runs unless a job states another.
DEFAULT_AS_OF = utc(2026, 1, 1)
AVAILABILITY_TTL_DAYS = 7


def join_entities(left: DataFrame, right: DataFrame, how: str = "inner", *more: str) -> DataFrame:
    """Join on account and exact entity title, and on ``more`` columns; links without a title share one entity
    per account."""
    keys = ["account_id", "entity_title", *more]
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return left.join(right, same, how).drop(*[f"_{k}" for k in keys])


def check_events(events: DataFrame, links: DataFrame) -> DataFrame:
    """Preference events with the entity of the link that they name and, if they can't be applied, the reason."""
    valid_value = (((F.col("field") == "rating") & (F.col("value").isNull() | F.col("value").isin("up", "down")))
                   | ((F.col("field") == "hidden") & F.col("value").isin("true", "false")))
    targets = links.select("account_id", "platform", "external_id", "entity_title", F.lit(True).alias("linked"))
    return (events.join(targets, ["account_id", "platform", "external_id"], "left")
            .withColumn("reason", F.when(~F.coalesce(valid_value, F.lit(False)), F.lit("bad_value"))
                        .when(F.col("linked").isNull(), F.lit("unknown_link"))).drop("linked"))


class Model:
    """Lazily built tables of one run over ``inputs``."""

    def __init__(self, inputs: Inputs, as_of: dt.datetime = DEFAULT_AS_OF,
                 metadata_before: DataFrame | None = None, availability_before: DataFrame | None = None,
                 materialize: bool = True, staging: dict[str, DataFrame] | None = None):
        """``staging`` gives staging tables by name; those not given are built from the payloads."""
        vars(self).update(staging or {})
        self.inputs = inputs
        self.materialize = materialize
        self.payloads = inputs.payloads
        self.as_of = as_of
        self.metadata_before = metadata_before
        self.availability_before = availability_before
        if materialize:
            ensure_checkpoint_dir(inputs.payloads.sparkSession)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialise a table the rest of the run reads several times.

        A reliable checkpoint writes it to the session's checkpoint folder and cuts its
        lineage, so later plans scan the written rows instead of re-planning (and
        re-parsing) everything upstream, and a lost executor does not force a recompute
        from the raw payloads.
        """
        return df.checkpoint(eager=True) if self.materialize else df

    # Staging tables that list the links of the stores; they are independent of each other.
    LINK_STAGING = ("stg_steam_library", "stg_steam_app_details", "stg_gog_library", "stg_psn_library",
                    "stg_switch_library", "stg_xbox_library")

    # Canonical tables that depend only on the links and staging, not on each other.
    CANONICAL = ("library", "achievements", "genres", "entities", "availability", "prefs")

    def _side_by_side(self, names: tuple[str, ...]) -> None:
        """Materialise independent tables from a few threads, so that the scheduler overlaps their small
        jobs. No rows pass through the driver."""
        if self.materialize:
            with ThreadPoolExecutor(max_workers=8) as pool:
                list(pool.map(lambda name: getattr(self, name), names))

    def prepare(self) -> "Model":
        """Materialise the canonical tables side by side, for views that read most of them."""
        self.links
        self._side_by_side(self.CANONICAL)
        return self

    # ---- staging -------------------------------------------------------------------------
    # Each table reads only its own endpoints, when something first asks for it.
    @cached_property
    def stg_steam_library(self) -> DataFrame:
        return self._keep(steam.stage_steam_library(self.payloads))

    @cached_property
    def stg_steam_app_details(self) -> DataFrame:
        return self._keep(steam.flatten_app_details(self.payloads))

    @cached_property
    def stg_steam_achievements(self) -> DataFrame:
        return self._keep(steam.summarise_achievements(self.payloads))

    @cached_property
    def stg_steam_achievement_details(self) -> DataFrame:
        return self._keep(steam.achievement_details(self.payloads))

    @cached_property
    def stg_steam_wishlist(self) -> DataFrame:
        return self._keep(steam.flatten_wishlist(self.payloads))

    @cached_property
    def stg_gog_library(self) -> DataFrame:
        return self._keep(gog.stage_gog_library(self.payloads))

    @cached_property
    def stg_psn_library(self) -> DataFrame:
        return self._keep(psn.flatten_trophy_titles(self.payloads))

    @cached_property
    def stg_switch_library(self) -> DataFrame:
        return self._keep(switch.aggregate_play(self.payloads))

    @cached_property
    def stg_xbox_library(self) -> DataFrame:
        return self._keep(xbox.stage_xbox_library(self.payloads))

    # ---- promotion -----------------------------------------------------------------------
    def source_links(self, platform: str) -> DataFrame:
        """Links of one store: (account, platform, external id, staged title, staged cover)."""
        if platform == "steam":
            covers = self.stg_steam_app_details.select("account_id", "app_id", F.col("header_image"))
            return (self.stg_steam_library.join(covers, ["account_id", "app_id"], "left")
                    .select("account_id", F.lit("steam").alias("platform"),
                            F.col("app_id").cast("string").alias("external_id"),
                            F.col("name").alias("link_title"), F.col("header_image").alias("link_cover")))
        if platform == "gog":
            return self.stg_gog_library.select("account_id", F.lit("gog").alias("platform"),
                                               F.col("product_id").alias("external_id"),
                                               F.col("title").alias("link_title"),
                                               F.col("cover_url").alias("link_cover"))
        if platform == "psn":
            return self.stg_psn_library.select("account_id", F.lit("psn").alias("platform"),
                                               F.col("np_communication_id").alias("external_id"),
                                               F.col("title").alias("link_title"),
                                               F.col("cover_url").alias("link_cover"))
        if platform == "switch":
            return self.stg_switch_library.select("account_id", F.lit("switch").alias("platform"),
                                                  F.col("ns_uid").alias("external_id"),
                                                  F.col("title").alias("link_title"),
                                                  F.col("image_url").alias("link_cover"))
        if platform == "xbox":
            return self.stg_xbox_library.select("account_id", F.lit("xbox").alias("platform"),
                                                F.col("title_id").alias("external_id"),
                                                F.col("title").alias("link_title"),
                                                F.lit(None).cast("string").alias("link_cover"))
        raise ValueError(f"unknown platform {platform!r}")

    @cached_property
    def promoted_links(self) -> DataFrame:
        """One link per staged key of every store, before catalogue merges."""
        self._side_by_side(self.LINK_STAGING)
        return self._keep(reduce(DataFrame.unionByName, map(self.promoted_links_of, RUN_ORDER)))

    def promoted_links_of(self, platform: str) -> DataFrame:
        """The promoted links of one store, from its own staging tables."""
        return (self.source_links(platform).withColumn("entity_title", F.col("link_title"))
                .withColumn("order", link_order()))

    @cached_property
    def promoted_entities(self) -> DataFrame:
        """One entity per (account, exact title); its cover and sort key come from its first link."""
        return (self.promoted_links.groupBy("account_id", "entity_title")
                .agg(F.min_by("link_cover", "order").alias("cover_url"), F.min("order").alias("first_order")))

    def library_by_platform(self, platform: str) -> DataFrame:
        """Library facts of one store's links, with that store's rules."""
        null_ts = F.lit(None).cast("timestamp")
        null_str = F.lit(None).cast("string")
        if platform == "steam":
            df = self.stg_steam_library.select(
                "account_id", F.col("app_id").cast("string").alias("external_id"),
                F.col("playtime_forever_mins").cast("bigint").alias("playtime_mins"),
                "last_played_at", (F.col("playtime_forever_mins") == 0).alias("never_launched"),
                null_str.alias("purchase_source"))
        elif platform == "gog":
            df = self.stg_gog_library.select(
                "account_id", F.col("product_id").alias("external_id"), F.lit(0).cast("bigint").alias("playtime_mins"),
                null_ts.alias("last_played_at"), F.lit(False).alias("never_launched"), null_str.alias("purchase_source"))
        elif platform == "psn":
            df = self.stg_psn_library.select(
                "account_id", F.col("np_communication_id").alias("external_id"),
                F.lit(0).cast("bigint").alias("playtime_mins"), null_ts.alias("last_played_at"),
                F.lit(False).alias("never_launched"), F.col("acquisition_type").alias("purchase_source"))
        elif platform == "switch":
            df = self.stg_switch_library.select(
                "account_id", F.col("ns_uid").alias("external_id"), F.col("play_time_mins").alias("playtime_mins"),
                null_ts.alias("last_played_at"), (F.col("play_time_mins") == 0).alias("never_launched"),
                null_str.alias("purchase_source"))
        elif platform == "xbox":
            df = self.stg_xbox_library.select(
                "account_id", F.col("title_id").alias("external_id"), F.lit(0).cast("bigint").alias("playtime_mins"),
                F.col("last_played").alias("last_played_at"), F.col("last_played").isNull().alias("never_launched"),
                F.lit("unknown").alias("purchase_source"))
        else:
            raise ValueError(f"unknown platform {platform!r}")
        return df.select("account_id", F.lit(platform).alias("platform"), "external_id", "playtime_mins",
                         "last_played_at", "never_launched", "purchase_source",
                         null_ts.alias("purchased_at"), null_ts.alias("first_played_at"))

    @cached_property
    def library(self) -> DataFrame:
        """One library fact per link."""
        self._side_by_side(("stg_steam_library", "stg_gog_library", "stg_psn_library", "stg_switch_library",
                            "stg_xbox_library"))
        return self._keep(reduce(DataFrame.unionByName, map(self.library_by_platform, RUN_ORDER)))

    @cached_property
    def achievements(self) -> DataFrame:
        """Achievement facts per link: steam summaries, psn trophies, xbox counters."""
        null_int = F.lit(None).cast("int")
        steam_rows = self.stg_steam_achievements.select(
            "account_id", F.lit("steam").alias("platform"), F.col("app_id").cast("string").alias("external_id"),
            "unlocked_count", "total_count", "completion_pct",
            null_int.alias("gamerscore_earned"), null_int.alias("gamerscore_total"))
        steam_rows = steam_rows.join(self.stg_steam_library.select(
            "account_id", F.col("app_id").cast("string").alias("external_id")), ["account_id", "external_id"],
            "left_semi")
        psn_rows = (self.stg_psn_library.where(F.col("trophies_defined") > 0)
                    .select("account_id", F.lit("psn").alias("platform"),
                            F.col("np_communication_id").alias("external_id"),
                            F.col("trophies_earned").alias("unlocked_count"),
                            F.col("trophies_defined").alias("total_count"),
                            F.col("trophy_progress").cast("double").alias("completion_pct"),
                            null_int.alias("gamerscore_earned"), null_int.alias("gamerscore_total")))
        earned = F.coalesce(F.col("achievements_earned"), F.lit(0))
        xbox_rows = (self.stg_xbox_library.where(F.coalesce(F.col("achievements_total"), F.lit(0)) > 0)
                     .select("account_id", F.lit("xbox").alias("platform"),
                             F.col("title_id").alias("external_id"),
                             earned.cast("int").alias("unlocked_count"),
                             F.col("achievements_total").alias("total_count"),
                             (earned * 100.0 / F.col("achievements_total")).alias("completion_pct"),
                             "gamerscore_earned", "gamerscore_total"))
        return self._keep(steam_rows.unionByName(psn_rows).unionByName(xbox_rows))

    @cached_property
    def promoted_genres(self) -> DataFrame:
        """(account, entity title, genre) from the app details of each steam link, before merges."""
        details = self.stg_steam_app_details.select(
            "account_id", F.col("app_id").cast("string").alias("external_id"), "genres")
        steam_links = self.promoted_links_of("steam").select("account_id", "external_id", "entity_title")
        return (steam_links.join(details, ["account_id", "external_id"])
                .select("account_id", "entity_title", F.explode("genres").alias("genre"))
                .distinct())

    @cached_property
    def wishlist(self) -> DataFrame:
        """Staged wishlist entries whose app is a linked steam app of the account."""
        steam_links = self.promoted_links_of("steam").select("account_id", "external_id")
        return (self.stg_steam_wishlist
                .select("account_id", F.col("app_id").cast("string").alias("external_id"), "added_at")
                .join(steam_links, ["account_id", "external_id"], "left_semi"))

    # ---- catalogue matching --------------------------------------------------------------
    @cached_property
    def match_candidates(self) -> DataFrame:
        """Links of steam, psn, gog (key then title) and xbox (title only); switch is never looked up."""
        return (self.promoted_links.where(F.col("platform").isin("steam", "psn", "gog", "xbox"))
                .select("account_id", "platform", "external_id", F.col("entity_title").alias("title"),
                        F.when(F.col("platform") == "xbox", F.lit("title_only"))
                        .otherwise(F.lit("external_id_then_title")).alias("lookup"), "order"))

    @cached_property
    def catalog_keys(self) -> DataFrame:
        """(platform, uid) -> smallest catalogue game, for the stores looked up by key."""
        code = F.col("external_game_source")
        platform = F.lit(None).cast("string")
        for slug, value in CATALOG_SOURCE.items():
            platform = F.when(code == value, F.lit(slug)).otherwise(platform)
        return (self.inputs.catalog_external_ids.where(code.isin(*CATALOG_SOURCE.values()))
                .groupBy(platform.alias("platform"), F.col("uid").alias("external_id"))
                .agg(F.min("game").alias("key_match")))

    @cached_property
    def catalog_titles(self) -> DataFrame:
        """Base catalogue entries by exact name -> smallest catalog id."""
        return (self.inputs.catalog_games.where(F.col("version_parent").isNull())
                .groupBy(F.col("name").alias("title")).agg(F.min("catalog_id").alias("title_match")))

    @cached_property
    def resolved(self) -> DataFrame:
        """Per candidate link: catalog id by exact key first, else by exact base title."""
        keyed = self.match_candidates.join(self.catalog_keys, ["platform", "external_id"], "left")
        keyed = keyed.withColumn("key_match", F.when(F.col("lookup") == "external_id_then_title", F.col("key_match")))
        both = keyed.join(self.catalog_titles, "title", "left")
        return self._keep(both.select(
            "account_id", "platform", "external_id", "title", "order",
            F.coalesce("key_match", "title_match").alias("catalog_id"),
            F.when(F.col("key_match").isNotNull(), F.lit("external_id"))
            .when(F.col("title_match").isNotNull(), F.lit("title")).alias("matched_by")))

    @cached_property
    def match_conflicts(self) -> DataFrame:
        """Entities whose links match different catalogue ids; the first matched link's id is kept."""
        matched = self.resolved.where(F.col("catalog_id").isNotNull())
        per_entity = (matched.groupBy("account_id", F.col("title").alias("entity_title"))
                      .agg(F.min_by("catalog_id", "order").alias("kept_id"),
                           F.array_sort(F.collect_set("catalog_id")).alias("ids")))
        return (per_entity.where(F.size("ids") >= 2)
                .select("account_id", "entity_title", "kept_id",
                        F.array_remove("ids", F.col("kept_id")).alias("other_ids")))

    @cached_property
    def entity_matches(self) -> DataFrame:
        """Catalog id per pre-merge entity: the match of its first matched link."""
        return (self.resolved.where(F.col("catalog_id").isNotNull())
                .groupBy("account_id", F.col("title").alias("entity_title"))
                .agg(F.min_by("catalog_id", "order").alias("catalog_id")))

    @cached_property
    def canonical_map(self) -> DataFrame:
        """Pre-merge entity -> surviving entity title and catalog id.

        Entities of one account holding the same catalogue id fold into the one whose first
        link comes first. The fold is one groupBy per (account, catalog id): no chains form.
        """
        ents = join_entities(self.promoted_entities, self.entity_matches, "left")
        winners = (ents.where(F.col("catalog_id").isNotNull())
                   .groupBy("account_id", "catalog_id")
                   .agg(F.min_by(F.struct("entity_title"), "first_order").alias("winner")))
        return self._keep((ents.join(winners, ["account_id", "catalog_id"], "left")
                .select("account_id", "entity_title",
                        F.when(F.col("winner").isNotNull(), F.col("winner.entity_title"))
                        .otherwise(F.col("entity_title")).alias("canonical_title"),
                        "catalog_id", "cover_url", "first_order")))

    @cached_property
    def links(self) -> DataFrame:
        """Every link with its canonical entity title and that entity's catalog id."""
        cmap = self.canonical_map.select("account_id", "entity_title", "canonical_title", "catalog_id")
        return self._keep((join_entities(self.promoted_links, cmap)
                .select("account_id", "platform", "external_id", "link_title", "link_cover",
                        F.col("canonical_title").alias("entity_title"), "catalog_id", "order")))

    @cached_property
    def matched_entities(self) -> DataFrame:
        """Surviving entities after catalogue merges, with their own cover (before back-fill)."""
        return (self.canonical_map.where(F.col("entity_title").eqNullSafe(F.col("canonical_title")))
                .select("account_id", F.col("entity_title").alias("title"), "cover_url", "catalog_id",
                        "first_order"))

    @cached_property
    def genres(self) -> DataFrame:
        """Genre bridge moved onto canonical entities (merged entities' genres join the survivor)."""
        cmap = self.canonical_map.select("account_id", "entity_title", "canonical_title")
        return self._keep((join_entities(self.promoted_genres, cmap)
                .select("account_id", F.col("canonical_title").alias("entity_title"), "genre")
                .distinct()))

    # ---- enrichment ----------------------------------------------------------------------
    @cached_property
    def metadata_worklist(self) -> DataFrame:
        """Catalog ids of matched entities without a complete (cover present) staged metadata row."""
        ids = self.matched_entities.where(F.col("catalog_id").isNotNull()).select("catalog_id").distinct()
        if self.metadata_before is not None:
            complete = self.metadata_before.where(F.col("cover_url").isNotNull()).select("catalog_id")
            ids = ids.join(complete, "catalog_id", "left_anti")
        return ids

    @cached_property
    def metadata(self) -> DataFrame:
        """Staged catalogue metadata after this run's upsert."""
        fetched = catalog.flatten_catalog_metadata(
            self.inputs.catalog_games.join(self.metadata_worklist, "catalog_id", "left_semi"))
        if self.metadata_before is None:
            return self._keep(fetched)
        kept = self.metadata_before.join(fetched.select("catalog_id"), "catalog_id", "left_anti")
        return self._keep(kept.unionByName(fetched))

    @cached_property
    def entities(self) -> DataFrame:
        """Surviving entities with NULL covers back-filled from their catalogue metadata."""
        covers = self.metadata.select("catalog_id", F.col("cover_url").alias("meta_cover"))
        return self._keep((self.matched_entities.join(covers, "catalog_id", "left")
                .select("account_id", "title", F.coalesce("cover_url", "meta_cover").alias("cover_url"),
                        F.col("cover_url").alias("own_cover"), "catalog_id", "first_order")))

    @cached_property
    def availability_worklist(self) -> DataFrame:
        """(entity, target store) pairs to check: owned on a paired store, not on the target, not fresh."""
        pairs = self.inputs.payloads.sparkSession.createDataFrame(AVAILABILITY_PAIRS, "owned string, target string")
        owned = self.links.where(F.col("catalog_id").isNotNull()).select(
            "account_id", "entity_title", "catalog_id", "platform")
        wanted = (owned.join(F.broadcast(pairs), owned["platform"] == pairs["owned"])
                  .select("account_id", "entity_title", "catalog_id", F.col("target").alias("target_platform"))
                  .distinct())
        on_target = owned.select("account_id", "entity_title", F.col("platform").alias("target_platform"))
        wanted = join_entities(wanted, on_target, "left_anti", "target_platform")
        if self.availability_before is not None:
            cutoff = F.lit(self.as_of) - F.expr(f"INTERVAL {AVAILABILITY_TTL_DAYS * 24} HOURS")
            fresh = self.availability_before.where(F.col("checked_at") > cutoff).select(
                "account_id", "entity_title", "target_platform")
            wanted = join_entities(wanted, fresh, "left_anti", "target_platform")
        return wanted

    @cached_property
    def availability_checks(self) -> DataFrame:
        """Availability of each work-list pair from the catalogue's store cross-references."""
        code = F.col("external_game_source")
        target = F.when(code == CATALOG_SOURCE["steam"], F.lit("steam")).when(code == CATALOG_SOURCE["gog"],
                                                                             F.lit("gog"))
        store_ids = (self.inputs.catalog_external_ids
                     .where(code.isin(CATALOG_SOURCE["steam"], CATALOG_SOURCE["gog"]))
                     .groupBy(F.col("game").alias("catalog_id"), target.alias("target_platform"))
                     .agg(F.min("uid").alias("external_id")))
        return (self.availability_worklist.join(store_ids, ["catalog_id", "target_platform"], "left")
                .select("account_id", "entity_title", "target_platform",
                        F.col("external_id").isNotNull().alias("available"), "external_id",
                        F.lit(self.as_of).cast("timestamp").alias("checked_at")))

    @cached_property
    def availability(self) -> DataFrame:
        """Availability table after upserting this run's checks."""
        checks = self.availability_checks
        if self.availability_before is None:
            return self._keep(checks)
        kept = join_entities(self.availability_before, checks, "left_anti", "target_platform")
        return self._keep(kept.unionByName(checks))

    # ---- preferences ---------------------------------------------------------------------
    @cached_property
    def pref_events_checked(self) -> DataFrame:
        """Distinct preference events with the canonical entity they target and a reject reason."""
        return self._keep(check_events(self.inputs.pref_events.dropDuplicates(["event_id"]), self.links))

    @cached_property
    def pref_rejects(self) -> DataFrame:
        return self.pref_events_checked.where(F.col("reason").isNotNull()).select(
            "event_id", "account_id", "platform", "external_id", "field", "value", "ts", "reason")

    @cached_property
    def prefs(self) -> DataFrame:
        """Per entity: latest valid rating and hidden edit by (ts, event_id); a NULL rating can win."""
        ok = self.pref_events_checked.where(F.col("reason").isNull())
        order = F.struct("ts", "event_id")
        rating = F.max_by(F.struct(F.col("value"), F.col("ts")), F.when(F.col("field") == "rating", order))
        hidden = F.max_by(F.struct(F.col("value"), F.col("ts")), F.when(F.col("field") == "hidden", order))
        agg = ok.groupBy("account_id", "entity_title").agg(rating.alias("r"), hidden.alias("h"))
        return self._keep(agg.select(
            "account_id", "entity_title",
            F.col("r.value").alias("rating"),
            F.coalesce(F.col("h.value") == "true", F.lit(False)).alias("hidden"),
            F.greatest(F.col("r.ts"), F.col("h.ts")).alias("updated_at")))
