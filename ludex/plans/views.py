"""Analytic views over the canonical model: grid, configurable list, detail parts.

Every 1-to-n branch (genres, availability, achievements) is aggregated to one row per key
before it is joined, so joins never multiply rows; the per-link facts share one
partitioning on (account_id, platform, external_id) and the per-entity parts one on
(account_id, entity_title).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.text import contains_literal
from ludex.plans.model import Model, join_entities

LINK_KEY = ["account_id", "platform", "external_id"]
ENTITY_KEY = ["account_id", "entity_title"]


def empty_strings() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def sorted_set(col: Column | str) -> Column:
    """Distinct non-NULL values ascending (binary); [] when there are none."""
    return F.coalesce(F.array_sort(F.collect_set(col)), empty_strings())


def link_facts(model: Model, platform: str | None = None, enabled: DataFrame | None = None) -> DataFrame:
    """Per link holding a library row: canonical entity, library and achievement facts.

    ``platform`` keeps only that store's links; ``enabled`` (account_id, platform) keeps only
    enabled stores. Both filters run before any aggregation.
    """
    links = model.links.select(*LINK_KEY, "entity_title", "catalog_id")
    if platform is not None:
        links = links.where(F.col("platform") == platform)
    if enabled is not None:
        links = links.join(enabled, ["account_id", "platform"], "left_semi")
    ach = model.achievements.select(*LINK_KEY, "unlocked_count", "total_count", "completion_pct",
                                    "gamerscore_earned", "gamerscore_total")
    return (links.join(model.library, LINK_KEY)
            .join(ach, LINK_KEY, "left"))


def _trophy_progress(model: Model) -> DataFrame:
    return model.stg_psn_library.select(
        "account_id", F.lit("psn").alias("platform"), F.col("np_communication_id").alias("external_id"),
        "trophy_progress", F.col("platform").alias("psn_platform"), "acquisition_type",
        "trophies_earned", "trophies_defined")


def entity_genres(model: Model) -> DataFrame:
    return model.genres.groupBy(*ENTITY_KEY).agg(sorted_set("genre").alias("genres"))


def _availability_flags(model: Model) -> DataFrame:
    avail = model.availability
    return avail.groupBy(*ENTITY_KEY).agg(
        F.bool_or((F.col("target_platform") == "steam") & F.col("available")).alias("on_steam"),
        F.bool_or((F.col("target_platform") == "gog") & F.col("available")).alias("on_gog"))


def grid_view(model: Model, show_hidden: bool = False, enabled: DataFrame | None = None) -> DataFrame:
    """One row per canonical entity with a library row, most played first."""
    facts = link_facts(model, enabled=enabled)
    facts = facts.join(_trophy_progress(model).select(*LINK_KEY, "trophy_progress"), LINK_KEY, "left")
    wished = model.wishlist.select("account_id", F.lit("steam").alias("platform"), "external_id",
                                   F.lit(True).alias("wished"))
    facts = facts.join(wished, LINK_KEY, "left")
    per_entity = facts.groupBy(*ENTITY_KEY).agg(
        sorted_set("platform").alias("platforms"),
        F.max("playtime_mins").alias("playtime_mins"),
        F.max(F.when(F.col("platform") == "steam", F.col("playtime_mins"))).alias("steam_playtime_mins"),
        F.max(F.when(F.col("platform") == "switch", F.col("playtime_mins"))).alias("switch_playtime_mins"),
        F.bool_and("never_launched").alias("never_launched"),
        F.coalesce(F.max("completion_pct"), F.lit(0.0)).alias("achievement_pct"),
        F.coalesce(F.max("trophy_progress"), F.lit(0)).alias("trophy_pct"),
        F.coalesce(F.bool_or("wished"), F.lit(False)).alias("on_wishlist"))
    ents = model.entities.select("account_id", F.col("title").alias("entity_title"), "cover_url", "catalog_id")
    out = per_entity
    for part in (ents, entity_genres(model), _availability_flags(model), model.prefs.select(*ENTITY_KEY, "rating", "hidden")):
        out = join_entities(out, part, "left")
    hidden = F.coalesce(F.col("hidden"), F.lit(False))
    if not show_hidden:
        out = out.where(~hidden)
    return (out.select(
        "account_id", F.col("entity_title").alias("title"), "cover_url", "platforms",
        F.col("playtime_mins").cast("bigint").alias("playtime_mins"),
        F.col("steam_playtime_mins").cast("bigint").alias("steam_playtime_mins"),
        F.col("switch_playtime_mins").cast("bigint").alias("switch_playtime_mins"),
        "never_launched", "achievement_pct", F.col("trophy_pct").cast("int").alias("trophy_pct"), "on_wishlist",
        F.coalesce("genres", empty_strings()).alias("genres"),
        F.coalesce("on_steam", F.lit(False)).alias("available_on_steam"),
        F.coalesce("on_gog", F.lit(False)).alias("available_on_gog"),
        "rating", hidden.alias("hidden"), F.col("catalog_id").isNotNull().alias("has_igdb"))
        .orderBy(F.col("playtime_mins").desc_nulls_last(), "account_id", "title"))


def _steam_stage_facts(model: Model) -> DataFrame:
    """Per steam link: recent minutes, raw release text and categories of its app details."""
    lib = model.stg_steam_library.select("account_id", F.col("app_id").cast("string").alias("external_id"),
                                         "app_id", "playtime_2weeks_mins")
    det = model.stg_steam_app_details.select("account_id", "app_id", F.col("release_date").alias("steam_release"),
                                             "categories", F.lit(True).alias("has_details"))
    return lib.join(det, ["account_id", "app_id"], "left").withColumn("platform", F.lit("steam"))


# Columns that the list shows unless others are asked for.
DEFAULT_COLUMNS = ("playtime_mins", "last_played_at", "genres", "achievement_pct")


def list_columns(platform: str | None) -> dict[str, tuple[tuple[str, ...], Column]]:
    """Columns that the list can show: the stores that have them, and how they follow from an entity's links."""
    def counted(got: str, of: str) -> Column:
        return F.when(F.max(of) > 0, F.concat_ws("/", F.max(got).cast("string"), F.max(of).cast("string")))

    bought = ("steam", "gog", "psn", "switch")
    return {
        "playtime_mins": (("steam", "switch"), F.max("playtime_mins").cast("bigint")),
        "playtime_2weeks": (("steam",), F.max("playtime_2weeks_mins").cast("int")),
        "last_played_at": (("steam",), F.max("last_played_at")),
        "first_played_at": (("steam",), F.max("first_played_at")),
        "never_launched": (("steam",), F.bool_and("never_launched")),
        "purchased_at": (bought, F.max("purchased_at")),
        "purchase_source": (bought, F.max("purchase_source")),
        "release_date": (("steam", "gog"), F.max("gog_release" if platform == "gog" else "steam_release")),
        "genres": (("steam",), F.lit(None)),  # joined from the bridge
        "tags": (("steam",), empty_strings()),
        "steam_categories": (("steam",), F.min_by("categories", F.when(F.col("has_details"), F.col("app_num")))),
        "achievement_pct": (("steam",), F.max("completion_pct")),
        "achievements_count": (("steam",), counted("unlocked_count", "total_count")),
        "my_review": (("steam",), F.lit(None).cast("string")),
        "psn_platform": (("psn",), F.max("psn_platform")),
        "acquisition_type": (("psn",), F.max("acquisition_type")),
        "trophy_pct": (("psn",), F.max("trophy_progress")),
        "trophies_count": (("psn",), counted("trophies_earned", "trophies_defined")),
    }


def list_view(model: Model, platform: str | None = None, columns: tuple[str, ...] = DEFAULT_COLUMNS,
              q: str | None = None, show_hidden: bool = False, igdb_match: str = "any",
              rating: str | None = None) -> DataFrame:
    """Configurable list: base columns plus those asked for, filtered, ordered by lower(title).

    Columns that are unknown, or that the platform doesn't have, are left out. Only the branches the
    others need are joined.
    """
    known = list_columns(platform)
    cols = tuple(c for c in dict.fromkeys(columns) if c in known and (platform is None or platform in known[c][0]))
    if platform is None:
        cols = tuple(c for c in cols if c != "release_date")
    facts = link_facts(model, platform=platform)
    needs_psn = any(c in cols for c in ("psn_platform", "acquisition_type", "trophy_pct", "trophies_count"))
    needs_steam = any(c in cols for c in ("playtime_2weeks", "release_date", "steam_categories"))
    if needs_psn:
        facts = facts.join(_trophy_progress(model), LINK_KEY, "left")
    if needs_steam:
        facts = facts.join(_steam_stage_facts(model).drop("app_id"), LINK_KEY, "left").withColumn(
            "app_num", F.col("external_id").try_cast("int"))
    if "release_date" in cols and platform == "gog":
        gog_dates = model.stg_gog_library.select(
            "account_id", F.lit("gog").alias("platform"), F.col("product_id").alias("external_id"),
            F.col("release_date").cast("string").alias("gog_release"))
        facts = facts.join(gog_dates, LINK_KEY, "left")
    aggs = [sorted_set("platform").alias("platforms"), F.max("catalog_id").alias("catalog_id")]
    aggs += [known[c][1].alias(c) for c in cols if c != "genres"]
    per_entity = facts.groupBy(*ENTITY_KEY).agg(*aggs)
    if "genres" in cols:
        per_entity = join_entities(per_entity, entity_genres(model), "left").withColumn(
            "genres", F.coalesce("genres", empty_strings()))
    out = join_entities(per_entity, model.prefs.select(*ENTITY_KEY, "rating", "hidden"), "left")
    hidden = F.coalesce(F.col("hidden"), F.lit(False))
    if not show_hidden:
        out = out.where(~hidden)
    if q:
        out = out.where(contains_literal(F.col("entity_title"), q))
    if igdb_match == "matched":
        out = out.where(F.col("catalog_id").isNotNull())
    elif igdb_match == "unmatched":
        out = out.where(F.col("catalog_id").isNull())
    if rating is not None:
        out = out.where(F.col("rating") == rating)
    return (out.select("account_id", F.col("entity_title").alias("title"), "platforms", "rating",
                       hidden.alias("hidden"), *cols, F.col("catalog_id").isNotNull().alias("matched"))
            .orderBy(F.lower("title"), "title", "account_id"))


# ---- detail parts ------------------------------------------------------------------------
def entity_platforms(model: Model) -> DataFrame:
    """One row per link holding a library row, with its canonical entity and facts."""
    return link_facts(model).select(
        "account_id", "entity_title", "platform", "external_id", "playtime_mins", "last_played_at",
        "never_launched", "unlocked_count", "total_count", "completion_pct")


def platform_tabs(model: Model) -> DataFrame:
    """Detail tabs among steam, psn, gog in that order, and the default tab."""
    per_entity = entity_platforms(model).groupBy(*ENTITY_KEY).agg(F.collect_set("platform").alias("ps"))
    tabs = F.filter(F.array(F.lit("steam"), F.lit("psn"), F.lit("gog")), lambda x: F.array_contains("ps", x))
    return per_entity.select(
        *ENTITY_KEY, tabs.alias("tabs"),
        F.when(F.array_contains(tabs, "steam"), F.lit("steam")).otherwise(F.get(tabs, 0)).alias("default_tab"))


def entity_source_details(model: Model) -> DataFrame:
    """Store-specific attributes per steam, psn or gog link."""
    null_str = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    null_arr = F.lit(None).cast("array<string>")
    steam_rows = _steam_stage_facts(model).select(
        "account_id", "platform", "external_id", F.col("playtime_2weeks_mins").alias("playtime_2weeks"),
        F.col("steam_release").alias("release_date"), "categories",
        null_str.alias("psn_platform"), null_int.alias("trophy_progress"))
    gog_rows = model.stg_gog_library.select(
        "account_id", F.lit("gog").alias("platform"), F.col("product_id").alias("external_id"),
        null_int.alias("playtime_2weeks"), F.col("release_date").cast("string").alias("release_date"),
        null_arr.alias("categories"), null_str.alias("psn_platform"), null_int.alias("trophy_progress"))
    psn_rows = model.stg_psn_library.select(
        "account_id", F.lit("psn").alias("platform"), F.col("np_communication_id").alias("external_id"),
        null_int.alias("playtime_2weeks"), null_str.alias("release_date"), null_arr.alias("categories"),
        F.col("platform").alias("psn_platform"), "trophy_progress")
    return steam_rows.unionByName(gog_rows).unionByName(psn_rows)


def entity_genres_tags(model: Model) -> DataFrame:
    """Per entity with a link: genre names ascending and tags (no store supplies tags)."""
    ents = model.links.select(*ENTITY_KEY).distinct()
    return (join_entities(ents, entity_genres(model), "left")
            .select(*ENTITY_KEY, F.coalesce("genres", empty_strings()).alias("genres"), empty_strings().alias("tags")))


def entity_availability(model: Model) -> DataFrame:
    """Per entity with availability rows: map store slug -> available."""
    return model.availability.groupBy(*ENTITY_KEY).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("target_platform", "available"))))
        .alias("availability"))


def entity_prefs(model: Model) -> DataFrame:
    """Per entity with a link: rating and hidden, defaulting to NULL and false."""
    ents = model.links.select(*ENTITY_KEY).distinct()
    return (join_entities(ents, model.prefs.select(*ENTITY_KEY, "rating", "hidden"), "left")
            .select(*ENTITY_KEY, "rating", F.coalesce("hidden", F.lit(False)).alias("hidden")))


def entity_metadata(model: Model) -> DataFrame:
    """Per matched entity: its staged catalogue metadata (NULLs when none was staged)."""
    meta = model.metadata.select("catalog_id", "summary", "developer", "publisher", "first_release_date",
                                 "aggregated_rating")
    return (model.entities.where(F.col("catalog_id").isNotNull())
            .select("account_id", F.col("title").alias("entity_title"), "catalog_id")
            .join(meta, "catalog_id", "left")
            .select("account_id", "entity_title", "catalog_id", "summary", "developer", "publisher",
                    "first_release_date", "aggregated_rating"))


def entity_achievements(model: Model) -> DataFrame:
    """Achievement list of each steam link: unlocked first, then by name; icon by state; counts."""
    steam_links = (model.links.where(F.col("platform") == "steam")
                   .select("account_id", "external_id", F.col("external_id").try_cast("int").alias("app_id"))
                   .where(F.col("app_id").isNotNull()))
    rows = model.stg_steam_achievement_details.join(steam_links, ["account_id", "app_id"])
    per_link = Window.partitionBy("account_id", "app_id")
    ordered = per_link.orderBy(F.col("achieved").desc(), "display_name", "api_name")
    return rows.select(
        "account_id", "external_id", "api_name",
        F.row_number().over(ordered).cast("int").alias("position"),
        "display_name", "achieved",
        F.when(F.col("achieved"), F.col("icon_url")).otherwise(F.col("icon_gray_url")).alias("icon"),
        F.count_if(F.col("achieved")).over(per_link).alias("n_unlocked"),
        F.count(F.lit(1)).over(per_link).alias("n_total"))
