"""Engagement profile, recommendations and entity filters over the canonical model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.text import contains_literal, match_key
from ludex.plans.model import Model, join_entities
from ludex.plans.views import ENTITY_KEY, entity_genres_tags, link_facts, list_view

# Copies obtained through a subscription count less towards engagement than purchased ones.
SUBSCRIPTION_SOURCES = ("subscription", "ps_plus", "game_pass", "gamepass", "PS_PLUS", "GAME_PASS")
SUBSCRIPTION_WEIGHT = 0.5

# Games of one genre set are joined to accounts in blocks of this many consecutive catalog ids.
RANK_BLOCK = 32
# Slices a genre set's games are spread over before ranking them.
SALT_SLICES = 64


def _weight() -> Column:
    """Engagement weight of a library row: minutes x (1 + achievement percentage / 100)."""
    return (F.coalesce(F.col("playtime_mins"), F.lit(0)).cast("double")
            * (F.lit(1.0) + F.coalesce(F.col("completion_pct"), F.lit(0.0)) / 100.0))


def profile_totals(model: Model) -> DataFrame:
    """Per account: distinct owned entities, total hours (1 dp), never-launched library rows."""
    facts = link_facts(model)
    return facts.groupBy("account_id").agg(
        F.count_distinct(F.struct("entity_title")).alias("total_owned"),
        F.round(F.sum("playtime_mins") / 60.0, 1).alias("total_hours"),
        F.count_if(F.col("never_launched")).alias("never_launched"))


def entity_engagement(model: Model) -> DataFrame:
    """Per entity: summed engagement weight and whether every library row is never launched."""
    return link_facts(model).groupBy(*ENTITY_KEY).agg(
        F.sum(_weight()).alias("weighted"), F.bool_and("never_launched").alias("all_never"))


def top_genres(model: Model, k: int = 5) -> DataFrame:
    """Per account, the k genres with most engagement-weighted hours; ties by genre name."""
    per_genre = (join_entities(entity_engagement(model), model.genres)
                 .groupBy("account_id", "genre")
                 .agg(F.round(F.sum("weighted") / 60.0, 1).alias("weighted_hours")))
    ranked = per_genre.withColumn("rank", F.row_number().over(
        Window.partitionBy("account_id").orderBy(F.col("weighted_hours").desc(), "genre")))
    return ranked.where(F.col("rank") <= k).select(
        "account_id", F.col("rank").cast("int"), "genre", "weighted_hours")


def preference_profile(model: Model) -> DataFrame:
    """Per (account, genre): weighted minutes, number of games, never-launched games."""
    return (join_entities(entity_engagement(model), model.genres)
            .groupBy("account_id", "genre")
            .agg(F.sum("weighted").alias("weighted_minutes"),
                 F.count(F.lit(1)).alias("game_count"),
                 F.count_if(F.col("all_never")).alias("never_launched_games")))


def engagement_depth(model: Model) -> DataFrame:
    """Cross-store engagement signals per entity and a combined score.

    score = (ln(1 + hours) + 2 x achievement ratio + trophy progress / 50 + ln(1 + gamerscore / 100))
    scaled by 0.5 when every copy of the entity came through a subscription.
    """
    facts = link_facts(model).join(
        model.stg_psn_library.select("account_id", F.lit("psn").alias("platform"),
                                     F.col("np_communication_id").alias("external_id"), "trophy_progress"),
        ["account_id", "platform", "external_id"], "left")
    per_entity = facts.groupBy(*ENTITY_KEY).agg(
        F.sum(F.coalesce(F.col("playtime_mins"), F.lit(0))).cast("bigint").alias("total_minutes"),
        F.max(F.when(F.col("total_count") > 0, F.col("unlocked_count") / F.col("total_count"))).alias(
            "achievement_ratio"),
        F.max("trophy_progress").cast("int").alias("trophy_progress"),
        F.max("gamerscore_earned").cast("int").alias("gamerscore"),
        F.max("last_played_at").alias("last_played_at"),
        F.bool_and(F.coalesce(F.col("purchase_source").isin(*SUBSCRIPTION_SOURCES), F.lit(False)))
        .alias("subscription_only"))
    base = (F.log1p(F.col("total_minutes") / 60.0)
            + 2.0 * F.coalesce(F.col("achievement_ratio"), F.lit(0.0))
            + F.coalesce(F.col("trophy_progress"), F.lit(0)) / 50.0
            + F.log1p(F.coalesce(F.col("gamerscore"), F.lit(0)) / 100.0))
    return per_entity.select(
        *ENTITY_KEY, "total_minutes", "achievement_ratio", "trophy_progress", "gamerscore", "last_played_at",
        (F.col("total_minutes") == 0).alias("low_signal"),
        (base * F.when(F.col("subscription_only"), F.lit(SUBSCRIPTION_WEIGHT)).otherwise(F.lit(1.0)))
        .alias("score"))


def catalog_genres(model: Model) -> DataFrame:
    """Genres of catalogue games: union over every account's app details of apps mapped to them."""
    app_genres = (model.stg_steam_app_details
                  .select(F.col("app_id").cast("string").alias("uid"), F.explode("genres").alias("genre"))
                  .distinct())
    steam_ids = (model.inputs.catalog_external_ids.where(F.col("external_game_source") == 1)
                 .select("uid", F.col("game").alias("catalog_id")).distinct())
    return app_genres.join(steam_ids, "uid").select("catalog_id", "genre").distinct()


def recommend_topk(model: Model, k: int = 10) -> DataFrame:
    """Per account, the k unowned catalogue games with the highest summed genre weight.

    Games with the same genre set score alike for every account, so accounts are scored
    against distinct genre sets first (accounts x sets, not accounts x games); only the
    sets that can reach an account's top k are expanded to games. Each account is one row with
    its genre weights and meets the sets where it lies, so the scores are never shuffled. There
    are far fewer sets than games: their number depends on how stores combine their few genres.
    Scores are rounded to six decimals so that equal sums tie regardless of floating-point
    summation order.
    """
    games = (catalog_genres(model).groupBy("catalog_id")
             .agg(F.array_sort(F.collect_set("genre")).alias("genre_set"))
             .withColumn("set_id", F.xxhash64("genre_set")))
    weights = preference_profile(model).where(F.col("genre").isNotNull()).groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(F.struct("genre", "weighted_minutes"))).alias("weights"))
    owned = (model.entities.where(F.col("catalog_id").isNotNull()).select("account_id", "catalog_id").distinct())
    set_sizes = games.groupBy("set_id", "genre_set").agg(F.count(F.lit(1)).alias("n_games"))
    owned_in_set = (owned.join(games.select("catalog_id", "set_id"), "catalog_id")
                    .groupBy("account_id", "set_id").agg(F.count(F.lit(1)).alias("n_owned"))
                    .groupBy("account_id").agg(F.map_from_entries(F.collect_list(F.struct("set_id", "n_owned"))).alias("owned")))
    score = F.aggregate("genre_set", F.lit(0.0), lambda total, g: total + F.coalesce(F.col("weights")[g], F.lit(0.0)))
    # Accounts are few bytes but much work: dealt to as many tasks as any shuffle has.
    tasks = int(model.entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = (weights.join(owned_in_set, "account_id", "left").repartition(tasks, "account_id").crossJoin(F.broadcast(set_sizes))
            .select("account_id", "set_id", "n_games", F.round(score, 6).alias("score"), F.col("owned")[F.col("set_id")].alias("n_owned"))
            .withColumn("avail", F.col("n_games") - F.coalesce("n_owned", F.lit(0)))
            .withColumn("score", F.when(F.col("avail") > 0, F.col("score")))
            # k better sets hold at least k better games
            .withColumn("place", F.rank().over(Window.partitionBy("account_id").orderBy(F.col("score").desc_nulls_last())))
            .where((F.col("place") <= k) & (F.col("score") > 0)))
    # Sets strictly better than a set's score; a set is needed while fewer than k games beat it.
    by_score = Window.partitionBy("account_id").orderBy(F.col("score").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    sets = sets.withColumn("upto", F.sum("avail").over(by_score)).withColumn(
        "before", F.col("upto") - F.sum("avail").over(
            Window.partitionBy("account_id", "score")))
    # Inside a needed set every game scores alike, so at most its first (k + owned) games by
    # catalog id can reach the account's top k. Games are numbered within their set and
    # joined by (set, block of RANK_BLOCK numbers): an account touches only the blocks it needs,
    # never every game of a large set.
    needed = (sets.where(F.col("before") < k)
              .select("account_id", "set_id", "score",
                      (F.lit(k) + F.coalesce("n_owned", F.lit(0))).alias("need")).checkpoint())
    # Only the first m games of a set are ever needed (m = the largest need of any account). They
    # are found in two steps so that no task sorts a whole large set: the first m within each
    # (set, salt) slice, then the first m among those few survivors.
    most = needed.groupBy("set_id").agg(F.max("need").alias("m"))
    local = (games.select("set_id", "catalog_id").join(most, "set_id")
             .withColumn("salt", F.pmod(F.xxhash64("catalog_id"), F.lit(SALT_SLICES)))
             .withColumn("r", F.row_number().over(Window.partitionBy("set_id", "salt").orderBy("catalog_id")))
             .where(F.col("r") <= F.col("m")))
    numbered = (local.withColumn("set_rank", F.row_number().over(Window.partitionBy("set_id").orderBy("catalog_id")))
                .where(F.col("set_rank") <= F.col("m"))
                .withColumn("block", F.floor((F.col("set_rank") - 1) / RANK_BLOCK)))
    blocks = needed.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("need") - 1) / RANK_BLOCK))))
    cands = (blocks.join(numbered, ["set_id", "block"])
             .where(F.col("set_rank") <= F.col("need"))
             .select("account_id", "catalog_id", "score")
             .join(owned, ["account_id", "catalog_id"], "left_anti"))
    ranked = cands.withColumn("rank", F.row_number().over(
        Window.partitionBy("account_id").orderBy(F.col("score").desc(), "catalog_id")))
    return ranked.where(F.col("rank") <= k).select(
        "account_id", F.col("rank").cast("int"), "catalog_id", "score")


def wishlist_genres(model: Model) -> DataFrame:
    """Per account and genre, how many wishlisted apps carry it (genres of each app's latest details)."""
    latest = (model.stg_steam_app_details.groupBy("app_id")
              .agg(F.max_by("genres", F.struct("fetched_at", "payload_id")).alias("genres")))
    app_genres = latest.select("app_id", F.explode("genres").alias("genre"))
    return (model.stg_steam_wishlist.select("account_id", "app_id").distinct()
            .join(app_genres, "app_id")
            .groupBy("account_id", "genre").agg(F.count_distinct("app_id").alias("n_games")))


def multi_platform(model: Model) -> DataFrame:
    """Entities whose links span two or more platforms."""
    per = model.links.groupBy(*ENTITY_KEY).agg(F.array_sort(F.collect_set("platform")).alias("platforms"))
    return (per.where(F.size("platforms") >= 2)
            .select("account_id", F.col("entity_title").alias("title"), "platforms",
                    F.size("platforms").cast("int").alias("n_platforms")))


def content_filter(model: Model, ids: tuple[str, ...] = ("3", "4")) -> DataFrame:
    """Flag entities whose steam app details list any of the given content descriptor ids."""
    wanted = F.array(*[F.lit(i) for i in ids])
    details = model.stg_steam_app_details.select(
        "account_id", F.col("app_id").cast("string").alias("external_id"),
        F.arrays_overlap("content_descriptors", wanted).alias("hit"))
    flags = (model.links.where(F.col("platform") == "steam")
             .join(details, ["account_id", "external_id"])
             .groupBy(*ENTITY_KEY).agg(F.bool_or("hit").alias("hit")))
    ents = model.entities.select("account_id", F.col("title").alias("entity_title"))
    return (join_entities(ents, flags, "left")
            .select(*ENTITY_KEY, F.coalesce("hit", F.lit(False)).alias("flagged")))


def tag_and_genre_filter(model: Model, genres: tuple[str, ...] = ("Action", "RPG"),
                         tags: tuple[str, ...] = ()) -> DataFrame:
    """Entities holding every requested genre and tag (exact names)."""
    out = entity_genres_tags(model)
    for g in genres:
        out = out.where(F.array_contains("genres", g))
    for t in tags:
        out = out.where(F.array_contains("tags", t))
    return out


def search_any_sort(model: Model, q: str = "rpg", sort: str = "achievement_pct") -> DataFrame:
    """List rows whose title, a genre or a tag contains q; sorted, with a position per account."""
    rows = list_view(model, columns=("playtime_mins", "genres", "tags", "achievement_pct"))
    hit = (contains_literal(F.col("title"), q)
           | F.exists("genres", lambda g: contains_literal(g, q))
           | F.exists("tags", lambda t: contains_literal(t, q)))
    keys = {"achievement_pct": [F.col("achievement_pct").desc_nulls_last()],
            "playtime_mins": [F.col("playtime_mins").desc_nulls_last()],
            "name": []}[sort]
    order = Window.partitionBy("account_id").orderBy(*keys, F.lower("title"), "title")
    return (rows.where(hit)
            .select("account_id", "title", "genres", "achievement_pct",
                    F.row_number().over(order).cast("int").alias("position")))


def merge_candidate_titles(model: Model) -> DataFrame:
    """Entities of an account whose titles differ only by case or white space."""
    ents = model.entities.select("account_id", "title", match_key(F.col("title")).alias("match_key"))
    return (ents.groupBy("account_id", "match_key")
            .agg(F.array_sort(F.collect_list("title")).alias("titles"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


def approx_distinct_owners(model: Model, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct owning accounts per catalogue game (HyperLogLog++)."""
    return (model.entities.where(F.col("catalog_id").isNotNull())
            .groupBy("catalog_id")
            .agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("owners_estimate")))
