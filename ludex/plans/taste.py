"""What an account likes: one document per account, for a recommendation agent to read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.plans.model import Model, join_entities
from ludex.plans.profile import content_filter, entity_engagement
from ludex.plans.store_pages import entity_tags, has_text, listing_tags, review_facts
from ludex.plans.views import ENTITY_KEY, sorted_set

PROFILE_SCHEMA = (
    "account_id bigint, total_owned bigint, total_played bigint, total_never_launched bigint, "
    "top_genres array<struct<name: string, weight: double, game_count: bigint>>, "
    "top_tags array<struct<name: string, weight: double, game_count: bigint>>, "
    "top_games array<struct<name: string, weight: double>>, "
    "never_launched_genres array<string>, never_launched_tags array<string>, wishlist_tags array<string>, "
    "reviews array<struct<external_id: string, review_text: string, recommended: boolean>>")


def _top_names(names: DataFrame, k: int) -> DataFrame:
    """Per account, the k genres, tags and games of highest weight. Each task first keeps its own best k, so a
    large account is never sorted as a whole."""
    place = F.row_number().over(Window.partitionBy("account_id", "kind").orderBy(F.desc("weight"), "name"))
    best = names.where(F.col("weight") > 0).withColumn("place", place).where(F.col("place") <= k)

    def listed(kind: str, *columns: str) -> Column:
        rows = F.collect_list(F.when(F.col("kind") == kind, F.struct("place", F.struct(*columns).alias("row"))))
        return F.transform(F.array_sort(rows), lambda r: r["row"])

    return best.groupBy("account_id").agg(
        listed("genre", "name", "weight", "game_count").alias("top_genres"),
        listed("tag", "name", "weight", "game_count").alias("top_tags"),
        listed("game", "name", "weight").alias("top_games"))


def taste_profile(model: Model, listings: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """One row per account that owns a game without flagged content.

    It counts the games played and never launched, names the k genres, tags and games with most
    engagement-weighted minutes, the genres and tags of which nothing was ever launched, the tags of the
    wishlist and the reviews written. Games with flagged content count nowhere but on the wishlist.
    """
    clean = content_filter(model).where(~F.col("flagged")).select(*ENTITY_KEY)
    owned = join_entities(entity_engagement(model), clean, "left_semi").checkpoint()
    totals = owned.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_owned"), F.count_if("all_never").alias("total_never_launched"))

    tags = entity_tags(model.links, listings)
    kinds = [join_entities(owned, model.genres).withColumnsRenamed({"genre": "name"}).withColumn("kind", F.lit("genre")),
             join_entities(owned, tags).withColumnsRenamed({"tag": "name"}).withColumn("kind", F.lit("tag")),
             owned.withColumns({"name": F.col("entity_title"), "kind": F.lit("game")})]
    names = reduce(DataFrame.unionByName, kinds).groupBy("account_id", "kind", "name").agg(
        F.round(F.sum("weighted"), 4).alias("weight"), F.count(F.lit(1)).alias("game_count"),
        F.bool_and("all_never").alias("never"))
    never = names.where("never").groupBy("account_id").agg(*[
        sorted_set(F.when(F.col("kind") == kind, F.col("name"))).alias(f"never_launched_{kind}s") for kind in ("genre", "tag")])

    wished = (model.stg_steam_wishlist.select("account_id", F.col("app_id").cast("string").alias("external_id"))
              .join(listing_tags(listings), "external_id")
              .groupBy("account_id").agg(sorted_set("tag").alias("wishlist_tags")))

    reviewed = join_entities(model.links.where(F.col("platform") == "steam"), owned.select(*ENTITY_KEY), "left_semi")
    written = (review_facts(reviewed, reviews).where(has_text("review_text")).groupBy("account_id")
               .agg(F.array_sort(F.collect_list(F.struct("external_id", "review_text", "recommended"))).alias("reviews")))

    rows = (reduce(lambda left, right: left.join(right, "account_id", "left"),
                   [totals, _top_names(names, k), never, wished, written])
            .withColumn("total_played", F.col("total_owned") - F.col("total_never_launched")))
    shape = model.links.sparkSession.createDataFrame([], PROFILE_SCHEMA).schema
    return rows.select(*[(F.coalesce(f.name, F.array()) if f.dataType.typeName() == "array" else F.col(f.name))
                         .cast(f.dataType).alias(f.name) for f in shape])


def write_profiles(profiles: DataFrame, path: str) -> None:
    """One JSON document per account and line, every field in each."""
    profiles.write.option("ignoreNullFields", "false").json(path)


def read_profiles(spark, path: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).json(path)
