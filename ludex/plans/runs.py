"""A full sync run as it is deployed: quarantine, staging, canonical tables, one snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.snapshot import commit_snapshot, current_version, read_snapshot
from ludex.plans.merges import MergeState, apply_merge_requests
from ludex.plans.model import DEFAULT_AS_OF, Model
from ludex.plans.quality import split_inputs
from ludex.sources.payloads import payload_rejects
from ludex.sources.tables import load_inputs, read_merge_requests


def model_tables(model: Model, merged: MergeState) -> dict[str, DataFrame]:
    """Every staging and canonical table of a run, the library after users' merges (merged_...), and the
    rejected rows of each input, by table name."""
    entities = model.entities.select("account_id", "title", "cover_url", "catalog_id",
                                     F.xxhash64("account_id", "title").alias("entity_id"))
    links = model.links.select("account_id", "platform", "external_id", "link_title", "entity_title", "catalog_id",
                               F.xxhash64("account_id", "platform", "external_id").alias("link_id"))
    genres = model.genres
    rejects = {f"rejected_{name}": rejected for name, (_, rejected) in split_inputs(model).items()}
    return rejects | {f"merged_{name}": table for name, table in vars(merged).items()} | {
        "stg_steam_library": model.stg_steam_library,
        "stg_steam_app_details": model.stg_steam_app_details,
        "stg_steam_achievements": model.stg_steam_achievements,
        "stg_steam_achievement_details": model.stg_steam_achievement_details,
        "stg_steam_wishlist": model.stg_steam_wishlist,
        "stg_gog_library": model.stg_gog_library,
        "stg_psn_library": model.stg_psn_library,
        "stg_switch_library": model.stg_switch_library,
        "stg_xbox_library": model.stg_xbox_library,
        "stg_catalog_metadata": model.metadata,
        "genres": genres.select(F.xxhash64("genre").alias("genre_id"), "genre").distinct(),
        "entities": entities,
        "links": links,
        "library": model.library,
        "achievements": model.achievements,
        "entity_genres": genres,
        "wishlist": model.wishlist,
        "store_availability": model.availability,
        "user_prefs": model.prefs,
        "match_conflicts": model.match_conflicts,
        "run_report": run_report(model),
    }


def run_report(model: Model) -> DataFrame:
    """Counts of one run as (metric, value) rows: catalogue matches, misses, conflicts, metadata
    fetched, availability pairs checked, payloads and preference events rejected."""
    resolved = model.resolved
    parts = [
        resolved.agg(F.lit("matched").alias("metric"), F.count_if(F.col("catalog_id").isNotNull()).alias("value")),
        resolved.agg(F.lit("not_found").alias("metric"), F.count_if(F.col("catalog_id").isNull()).alias("value")),
        model.match_conflicts.agg(F.lit("conflicts").alias("metric"), F.count(F.lit(1)).alias("value")),
        model.metadata.join(model.metadata_worklist, "catalog_id", "left_semi").agg(F.lit("metadata_fetched").alias("metric"), F.count(F.lit(1)).alias("value")),
        model.availability_worklist.agg(F.lit("availability_checked").alias("metric"),
                                        F.count(F.lit(1)).alias("value")),
        payload_rejects(model.payloads).agg(F.lit("payloads_rejected").alias("metric"),
                                            F.count(F.lit(1)).alias("value")),
        model.pref_rejects.agg(F.lit("pref_events_rejected").alias("metric"), F.count(F.lit(1)).alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_full_sync(spark: SparkSession, root: str, out_root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> int:
    """Build every table from the landed inputs and publish them together; returns the version.

    Enrichment state of the previously published version (staged metadata, availability) is
    read back, so a rerun re-fetches only incomplete metadata and stale availability.
    """
    inputs = load_inputs(spark, root)
    previous = current_version(spark, out_root)
    meta = avail = None
    if previous is not None:
        meta = read_snapshot(spark, out_root, "stg_catalog_metadata")
        avail = read_snapshot(spark, out_root, "store_availability")
    model = Model(inputs, as_of=as_of, metadata_before=meta, availability_before=avail)
    merged = apply_merge_requests(model.prepare(), read_merge_requests(spark, root))
    return commit_snapshot(spark, out_root, model_tables(model, merged))
