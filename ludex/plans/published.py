"""Views served from a published snapshot instead of rebuilding the model.

``run_full_sync`` publishes every staging and canonical table; ``PublishedModel`` exposes those
tables under the names the view, profile and detail functions read, so the same functions run
on the stored tables: a view then costs its own joins and aggregations only.
"""

from __future__ import annotations

from dataclasses import fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ludex.operators.snapshot import current_version, read_snapshot
from ludex.plans.merges import MergeState


class PublishedModel:
    """Read-only model over the tables of the latest published snapshot under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.version = current_version(spark, root)  # once, so that all tables are of one run

    def _table(self, name: str) -> DataFrame:
        return read_snapshot(self.spark, self.root, name, self.version)

    @cached_property
    def merged(self) -> MergeState:
        """The library after users' merges."""
        return MergeState(**{f.name: self._table(f"merged_{f.name}") for f in fields(MergeState)})

    @cached_property
    def links(self) -> DataFrame:
        return self._table("links")

    @cached_property
    def entities(self) -> DataFrame:
        return self._table("entities")

    @cached_property
    def library(self) -> DataFrame:
        return self._table("library")

    @cached_property
    def achievements(self) -> DataFrame:
        return self._table("achievements")

    @cached_property
    def genres(self) -> DataFrame:
        return self._table("entity_genres")

    @cached_property
    def wishlist(self) -> DataFrame:
        return self._table("wishlist")

    @cached_property
    def availability(self) -> DataFrame:
        return self._table("store_availability")

    @cached_property
    def prefs(self) -> DataFrame:
        return self._table("user_prefs")

    @cached_property
    def metadata(self) -> DataFrame:
        return self._table("stg_catalog_metadata")

    @cached_property
    def stg_steam_library(self) -> DataFrame:
        return self._table("stg_steam_library")

    @cached_property
    def stg_steam_app_details(self) -> DataFrame:
        return self._table("stg_steam_app_details")

    @cached_property
    def stg_steam_achievement_details(self) -> DataFrame:
        return self._table("stg_steam_achievement_details")

    @cached_property
    def stg_gog_library(self) -> DataFrame:
        return self._table("stg_gog_library")

    @cached_property
    def stg_psn_library(self) -> DataFrame:
        return self._table("stg_psn_library")
