"""Input tables with explicit schemas.

The landing zone holds one parquet dataset per table under a root folder. Schemas are fixed
here so that every job reads exactly the columns it names (parquet column pruning) and never
depends on inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "payloads": (
        "payload_id bigint, account_id bigint, source string, endpoint string, request_key string, "
        "fetched_at timestamp, landed_at timestamp, status int, body string"
    ),
    "accounts": (
        "account_id bigint, handle string, display_name string, created_at timestamp, "
        "enabled_sources array<string>, time_zone string"
    ),
    "catalog_games": (
        "catalog_id bigint, name string, version_parent bigint, first_release_date bigint, summary string, "
        "aggregated_rating double, aggregated_rating_count int, cover struct<image_id: string>, "
        "involved_companies array<struct<company: struct<name: string>, developer: boolean, publisher: boolean>>, "
        "updated_at timestamp"
    ),
    "catalog_external_ids": (
        "external_game_id bigint, game bigint, external_game_source int, uid string, updated_at timestamp"
    ),
    "pref_events": (
        "event_id bigint, account_id bigint, platform string, external_id string, field string, "
        "value string, ts timestamp"
    ),
    "merge_requests": (
        "request_id bigint, account_id bigint, action string, a_platform string, a_external_id string, "
        "b_platform string, b_external_id string, preferred_title string, requested_at timestamp"
    ),
    "sync_requests": (
        "run_id bigint, account_id bigint, sources string, full_refresh boolean, requested_at timestamp"
    ),
}


PURCHASES_SCHEMA = ("purchase_id bigint, account_id bigint, platform string, external_id string, acquisition_type string, "
                    "purchased_at timestamp, first_played_at timestamp")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_source(root: str, name: str) -> str:
    """Path pattern under which a stream finds a table, be it one file or a folder of part files."""
    return table_path(root, name) + "*"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Inputs:
    """The landed tables one run works on."""

    payloads: DataFrame
    accounts: DataFrame
    catalog_games: DataFrame
    catalog_external_ids: DataFrame
    pref_events: DataFrame
    merge_requests: DataFrame
    sync_requests: DataFrame

    def with_payloads(self, payloads: DataFrame) -> "Inputs":
        """Same inputs with another payload set (a time cut, a refresh window)."""
        return Inputs(payloads, self.accounts, self.catalog_games, self.catalog_external_ids,
                      self.pref_events, self.merge_requests, self.sync_requests)


def load_inputs(spark: SparkSession, root: str) -> Inputs:
    """All landed tables. Lets the session read JSON that repeats a key, which it would take for malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return Inputs(**{name: read_table(spark, root, name) for name in SCHEMAS})


def read_merge_requests(spark: SparkSession, root: str) -> DataFrame:
    """All merge and unmerge requests of the users: single ones and those made in sessions."""
    followups = spark.read.schema(SCHEMAS["merge_requests"]).parquet(table_path(root, "merge_followups"))
    return read_table(spark, root, "merge_requests").unionByName(followups)
