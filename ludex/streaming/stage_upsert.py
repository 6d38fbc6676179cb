"""Staged steam library kept current while payloads arrive as a stream.

State rows are candidates per (account, app, list kind): the insert-only name with the
earliest fetch order that supplied it, and the play columns with the latest. Each batch writes
the candidates of its own payloads. Merging them is a ``min_by``/``max_by`` aggregation, which is
commutative, associative and idempotent: late fetches never overwrite newer values, an early late
fetch can still supply the name, and repeated copies change nothing. The published table applies the list fallback
(JSON list when the account has any JSON rows, else the XML list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.sources import steam
from ludex.sources.tables import SCHEMAS, stream_source
from ludex.streaming.state import read_state, run_folder, write_batch

STATE_SCHEMA = ("account_id bigint, app_id int, endpoint string, name string, "
                "name_order struct<fetched_at: timestamp, payload_id: bigint, ordinal: int>, "
                "playtime_forever_mins int, playtime_2weeks_mins int, last_played_at timestamp, "
                "upd_order struct<fetched_at: timestamp, payload_id: bigint, ordinal: int>")


def _candidates(payloads: DataFrame) -> DataFrame:
    json_rows = steam.flatten_owned_games(payloads).withColumn("endpoint", F.lit("owned_games"))
    xml_rows = steam.flatten_games_xml(payloads).withColumn("endpoint", F.lit("games_xml"))
    order = F.struct("fetched_at", "payload_id", "ordinal")
    return json_rows.unionByName(xml_rows).select(
        "account_id", "app_id", "endpoint", "name", order.alias("name_order"),
        "playtime_forever_mins", "playtime_2weeks_mins", "last_played_at", order.alias("upd_order"))


def merge(rows: DataFrame) -> DataFrame:
    """One row per key from the candidates of any batches."""
    upd = F.max_by(F.struct("playtime_forever_mins", "playtime_2weeks_mins", "last_played_at", "upd_order"),
                   "upd_order")
    return (rows.groupBy("account_id", "app_id", "endpoint")
            .agg(F.min_by(F.struct("name", "name_order"), "name_order").alias("n"), upd.alias("u"))
            .select("account_id", "app_id", "endpoint", "n.name", "n.name_order", "u.playtime_forever_mins",
                    "u.playtime_2weeks_mins", "u.last_played_at", "u.upd_order"))


def staged(spark: SparkSession, state_dir: str) -> DataFrame:
    """The staged library as of the last batch written under state_dir."""
    return publish(read_state(spark, state_dir, STATE_SCHEMA, merge))


def publish(state: DataFrame) -> DataFrame:
    """The staged library: JSON-list rows of accounts that have any, else their XML-list rows."""
    json_accounts = state.where(F.col("endpoint") == "owned_games").select("account_id").distinct()
    xml = state.where(F.col("endpoint") == "games_xml").join(json_accounts, "account_id", "left_anti")
    return (state.where(F.col("endpoint") == "owned_games").unionByName(xml)
            .select("account_id", "app_id", "name", "playtime_forever_mins", "playtime_2weeks_mins",
                    "last_played_at"))


def start(spark: SparkSession, source: str, state_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1):
    """Start the stream over landed payload files; returns the StreamingQuery (trigger: available now).

    source is a folder of files, at any depth, or a pattern of files and folders.
    """
    stream = (spark.readStream.schema(SCHEMAS["payloads"]).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(merge(_candidates(batch)), state_dir, batch_id)

    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def stream_stage_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream to the end of what has landed and return the published staged library."""
    run = run_folder(spark, "stage-upsert")
    query = start(spark, stream_source(root, "payloads"), f"{run}/state", f"{run}/checkpoint")
    query.awaitTermination()
    return staged(spark, f"{run}/state")
