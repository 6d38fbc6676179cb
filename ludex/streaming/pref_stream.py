"""Per-entity preferences maintained from a stream of preference edits.

Each batch writes its winning edit by (ts, event_id) per (account, entity, field); merging batches
is a ``max_by`` aggregation, so arrival order and repeated copies do not matter.
Rejected events are written per micro-batch next to the state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans.model import Model, check_events
from ludex.sources.tables import SCHEMAS
from ludex.streaming.state import read_state, run_folder, write_batch

STATE_SCHEMA = ("account_id bigint, entity_title string, field string, "
                "win struct<ts: timestamp, event_id: bigint, value: string>")


def merge(edits: DataFrame) -> DataFrame:
    """The winning edit per entity and field."""
    return (edits.groupBy("account_id", "entity_title", "field")
            .agg(F.max_by("win", F.struct("win.ts", "win.event_id")).alias("win")))


def publish(state: DataFrame) -> DataFrame:
    per = state.groupBy("account_id", "entity_title").agg(
        F.max_by("win", F.when(F.col("field") == "rating", F.struct("win.ts", "win.event_id"))).alias("r"),
        F.max_by("win", F.when(F.col("field") == "hidden", F.struct("win.ts", "win.event_id"))).alias("h"))
    return per.select("account_id", "entity_title", F.col("r.value").alias("rating"),
                      F.coalesce(F.col("h.value") == "true", F.lit(False)).alias("hidden"),
                      F.greatest(F.col("r.ts"), F.col("h.ts")).alias("updated_at"))


def stream_pref_events(spark: SparkSession, model: Model, source: str, folder: str | None = None) -> DataFrame:
    """Run the edit stream to the end of what has landed and return per-entity preferences.

    source is a folder of files or a path pattern. State, checkpoint and rejects lie in folder; a later
    run with the same folder goes on where the last one stopped. All files that have landed since are one
    batch, as every batch looks its edits up among all links.
    """
    run = folder or run_folder(spark, "pref-stream")
    targets = model.links.select("account_id", "platform", "external_id", "entity_title").checkpoint()
    stream = spark.readStream.schema(SCHEMAS["pref_events"]).option("recursiveFileLookup", "true").parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = check_events(batch.dropDuplicates(["event_id"]), targets)
        checked.where(F.col("reason").isNotNull()).select(
            "event_id", "account_id", "platform", "external_id", "field", "value", "ts", "reason"
        ).write.parquet(f"{run}/rejects/batch={batch_id}.{uuid.uuid4().hex}")
        edits = checked.where(F.col("reason").isNull()).select(
            "account_id", "entity_title", "field", F.struct("ts", "event_id", "value").alias("win"))
        write_batch(merge(edits), f"{run}/state", batch_id)

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return publish(read_state(spark, f"{run}/state", STATE_SCHEMA, merge))
