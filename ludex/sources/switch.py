"""Store four (switch): device lists and monthly/daily play summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.fold import fold
from ludex.sources.payloads import documents, in_doc


def _non_empty(*values: Column) -> Column:
    return F.coalesce(*[F.nullif(v, F.lit("")) for v in values])


def _list_of(*members: str) -> Column:
    """The document itself when it is an array, else the first present member array."""
    return F.coalesce(*[in_doc(path, "array<variant>") for path in ("$", *[f"$.{m}" for m in members])])


def device_rows(payloads: DataFrame) -> DataFrame:
    """Device ids of every usable device document, in kept order, to be folded per account."""
    ids = F.transform(_list_of("items", "devices"),
                      lambda d: _non_empty(F.try_variant_get(d, "$.deviceId", "string"),
                                           F.try_variant_get(d, "$.id", "string")))
    return documents(payloads, "devices").select(
        "account_id", F.struct("order", F.filter(ids, lambda x: x.isNotNull()).alias("device_ids")).alias("last"))


def stage_devices(devices: DataFrame) -> DataFrame:
    return (devices.select("account_id", F.posexplode("last.device_ids").alias("pos", "device_id"))
            .select("account_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "device_id"))


def flatten_devices(payloads: DataFrame) -> DataFrame:
    """Device ids of each account's latest usable device document, in kept order."""
    return stage_devices(fold(device_rows(payloads)))


def _applications(summary: Column) -> Column:
    def apps(path: str) -> Column:
        return F.try_variant_get(summary, path, "array<variant>")
    first = apps("$.applications")
    monthly = apps("$.monthlySummary.applications")
    return (F.when(F.size(first) > 0, first)
            .when(F.size(monthly) > 0, monthly)
            .otherwise(apps("$.dailySummary.applications")))


def _record(app: Column) -> Column:
    def text(name: str) -> Column:
        return F.try_variant_get(app, f"$.{name}", "string")

    def number(name: str) -> Column:
        return F.nullif(F.try_variant_get(app, f"$.{name}", "int"), F.lit(0))

    return F.struct(
        _non_empty(text("applicationId"), text("id")).alias("ns_uid"),
        _non_empty(text("applicationName"), text("name")).alias("title"),
        F.coalesce(number("playingTime"), number("playtime"), F.lit(0)).alias("play_time_mins"),
        _non_empty(text("imageUri"), text("imageUrl"), text("image")).alias("image_url"),
    )


def play_rows(payloads: DataFrame) -> DataFrame:
    """Play records of every usable monthly and daily summary, to be folded per (account, endpoint, device)."""
    records = F.flatten(F.transform(_list_of("items"), lambda s: F.transform(_applications(s), _record)))
    kept = F.filter(records, lambda r: r["ns_uid"].isNotNull() & r["title"].isNotNull())
    frames = [documents(payloads, endpoint).select(
        "account_id", F.lit(endpoint).alias("endpoint"), F.col("request_key").alias("device_id"),
        F.struct("order", kept.alias("records")).alias("last")) for endpoint in ("monthly_summaries", "daily_summaries")]
    return frames[0].unionByName(frames[1])


def stage_play_records(summaries: DataFrame) -> DataFrame:
    return (summaries.select(F.col("last.order.payload_id").alias("payload_id"), "account_id", "endpoint", "device_id",
                             F.posexplode("last.records").alias("pos", "r"))
            .select("payload_id", "account_id", "endpoint", "device_id",
                    (F.col("pos") + 1).cast("int").alias("ordinal"),
                    "r.ns_uid", "r.title", "r.play_time_mins", "r.image_url"))


def flatten_play_summaries(payloads: DataFrame) -> DataFrame:
    """Play records of the latest usable monthly and daily summary per (account, device)."""
    return stage_play_records(fold(play_rows(payloads)))


def stage_play(device_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """Minutes per (account, title id) over listed devices, from folded rows: monthly records, daily only without monthly."""
    devices = (stage_devices(device_lists).groupBy("account_id", "device_id")
               .agg(F.min("ordinal").alias("device_ordinal")))
    records = stage_play_records(summaries).join(devices, ["account_id", "device_id"])
    with_monthly = (records.where(F.col("endpoint") == "monthly_summaries")
                    .select("account_id", "device_id").distinct())
    used = records.where(F.col("endpoint") == "monthly_summaries").unionByName(
        records.where(F.col("endpoint") == "daily_summaries").join(with_monthly, ["account_id", "device_id"],
                                                                   "left_anti"))
    first = F.min_by(F.struct("title", "image_url"), F.struct("device_ordinal", "ordinal"))
    return (used.groupBy("account_id", "ns_uid")
            .agg(first.alias("_f"), F.sum("play_time_mins").cast("bigint").alias("play_time_mins"))
            .select("account_id", "ns_uid", "_f.title", "_f.image_url", "play_time_mins"))


def aggregate_play(payloads: DataFrame) -> DataFrame:
    """Minutes per (account, title id) over listed devices."""
    return stage_play(fold(device_rows(payloads)), fold(play_rows(payloads)))


# Independent DuckDB statement of flatten_devices, used to check it.
FLATTEN_DEVICES_SQL = r"""
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads
    WHERE endpoint = 'devices' AND status = 200 AND body IS NOT NULL
      AND NOT regexp_full_match(body, '\s*') AND json_valid(body))
  WHERE rn = 1
), lst AS (
  SELECT account_id,
         CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
              WHEN json_extract(body, '$.items') IS NOT NULL THEN json_extract(body, '$.items[*]')
              ELSE json_extract(body, '$.devices[*]') END AS items
  FROM l
), ids AS (
  SELECT account_id,
         list_filter(list_transform(items, lambda d: coalesce(nullif(json_extract_string(d, '$.deviceId'), ''),
                                                              nullif(json_extract_string(d, '$.id'), ''))),
                     lambda x: x IS NOT NULL) AS ids
  FROM lst
), n AS (
  SELECT account_id, ids, unnest(range(1, len(ids) + 1)) AS i FROM ids
)
SELECT account_id, i::INTEGER AS ordinal, ids[i] AS device_id FROM n
"""
