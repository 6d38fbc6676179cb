"""Store two (psn): trophy-title pages of both trophy services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.fold import fold
from ludex.sources.payloads import documents, in_doc


def _tier_sum(item: Column, path: str) -> Column:
    tiers = F.try_variant_get(item, path, "map<string,int>")
    total = F.aggregate(F.map_values(tiers), F.lit(0), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    return F.coalesce(total, F.lit(0)).cast("int")


def page_rows(payloads: DataFrame) -> DataFrame:
    """Trophy-title pages of every usable fetch, to be folded per (account, page)."""
    def title(t: Column, pos: Column) -> Column:
        def text(name: str) -> Column:
            return F.try_variant_get(t, f"$.{name}", "string")

        return F.struct(pos.alias("pos"), text("npCommunicationId").alias("np_communication_id"),
                        text("trophyTitleName").alias("title"), text("trophyTitleIconUrl").alias("cover_url"),
                        text("trophyTitlePlatform").alias("platform"),
                        F.lit(None).cast("string").alias("acquisition_type"),
                        F.coalesce(F.try_variant_get(t, "$.progress", "int"), F.lit(0)).alias("trophy_progress"),
                        _tier_sum(t, "$.earnedTrophies").alias("trophies_earned"),
                        _tier_sum(t, "$.definedTrophies").alias("trophies_defined"))

    titles = F.transform(in_doc("$.trophyTitles", "array<variant>"), title)
    return documents(payloads, "trophy_titles").select("account_id", "request_key", F.struct(
        "order", F.filter(titles, lambda t: t["np_communication_id"].isNotNull()).alias("titles")).alias("last"))


def stage_titles(pages: DataFrame) -> DataFrame:
    """One staged row per (account, communication id) from folded pages."""
    cols = ["title", "cover_url", "platform", "acquisition_type", "trophy_progress",
            "trophies_earned", "trophies_defined"]
    return (pages.select("account_id", "last.order", F.explode("last.titles").alias("t"))
            .select("account_id", "t.np_communication_id", F.struct(F.struct("order", "t.pos").alias("order"),
                                                                    *[F.col(f"t.{c}") for c in cols]).alias("last"))
            .transform(fold).select("account_id", "np_communication_id", *[f"last.{c}" for c in cols]))


def flatten_trophy_titles(payloads: DataFrame) -> DataFrame:
    """One staged row per (account, communication id) over the latest fetch of every page."""
    return stage_titles(fold(page_rows(payloads)))


# Independent DuckDB statement of flatten_trophy_titles, used to check it.
FLATTEN_TROPHY_TITLES_SQL = r"""
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, request_key
                                 ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads
    WHERE endpoint = 'trophy_titles' AND status = 200 AND body IS NOT NULL
      AND NOT regexp_full_match(body, '\s*') AND json_valid(body))
  WHERE rn = 1
), t AS (
  SELECT account_id, fetched_at, payload_id, items, unnest(range(1, len(items) + 1)) AS i
  FROM (SELECT *, json_extract(body, '$.trophyTitles[*]') AS items FROM l)
), r AS (
  SELECT account_id, fetched_at, payload_id, i, items[i] AS e,
         json_extract_string(items[i], '$.npCommunicationId') AS np FROM t
), k AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, np ORDER BY fetched_at DESC, payload_id DESC, i DESC) AS w
  FROM r WHERE np IS NOT NULL
)
SELECT account_id, np AS np_communication_id,
       json_extract_string(e, '$.trophyTitleName') AS title,
       json_extract_string(e, '$.trophyTitleIconUrl') AS cover_url,
       json_extract_string(e, '$.trophyTitlePlatform') AS platform,
       NULL::VARCHAR AS acquisition_type,
       coalesce(TRY_CAST(json_extract(e, '$.progress') AS INTEGER), 0) AS trophy_progress,
       CASE WHEN json_type(e, '$.earnedTrophies') = 'OBJECT'
            THEN coalesce(list_sum(list_transform(json_extract(e, '$.earnedTrophies.*'),
                                                  lambda x: TRY_CAST(x AS INTEGER))), 0) ELSE 0 END::INTEGER
         AS trophies_earned,
       CASE WHEN json_type(e, '$.definedTrophies') = 'OBJECT'
            THEN coalesce(list_sum(list_transform(json_extract(e, '$.definedTrophies.*'),
                                                  lambda x: TRY_CAST(x AS INTEGER))), 0) ELSE 0 END::INTEGER
         AS trophies_defined
FROM k WHERE w = 1
"""
