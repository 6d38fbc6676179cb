"""Store three (gog): owned product ids and product documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.epoch import epoch_date
from ludex.operators.fold import fold
from ludex.sources.payloads import documents, in_doc, latest_fetch


def owned_rows(payloads: DataFrame) -> DataFrame:
    """Product ids of every usable owned_products fetch, to be folded per (account, product)."""
    return (documents(payloads, "owned_products")
            .select("account_id", "order", F.explode(in_doc("$.owned", "array<string>")).alias("product_id"))
            .where(F.col("product_id").isNotNull())
            .select("account_id", "product_id", F.struct("order").alias("last")))


def flatten_owned_products(payloads: DataFrame) -> DataFrame:
    """Distinct owned product ids (decimal text) of each account's latest usable list."""
    lists = documents(payloads, "owned_products").select("account_id", F.struct(
        "order", in_doc("$.owned", "array<string>").alias("owned")).alias("last"))
    return (fold(lists).select("account_id", F.explode("last.owned").alias("product_id"))
            .where(F.col("product_id").isNotNull()).distinct())


def product_rows(payloads: DataFrame) -> DataFrame:
    """Product documents of every usable fetch, to be folded per (account, request key)."""
    logo2x = F.nullif(in_doc("$.images.logo2x", "string"), F.lit(""))
    logo = F.nullif(in_doc("$.images.logo", "string"), F.lit(""))
    cover = F.coalesce(logo2x, logo)
    return documents(payloads, "product").select("account_id", "request_key", F.struct(
        "order", in_doc("$.id", "string").alias("product_id"),
        F.coalesce(in_doc("$.title", "string"), F.lit("")).alias("title"),
        F.when(cover.startswith("//"), F.concat(F.lit("https:"), cover)).otherwise(cover).alias("cover_url"),
        epoch_date(in_doc("$.globalReleaseDate", "bigint")).alias("release_date")).alias("last"))


def stage_products(products: DataFrame) -> DataFrame:
    """Staged gog rows from folded products: per (account, product) the last fetch."""
    rows = products.select("account_id", "last.*").select("account_id", "order.*", "product_id", "title", "cover_url", "release_date")
    return latest_fetch(rows.where(F.col("product_id").isNotNull()), ["account_id", "product_id"],
                        ["title", "cover_url", "release_date", "payload_id", "fetched_at"])


def flatten_products(payloads: DataFrame) -> DataFrame:
    """Staged gog rows from the latest usable product fetch per (account, product)."""
    return stage_products(fold(product_rows(payloads)))


def stage_library(products: DataFrame, owned: DataFrame) -> DataFrame:
    """Products of an account that any of its usable owned lists names, from folded rows of both."""
    return stage_products(products).join(owned.select("account_id", "product_id"), ["account_id", "product_id"], "left_semi")


def stage_gog_library(payloads: DataFrame) -> DataFrame:
    return stage_library(fold(product_rows(payloads)), fold(owned_rows(payloads)))


# Independent DuckDB statement of flatten_products, used to check it.
FLATTEN_PRODUCTS_SQL = r"""
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, request_key
                                 ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads
    WHERE endpoint = 'product' AND status = 200 AND body IS NOT NULL
      AND NOT regexp_full_match(body, '\s*') AND json_valid(body))
  WHERE rn = 1
), r AS (
  SELECT account_id, fetched_at, payload_id,
         json_extract_string(body, '$.id') AS product_id,
         coalesce(json_extract_string(body, '$.title'), '') AS title,
         coalesce(nullif(json_extract_string(body, '$.images.logo2x'), ''),
                  nullif(json_extract_string(body, '$.images.logo'), '')) AS cover,
         TRY_CAST(json_extract(body, '$.globalReleaseDate') AS BIGINT) AS released
  FROM l
), d AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, product_id ORDER BY fetched_at DESC, payload_id DESC) AS k
  FROM r WHERE product_id IS NOT NULL
)
SELECT account_id, product_id, title,
       CASE WHEN starts_with(cover, '//') THEN 'https:' || cover ELSE cover END AS cover_url,
       CASE WHEN released <> 0 THEN CAST(make_timestamp(released * 1000000) AS DATE) END AS release_date
FROM d WHERE k = 1
"""

FLATTEN_OWNED_PRODUCTS_SQL = r"""
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads
    WHERE endpoint = 'owned_products' AND status = 200 AND body IS NOT NULL
      AND NOT regexp_full_match(body, '\s*') AND json_valid(body))
  WHERE rn = 1
)
SELECT DISTINCT account_id, product_id
FROM (SELECT account_id, unnest(json_extract_string(body, '$.owned[*]')) AS product_id FROM l)
WHERE product_id IS NOT NULL
"""
