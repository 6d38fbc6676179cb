"""External catalogue: metadata rows and version-parent roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.epoch import epoch_date

# Cover images of the catalogue are served under this prefix, by image id.
COVER_URL_PREFIX = "https://images.igdb.com/igdb/image/upload/t_cover_big/"


def _company_names(flag: str):
    companies = F.col("involved_companies")
    kept = F.filter(companies, lambda c: F.coalesce(c[flag], F.lit(False))
                    & (F.coalesce(c["company"]["name"], F.lit("")) != ""))
    names = F.transform(kept, lambda c: c["company"]["name"])
    return F.when(F.size(names) > 0, names)


def flatten_catalog_metadata(catalog_games: DataFrame) -> DataFrame:
    """One metadata row per catalogue game: companies by role, release date, cover URL, rating."""
    image = F.col("cover.image_id")
    return catalog_games.select(
        "catalog_id",
        "summary",
        F.when(F.coalesce(image, F.lit("")) != "",
               F.concat(F.lit(COVER_URL_PREFIX), image, F.lit(".jpg"))).alias("cover_url"),
        _company_names("developer").alias("developer"),
        _company_names("publisher").alias("publisher"),
        epoch_date(F.col("first_release_date"), zero_is_null=False).alias("first_release_date"),
        "aggregated_rating",
        "aggregated_rating_count",
    )


# Independent DuckDB statement of flatten_catalog_metadata, used to check it.
CATALOG_METADATA_SQL = r"""
WITH c AS (
  SELECT *,
    list_transform(list_filter(involved_companies, lambda x: coalesce(x.developer, false)
                   AND coalesce(x.company.name, '') <> ''), lambda x: x.company.name) AS devs,
    list_transform(list_filter(involved_companies, lambda x: coalesce(x.publisher, false)
                   AND coalesce(x.company.name, '') <> ''), lambda x: x.company.name) AS pubs
  FROM catalog_games
)
SELECT catalog_id, summary,
       CASE WHEN coalesce(cover.image_id, '') <> ''
            THEN 'https://images.igdb.com/igdb/image/upload/t_cover_big/' || cover.image_id || '.jpg' END AS cover_url,
       CASE WHEN len(devs) > 0 THEN devs END AS developer,
       CASE WHEN len(pubs) > 0 THEN pubs END AS publisher,
       CASE WHEN first_release_date BETWEEN -62135596800 AND 253402300799
            THEN CAST(make_timestamp(first_release_date * 1000000) AS DATE) END AS first_release_date,
       aggregated_rating, aggregated_rating_count
FROM c
"""
