"""Fixed platform facts: ids, slugs, sync order and catalogue source codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Platform ids and slugs of the model.
PLATFORM_IDS = {"steam": 1, "psn": 2, "gog": 3, "switch": 4, "xbox": 5}

# Order in which sources are synced and links are numbered.
RUN_ORDER = ["steam", "gog", "psn", "switch", "xbox"]

# Catalogue cross-reference source code of each store that can be looked up by key.
CATALOG_SOURCE = {"steam": 1, "gog": 5, "psn": 36}

# Store pairs checked for availability: owned on the first, looked up on the second.
AVAILABILITY_PAIRS = [("steam", "gog"), ("gog", "steam"), ("psn", "steam"), ("psn", "gog")]


def run_rank(platform: Column) -> Column:
    """1-based position of a platform slug in the sync order."""
    expr = F.lit(None).cast("int")
    for i, slug in reversed(list(enumerate(RUN_ORDER, start=1))):
        expr = F.when(platform == slug, F.lit(i)).otherwise(expr)
    return expr


def link_order() -> Column:
    """Sort key of links inside an account: sync order of the platform, then external id (binary)."""
    return F.struct(run_rank(F.col("platform")).alias("rank"), F.col("external_id").alias("ext"))


def platforms_dim(spark) -> DataFrame:
    """The platform dimension (id, slug) as a small DataFrame."""
    return spark.createDataFrame(sorted((i, s) for s, i in PLATFORM_IDS.items()), "id int, slug string")
