"""Games that the same accounts own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Games of an account that meet all its others in one task.
BLOCK = 256


def owned_together(owned: DataFrame, k: int = 10, least_both: int = 2) -> DataFrame:
    """(catalog_id, rank, other_id, n_both, similarity): per game the k others most typically owned with it.

    owned: (account_id, catalog_id). Similarity is the share of accounts owning both among those owning
    either; pairs that fewer than ``least_both`` accounts own do not count. A large account's games are dealt
    into blocks that meet its other games in tasks of their own. Pairs are counted before they are shuffled.
    """
    owned = owned.where(F.col("catalog_id").isNotNull()).distinct().checkpoint()
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")
    sized = owned.join(owned.groupBy("account_id").agg(blocks), "account_id")
    left = sized.select("account_id", F.pmod(F.xxhash64("catalog_id"), F.col("blocks")).cast("int").alias("block"),
                        F.col("catalog_id").alias("a"))
    right = sized.select("account_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                         F.col("catalog_id").alias("b"))
    both = (left.join(right, ["account_id", "block"]).where(F.col("a") < F.col("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= least_both))
    owners = owned.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("owners"))
    scored = (both.join(owners.withColumnsRenamed({"catalog_id": "a", "owners": "n_a"}), "a")
              .join(owners.withColumnsRenamed({"catalog_id": "b", "owners": "n_b"}), "b")
              .withColumn("similarity", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))))
    sides = F.array(F.struct(F.col("a").alias("catalog_id"), F.col("b").alias("other_id")),
                    F.struct(F.col("b").alias("catalog_id"), F.col("a").alias("other_id")))
    best = Window.partitionBy("catalog_id").orderBy(F.desc("similarity"), F.desc("n_both"), "other_id")
    return (scored.select(F.explode(sides).alias("pair"), "n_both", "similarity").select("pair.*", "n_both", "similarity")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("catalog_id", "rank", "other_id", "n_both", "similarity"))
