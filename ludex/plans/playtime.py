"""Minutes played per month, from the totals that stores report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import ensure_checkpoint_dir
from ludex.sources import steam

DAY_MICROS = 86_400_000_000


def monthly_playtime(payloads: DataFrame) -> DataFrame:
    """(account_id, month, minutes_played, games_played) for each month with a fetch after an account's first.

    Every listed game gains the minutes by which its total rose since the last fetch that lists it, all of them
    in the month of the later fetch; a falling total gains nothing. Fetches are compared within each day first and
    then day by day, so that an account polled all the time is spread over many tasks.
    """
    ensure_checkpoint_dir(payloads.sparkSession)
    fetch = F.struct("order.fetched_at", "order.payload_id").alias("fetch")
    listed = (steam.game_rows(payloads)
              .select("account_id", "endpoint", "app_id", "last.order", F.col("last.playtime_forever_mins").alias("mins"))
              .groupBy("account_id", "endpoint", "app_id", fetch).agg(F.max_by("mins", "order.ordinal").alias("mins")))
    # Of the two lists the JSON one counts where there is any; its name is the greater one.
    accounts = listed.groupBy("account_id").agg(F.max("endpoint").alias("endpoint"))
    used = listed.join(accounts, ["account_id", "endpoint"], "left_semi").withColumn(
        "day", F.floor(F.unix_micros("fetch.fetched_at") / DAY_MICROS).cast("int")).checkpoint()

    game = ["account_id", "app_id"]
    since = F.lag("mins").over(Window.partitionBy(*game, "day").orderBy("fetch"))
    within = used.withColumn("since", since).where(F.col("since").isNotNull())
    days = used.groupBy(*game, "day").agg(F.min(F.struct("fetch", "mins")).alias("first"), F.max(F.struct("fetch", "mins")).alias("last"))
    start = used.groupBy("account_id").agg(F.min("fetch").alias("start"))
    before = F.lag("last.mins").over(Window.partitionBy(*game).orderBy("day"))
    across = (days.withColumn("since", F.coalesce(before, F.lit(0))).join(start, "account_id")
              .where(F.col("first.fetch") != F.col("start")).select(*game, "day", "first.mins", "since"))
    month = F.trunc(F.date_from_unix_date("day"), "month").alias("month")
    gains = (within.select(*game, "day", "mins", "since").union(across)
             .groupBy(*game, month).agg(F.sum(F.greatest(F.col("mins") - F.col("since"), F.lit(0))).alias("gain")))
    return gains.groupBy("account_id", "month").agg(F.sum("gain").alias("minutes_played"),
                                                    F.count_if(F.col("gain") > 0).alias("games_played"))
