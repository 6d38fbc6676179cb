"""Store five (xbox): title history with achievement counters and last played time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.casts import tcast
from ludex.operators.fold import fold
from ludex.sources.payloads import json_doc, usable_payloads, vget

HISTORY_COLS = ["title", "last_played", "achievements_earned", "achievements_total",
                "gamerscore_earned", "gamerscore_total"]


def title_rows(payloads: DataFrame) -> DataFrame:
    """Every title element of every usable title_history fetch, with its position."""
    # Copies of a fetch need no removal here: both users below keep one row per key by max_by.
    items = (usable_payloads(payloads, ("title_history",), dedupe=False)
             .select("payload_id", "account_id", "fetched_at",
                     F.posexplode(vget(json_doc(F.col("body")), "$.titles", "array<variant>")).alias("pos", "t")))
    return (items.select("payload_id", "account_id", "fetched_at", "pos",
                         vget("t", "$.title_id", "string").alias("title_id"),
                         vget("t", "$.name", "string").alias("title"),
                         tcast(vget("t", "$.title_history.last_time_played", "string"), "timestamp")
                         .alias("last_played"),
                         vget("t", "$.achievement.current_achievements", "int").alias("achievements_earned"),
                         vget("t", "$.achievement.total_achievements", "int").alias("achievements_total"),
                         vget("t", "$.achievement.current_gamerscore", "int").alias("gamerscore_earned"),
                         vget("t", "$.achievement.total_gamerscore", "int").alias("gamerscore_total"))
            .where(F.col("title_id").isNotNull()))


def flatten_title_history(payloads: DataFrame) -> DataFrame:
    """One row per (payload, title id); a repeated id keeps its last occurrence."""
    return (title_rows(payloads).groupBy("payload_id", "account_id", "title_id")
            .agg(F.max_by(F.struct(*HISTORY_COLS), "pos").alias("_w"))
            .select("payload_id", "account_id", "title_id", *[F.col(f"_w.{c}").alias(c) for c in HISTORY_COLS]))


def history_rows(payloads: DataFrame) -> DataFrame:
    """Titles of every usable fetch, to be folded per (account, title id)."""
    order = F.struct("fetched_at", "payload_id", "pos").alias("order")
    return title_rows(payloads).select("account_id", "title_id", F.struct(order, *HISTORY_COLS).alias("last"))


def stage_history(titles: DataFrame) -> DataFrame:
    return titles.select("account_id", "title_id", *[f"last.{c}" for c in HISTORY_COLS])


def stage_xbox_library(payloads: DataFrame) -> DataFrame:
    """Latest fetch per (account, title id) over every usable fetch wins for all columns."""
    return stage_history(fold(history_rows(payloads)))
