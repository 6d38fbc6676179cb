"""Lasting ids for natural keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_ids(keys: DataFrame, known: DataFrame | None = None, name: str = "id",
               hashed: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """The key table: every distinct row of ``keys`` and of ``known`` with an id that no other row has.

    known is the table of an earlier run; its ids never change. A new key takes the hash of its columns. If
    another key has that id, it tries again with the number of the attempt hashed along. Rows meet by id only,
    so nothing is sorted or numbered as a whole, and a second attempt is rare.
    """
    columns = keys.columns
    key = F.struct(*columns)
    pending = keys.distinct().withColumn("_key", key)
    if known is not None:
        pending = pending.join(known.select(key.alias("_key")), "_key", "left_anti")
    done = [] if known is None else [known.select(name, *columns)]
    attempt = 0
    while True:
        tried = pending.withColumn(name, hashed(F.lit(attempt), *columns) if attempt else hashed(*columns)).checkpoint()
        winners = tried.groupBy(name).agg(F.min("_key").alias("_key"))
        for taken in done:
            winners = winners.join(taken.select(name), name, "left_anti")
        won = winners.select(name, "_key.*").checkpoint()
        done.append(won)
        pending = tried.drop(name).join(won.select(key.alias("_key")), "_key", "left_anti")
        if pending.isEmpty():
            break
        attempt += 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out
