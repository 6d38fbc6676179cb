"""Exact duplicates: rows whose texts are the same but for the kind and amount of white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.columns import BLANK, text_or_empty, written

#: Bits of a filter block (the size that Spark's bitmap functions use), and rows for which a block is meant.
BLOCK_BITS, BLOCK_ROWS = 1 << 15, 1 << 12
#: Rows that share one filter, which so takes 256 MB at most. More rows are worked off slice by slice.
FILTER_ROWS = 1 << 28
#: A group with more than this share of all rows is joined by broadcast; there can't be more than 1 / share of them.
HOT_SHARE = 0.001


def text_digest(name: str = "text"):
    """SHA-256 of the text with each run of white space as one space; a null text counts as empty."""
    return F.sha2(F.regexp_replace(text_or_empty(name), f"[{BLANK}]+", " "), 256)


def _cells(blocks: int):
    """The block of the filter that a row's text belongs to, and its two places in it."""
    places = F.xxhash64("__text", F.lit(1))
    return (F.pmod(F.xxhash64("__text"), F.lit(blocks)),
            F.array(places.bitwiseAND(BLOCK_BITS - 1), F.shiftright(places, 32).bitwiseAND(BLOCK_BITS - 1)))


def repeats_filter(rows: DataFrame, blocks: int) -> DataFrame:
    """A Bloom filter of the texts that may occur more than once, as (__block, __bits).

    A place is set if two rows or more hit it. Only places travel for this, added up before they do.
    """
    block, places = _cells(blocks)
    hit = (rows.select(block.alias("__block"), F.explode(F.array_distinct(places)).alias("__place"))
           .groupBy("__block", "__place").count().filter("count > 1"))
    return hit.groupBy("__block").agg(F.bitmap_construct_agg("__place").alias("__bits"))


def _split(rows: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Rows that may have copies, and those that certainly have none."""
    block, places = _cells(blocks)

    def is_set(place):
        byte = F.conv(F.hex(F.substring("__bits", F.shiftright(place, 3).cast("int") + 1, 1)), 16, 10).cast("int")
        return F.getbit(byte, place.bitwiseAND(7)) == 1

    tested = (rows.withColumn("__block", block).join(F.broadcast(repeats_filter(rows, blocks)), "__block", "left")
              .withColumn("__repeats", F.coalesce(is_set(places[0]) & is_set(places[1]), F.lit(False)))
              .drop("__block", "__bits"))
    return tested.filter("__repeats").drop("__repeats"), tested.filter("not __repeats").drop("__repeats")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Add __keep_id, __size and __kept to rows with doc_id and __text (the digest of a text).

    Of equal texts the row with the smallest doc_id is kept; rows without doc_id come last, and of rows
    that tie one is kept. A Bloom filter picks the rows that may have copies. Only those are shuffled,
    all others pass straight through. Rows are written once first, so that each keeps its number.
    """
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    n = rows.count()
    slices = max(1, -(-n // FILTER_ROWS))
    blocks = max(1, -(-n // (slices * BLOCK_ROWS)))
    size = F.col("__size") > HOT_SHARE * n
    marked = []
    for k in range(slices):
        some = rows.filter(F.pmod(F.xxhash64("__text", F.lit(2)), F.lit(slices)) == k) if slices > 1 else rows
        repeated, single = _split(some, blocks)
        groups = repeated.groupBy("__text").agg(
            F.count("*").alias("__size"),
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row")).alias("__first"))
        hot = groups.filter(size)
        joined = (repeated.join(F.broadcast(hot), "__text").unionByName(
            repeated.join(F.broadcast(hot.select("__text")), "__text", "left_anti").join(groups.filter(~size), "__text")))
        result = (joined.withColumn("__keep_id", F.col("__first.doc_id"))
                  .withColumn("__kept", F.col("__first.__row") == F.col("__row")).drop("__first")
                  .unionByName(single.withColumns({"__keep_id": F.col("doc_id"), "__size": F.lit(1).cast("long"),
                                                   "__kept": F.lit(True)})))
        marked.append(written(result.drop("__row"), "marked"))
    return reduce(DataFrame.unionByName, marked)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact duplicates, with their own columns."""
    return mark_copies(docs.withColumn("__text", text_digest())).filter("__kept").select(*docs.columns)


def copies_report(docs: DataFrame) -> DataFrame:
    """For every document the one that stays of its group, the size of the group and the digest of its text."""
    marked = mark_copies(docs.select("doc_id", text_digest().alias("__text")))
    return marked.select("doc_id", F.col("__keep_id").alias("keep_id"), F.col("__size").alias("group_size"),
                         F.col("__kept").alias("kept"), F.col("__text").alias("text_sha256"))
