"""Shuffle a corpus uniformly into shards of exact sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.columns import let, running_start, text_or_empty
from ludex.session import ensure_checkpoint_dir

#: Blocks that rows are dealt into by hash before the exchange.
BLOCK_BITS = 8


def hypergeometric(u: Column, pool: Column, marked: Column, drawn: Column) -> Column:
    """How many of drawn balls are marked, for pool balls of which marked are so; u is uniform in [0, 1).

    Inverts the distribution by adding up the terms within ten standard deviations of the mode, each
    from the one before. What lies beyond weighs less than a double can tell.
    """
    share = marked / pool
    spread = F.ceil(10 * F.sqrt(drawn * share * (1 - share)) + 20)
    mode = F.floor((drawn + 1.0) * (marked + 1) / (pool + 2))
    low = F.greatest(F.lit(0), drawn + marked - pool, mode - spread).cast("long")
    high = F.least(drawn, marked, mode + spread).cast("long")

    def step(v: Column, k: Column) -> Column:
        """Weight of k marked balls over that of k - 1."""
        return (v.marked - k + 1.0) * (v.drawn - k + 1) / (k * (v.pool - v.marked - v.drawn + k + 0.0))

    def total(v: Column) -> Column:
        return F.aggregate(
            v.steps, F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum")),
            lambda s, k: let(s.p * step(v, k), lambda p: F.struct(p.alias("p"), (s.sum + p).alias("sum"))),
            lambda s: s.sum)

    def invert(v: Column, goal: Column) -> Column:
        return F.aggregate(
            v.steps, F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"), v.low.alias("k")),
            lambda s, k: let(s.p * step(v, k), lambda p: F.struct(
                p.alias("p"), (s.sum + p).alias("sum"), F.when(s.sum < goal, k).otherwise(s.k).alias("k"))),
            lambda s: s.k)

    steps = F.when(high > low, F.sequence(low + 1, high)).otherwise(F.array().cast("array<bigint>"))
    given = F.struct(low.alias("low"), steps.alias("steps"), pool.alias("pool"), marked.alias("marked"),
                     drawn.alias("drawn"), u.alias("u"))
    drawn_count = let(given, lambda v: let(v.u * total(v), lambda goal: invert(v, goal)))
    return F.when((marked <= 0) | (drawn <= 0), F.lit(0).cast("long")).otherwise(drawn_count)


def communication_matrix(blocks: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """For (block, rows): ends, the running totals of the rows that a block sends to shards 0, 1, ...

    The counts are drawn as a uniform permutation of all rows would bring them about. Shard sizes are
    exact: all equal, but for one more row in the first shards if the rows don't divide evenly.
    Blocks and shards are few, so one row holds the whole matrix while it is drawn.
    """
    total = F.aggregate("all", F.lit(0).cast("long"), lambda s, b: s + b.rows)
    rooms = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)),
                        lambda j: (F.floor(F.col("total") / n_shards)
                                   + (j < F.col("total") % n_shards).cast("long")).cast("long"))

    def deal(block: Column, rooms: Column) -> Column:
        """Rows that one block sends to each shard, given the rooms left in the shards."""
        start = F.struct(block.rows.alias("left"), F.aggregate(rooms, F.lit(0).cast("long"), lambda s, r: s + r).alias("pool"),
                         F.array().cast("array<bigint>").alias("sent"))

        def one(s: Column, room: Column) -> Column:
            u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), block.block, F.size(s.sent)), 11) / F.lit(float(2**53))
            return let(hypergeometric(u, s.pool, room, s.left), lambda k: F.struct(
                (s.left - k).alias("left"), (s.pool - room).alias("pool"),
                F.concat(s.sent, F.array(k)).alias("sent")))

        return F.aggregate(rooms, start, one, lambda s: s.sent)

    state = F.struct(F.col("rooms"), F.array().cast("array<array<bigint>>").alias("sent"))
    matrix = F.aggregate("all", state, lambda s, b: let(deal(b, s.rooms), lambda sent: F.struct(
        F.zip_with(s.rooms, sent, lambda r, x: r - x).alias("rooms"), F.concat(s.sent, F.array(sent)).alias("sent"))),
        lambda s: s.sent)
    ends = F.transform("sent", lambda _, i: F.aggregate(F.slice("sent", 1, i + 1), F.lit(0).cast("long"), lambda s, x: s + x))
    return (blocks.groupBy().agg(F.sort_array(F.collect_list(F.struct("block", "rows"))).alias("all"))
            .withColumn("total", total).withColumn("rooms", rooms).withColumn("matrix", matrix)
            .select(F.explode(F.arrays_zip("all", "matrix")).alias("x"))
            .select(F.col("x.all.block").alias("block"), F.col("x.matrix").alias("sent"))
            .select("block", ends.alias("ends")))


def shuffle_into_shards(docs: DataFrame, n_shards: int = 16, seed: int = 11) -> DataFrame:
    """Add shard and slot (gapless from 0 in each shard): a uniform shuffle, shard sizes at most one apart.

    Rows are dealt into blocks by hash; a matrix drawn once says how many rows each block sends to each
    shard. A block's rows are put in random order and sent accordingly; each shard then orders what it
    got by a second random key. Both orders come from hashes of doc_id and text, so that a lost task is
    redone alike and reruns agree.

    Rows equal in doc_id and text are interchangeable; nulls are values like any other; an empty table
    gives an empty result.
    """
    keyed = (docs.withColumn("__first", F.xxhash64(F.lit(seed), "doc_id", "text"))
             .withColumn("__second", F.xxhash64(F.lit(seed + 1), "doc_id", "text"))
             .withColumn("__block", F.shiftrightunsigned("__first", 64 - BLOCK_BITS)))
    blocks = keyed.groupBy(F.col("__block").alias("block")).agg(F.count("*").alias("rows"))
    # Drawn once and kept: the matrix is small, and every later step has to see the same one.
    ensure_checkpoint_dir(docs.sparkSession)
    matrix = communication_matrix(blocks, n_shards, seed).withColumnsRenamed({"block": "__to", "ends": "__ends"}).checkpoint()
    permuted = running_start(keyed, ["__block"], "__first", F.lit(1).cast("long"), "__rank")
    sent = (permuted.join(F.broadcast(matrix), F.col("__block") == F.col("__to"))  # one row a block: 256 at most
            .withColumn("shard", F.size(F.filter("__ends", lambda e: e <= F.col("__rank"))))
            .drop("__ends", "__to", "__rank", "__block", "__first"))
    return running_start(sent, ["shard"], "__second", F.lit(1).cast("long"), "slot").drop("__second")


def shard_report(docs: DataFrame) -> DataFrame:
    """Shard and place of every document, with its size in bytes and a checksum of its text."""
    text = text_or_empty("text").cast("binary")
    return shuffle_into_shards(docs).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
