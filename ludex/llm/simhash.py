"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.columns import small_batches, text_or_empty
from ludex.llm.components import connected_components
from ludex.session import ensure_checkpoint_dir

#: Shingles counted at a time, and fingerprints of one bucket compared in one task.
CHUNK, BLOCK = 1 << 15, 2048


def shingle_hashes(text: str, words_each: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of every run of words_each words, A-Z in lower case; a shorter text is one run."""
    words = text.encode("utf-8").lower().split()
    n = max(1, len(words) - words_each + 1) if words else 0
    for at in range(0, n, CHUNK):
        some = words[at:at + CHUNK + words_each - 1]
        shingles = map(b" ".join, zip(*(some[i:] for i in range(words_each)))) if len(words) >= words_each else [b" ".join(words)]
        yield np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)


def fingerprint(text: str | None, words_each: int) -> int:
    """A bit is set if it is set in over half of the shingle hashes; no words: 0. As a signed 64-bit number."""
    ones, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text or "", words_each):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of which one at least hides all bits in which two fingerprints differ, if these are radius at most.

    Each bit position gets a nonzero vector of radius + 1 bits, in turn. A mask belongs to a nonzero
    vector v and keeps the positions whose vector has an odd product with v. For any radius positions
    some v is orthogonal to all their vectors, and its mask keeps none of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    place = [vectors[i % len(vectors)] for i in range(64)]
    return [sum(1 << i for i in range(64) if (place[i] & v).bit_count() % 2) for v in vectors]


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def spanning_links(prints: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join what is connected by steps of radius bits at most, without listing all pairs."""
    left = np.arange(len(prints))
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
            for other in left[near]:
                yield int(ids[at]), int(ids[other])
            front.extend(left[near])
            left = left[~near]


def _links_of_buckets(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by bucket; a bucket may go on in the next batch."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[["table", "key", "part"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            rest = rows.iloc[starts[-1]:]
            yield links(rows, starts, starts[1:])
        if rest is not None:
            yield links(rest, [0], [len(rest)])

    def links(rows: pd.DataFrame, starts, ends) -> pd.DataFrame:
        prints, ids = rows["print"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        found = {x for a, b in zip(starts, ends) if b - a > 1 for x in spanning_links(prints[a:b], ids[a:b], radius)}
        return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")

    return run


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between nodes that connect all distinct fingerprints at most radius bits apart.

    prints: distinct (print, node). Every fingerprint goes into a bucket of each covering table. A bucket
    with more than BLOCK members is dealt into parts, and every two parts meet in a task of their own,
    so that no link is lost and no bucket, however large, has to fit one task.
    """
    masks = F.array(*[F.lit(signed(m)) for m in covering_masks(radius)])
    keyed = (prints.select("print", "node", F.posexplode(masks).alias("table", "mask"))
             .select("print", "node", "table", F.col("print").bitwiseAND(F.col("mask")).alias("key")))
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("members")).filter("members > 1")
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                      lambda other: F.least("own", other) * F.col("parts") + F.greatest("own", other))
    return (keyed.join(shared, ["table", "key"]).withColumn("parts", parts).withColumn("own", own)
            .select("table", "key", F.explode(met).alias("part"), "print", "node")
            .repartition("table", "key", "part").sortWithinPartitions("table", "key", "part", "print")
            .mapInPandas(_links_of_buckets(radius), "a long, b long").distinct())


def _grouped(docs: DataFrame, words_each: int, radius: int) -> DataFrame:
    """(doc_id, text_hash, print, group, component_id) for every document; group names a set of linked fingerprints."""
    ensure_checkpoint_dir(docs.sparkSession)
    small_batches(docs)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_each) for t in texts], dtype="int64")

    # Kept, because the texts are needed no more and the steps below read this several times.
    printed = docs.select("doc_id", text_hash().alias("text_hash"), prints("text").alias("print")).checkpoint()
    # A fingerprint is its own node: rows that share a doc_id by mistake aren't linked by it.
    nodes = printed.filter("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("least"))
    components = connected_components(fingerprint_links(nodes.select("print", F.col("print").alias("node")), radius))
    grouped = nodes.join(components, F.col("print") == F.col("node"), "left").select(
        F.col("print").alias("of"), "least", F.coalesce("component", "print").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return (printed.join(grouped.join(smallest, "group"), F.col("print") == F.col("of"), "left")
            .select("doc_id", "text_hash", "print", "group",
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def text_hash() -> Column:
    return F.xxhash64(text_or_empty("text"))


def near_duplicates(docs: DataFrame, words_each: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Fingerprints that differ in radius bits at most are linked; component_id is the smallest doc_id that
    can be reached over links. Only distinct fingerprints are compared, so copies cost nothing.
    A null or blank text has fingerprint 0 and is linked like any other. Repeated rows each get their
    row. Rows without doc_id get a fingerprint but no part in the links; their component_id is null.
    """
    return _grouped(docs, words_each, radius).select(
        "doc_id", hex_digits(F.col("print")).alias("fingerprint"), "component_id")


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def keep_one_of_each(docs: DataFrame, words_each: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id.

    Different texts under one doc_id count as documents of their own; of repeated rows one stays. Rows
    without doc_id stay as they are.
    """
    kept = (_grouped(docs, words_each, radius).filter("doc_id = component_id")
            .groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
            .select("first.doc_id", F.col("first.text_hash").alias("__text_hash")))
    keys = ["doc_id", "__text_hash"]
    return (docs.filter("doc_id is not null").withColumn("__text_hash", text_hash())
            .join(kept, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
            .unionByName(docs.filter("doc_id is null")))
