"""Exact search for the highest inner products, by best-first search in M-trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Entries of a page, vectors of a tree, and queries that search a tree in one task. Rows are copied least
#: when the last two are equal.
PAGE, TREE, QUERIES = 256, 16384, 16384
#: Bounds are compared with this much room, or this share of the lengths, so that rounding never drops a candidate.
ROOM, ROOM_SHARE = 1e-6, 1e-12
#: Scores end at the limits of 64 bits.
LOWEST, HIGHEST = -2 ** 63, 2 ** 63 - 1


@dataclass
class Node:
    """A page. Entries are vectors (in a leaf) or pages; each has its distance to the centre of this page."""

    centre: np.ndarray
    entries: np.ndarray  # row numbers of vectors, or of the centres of children
    from_centre: np.ndarray
    radii: np.ndarray | None = None  # how far each child reaches from its own centre; None in a leaf
    children: list[Node] = field(default_factory=list)


class MetricTree:
    """Vectors of whole numbers under the Euclidean distance, with one more coordinate that makes them all
    equally long. Then the nearest vector to a query is the one with the highest inner product.

    Vectors and queries are both float64 if that holds every score exactly, else both Python integers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        norms = (self.vectors ** 2).sum(axis=1)
        self.length2 = norms.max()
        self.points = np.column_stack([self.vectors.astype(np.float64), np.sqrt((self.length2 - norms).astype(np.float64))])
        self.root = self._build(np.arange(len(ids)), self.points[0])

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - point) ** 2).sum(axis=1))

    def _build(self, rows: np.ndarray, centre: np.ndarray) -> Node:
        if len(rows) <= PAGE:
            return Node(centre, rows, self._distances(rows, centre))
        pivots = rows[np.linspace(0, len(rows) - 1, min(PAGE, -(-len(rows) // PAGE) + 1)).astype(int)]
        nearest = np.argmin([self._distances(rows, self.points[p]) for p in pivots], axis=0)
        groups = [(p, rows[nearest == k]) for k, p in enumerate(pivots) if (nearest == k).any()]
        if len(groups) == 1:  # equal vectors: any split does
            groups = [(part[0], part) for part in np.array_split(rows, 2)]
        centres = np.array([p for p, _ in groups])
        return Node(centre, centres, self._distances(centres, centre),
                    np.array([self._distances(part, self.points[p]).max() for p, part in groups]),
                    [self._build(part, self.points[p]) for p, part in groups])

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The k highest (score, -id) but for the vector with id own, best first."""
        point = np.append(query.astype(np.float64), 0.0)
        reach2 = (query ** 2).sum() + self.length2
        room = max(ROOM, ROOM_SHARE * float(reach2) ** 0.5)
        best: list[tuple[int, int]] = []  # a heap with the worst on top
        limit = np.inf  # no better vector is further away than this
        queue = [(0.0, 0, self.root, float(np.sqrt(((self.root.centre - point) ** 2).sum())))]
        pushed = 0
        while queue and queue[0][0] <= limit + room:
            _, _, node, to_centre = heapq.heappop(queue)
            reach = 0.0 if node.radii is None else node.radii
            # The distance to an entry differs from that to the centre by the stored distance at most.
            near = np.flatnonzero(np.abs(to_centre - node.from_centre) - reach <= limit + room)
            if node.radii is None:
                rows = node.entries[near]
                scores = np.clip(self.vectors[rows] @ query, LOWEST, HIGHEST)
                if len(best) == k:
                    better = scores >= best[0][0]
                    rows, scores = rows[better], scores[better]
                for score, i in zip(scores.astype(np.int64).tolist(), self.ids[rows].tolist()):
                    if i != own and (len(best) < k or (score, -i) > best[0]):
                        (heapq.heappush if len(best) < k else heapq.heapreplace)(best, (score, -i))
                if len(best) == k and best[0][0] > LOWEST:
                    limit = float(max(0, reach2 - 2 * best[0][0])) ** 0.5
                continue
            distances = self._distances(node.entries[near], point)
            for j, d in zip(near.tolist(), distances.tolist()):
                bound = max(0.0, d - node.radii[j])
                if bound <= limit + room:
                    pushed += 1
                    heapq.heappush(queue, (bound, pushed, node.children[j], d))
        return sorted(best, reverse=True)


def exact_kinds(vectors: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, type]]:
    """Masks of vectors and queries that can meet as numbers of one type with exact scores. The few with large
    components, if any, are Python integers, so that the others stay fast."""
    def large(rows: np.ndarray) -> np.ndarray:
        return np.abs(rows.astype(np.float64)).max(axis=1) ** 2 * rows.shape[1] >= 2 ** 52

    far, wide = large(vectors), large(queries)
    for rows, asked, kind in ((~far, ~wide, np.float64), (~far, wide, object), (far, np.full(len(wide), True), object)):
        if rows.any() and asked.any():
            yield rows, asked, kind


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component, within 64 bits; null if the vector is null or has a null or non-finite
    component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def highest_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors with the highest inner products.

    Both tables hold vec_id and vector (whole numbers). A query's own vec_id is no candidate, ties go to
    the smaller vec_id, and vectors meet queries of their own length only. Null vectors and null ids take
    no part. Of repeated rows each is a candidate. Scores beyond 64 bits count as the nearest number within. The vectors are dealt by hash into trees of about TREE
    rows, the queries into blocks of about QUERIES, and each block meets each tree in a task of its own;
    only k rows a query leave it.
    """
    def dealt(df: DataFrame, name: str, most: int) -> tuple[DataFrame, Column]:
        """The usable rows with their part (name), and the list of all parts."""
        usable = df.filter("vec_id is not null and size(vector) > 0")
        parts = max(1, -(-usable.count() // most))
        return (usable.select("vec_id", "vector", F.size("vector").alias("size"),
                              F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(name)),
                F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    rows, trees = dealt(vectors, "tree", TREE)
    asked, blocks = dealt(queries, "block", QUERIES)

    def search(candidates: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(block):
            ids, vectors, queries = candidates["vec_id"].to_numpy(), np.stack(candidates["vector"]), np.stack(block["vector"])
            for rows, asked, kind in exact_kinds(vectors, queries):
                tree = MetricTree(ids[rows], vectors[rows].astype(kind))
                for own, query in zip(block["vec_id"][asked], queries[asked].astype(kind)):
                    found += [(own, -i, score) for score, i in tree.search(query, own, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ["tree", "block", "size"]
    met = (rows.withColumn("block", F.explode(blocks)).groupBy(*keys)
           .cogroup(asked.withColumn("tree", F.explode(trees)).groupBy(*keys))
           .applyInPandas(search, "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors_report(embeddings: DataFrame) -> DataFrame:
    """The five highest products of every fiftieth vector with all others, components in units of 1/256."""
    vectors = embeddings.select("vec_id", scaled(F.col("embedding"), 256).alias("vector"))
    return highest_products(vectors.filter("vec_id % 50 = 0"), vectors)
