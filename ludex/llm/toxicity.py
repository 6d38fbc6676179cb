"""Toxicity scores from a linear classifier that group names alone can't sway."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.columns import small_batches
from ludex.session import ensure_checkpoint_dir

#: Names of groups that may be mentioned neutrally; "people" stands for no group in particular.
IDENTITY_TERMS = ("people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
                  "immigrants", "refugees", "gay", "lesbian", "transgender", "straight", "black", "white", "asian",
                  "latino", "african", "disabled", "blind", "deaf", "elderly", "young")
_WORDS = re.compile(r"\w+")
PREFIXES = (5, 7)


def features(text: str) -> set[str]:
    """The words of a text and their beginnings (marked by a star), each once."""
    words = set(_WORDS.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in PREFIXES))


def swap_identities(text: str, terms: Sequence[str] = IDENTITY_TERMS) -> str:
    """The same text about other groups: each term gives way to the next one, the last to the first."""
    following = dict(zip(terms, (*terms[1:], terms[0])))
    return re.sub(rf"\b(?:{'|'.join(terms)})\b", lambda m: following[m[0]], text.lower())


class Classifier:
    """Logistic regression on which features occur. Texts of any length are scored by the same weights."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        self.weights, self.bias, self.known = weights, bias, frozenset(weights)

    def score(self, text: str) -> float:
        margin = self.bias + sum(sorted(map(self.weights.__getitem__, self.known & features(text))))
        return float(1 / (1 + np.exp(-np.clip(margin, -60, 60))))


def _matrix(rows: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    return (np.repeat(np.arange(len(rows)), [len(r) for r in rows]),
            np.fromiter((i for r in rows for i in r), np.int64))


def fit_weights(rows: Sequence[Sequence[int]], labels: np.ndarray, pairs: Sequence[tuple[Sequence[int], Sequence[int]]],
                n_features: int, ridge: float = 2e-4, fairness: float = 1.0, rounds: int = 400) -> np.ndarray:
    """Weights (bias last) that minimise the log loss, plus fairness times the mean squared change of the
    score between the two texts of a pair, plus a ridge. rows and pairs hold feature numbers."""
    i, j = _matrix([[*r, n_features] for r in rows])
    (p, q), (r, s) = (_matrix([pair[k] for pair in pairs]) for k in (0, 1))
    n, m, width = len(rows), max(1, len(pairs)), n_features + 1
    w, velocity = np.zeros(width), np.zeros(width)
    # Adaptive steps per feature, as rare ones get small gradients.
    size = np.full(width, 1e-8)
    for t in range(1, rounds + 1):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(i, w[j], n), -60, 60))) - labels
        change = np.bincount(p, w[q], m) - np.bincount(r, w[s], m)
        slope = (np.bincount(j, error[i], width) / n + 2 * ridge * np.append(w[:-1], 0)
                 + 2 * fairness / m * (np.bincount(q, change[p], width) - np.bincount(s, change[r], width)))
        velocity = 0.9 * velocity + 0.1 * slope
        size = 0.999 * size + 0.001 * slope ** 2
        w = w - 0.05 * (velocity / (1 - 0.9 ** t)) / (np.sqrt(size / (1 - 0.999 ** t)) + 1e-8)
    return w


def train(docs: DataFrame, labels: DataFrame, sample: int = 12_000, n_features: int = 4_000,
          least_documents: int = 3) -> Classifier:
    """Learn from labelled documents (labels: doc_id, toxic 0 or 1).

    At most sample labelled documents are used, those with the lowest hash of doc_id, and at most
    n_features features, those whose occurrence tells the classes apart best. Equal rows count once, and
    different texts that share an id are documents of their own. So what reaches the driver is bounded. Null labels are left out, a document labelled twice counts as toxic if one label says
    so. Without any label every score is 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    small_batches(docs)
    chosen = (labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").distinct().checkpoint())
    if texts.count() > sample:  # some share their ids
        tasks = texts.rdd.getNumPartitions()
        texts = texts.orderBy(F.xxhash64("doc_id", "text"), "doc_id", "text").limit(sample).repartition(tasks).checkpoint()

    @F.pandas_udf("array<string>")
    def found(rows: pd.Series) -> pd.Series:
        return pd.Series([sorted(features(t)) for t in rows], dtype="object")

    n, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return Classifier({}, -60.0)
    counts = (texts.select("toxic", F.explode(found("text")).alias("feature")).groupBy("feature")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("k")).filter(F.col("n") >= least_documents))
    share = toxic / n
    surprise = F.abs(F.col("k") - share * F.col("n")) / F.sqrt(F.col("n"))
    best = [r.feature for r in counts.orderBy(surprise.desc(), "feature").limit(n_features).collect()]
    names = sorted({*best, *IDENTITY_TERMS})
    number = {f: k for k, f in enumerate(names)}

    @F.pandas_udf("struct<own:array<int>,swapped:array<int>>")
    def numbered(rows: pd.Series) -> pd.DataFrame:
        pick = lambda text: sorted(number[f] for f in features(text) & number.keys())
        own = [pick(t) for t in rows]
        return pd.DataFrame({"own": own, "swapped": [pick(swap_identities(t)) for t in rows]})

    data = texts.select("toxic", numbered("text").alias("x")).select("toxic", "x.own", "x.swapped").collect()
    data.sort()  # the fit doesn't depend on the order in which tasks end
    pairs = [(r.own, r.swapped) for r in data if r.own != r.swapped]
    w = fit_weights([r.own for r in data], np.array([r.toxic for r in data], float), pairs, len(names))
    return Classifier(dict(zip(names, w[:-1].tolist())), float(w[-1]))


def score_toxicity(docs: DataFrame, model: Classifier, name: str = "toxicity") -> DataFrame:
    """Add toxicity, from 0 to 1, of each whole text; null counts as empty."""
    small_batches(docs)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return docs.withColumn(name, scores("text"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, which no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def known_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(~held_out(F.col("doc_id")))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict for every document, by a model that saw no held-out label."""
    return score_toxicity(docs.select("doc_id", "text"), train(docs, known_labels(labels))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below threshold, by a model that saw no held-out label."""
    scored = score_toxicity(docs, train(docs, known_labels(labels)), "__toxicity")
    return scored.filter(F.col("__toxicity") < threshold).drop("__toxicity")
