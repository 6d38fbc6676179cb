"""Mix the sources of a corpus to target weights, counted in words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.columns import BLANK, WORD, running_start, text_or_empty


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_repeats: int) -> DataFrame:
    """Targets in words for (source, source_size) rows.

    Sources take the weights in turn, in code-point order, null last. Together the targets make up
    share of all words. No target exceeds most_repeats times its source; what is cut off goes to the
    other sources by weight. The final level (words per unit of weight) is the highest of those that
    result when the sources that fill up first are taken as full one after the other.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("__most") / F.col("__weight"), "__place")
    filled = by_fill.rowsBetween(Window.unboundedPreceding, Window.currentRow - 1)
    everything = Window.partitionBy()
    weight_list = F.array(*[F.lit(float(w)) for w in weights])
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("__most").over(filled), F.lit(0.0)))
             / (F.sum("__weight").over(everything) - F.coalesce(F.sum("__weight").over(filled), F.lit(0.0))))
    return (sizes.withColumn("__place", F.row_number().over(by_name))
            .withColumn("__weight", weight_list[(F.col("__place") - 1) % len(weights)])
            .withColumn("__most", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("__level", level)
            .withColumn("__level", F.max("__level").over(everything))
            .select("source", "source_size",
                    F.least("__most", F.col("__level") * F.col("__weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.0, most_repeats: int = 3,
                seed: int = 7) -> DataFrame:
    """Add size, source_size, target and taken (words that the mix takes of a document, repeats counted).

    Within a source, documents stand in the order of a hash-random key. A running sum of their sizes
    is cut at the source's budget (its target without the fraction): whole passes over the source
    first, then the leading documents of one more pass, of which the last gives only as many of its
    first words as are still missing. So each source gives its budget exactly, and reruns agree.

    docs needs doc_id, text and source. A null or blank text has size 0 and is never taken; a null
    source is a source of its own; repeated rows count each; an empty table gives an empty result.
    """
    sized = (docs.drop("source_size", "target", "taken")
             .withColumn("size", F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long"))
             .withColumn("__order", F.xxhash64(F.lit(seed), "doc_id", "text")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most_repeats).withColumnRenamed("source", "__source")
    placed = running_start(sized, ["source"], "__order", F.col("size"), "__start")
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    missing = budget - passes * F.col("source_size") - F.col("__start")
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("taken", (F.col("size") * passes + F.greatest(F.lit(0), F.least("size", missing))).cast("long"))
            .drop("__order", "__start", "__source"))


def first_words(text: Column, n: Column) -> Column:
    """The start of text up to the end of its n-th word, blanks kept."""
    return F.array_join(F.slice(F.split(text, f"(?<=[^{BLANK}])(?=[{BLANK}])"), F.lit(1), n), "")


def repeated_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each time that a document is taken, the last one cut if it is taken in part."""
    whole, part = F.floor(F.col("taken") / F.col("size")).cast("int"), (F.col("taken") % F.col("size")).cast("int")
    texts = F.concat(F.array_repeat("text", whole),
                     F.when(part > 0, F.array(first_words(F.col("text"), part))).otherwise(F.array().cast("array<string>")))
    columns = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken")]
    return (mixed.filter("taken > 0").withColumn("__text", F.explode(texts))
            .select(*[F.col("__text").alias(c) if c == "text" else F.col(c) for c in columns]))


def mixture_report(docs: DataFrame) -> DataFrame:
    """How much of each document the default mix takes."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
