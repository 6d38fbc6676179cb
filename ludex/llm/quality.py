"""Quality rules for documents: simple counts, and a likelihood ratio against a trusted collection."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.columns import BLANK, let, text_or_empty

#: Hashed n-grams (single words and pairs) are counted in this many buckets at least, and their ratios come to the
#: driver in lists of this length.
LEAST_BUCKETS, LISTED = 1 << 14, 1 << 12
BLANKS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{BLANK}]+"), "")


def repeated_words(hashes: Column) -> Column:
    """Number of words in three-word windows that occur twice or more, given the hash of each word."""
    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when((x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h), x.i)),
            lambda i: i.isNotNull()))
        # Going through the places in order, each window adds the words after the one before.
        return F.aggregate(
            F.sort_array(again), F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda s, i: F.struct(i.alias("last"), (s.n + F.least(F.lit(3), i - s.last)).alias("n")), lambda s: s.n)

    windows = let(hashes, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(w, i + 1), F.get(w, i + 2))))
    return let(windows, lambda t: F.when(F.size(F.array_distinct(t)) == F.size(t), 0).otherwise(count(t)))


def bucket_count(docs: DataFrame) -> int:
    """Buckets for a corpus: the square root of its bytes, which is 10 million for 100 TB. So more text is told apart
    more finely, and every task can still hold all ratios."""
    return max(LEAST_BUCKETS, math.isqrt(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0))


def ngram_buckets(hashes: Column, buckets: int) -> Column:
    """The bucket of every word and of every pair of neighbouring words."""
    bucket = lambda h: F.pmod(h, F.lit(buckets)).cast("int")
    return let(hashes, lambda w: F.concat(
        F.transform(w, bucket),
        F.transform(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda h, i: bucket(F.xxhash64(h, F.get(w, i + 1))))))


def word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> tuple[str, float]:
    """For each bucket the log of its share in the trusted documents over its share in all, add-one smoothed.

    All documents count, and for the target all that trusted names. The result is a comma-joined list, and a
    number to add to each of its entries.
    """
    # Texts without id can't be trusted; they are spread by their content, as they would all meet in one task.
    # The join is always of the same kind, so that costs grow evenly with the corpus.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0)
    named = trusted.select("doc_id", F.lit(0).cast("long").alias("__spread"), F.lit(1).alias("__trusted")).distinct()
    marked = docs.select("doc_id", "text", spread.alias("__spread")).join(
        named.hint("shuffle_hash"), ["doc_id", "__spread"], "left")
    grams = marked.select(F.lit(1).alias("__any"), "__trusted",
                          F.explode(ngram_buckets(word_hashes(text_or_empty("text")), buckets)).alias("bucket"))
    # Every bucket is listed, also those without n-grams.
    empty = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    counts = grams.unionByName(empty, allowMissingColumns=True).groupBy("bucket").agg(
        F.count("__any").alias("n"), F.count("__trusted").alias("n_trusted"))
    entry = F.struct("bucket", F.log((F.col("n_trusted") + 1) / (F.col("n") + 1)).alias("ratio"))
    lists = (counts.groupBy(F.floor(F.col("bucket") / LISTED).alias("place"))
             .agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"), F.array_sort(F.collect_list(entry)).alias("entries"))
             .select("place", "n", "n_trusted", F.array_join(F.col("entries.ratio").cast("array<string>"), ",").alias("ratios"))
             .orderBy("place").collect())
    n_raw, n_target = (sum(r[name] for r in lists) for name in ("n", "n_trusted"))
    if not n_target:
        return ",".join(["0"] * buckets), 0.0
    return ",".join(r.ratios for r in lists), math.log((n_raw + buckets) / (n_target + buckets))


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.08, least_words: int = 50) -> DataFrame:
    """Add the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, then base_failed, ratio and kept.

    A document fails if it has under least_words words or if over half of them lie in repeated
    three-word windows. ratio is the mean log-likelihood ratio of its n-grams between the documents that
    trusted names (doc_id) and the whole corpus; documents below threshold are not kept. Without trusted
    documents the ratio is 0. A null text counts as empty; repeated rows are judged each.
    """
    buckets = bucket_count(docs)
    listed, shift = log_ratios(docs, trusted, buckets)
    ratios = F.split(F.lit(listed), ",").cast("array<double>")
    text = text_or_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    sums = F.aggregate(ngram_buckets(F.col("__hashes"), buckets), F.lit(0.0), lambda s, b: s + F.get(ratios, b))
    n_words = F.col("n_words")
    judged = (docs.withColumn("__hashes", word_hashes(text))
              .withColumn("n_words", F.size("__hashes").cast("long"))
              .withColumn("word_chars", F.length(F.translate(text, BLANKS, "")).cast("long"))
              .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"))
              .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
              .withColumn("n_repeat_words", repeated_words(F.col("__hashes")).cast("long"))
              .withColumn("ratio", F.when(n_words > 0, sums / (2 * n_words - 1) + shift).otherwise(0.0)))
    failed = (n_words < least_words) | (100 * F.col("n_repeat_words") > 50 * n_words)
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold)).drop("__hashes"))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every document; those labelled good are the trusted ones."""
    return judge_quality(docs.select("doc_id", "text"), labels.filter("quality = 1")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")
