"""Alignment of two tokenizers: which tokens of a byte-level BPE (A) cover the same bytes as which pieces (B)."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.bpe import PATTERN
from ludex.llm.columns import small_batches, text_or_empty, written

#: Distinct words and pairs that a task remembers, and parts of all links that make a pair frequent. There can't be
#: more frequent pairs than that, so their counts go to every task.
WORDS_HELD, PAIRS_HELD, FREQUENT = 1 << 17, 1 << 20, 1 << 20

# A text falls into words where a space follows a non-blank: no token of either side goes on over such a place.
_WORD = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:[^\S ]\s*$)?|\s+")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others
    for the code points from 256 on, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabularies:
    """Both tokenizers, the bytes of every token, and the id map: for an id of A the id of B with the same bytes, or -1."""

    def __init__(self, a_file: str, b_file: bytes) -> None:
        letters, b = byte_letters(), sentencepiece.SentencePieceProcessor(model_proto=b_file)
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in json.loads(a_file)["model"]["vocab"].items()
                 if not token.startswith("<|")}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("pieces of the second vocabulary go on over a space")
        self.b, self.width = b, len(pieces)
        self.a_bytes = dict(zip(ranks.values(), ranks))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # Spelled-out pieces come before single bytes, as the tokenizer takes these only where it has no piece.
        ids = {self.b_bytes[i]: i for i in sorted(range(self.width), key=lambda i: (not b.is_byte(i), -i))
               if not (b.is_control(i) or b.is_unknown(i))}
        self.same = np.array([ids.get(self.a_bytes.get(i), -1) for i in range(len(self.a_sizes))])
        #: Each number followed by a comma, then each by a bar, then each by a semicolon.
        self.numbers = [f"{i}{sign}" for sign in ",|;" for i in range(max(self.width, len(self.a_sizes)))]


@lru_cache(maxsize=2)
def load_vocabularies(a_file: str, b_file: bytes) -> Vocabularies:
    """From the contents of a tokenizers file (byte-level BPE) and of a sentencepiece model."""
    return Vocabularies(a_file, b_file)


class Words:
    """Each distinct word's tokens on both sides and where they overlap, worked out once.

    n_a to n_links and groups have an entry a word; pair has one a link, in the order of the words.
    """

    def __init__(self, vocabularies: Vocabularies) -> None:
        self.v, self.number = vocabularies, {}
        self.n_a = self.n_b = self.n_groups = self.n_links = self.pair = np.empty(0, np.int64)
        self.plain, self.groups = np.empty(0, bool), []

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of all texts, and the text that each is of. Texts that are empty or hold a
        word that B changes have none. A, which works on bytes, changes nothing."""
        split = [_WORD.findall(f" {t}") if t else [] for t in texts]
        self._add({w for words in split for w in words}.difference(self.number))
        numbers = np.fromiter((self.number[w] for words in split for w in words), np.int64)
        of_text = np.repeat(np.arange(len(split)), [len(words) for words in split])
        kept = np.ones(len(split), bool)
        kept[of_text[numbers < 0]] = False
        return numbers[kept[of_text]], of_text[kept[of_text]]

    def _add(self, new: set[str]) -> None:
        v, words, b_ids = self.v, [], []
        # Words with a blank at the end come last, since they can't be encoded along with others.
        ordered = sorted(new, key=lambda w: w[-1].isspace())
        for word, ids in zip(ordered, v.b.encode([w[1:] for w in ordered], num_threads=1) if ordered else []):
            ids = ids or [v.b.piece_to_id("▁")]  # the library gives nothing for an empty text
            if b"".join(map(v.b_bytes.__getitem__, ids)) == word.encode():
                words.append(word)
                b_ids.append(ids)
            else:
                self.number[word] = -1
        if not words:
            return
        first = len(self.groups)
        self.number.update(zip(words, range(first, first + len(words))))
        firm = sum(not w[-1].isspace() for w in words)
        a = np.array(v.a.encode_ordinary("".join(words[:firm])) + [i for w in words[firm:] for i in v.a.encode_ordinary(w)])
        b = np.fromiter(chain.from_iterable(b_ids), np.int64)
        # All words are taken as one text, since both sides end where a word ends. A link lies between any two
        # neighbouring ends of tokens, a group between two common ones.
        a_end, b_end = np.cumsum(v.a_sizes[a]), np.cumsum(v.b_sizes[b])
        word_end = b_end[np.cumsum([len(ids) for ids in b_ids]) - 1]
        ends = np.sort(np.r_[a_end, b_end], kind="stable")
        twice = np.diff(ends, append=-1) == 0
        ends, common = ends[~twice], ends[twice]
        at_a, at_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        a_group, b_group = np.searchsorted(common, a_end), np.searchsorted(common, b_end)
        alone = np.bincount(a_group) + np.bincount(b_group) == 2
        n_a, n_b, n_groups, n_links = (np.diff(np.searchsorted(x, word_end, side="right"), prepend=0) for x in (a_end, b_end, common, ends))
        found = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "pair": a[at_a] * v.width + b[at_b],
                 # In a group with one token each, its two ids are the ones that the id map puts together.
                 "plain": alone[a_group[at_a]] & (v.same[a[at_a]] == b[at_b])}
        for name, values in found.items():
            setattr(self, name, np.concatenate([getattr(self, name), values]))
        k, order = len(v.numbers) // 3, np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + k * (np.diff(a_group, append=-1) != 0)
        order[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = b + 2 * k * (np.diff(b_group, append=-1) != 0)
        signs, last = order.tolist(), np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(map(v.numbers.__getitem__, signs[a:b])) for a, b in zip([0, *last], last)]


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def token_links(docs: DataFrame, files: Broadcast) -> DataFrame:
    """Add __tokens: the counts of each text, its groups spelled as `a1,a2|b1;a3|b2`, and its links. A link by the id
    map, between tokens that stand alone in their group, is an id of A (in plain); any other is a pair (in others),
    a * size of B's vocabulary + b."""
    @F.pandas_udf(f"{', '.join(f'{n} long' for n in COUNTS)}, groups string, plain array<int>, others array<long>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        v = load_vocabularies(*files.value)
        words = Words(v)
        for texts in batches:
            numbers, of_text = words.of(texts.tolist())
            found = {name: np.bincount(of_text, getattr(words, name)[numbers], len(texts)).astype(np.int64) for name in COUNTS}
            starts = np.searchsorted(of_text, np.arange(len(texts) + 1)).tolist()
            said = list(map(words.groups.__getitem__, numbers.tolist()))
            found["groups"] = ["".join(said[a:b])[:-1] for a, b in zip(starts, starts[1:])]
            links = words.n_links[numbers]
            place = np.repeat(np.cumsum(words.n_links)[numbers] - np.cumsum(links), links) + np.arange(links.sum())
            pair, plain, of_text = words.pair[place], words.plain[place], np.repeat(of_text, links)
            for name, values, texts_of in (("plain", pair[plain] // v.width, of_text[plain]), ("others", pair[~plain], of_text[~plain])):
                found[name] = np.split(values, np.searchsorted(texts_of, np.arange(1, len(texts))))
            yield pd.DataFrame(found)
            if len(words.number) > WORDS_HELD:
                words = Words(v)

    return docs.withColumn("__tokens", measure(text_or_empty("text")))


def _in_columns(frames: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Fill up frames that have some of the columns, all of them whole numbers."""
    return (f.reindex(columns=columns).astype("Int64") for f in frames)


def pair_counts(links: DataFrame, ids: int) -> tuple[np.ndarray, DataFrame]:
    """How often each link occurs: those of the id map as an array over the ids of A, others as a table (pair, n).

    Each task adds up the first in an array of its own, so that only the others are shuffled by pair."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain, held, size = np.zeros(ids, np.int64), [], 0

        def added_up() -> pd.DataFrame:
            return pd.concat(held).groupby("pair", as_index=False).sum()

        for batch in batches:
            plain += np.bincount(np.concatenate(batch["plain"].to_numpy()), minlength=ids)
            pairs, n = np.unique(np.concatenate(batch["others"].to_numpy()), return_counts=True)
            held.append(pd.DataFrame({"pair": pairs, "n": n}))
            size += len(pairs)
            if size > 2 * PAIRS_HELD:
                held = [added_up()]
                size = len(held[0])
                if size > PAIRS_HELD:
                    yield held[0]
                    held, size = [], 0
        if held:
            yield added_up()
        yield pd.DataFrame({"a": np.flatnonzero(plain), "n": plain[plain > 0]})

    tallies = written(links.select("plain", "others").mapInPandas(
        lambda batches: _in_columns(run(batches), ["a", "pair", "n"]), "a long, pair long, n long"), "pair-tallies")
    plain = np.zeros(ids, np.int64)
    for r in tallies.filter("a is not null").groupBy("a").agg(F.sum("n").alias("n")).collect():
        plain[r.a] = r.n
    return plain, tallies.filter("pair is not null").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(docs: DataFrame, a_path: str, b_path: str, keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every document.

    groups spells the ids between any two common ends as `a1,a2|b1;a3|b2,b3`; keep says what to keep of it. A link
    is a token of A and one of B that share bytes. n_best counts links whose pair is the most frequent one of its B
    id in all documents, count_sum adds up the frequencies of a document's links. Null and empty texts, and texts
    that a tokenizer changes, have no tokens. Repeated rows each count.
    """
    small_batches(docs)
    spark = docs.sparkSession
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    v = load_vocabularies(*files.value)
    width, same = v.width, v.same
    links = written(token_links(docs.select("doc_id", "text"), files).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), *[f"__tokens.{n}" for n in COUNTS],
        keep(F.col("__tokens.groups")).alias("groups"), "__tokens.plain", "__tokens.others"), "links")

    plain, others = pair_counts(links, len(same))
    known = np.flatnonzero(plain)
    mapped = spark.createDataFrame(pd.DataFrame({"pair": known * width + same[known], "n": plain[known]}), "pair long, n long")
    pairs = written(mapped.withColumn("mapped", F.lit(True)).unionByName(others.withColumn("mapped", F.lit(False)))
                    .groupBy("pair").agg(F.sum("n").alias("n"), F.max("mapped").alias("mapped")), "pair-counts")
    highest = np.zeros(width, np.int64)
    for r in pairs.groupBy(F.pmod("pair", F.lit(width)).alias("b")).agg(F.max("n").alias("n")).collect():
        highest[r.b] = r.n
    for r in pairs.filter("mapped").collect():  # one an id of A at most
        plain[r.pair // width] = r.n
    total = pairs.agg(F.sum("n")).first()[0] or 0
    frequent = pairs.filter(F.col("n") * FREQUENT >= total).select("pair", "n").orderBy("pair").toPandas().to_numpy(np.int64)
    shared = spark.sparkContext.broadcast((plain, plain == highest[same], np.r_[frequent[:, 0], np.iinfo(np.int64).max],
                                           np.r_[frequent[:, 1], 0], highest))

    @F.pandas_udf("n_best long, count_sum long, rare array<long>")
    def score(plain: pd.Series, others: pd.Series) -> pd.DataFrame:
        by_id, is_best, keys, counts, top = shared.value
        found = []
        for a, pair in zip(plain, others):
            place = np.searchsorted(keys, pair)
            known, n = keys[place] == pair, counts[place]
            found.append((is_best[a].sum() + (n == top[pair % width])[known].sum(), by_id[a].sum() + n[known].sum(), pair[~known]))
        return pd.DataFrame(found, columns=["n_best", "count_sum", "rare"])

    scored = written(links.withColumn("s", score("plain", "others")).select("doc_id", "row", *COUNTS, "groups", "s.*"), "scores")
    tops = spark.createDataFrame(pd.DataFrame({"b": range(width), "top": highest}), "b long, top long")
    rare = (scored.select("row", F.explode("rare").alias("pair")).join(pairs, "pair")
            .join(F.broadcast(tops), F.pmod("pair", F.lit(width)) == F.col("b"))
            .groupBy("row").agg(F.count_if(F.col("n") == F.col("top")).alias("more_best"), F.sum("n").alias("more_count")))
    return scored.join(rare, "row", "left").select(
        "doc_id", *COUNTS, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups")


def alignment_report(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """align_tokens with a checksum of the groups, which is empty where there are none."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return align_tokens(docs, a_path or os.path.join(folder, "byte_bpe_50k.json"), b_path or os.path.join(folder, "piece_bpe_32k.model"),
                        lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))).withColumnRenamed("groups", "groups_sha256")
