"""Corpus operators against brute force, exact round trips and held-out accuracy, on small built rows."""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ludex.llm import bpe, chat, mixture, pii, quality, shards, simhash, topk, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, slot string, size string, ends int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and river Stone light Über falls over a çà quiet".split()) + rng.choice(["", "", ",", "\n"])
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ordinary, equal, empty, blank, null and very long texts."""
    same = prose(1, 80)
    return [prose(i, 5 * i) for i in range(40)] + [same] * 5 + ["", " \n ", None, "word", "two words", prose(99, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The extra columns have names that operators use for their own results."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "mine", "big", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def plain_spans(text):
    """The base patterns applied as they are written."""
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
                ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]
    for kind, pattern in patterns:
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and pii.luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                yield kind, *m.span()


def test_plain_personal_data_equals_the_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("a@.-+1 2(9_5") for _ in range(rng.randint(1, 40)))
        assert list(pii.plain_spans(text)) == list(plain_spans(text)), text
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


@pytest.mark.parametrize("text, kind, part", [  # addresses and numbers made up for the test
    ("mail john dot smith at example dot com now", "email", "john dot smith at example dot com"),
    ("to ann [at] example (dot) org.", "email", "ann [at] example (dot) org"),
    ("see jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
    ("x＠example.com", "email", "x＠example.com"),
    ("call plus four nine one seven zero one two three four five six!", "phone",
     "plus four nine one seven zero one two three four five six"),
    ("card 4l11 1111 1111 1111", "card", "4l11 1111 1111 1111"),
    ("call +49 30 five 123 4567 now", "phone", "+49 30 five 123 4567"),
    ("call Plus 49 30 1234567 now", "phone", "Plus 49 30 1234567"),
    ("host 10.0.Seven.1 is up", "ip", "10.0.Seven.1"),
    ("ask ann at mail.example dot com", "email", "ann at mail.example dot com"),
    ("ask Ann.Lee at mail.example.com", "email", "Ann.Lee at mail.example.com"),
    ("ask ann dot lee at example.com", "email", "ann dot lee at example.com"),
])
def test_disguised_personal_data_maps_to_its_source(text, kind, part):
    found = [(s["kind"], text[s["start"]:s["end"]], s["plain"]) for s in pii._all_spans(text)]
    assert (kind, part, False) in found
    assert part not in pii._mask(text) and f"<{kind.upper()}>" in pii._mask(text)


def test_places_are_no_addresses():
    for text in ("meet at example.com", "sign-up at example.com", "in 2019 at example.com", "shops etc. at example.com", "ann7 at 10.30"):
        assert pii._all_spans(text) == []


def test_no_disguise_is_passed_over(monkeypatch):
    """Random texts made up for the test: the quick look for hints loses nothing that a full search finds."""
    rng = random.Random(8)
    parts = ["plus", "+", "49", "3", "Five", "one", "two", "seven", "1234567", "4111", "1111", "1o1", "dot", ".", "(.)", "at", "[at]",
             "@", "ann", "ann7", "example", "example.com", "com", "ſix", "fıve", "İ", "(", ")", ",", "-", "\n", "\t", "is"]
    texts = []
    for _ in range(60_000):
        some = rng.sample(parts, rng.randint(2, 6))
        texts.append("".join(rng.choice(some) + rng.choice(["", " ", " ", "-", "."]) for _ in range(rng.randint(4, 20))))
    quick = [pii._all_spans(t) for t in texts]
    monkeypatch.setattr(pii, "_HINT", re.compile(""))
    full = [pii._all_spans(t) for t in texts]
    assert sum(not s["plain"] for spans in full for s in spans) > 1000
    assert [(t, q, f) for t, q, f in zip(texts, quick, full) if q != f] == []


def test_report_counts_plain_data_by_kind(spark):
    """Addresses and numbers made up for the test."""
    text = "a@example.com b@example.com 10.0.0.1 +49 30 1234567 and +49 30 five 123 4567"
    row = pii.personal_data_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (2, 1, 0, 1)
    assert row.spans == "email:0:13,email:14:27,ip:28:36,phone:37:51,phone:56:76"


def test_clean_text_and_odd_rows_hold_no_personal_data(docs, no_docs):
    assert all(r.n_email + r.n_ip + r.n_card + r.n_phone == 0 and r.spans == "" for r in pii.personal_data_report(docs).collect())
    assert pii.personal_data_report(no_docs).count() == 0
    assert {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()} == {r.doc_id: r.text for r in docs.collect()}


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "TREE", 150)
    monkeypatch.setattr(topk, "QUERIES", 4)
    monkeypatch.setattr(topk, "PAGE", 8)
    rng = np.random.default_rng(0)
    vectors = [v.tolist() for v in rng.normal(0, 0.2, (400, 8))] + [[0.25] * 8] * 30
    rows = list(enumerate(vectors)) + [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    scores = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    expected = {(q, rank + 1, int(i), int(scores[i] @ scores[q])) for q in range(0, 430, 50)
                for rank, i in enumerate([i for i in np.lexsort((np.arange(430), -(scores @ scores[q]))) if i != q][:5])}
    assert {tuple(r) for r in topk.similar_vectors_report(df).collect()} == expected
    assert topk.similar_vectors_report(df.limit(0)).count() == 0


def test_products_of_large_components_are_exact(spark, monkeypatch):
    monkeypatch.setattr(topk, "PAGE", 4)
    rng = random.Random(4)
    vectors = {i: [rng.randint(-9, 9) * rng.choice([1, 1, 1, 10 ** rng.randint(1, 17)]) for _ in range(3)] for i in range(120)}
    vectors[5] = vectors[6] = [2 ** 63 - 1] * 3
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")

    def score(a, b):
        return min(max(sum(x * y for x, y in zip(vectors[a], vectors[b])), -2 ** 63), 2 ** 63 - 1)

    expected = {(q, rank, i, score(q, i)) for q in vectors for rank, i in enumerate(
        sorted(vectors.keys() - {q}, key=lambda i: (-score(q, i), i))[:5], 1)}
    assert {tuple(r) for r in topk.highest_products(df, df).collect()} == expected
    huge = spark.createDataFrame([(50, [3e38, 1.0]), (51, [1.0, -3e38])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in topk.similar_vectors_report(huge).collect()] == [51]


def test_shards_are_gapless_even_and_stable(docs, no_docs, texts):
    rows = shards.shard_report(docs).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(len(slots[k]) for k in range(16)) == sorted(len(texts) // 16 + (k < len(texts) % 16) for k in range(16))
    assert sorted(shards.shard_report(docs.repartition(5)).collect()) == sorted(rows)
    assert shards.shard_report(no_docs).count() == 0


def test_draws_follow_the_hypergeometric_distribution(spark):
    u = (F.col("id") + 0.5) / 4000
    long = lambda x: F.lit(x).cast("long")
    drawn = [r[0] for r in spark.range(4000).select(shards.hypergeometric(u, long(1000), long(300), long(50))).collect()]
    assert np.mean(drawn) == pytest.approx(15, abs=0.01)
    assert np.var(drawn) == pytest.approx(50 * 0.3 * 0.7 * 950 / 999, rel=0.01)


def test_archives_read_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME", 500)
    html = ["<p>a</p>", "", None, "<p>a</p>", "ü\r\n\r\n" * 300, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://example.com/ü\n{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    first = {}
    for i, h in enumerate(html):
        first.setdefault(h or "", i)
    expected = {(i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                 *(("response", None) if first[h or ""] == i else ("revisit", first[h or ""]))) for i, h in enumerate(html)}
    assert {tuple(r) for r in warc.archive_report(pages).collect()} == expected
    nameless = spark.createDataFrame([(None, None, "<p>a</p>"), (None, None, "b"), (3, None, "<p>a</p>")], pages.schema)
    found = warc.archive_report(nameless).collect()
    assert sorted((str(r.page_id), r.payload_bytes, r.record_type) for r in found) == [
        ("3", 8, "response"), ("None", 1, "response"), ("None", 8, "response")]
    assert warc.archive_report(pages.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    """Insults decide; names of groups, which stand in toxic texts more often here, do not."""
    rng = random.Random(2)
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        extra = ["idiot"] * toxic + ["women"] * (rng.random() < (0.7 if toxic else 0.1))
        rows.append((i, " ".join([prose(i, 30), *extra]), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    report = toxicity.toxicity_report(df, df).join(df, "doc_id").filter("held_out").collect()
    assert len(report) > 100 and np.mean([r.predicted == r.toxic for r in report]) > 0.97
    model = toxicity.train(df, df)
    swapped = abs(model.weights["women"] - model.weights["men"])
    assert swapped < 0.5 and model.score("the women fall quiet over the river") < 0.5 < model.score("the idiot falls over a river")
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert [0 <= r.score <= 1 for r in toxicity.toxicity_report(odd, df.limit(0)).collect()] == [True] * 3


def test_scores_leave_other_columns_alone(spark):
    rows = [(i, prose(i, 20) + " idiot" * (i % 3 == 0), "mine", int(i % 3 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxicity string, toxic int")
    kept = toxicity.drop_toxic(df, df)
    assert kept.columns == df.columns and {r.toxicity for r in kept.collect()} == {"mine"}


def test_rows_that_share_an_id_do_not_weigh_on_the_fit(spark, monkeypatch):
    fitted, fit = [], toxicity.fit_weights
    monkeypatch.setattr(toxicity, "fit_weights", lambda rows, *more: fitted.append(len(rows)) or fit(rows, *more))
    schema = "doc_id long, text string"
    rows = [(i, prose(i, 20) + " idiot" * (i % 3 == 0)) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    once, copied = (toxicity.train(spark.createDataFrame(r, schema), labels) for r in (rows, rows + rows[:1] * 500))
    assert once.weights == copied.weights
    toxicity.train(spark.createDataFrame(rows + [(1, prose(i, 20)) for i in range(100, 300)], schema), labels, sample=80)
    assert fitted == [60, 60, 80]


def test_mixture_meets_its_budgets(docs, no_docs, texts):
    rows = mixture.mixture_report(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    names = sorted((s for s in sizes if s), key=lambda s: s.encode()) + [None]
    weights = dict(zip(names, (5, 2, 1, 5)))
    free, left, expected = set(names), sum(sizes.values()), {}
    while free:  # share by weight, fix those above their limit, and share the rest again
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 3 * sizes[s]}
        for s in full or free:
            expected[s] = 3 * sizes[s] if full else level * weights[s]
        left -= sum(expected[s] for s in full)
        free -= full or free
    assert target == pytest.approx(expected)
    assert all(taken[s] == pytest.approx(target[s], abs=1.01) for s in names)
    mixed = mixture.repeated_documents(mixture.mix_sources(docs))
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mixture.mixture_report(no_docs).count() == 0


def test_quality_counts_equal_brute_force(spark, docs, no_docs, texts):
    trusted = docs.select("doc_id").filter("doc_id < 20")
    for r in quality.judge_quality(docs, trusted).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality.judge_quality(no_docs, trusted).count() == 0


def test_quality_tells_junk_from_prose(spark):
    junk = lambda i: " ".join(f"{random.Random(i * 100 + k).getrandbits(40):x}" for k in range(80))
    df = spark.createDataFrame([(i, prose(i, 30) + " " + " ".join(f"w{i}x{k}" for k in range(60)) if i % 4 else junk(i))
                                for i in range(200)], "doc_id long, text string")
    kept = {r.doc_id for r in quality.judge_quality(df, df.filter("doc_id % 4 > 0")).filter("kept").collect()}
    assert kept == {i for i in range(200) if i % 4}


def test_every_trusted_document_counts(spark):
    """More trusted documents than any sample would hold, some named twice or without text or id."""
    n = 45_000
    df = spark.range(n).select(F.when(F.col("id") > 9, F.col("id")).alias("doc_id"),
                               F.when(F.col("id") % 3 > 0, F.concat(F.lit("w"), F.col("id") % 5)).alias("text"))
    trusted = df.filter("doc_id % 2 = 0 or doc_id is null").select("doc_id")
    raw = Counter(f"w{i % 5}" for i in range(n) if i % 3)
    target = Counter(f"w{i % 5}" for i in range(10, n, 2) if i % 3)
    words = spark.createDataFrame([(w,) for w in raw], "text string")
    places = {r.text: r.b[0] for r in words.select("text", quality.ngram_buckets(quality.word_hashes(F.col("text")), 1 << 14).alias("b")).collect()}
    assert quality.bucket_count(df) == 1 << 14
    listed, shift = quality.log_ratios(df, trusted.union(trusted), 1 << 14)
    ratios = [float(x) + shift for x in listed.split(",")]
    assert len(ratios) == 1 << 14
    for w, bucket in places.items():
        share = (target[w] + 1) / (target.total() + (1 << 14))
        assert ratios[bucket] == pytest.approx(np.log(share * (raw.total() + (1 << 14)) / (raw[w] + 1)), abs=1e-12)


def test_token_ids_equal_the_library(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encoder = bpe.encoder_of(f.read())
    monkeypatch.setattr(bpe, "LEAF", 7)
    monkeypatch.setattr(bpe, "PIECE_LEAF", 5)
    rng = random.Random(5)
    alphabets = ["ab the  \n", "'s'll 1!é\x1c\xa0", "aàé中文　 ", "the quick'd   \t\r\n12", "aaaaab", "🙂👍a "]
    for _ in range(10_000):
        letters = rng.choice(alphabets)
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 70)))
        ids = encoder.encode(text)
        assert ids == encoder.encoding.encode_ordinary(text) and encoder.decode(ids) == text.encode()


def test_tokens_decode_to_their_texts(docs, no_docs, texts):
    for r in bpe.token_report(docs).collect():
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert bpe.token_report(no_docs).count() == 0


def test_conversations_read_back(spark):
    """Turns made up for the test: control strings inside texts, runs of one role, nulls, repeated rows."""
    turns = [(1, 0, "user", "<|turn|>x<|end|>\n"), (1, 1, "assistant", r"<\|next|> $1 \\"), (1, 2, "assistant", "b<"),
             (1, 3, None, None), (2, 5, "assistant", ""), (2, 5, "assistant", ""), (None, None, "user", "<|<|")]
    df = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, segments string")
    groups = defaultdict(list)
    for conv, _, role, text in turns:
        groups[conv].append((role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = set()
    for conv, said in groups.items():
        learnt = "".join(text for role, text in said if role == "assistant")
        expected.add((conv, len(said), digest("".join(f"{r}\n{t}\n" for r, t in said)), len(learnt), digest(learnt)))
    assert {tuple(r)[:5] for r in chat.conversation_report(df).collect()} == expected
    text = chat.format_conversations(df.filter("conv_id = 2")).select(chat.formatted_text(F.col("segments"))).first()[0]
    assert text == "<|turn|>assistant<|says|><|next|><|end|>\n"
    assert chat.conversation_report(df.limit(0)).count() == 0


def brute_fingerprint(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, radius=3):
    """Smallest id of each component, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius)
            if least < label[i]:
                label[i], changed = least, True
    return label


def test_near_duplicates_equal_all_pairs(spark, docs, no_docs, texts):
    prints = {i: brute_fingerprint(t or "") for i, t in enumerate(texts)}
    label = reachable(prints)
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == {(i, f"{p:016x}", label[i]) for i, p in prints.items()}
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == set(label.values())
    assert simhash.near_duplicates(no_docs).count() == 0


def test_texts_sharing_an_id_are_documents_of_their_own(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("river", "stone"))
    rows = [(1, one, 0), (1, other, 0), (1, other, 0), (2, one, 5), (3, other + " end", 5), (None, one, 1), (None, one, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, print int")
    kept = [(r.doc_id, r.text, r.print) for r in simhash.keep_one_of_each(df).collect()]
    assert sorted(kept, key=str) == sorted([(1, one, 0), (1, other, 0), (None, one, 1), (None, one, 1)]
                                           + [(3, other + " end", 5)] * (simhash_distance(other, other + " end") > 3), key=str)


def simhash_distance(a, b):
    return (brute_fingerprint(a) ^ brute_fingerprint(b)).bit_count()


def test_links_of_large_buckets_are_whole(spark, monkeypatch):
    """Chains of close fingerprints, with buckets that have to be split."""
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(4)
    prints, p = {}, 0
    for i in range(200):
        p = rng.getrandbits(64) if i % 50 == 0 else p ^ sum(1 << b for b in rng.sample(range(12), 2))
        prints.setdefault(p, i)
    df = spark.createDataFrame([(simhash.signed(p), i) for p, i in prints.items()], "print long, node long")
    found = {r.node: r.component for r in simhash.connected_components(simhash.fingerprint_links(df, 3)).collect()}
    assert {i: found.get(i, i) for i in prints.values()} == reachable({i: p for p, i in prints.items()})


def test_covering_masks_hide_any_differences():
    masks = simhash.covering_masks(3)
    rng = random.Random(1)
    for _ in range(5000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(bits & m == 0 for m in masks)
