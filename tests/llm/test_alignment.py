"""Token alignment against a walk through the tokens of each text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from ludex.llm import alignment


def walked(rows):
    """The report by stepping through both token lists side by side."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment.byte_letters()

    def a_bytes(i):
        return bytes(letters[c] for c in a_side.id_to_token(i))

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    found, counts = {}, Counter()
    for key, text in rows:
        a, b = a_side.encode(f" {text}", add_special_tokens=False).ids if text else [], b_side.encode(text) if text else []
        raw = f" {text}".encode()
        found[key] = groups, links = [], []
        if not text or b"".join(map(a_bytes, a)) != raw or b"".join(map(b_bytes, b)) != raw:
            continue
        i = j = a_end = b_end = 0
        while i < len(a):
            if a_end == b_end:
                groups.append(([], []))
            if a_end <= b_end:
                groups[-1][0].append(a[i])
            if b_end <= a_end:
                groups[-1][1].append(b[j])
            starts = a_end, b_end
            a_end += len(a_bytes(a[i])) if starts[0] <= starts[1] else 0
            b_end += len(b_bytes(b[j])) if starts[1] <= starts[0] else 0
            links.append((a[i], b[j]))
            i, j = i + (a_end <= b_end), j + (b_end <= a_end)
        counts.update(links)
    top = defaultdict(int)
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    for key, (groups, links) in found.items():
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (key, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
               sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = "river Übergang çà 12,345 <|endoftext|> <s> the of stone's 中文字 🙂 aaaa -- \t x<0x41>".split(" ")
    return [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(120)] + [
        None, "", " ", "  two  blanks ", "ﬁ ligature", "▁", "\n\n", "same text", "same text", "a  \n  b \t\tc", "\n a ", "a\n", "a \x1c b\xa0 c\u3000d \u2028 e", " ".join(words * 3000)]


@pytest.mark.parametrize("parts, held", [(1 << 20, 1 << 20), (40, 1), (1, 50)])
def test_report_equals_the_walk(spark, texts, monkeypatch, parts, held):
    """With many, some and no pairs frequent, and with tasks that forget words and pass pairs on early."""
    monkeypatch.setattr(alignment, "FREQUENT", parts)
    monkeypatch.setattr(alignment, "WORDS_HELD", held)
    monkeypatch.setattr(alignment, "PAIRS_HELD", held)
    docs = spark.createDataFrame([(i, t, "mine", 0) for i, t in enumerate(texts)], "doc_id long, text string, a string, row int")
    assert sorted(map(tuple, alignment.alignment_report(docs.repartition(3)).collect())) == sorted(walked(enumerate(texts)))


def test_odd_rows(spark):
    big = 2 ** 60 + 1
    docs = spark.createDataFrame([(None, "a text"), (big, "a text"), (big, "a text"), (3, None)], "doc_id long, text string")
    rows = alignment.alignment_report(docs).collect()
    assert sorted((str(r.doc_id), r.n_a) for r in rows) == sorted([("None", 2), (str(big), 2), (str(big), 2), ("3", 0)])
    assert len({r.count_sum for r in rows if r.n_a}) == 1 and alignment.alignment_report(docs.limit(0)).count() == 0


def test_mapped_ids_have_the_same_bytes():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        v = alignment.load_vocabularies(a.read(), b.read())
    assert (v.same >= 0).sum() > 10_000
    assert all(v.b_bytes[j] == v.a_bytes[i] for i, j in enumerate(v.same) if j >= 0)
