"""Exact duplicates against plain grouping in Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ludex.llm import copies

DOCS = "doc_id long, text string, kept string, __extra int"


@pytest.fixture(scope="module")
def rows():
    """A group with a third of all rows, pairs, texts that differ in white space, null, empty and long texts."""
    rng = random.Random(1)
    texts = ["all the same"] * 200 + [f"text {rng.randrange(300)}{rng.choice([' ', '  ', chr(10)])}end" for _ in range(380)]
    texts += [None, "", " ", "\t\n", "\xa0", "long text " * 50_000, "long  text " * 50_000]
    rng.shuffle(texts)
    return [(i, t, "mine", i) for i, t in enumerate(texts)]


def plain_groups(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(i)
    return {(i, min(ids), len(ids), i == min(ids), digest) for digest, ids in groups.items() for i in ids}


@pytest.mark.parametrize("limits", [{}, {"FILTER_ROWS": 150}, {"BLOCK_ROWS": 7}, {"BLOCK_ROWS": 10 ** 6, "HOT_SHARE": 1}])
def test_groups_equal_plain_grouping(spark, rows, monkeypatch, limits):
    """With one and several filters, with filters of many blocks, without groups that count as large."""
    for name, value in limits.items():
        monkeypatch.setattr(copies, name, value)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    assert {tuple(r) for r in copies.copies_report(docs).collect()} == plain_groups(rows)


def test_rows_without_copies_pass_the_filter_by(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "sha2(cast(id % 19000 as string), 256) as __text")
    repeated, single = copies._split(rows, -(-20_000 // copies.BLOCK_ROWS))
    assert repeated.filter("doc_id % 19000 < 1000").count() == 2000
    assert single.count() > 0.9 * 18_000


def test_one_row_stays_of_each_group(spark, rows):
    docs = spark.createDataFrame(rows + [(None, "all the same", "mine", -1), (None, "new", "mine", -2), (None, "new", "mine", -2),
                                         (700, "twice", "mine", 7), (700, "twice", "mine", 7), (700, "other", None, 7)], DOCS)
    kept = copies.drop_copies(docs)
    assert kept.columns == docs.columns
    first = {i for i, least, *_ in plain_groups(rows) if i == least}
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(map(str, [*first, None, 700, 700]))
    assert copies.copies_report(docs.limit(0)).count() == 0 and copies.drop_copies(docs.limit(0)).count() == 0
