"""Ranked search against a plain search over small made-up tables."""

import math
import random
import re
from collections import Counter

from tenantferry.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, k=10):
    bags = {i: Counter(WORD.findall((t or "").translate(LOWER))) for i, t in docs}
    bags = {i: b for i, b in bags.items() if b}
    n, total = len(bags), sum(b.total() for b in bags.values())
    df = Counter(w for b in bags.values() for w in b)
    out = []
    for item_id, text in items:
        scores = []
        for i, bag in bags.items():
            m = 100 - 90 + 90 * bag.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m))
                for w in set(WORD.findall((text or "").translate(LOWER)))
                if w in bag
            )
            if score > 0:
                scores.append((-score, i))
        out += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_results_match_a_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["The", "the", "ÉTÉ", "été", "x1", "漢字", "don't", "a_b", "\x7f", "¿qué", "zz", "q" * 300, "no break", "İ"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 3, 9]))) for _ in range(900)]
    docs = list(enumerate([*texts, None, "", "...", "the " * 60_000, *["the same words"] * 400]))
    rng.shuffle(docs)
    items = [(1, "The été"), (2, "zz x1, zz!"), (3, None), (4, "unknown"), (5, "same 漢字"), (5, "q" * 300), (None, "THE")]
    frames = (
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    expected = sorted(plain_search(docs, items), key=str)
    assert sorted(map(tuple, ranked_search.rank_documents(*frames).collect()), key=str) == expected
    monkeypatch.setattr(ranked_search, "BLOCK", 100)
    monkeypatch.setattr(ranked_search, "CELLS", 50)
    assert sorted(map(tuple, ranked_search.rank_documents(*frames).collect()), key=str) == expected


def test_a_large_class_is_cut_before_it_travels(spark):
    docs = spark.range(1000).selectExpr("id as doc_id", "if(id < 500, 'the same words', 'others') as text")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    found = ranked_search.rank_documents(docs, items)
    assert [r.doc_id for r in found.orderBy("rank").collect()] == list(range(10))
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a word"), (1, "a word")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert [r.doc_id for r in ranked_search.rank_documents(docs, items).collect()] == [1]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
