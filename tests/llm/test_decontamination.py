"""Planted items and paraphrases are found in documents; clean documents stay clean."""

import random

from tenantferry.llm.decontamination import common_subsequence, find_leaks, fit


def test_common_subsequence_equals_the_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randint(1, 20)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(a, b) == table[-1][-1]


def test_planted_items_and_paraphrases(spark):
    rng = random.Random(9)
    common = ["the", "of", "is", "and", "to"]
    rare = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(4000)]

    def text(n):
        return " ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(n))

    def paraphrase(item):
        return " ".join(rng.choice(rare) if rng.random() < 0.15 else w for w in item.split())

    items = [f"{text(rng.randint(15, 50))}. {text(8)}" for _ in range(30)]
    rows = [(i, text(rng.randint(0, 300))) for i in range(200)]
    rows += [(1000 + i, f"{text(rng.randint(0, 150))} {t} {text(100)}") for i, t in enumerate(items)]
    rows += [(2000 + i, f"{text(70)} {paraphrase(t)} {text(60)}") for i, t in enumerate(items)]
    rows += [(5000, None), (5001, ""), (5002, text(30000)), (5003, items[3]), (5003, items[3])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "...")], "item_id long, text string")
    index = fit(docs, benchmark)
    found = [(r.doc_id, [index.ids[x.item] for x in r.leaks]) for r in find_leaks(docs, index).collect()]
    leaks = {d: k for d, k in found if k}
    assert all(leaks.pop(1000 + i) == [i] for i in range(30))
    assert leaks.pop(5003) == [3] and sum(d == 5003 and k == [3] for d, k in found) == 2
    assert sum(leaks.pop(2000 + i, None) == [i] for i in range(30)) >= 27
    assert not leaks
    assert find_leaks(docs, fit(docs, benchmark.limit(0))).where("size(leaks) > 0").count() == 0


def test_every_exact_copy_among_thousands_of_items(spark):
    rng = random.Random(12)
    common = ["the", "of", "is", "and", "to"]
    rare = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(6000)]

    def text(n):
        return " ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(n))

    items = [f"{text(rng.randint(8, 45))}. {text(8)}" for _ in range(3000)]
    rows = [(i, f"{text(rng.randint(0, 60))} {t} {text(40)}") for i, t in enumerate(items)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = fit(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    found = {(r.doc_id, index.ids[x.item]) for r in find_leaks(docs, index).collect() for x in r.leaks}
    assert found == {(i, i) for i in range(len(items))}


def test_long_items_and_their_paraphrases(spark):
    rng = random.Random(13)
    common = ["the", "of", "is", "and", "to"]
    rare = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(6000)]

    def text(n):
        return " ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(n))

    def paraphrase(item):
        changed = (rng.choice(rare) if rng.random() < 0.15 else w for w in item.split())
        return " ".join(f"{w} {rng.choice(rare)}" if rng.random() < 0.05 else w for w in changed)

    sizes = [50, 97, 150, 300, 600, 1200, 5000] * 4
    items = [f"{text(n)}. {text(8)}" for n in sizes]
    rows = [(i, f"{text(rng.randint(0, 900))} {t} {text(70)}") for i, t in enumerate(items)]
    rows += [(100 + i, f"{text(rng.randint(0, 900))} {paraphrase(t)} {text(70)}") for i, t in enumerate(items)]
    rows += [(200 + i, text(n)) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = fit(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    found = {(r.doc_id, index.ids[x.item]) for r in find_leaks(docs, index).collect() for x in r.leaks}
    exact, near = {(i, i) for i in range(len(items))}, {(100 + i, i) for i in range(len(items))}
    assert exact <= found <= exact | near
    assert len(found & near) >= 0.9 * len(near)
