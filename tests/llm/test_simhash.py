"""Fingerprints and groups of near copies against direct computation over all pairs."""

import random

import xxhash

from tenantferry.llm.simhash import fingerprint, link_fingerprints, near_duplicates


def plain_fingerprint(text, n=4):
    """Every hash and every bit counted one by one."""
    table = {i: i + 32 for i in range(65, 91)}
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text.translate(table)).split(" ") if w]
    parts = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_bits():
    rng = random.Random(3)
    words = ["A", "b", "Ünd", "É", "the", " ", "x" * 50]
    for n in [0, 1, 3, 4, 5, 50, 700]:
        text = rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=n))
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_links_equal_those_over_all_pairs(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(60):  # clouds and chains of close fingerprints, and lonely ones
        centre = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            moved = centre
            for b in rng.sample(range(64), rng.randint(0, 5)):
                moved ^= 1 << b
            prints.add(moved - (1 << 64) if moved >> 63 else moved)
            if rng.random() < 0.3:
                centre = moved
    prints = sorted(prints)
    pairs = [
        (a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    expected = groups(pairs, prints)
    found = link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {p: p for p in prints} | {r.node: r.root for r in found} == expected


def test_copies_empty_texts_and_clashing_columns(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long), (3, long + " end"), (9, long), (7, None), (8, ""), (1, "other words"), (1, "other words")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, fp string, root int")
    found = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(1, 1), (1, 1), (3, 3), (5, 3), (7, 7), (8, 7), (9, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0
