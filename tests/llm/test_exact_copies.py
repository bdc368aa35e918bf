"""Exact copies against plain grouping, and the perfect hash on its own."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tenantferry.llm import exact_copies, queries


def _digests(n, salt=""):
    return np.frombuffer(b"".join(hashlib.sha256(f"{salt}{i}".encode()).digest() for i in range(n)), np.uint8).reshape(-1, 32)


def test_a_hash_has_a_slot_for_every_digest_and_no_other():
    for n in (0, 1, 2, 3, 1000, 20_000):
        known, unknown = _digests(n), _digests(500, "other")
        sizes, bits = exact_copies.build_hash(known)
        assert sorted(exact_copies.find_slots(sizes, bits, known)) == list(range(n))
        slots = exact_copies.find_slots(sizes, bits, unknown)
        assert len(slots) == 500 and slots.min() >= -1 and slots.max() < max(n, 1)


def test_digests_that_agree_in_half_their_bytes_get_different_slots():
    known = np.zeros((300, 32), np.uint8)
    known[:, 8] = np.arange(300) % 256
    known[:, 31] = np.arange(300) // 256
    sizes, bits = exact_copies.build_hash(known)
    assert sorted(exact_copies.find_slots(sizes, bits, known)) == list(range(300))


def test_documents_match_plain_grouping(spark, scratch, monkeypatch):
    monkeypatch.setattr(exact_copies, "PART", 7)
    monkeypatch.setattr(exact_copies, "FREQUENT", 0.1)
    texts = {i: f"text {i % 40}" for i in range(0, 300, 3)}
    texts |= {i: "the same" for i in range(1, 300, 3)}
    texts |= {2: None, 5: "", 290: None, 8: "Ä", 11: "Ä", 14: "x" * 1_000_000, 17: "x" * 1_000_000 + " "}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text or "", []).append(i)
    expected = {
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    found = queries.exact_document_copies(spark, scratch)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_any_split_into_history_and_arrivals_gives_the_same_groups(spark):
    rows = [(1, "a", 0), (1, "a", 0), (None, "a", 0), (None, "b", 0), (4, "c", 0), (5, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies int")
    expected = {(1, 5, 4), (None, 5, 4), (None, None, 1), (4, 4, 1), (5, 5, 4)}
    for history in (F.lit(True), F.lit(False), F.col("doc_id") < 5, F.rand() < 0.5):
        found = exact_copies.find_copies(docs, history).collect()
        assert len(found) == 6 and {tuple(r)[:3] for r in found} == expected
    assert exact_copies.find_copies(docs.limit(0), F.lit(True)).count() == 0


def test_an_index_can_be_kept_and_extended(spark, scratch):
    def groups(*texts):
        digests = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return exact_copies.group_digests(digests.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")))

    exact_copies.build_index(groups("a", "b", "b")).write.parquet(f"{scratch}/index")
    merged = exact_copies.merge(spark.read.parquet(f"{scratch}/index"), groups("c", "d", "a", "e", "e"))
    assert sorted((r.keep_id, r.copies) for r in merged.collect()) == [(0, 1), (1, 1), (2, 2), (2, 2), (4, 2)]
