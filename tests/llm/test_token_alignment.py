"""Aligned tokens against sets of ends, and corpus counts against plain counting."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tenantferry.llm import queries, token_alignment
from tenantferry.llm.token_alignment import Aligner, Vocabularies, common_ends

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = [" ", "  ", "a", "th", "the", "ing ", "\n", "\t", "é", "漢", "😀", ".", "==", "\x00", "12", "<|endoftext|>", "'s"]

LIBRARIES = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
LIBRARIES[0].encode_special_tokens = True


@pytest.fixture(scope="module")
def aligner():
    return Aligner(Vocabularies.load(*FILES))


def plain_groups(aligner, text):
    """Groups of ids by their definition, with both libraries called on the whole text."""
    a, b = LIBRARIES
    lists = []
    for ids, tokens in (
        (a.encode(" " + text, add_special_tokens=False).ids, aligner.bytes_a), (b.encode(text), aligner.bytes_b)
    ):
        if not text or b"".join(tokens[i] for i in ids) != f" {text}".encode():
            return []
        end, ends = 0, {}
        for i in ids:
            end += len(tokens[i])
            ends[end] = i
        lists.append(ends)
    common = sorted(lists[0].keys() & lists[1].keys())
    groups = [([], []) for _ in common]
    for side, ends in enumerate(lists):
        for end, i in ends.items():
            groups[bisect_left(common, end)][side].append(i)
    return groups


def described(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)


def test_common_ends_are_the_intersection():
    rng = random.Random(1)
    for _ in range(2000):
        lists = [sorted(rng.sample(range(60), rng.randint(0, 40))) for _ in range(2)]
        both = sorted(set(lists[0]) & set(lists[1]))
        assert common_ends(*lists) == tuple([values.index(v) + 1 for v in both] for values in lists)


def test_tokens_are_aligned_as_arrays(aligner):
    found = aligner.align("one, two")
    assert all(isinstance(v, np.ndarray) for v in found) and len(found[2]) == len(found[3]) > 1


def test_random_texts(aligner, monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(3000)]
    for text in [*texts, "", "▁", "a ▁b", "<s>", "word " * 30, "a" + " " * 300_000 + "b"]:
        expected = described(plain_groups(aligner, text))
        assert aligner.describe(*aligner.align(text)) == expected, text
        monkeypatch.setattr(token_alignment, "PIECE", 5)
        assert aligner.describe(*aligner.align(text)) == expected, text
        monkeypatch.undo()


def test_counts_over_a_corpus(spark, scratch, aligner):
    rng = random.Random(6)
    texts = {i: "".join(rng.choices(PARTS, k=40)) for i in range(120)} | {500: None, 501: "", 502: "▁", 503: "the " * 50_000}
    frame = spark.createDataFrame([(*r, "x") for r in texts.items()], "doc_id long, text string, links string")
    frame.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    groups = {i: plain_groups(aligner, t or "") for i, t in texts.items()}
    counts = Counter((g[0][-1], g[1][-1]) for found in groups.values() for g in found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = {r.doc_id: r for r in queries.aligned_tokenizations(spark, scratch).collect()}
    assert rows.keys() == texts.keys()
    for i, found in groups.items():
        links = [(g[0][-1], g[1][-1]) for g in found]
        assert tuple(rows[i]) == (
            i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
            sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(described(found).encode()).hexdigest() if found else "",
        )


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_corpus(docs, Vocabularies.load(*FILES)).count() == 0
