"""Backoff scores against direct counting."""

import math
import random
from collections import Counter

import pytest

from tenantferry.llm import language_model
from tenantferry.llm.language_model import BACKOFF, score_documents


def plain_scores(texts):
    pairs = {d: list(zip(["", *t.split()], t.split(), strict=False)) for d, t in texts.items()}
    n = Counter(p for ps in pairs.values() for p in ps)
    first, second = (Counter(p[i] for ps in pairs.values() for p in ps) for i in (0, 1))
    total = sum(n.values())

    def score(a, b):
        if n[a, b] > 1:
            return math.log((n[a, b] - 1) / max(1, first[a] - 1))
        return math.log(BACKOFF * max(0.5, second[b] - 1) / total)

    return {d: sum(score(*p) for p in ps) / len(ps) if ps else None for d, ps in pairs.items()}


@pytest.mark.parametrize(("numbered", "common"), [(1000, 500), (4, 2), (3, 0), (0, 0)])
def test_scores_equal_direct_counting(spark, monkeypatch, numbered, common):
    monkeypatch.setattr(language_model, "NUMBERED", numbered)
    monkeypatch.setattr(language_model, "COMMON", common)
    rng = random.Random(6)
    texts = {i: " ".join(rng.choices(["a", "b", "the", "x", "y" * i], k=rng.randint(0, 40))) for i in range(50)}
    texts |= {90: None, 91: " \n ", 92: "the " * 20000, 93: "only"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, word int")
    expected = plain_scores({i: t or "" for i, t in texts.items()})
    found = {r.doc_id: r.score for r in score_documents(docs).collect()}
    assert found.keys() == expected.keys()
    for i, s in expected.items():
        assert found[i] is None if s is None else math.isclose(found[i], s, rel_tol=1e-9), i
    assert score_documents(docs.limit(0)).count() == 0
