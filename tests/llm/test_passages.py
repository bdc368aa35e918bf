"""Chunk ends against a rolling hash byte by byte, and passages planted in random texts."""

import random

import numpy as np

from tenantferry.llm.passages import GEAR, NEAR, SEED, chunk_ends, common_passages, repeated_passages


def test_chunk_ends_equal_the_rolling_hash():
    rng = random.Random(4)
    for n in [1, 2, 31, 32, 33, 119, 120, 121, 5000]:
        raw = "".join(rng.choices("abcdeé漢 ", k=n)).encode()
        rolled, hashes = 0, []
        for b in raw:
            rolled = (rolled * 2 + int(GEAR[b])) % 2**32
            hashes.append(rolled)
        windows = range(SEED - 1, len(raw) - NEAR + 1)
        expected = {min(range(w, w + NEAR), key=hashes.__getitem__) + 1 for w in windows}
        assert chunk_ends(np.frombuffer(raw, np.uint8)).tolist() == sorted(expected)


def test_common_passages_equal_the_comparison_of_characters():
    rng = random.Random(5)
    for _ in range(500):
        text, other = ("".join(rng.choices("ab", [30, 1], k=rng.randint(1, 300))) for _ in range(2))
        at, there = rng.randrange(len(text)), rng.randrange(len(other))
        start, end = at, at
        while start and start - at + there and text[start - 1] == other[start - 1 - at + there]:
            start -= 1
        while end < len(text) and end - at + there < len(other) and text[end] == other[end - at + there]:
            end += 1
        assert common_passages(text, other, [(at, there)], 1) == [(start, end)] * (end > start)


def test_planted_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(8)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randint(2, 9))) for _ in range(n))

    passages = [text(55) for _ in range(40)]
    rows = [(i, text(200)) for i in range(60)]
    for k, p in enumerate(passages):
        rows += [(100 + k, f"{text(rng.randint(0, 90))} {p} {text(30)}"), (200 + k, f"{text(20)} {p}")]
    rows += [(900, None), (901, ""), (None, passages[0]), (300, "again " * 30000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int")
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(200 + k, 100 + k) for k in range(40)} | {(300, 300)}
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start : r.end] in texts[r.first_doc_id] for r in found)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_whole_passages_from_the_shortest_length_on(spark):
    rng = random.Random(6)

    def text(n):
        return "".join(rng.choices("abcdefghijklmnoprstuvwé ", k=n))

    passages = [text(120 + k // 4) for k in range(400)]
    rows = [(k, f"{text(50)}<{p}>{text(50)}") for k, p in enumerate(passages)]
    rows += [(1000 + k, f"{text(k)}[{p}]{text(9)}") for k, p in enumerate(passages)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {(1000 + k, k + 1, k + 1 + len(p), k) for k, p in enumerate(passages)}
    assert {tuple(r) for r in found} == expected


def test_passages_repeated_inside_one_document(spark):
    rng = random.Random(7)
    p, q, *rest = ("".join(rng.choices("abcdefghijklmnop ", k=200)) for _ in range(6))
    text = f"{p}1{rest[0]}2{p}3{rest[1]}4{p}5{q}"
    docs = spark.createDataFrame([(7, text), (9, f"{rest[2]}{q}")], "doc_id long, text string")
    found = {tuple(r) for r in repeated_passages(docs).collect()}
    assert found == {(7, 402, 602, 7), (7, 804, 1004, 7), (9, 200, 400, 7)}


def test_rows_that_share_an_id(spark):
    rng = random.Random(10)
    p, q, r = ("".join(rng.choices("abcdefghijklmnop ", k=200)) for _ in range(3))
    rows = [(1, f"{p}1{q}"), (2, f"2{p}"), (2, f"{r}3{q}"), (2, f"{r}3{q}")]
    found = {tuple(x) for x in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(2, 1, 201, 1), (2, 201, 401, 1)}


def test_equal_texts_are_one_passage(spark):
    rng = random.Random(11)
    p, q, r = ("".join(rng.choices("abcdefghijklmnop ", k=300)) for _ in range(3))
    rows = [(1, p), (2, f"{q}1{p}"), (3, f"{q}1{p}"), (3, f"2{r}"), (4, r), (5, "short"), (6, "short")]
    found = {tuple(x) for x in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(2, 301, 601, 1), (3, 0, 601, 2), (4, 0, 300, 3)}
