"""Secret spans against plain regular expressions, and what the character models add.

All credentials here are made up for the tests.
"""

import random
import re
import time

from tenantferry.llm.secrets import KINDS, find_secrets, redact, train

PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
PARTS = ["password", "token", "Secret", "api_key", "=", ": ", '"', " ", "abc", "AKIA", "ABCDEFGHIJKLMNOP", "deadbeef" * 3, "é", "😀", "x.y-z", "\n"]


def plain_spans(text):
    found = []
    for k, (pattern, group, shortest) in enumerate(PATTERNS.values()):
        for m in re.finditer(pattern, text):
            if len(m.group(group)) >= shortest:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def test_known_formats_equal_plain_search(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(400)] + [None, "", "x " * 50000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, secrets int")
    found = find_secrets(docs, [0.0] * 69 * 69)
    assert found.columns == ["doc_id", "text", "secrets"]
    for row in found.collect():
        assert [tuple(s) for s in row.secrets] == plain_spans(row.text or ""), row.text


def test_random_strings_are_found_and_words_are_not(spark):
    rng = random.Random(1)
    chars = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    words = ["customer", "invoice", "shipping", "address_line", "created_at", "background", "controller"]

    def key(n):
        return "".join(rng.choices(chars, k=n))

    texts = [f"token={key(30)} " + " ".join("_".join(rng.choices(words, k=4)) for _ in range(20)) for _ in range(300)]
    ratios = train(spark.createDataFrame([(t,) for t in texts], "text string"))
    lone = key(32)
    rows = [(1, f"see {lone} there"), (2, "customer_address_line2_created_at"), (3, "4317133518190532 99999999999999999999")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id int, text string"), ratios)
    spans = {r.doc_id: [(s.start, KINDS[s.kind], s.end) for s in r.secrets] for r in found.collect()}
    assert spans == {1: [(4, "random", 36)], 2: [], 3: []}
    assert {r.doc_id: r.text for r in redact(found).collect()} == dict(rows) | {1: "see [secret] there"}
    assert set(train(spark.createDataFrame([], "text string"))) == {0.0}


def test_short_keys_and_keys_of_letters_only(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = ["customer", "invoice", "shipping", "address", "created", "background", "controller"]

    def key(n, chars=letters + "0123456789"):
        return "".join(rng.choices(chars, k=n))

    texts = [f"token={key(30)} " + " ".join("_".join(rng.choices(words, k=4)) for _ in range(20)) for _ in range(300)]
    ratios = train(spark.createDataFrame([(t,) for t in texts], "text string"))
    keys = [key(n) for n in range(16, 20)] + [key(24, letters) for _ in range(4)]
    rows = [(i, f"see {k}.") for i, k in enumerate(keys)] + [(99, "background_controller customer_invoice_address")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id int, text string"), ratios)
    spans = {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in found.collect()}
    assert spans == {i: [(4, 4 + len(k))] for i, k in enumerate(keys)} | {99: []}


def test_time_is_linear_in_the_length_of_a_word(spark):
    rng = random.Random(5)
    rows = [(1, "".join(rng.choices("acgt", k=1_000_000)))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    began = time.monotonic()
    assert find_secrets(docs, [0.0] * 69 * 69).selectExpr("sum(size(secrets))").first()[0] == 0
    assert time.monotonic() - began < 60
