"""Secrets in texts: strings of known formats, and random-looking strings by character chains.

Three known kinds are found by pattern: values assigned to a telling name, access key ids, and long
hexadecimal digests.  What else looks like a key is decided by two Markov models of neighbouring
characters, one of random strings and one of ordinary identifiers: a string is reported when the
logarithm of its likelihood ratio is high.  Both are trained on labelled strings that the whole corpus
supplies itself: the values found by pattern, and the long words outside of them.

All work is done by SQL functions.  Texts without a candidate pay for one search only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order that breaks ties, with their patterns; 24 and 20 characters are the shortest.
ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
SHORTEST_VALUE = 6
#: A possible key; whether it is one is up to the character models.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _matches(
    text: Column, pattern: str, kind: int, group: int = 0, keep: Callable[[Column], Column] | None = None
) -> Column:
    """Spans of a pattern's matches, leftmost first, whose ``group`` passes the test ``keep``.

    Splitting at the matches gives the gaps between them; lengths of gaps and matches add up to
    positions.  Positions count characters, not bytes.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.arrays_zip(whole, value, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)))

    def add(done: Column, row: Column) -> Column:
        start = done["at"] + F.length(row["2"])
        end = start + F.length(row["0"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        spans = F.concat(done["spans"], span)
        if keep:
            spans = F.when(keep(row["1"]), spans).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(rows, start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of all strings of known formats, by start and then kind."""
    return F.array_sort(
        F.concat(
            _matches(text, ASSIGN, 0, 2, lambda value: F.length(value) >= SHORTEST_VALUE),
            _matches(text, ACCESS, 1),
            _matches(text, HEX, 2),
        )
    )


def _pair(word: Column, i: Column) -> Column:
    """Number of the pair of characters at ``i`` and ``i + 1``, from 0 on."""
    first, second = (F.instr(F.lit(ALPHABET), F.substring(word, at, F.lit(1))) for at in (i, i + 1))
    return first * (len(ALPHABET) + 1) + second


def train(docs: DataFrame, text_column: str = "text") -> list[float]:
    """Log-likelihood ratio of every character pair: random strings against ordinary identifiers.

    All texts are read; equal ones count once.  Random strings are the values with known formats,
    identifiers the other words of eight characters or more.  Every pair counts half a time more than
    seen, so without such strings all ratios are 0.
    """
    text = F.col(text_column)
    values = F.concat(
        F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)),
        F.regexp_extract_all(text, F.lit(f"{ACCESS}|{HEX}"), F.lit(0)),
    )
    rest = F.regexp_replace(text, f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    words = F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_=-]{8,}"), F.lit(0))
    # Only the strings travel, not the texts around them.
    found = docs.where(text.isNotNull()).select(F.xxhash64(text).alias("h"), values.alias("1"), words.alias("0"))
    found = found.dropDuplicates(["h"])
    kinds = F.array(*[F.struct(F.lit(k).alias("random"), F.col(str(k)).alias("w")) for k in (0, 1)])
    strings = found.select(F.explode(kinds).alias("k")).select("k.random", F.explode("k.w").alias("w"))
    strings = strings.where(F.length("w") > 1).groupBy("random", "w").agg(F.count("*").alias("times"))
    places = F.sequence(F.lit(1), F.length("w") - 1)
    pairs = strings.select(
        "random", "times", F.explode(F.transform(places, lambda i: _pair(F.col("w"), i))).alias("pair")
    )
    counts = {(r[0], r[1]): r[2] for r in pairs.groupBy("random", "pair").agg(F.sum("times")).collect()}
    n = len(ALPHABET) + 1

    def following(kind: int) -> list[float]:
        """How likely the second character of each pair is after its first."""
        seen = [counts.get((kind, i), 0) + 0.5 for i in range(n * n)]
        rows = [sum(seen[i : i + n]) for i in range(0, n * n, n)]
        return [x / rows[i // n] for i, x in enumerate(seen)]

    return [math.log(a / b) for a, b in zip(following(1), following(0), strict=True)]


def find_secrets(
    docs: DataFrame, ratios: list[float], text_column: str = "text", least: float = 8.0
) -> DataFrame:
    """``docs`` with ``secrets``: spans (start, kind, end) of every whole text, by start and kind.

    ``kind`` is an index of ``KINDS``; ends are exclusive.  Random-looking strings are reported if
    their log-likelihood ratio is ``least`` or more and they touch no known secret.  A null or
    empty text has no spans.  A column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    table = F.array(*[F.lit(round(r, 2)) for r in ratios])
    known = docs.withColumn("secrets", known_secrets(text))

    def random(word: Column) -> Column:
        """Whether a word's ratio is high; every character is looked at once, however long the word."""

        def add(done: Column, character: Column) -> Column:
            code = F.instr(F.lit(ALPHABET), character)
            pair = done["before"] * (len(ALPHABET) + 1) + code
            ratio = F.when(done["before"] >= 0, done["ratio"] + table[pair]).otherwise(0.0)
            return F.struct(code.alias("before"), ratio.alias("ratio"))

        start = F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("ratio"))
        return F.aggregate(F.split(word, ""), start, add, lambda done: done["ratio"] >= least)

    def apart(span: Column) -> Column:
        return ~F.exists("secrets", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))

    more = F.filter(_matches(text, CANDIDATE, 3, keep=random), apart)
    both = F.when(text.rlike(CANDIDATE), F.array_sort(F.concat("secrets", more)))
    return known.withColumn("secrets", both.otherwise(F.col("secrets")))


def redact(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every span of ``secrets``; overlapping spans become one."""
    text = F.col(text_column)

    def add(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        fresh = F.concat(done["text"], before, F.lit(mark))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["text"]).otherwise(fresh).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = F.aggregate(
        "secrets",
        start,
        add,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return docs.withColumn(text_column, F.when(F.size("secrets") > 0, rest).otherwise(text))
