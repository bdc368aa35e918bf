"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by their number of occurrences.  Each of ``SAMPLES`` draws
picks one word and a rounded weight such that two documents pick the same with a probability equal
to their generalised Jaccard similarity: the sum of smaller weights over the sum of larger ones.

For word w and draw k, r and c follow a Gamma(2, 1) distribution and b is uniform, all taken from the bits of
a hash of (w, k).  With t = floor(ln(weight) / r + b), the word with the least
ln(c) - r * (t - b + 1) is drawn, and (w, t) identifies it.

A draw is packed into one long, its order above and its identity below, so that all draws of all
documents are plain minima: one aggregation in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 48
_DIGITS = 4  # hexadecimal digits of a draw in the fingerprint


def _draws(term: Column, log_weights: dict[str, Column]) -> list[Column]:
    """For every draw and every weight column, the least packed draw over a group's words."""
    out = []
    for k in range(SAMPLES):
        h = F.xxhash64(term, F.lit(k))
        u = [
            (F.shiftrightunsigned(h, 12 * i).bitwiseAND(F.lit(4095)) + 0.5) / 4096.0 for i in range(4)
        ]
        r = -F.log(u[0] * u[1])  # the sum of two exponential values is Gamma(2, 1)
        c = F.log(-F.log(u[2] * u[3]))
        b = F.shiftrightunsigned(h, 48) / 65536.0
        for name, weight in log_weights.items():
            t = F.floor(weight / r + b)
            order = ((c - r * (t - b + 1.0) + 512.0) * float(1 << 21)).cast("long")
            identity = h.bitwiseXOR(t * F.lit(0x9E3779B1)).bitwiseAND(F.lit(0xFFFFFFFF))
            packed = F.shiftleft(order, 32).bitwiseOR(identity)
            out.append(F.min(packed).alias(f"{name}{k}"))  # null, and so no draw, without a weight
    return out


def _printed(name: str) -> Column:
    """All draws as hexadecimal digits; a document without words gives the empty text."""
    mask = (1 << 4 * _DIGITS) - 1
    digits = [
        F.lower(F.lpad(F.hex(F.col(f"{name}{k}").bitwiseAND(F.lit(mask))), _DIGITS, "0"))
        for k in range(SAMPLES)
    ]
    return F.coalesce(F.concat(*digits), F.lit(""))


def likeness(x: Column, y: Column) -> Column:
    """Share of equal draws of two fingerprints: an estimate of the similarity, 0 to 1.

    Two documents without words are alike; one without words is unlike any other.
    """
    equal = [
        (F.substring(x, at, _DIGITS) == F.substring(y, at, _DIGITS)).cast("int")
        for at in range(1, SAMPLES * _DIGITS, _DIGITS)
    ]
    total = equal[0]
    for e in equal[1:]:
        total = total + e
    return F.when(x == y, 1.0).when((x == "") | (y == ""), 0.0).otherwise(total / float(SAMPLES))


def fingerprint_parts(
    rows: DataFrame, id_column: str, shared: Column, own: dict[str, Column]
) -> DataFrame:
    """``id`` and one fingerprint column per entry of ``own``, for texts with a common beginning.

    Each text is ``shared`` followed by its part in ``own``; the common words are read once.  Words
    are what lies between spaces, in lower case.  Rows that share an id count as parts of one
    document.  Partition ``rows`` by id to save the shuffle of words.
    """
    names = list(own)
    everywhere = (1 << len(names)) - 1
    lists = [(shared, everywhere), *((part, 1 << i) for i, part in enumerate(own.values()))]
    words = [F.struct(F.split(t, " ").alias("words"), F.lit(to).alias("to")) for t, to in lists]
    seen = rows.select(id_column, F.explode(F.array(*words)).alias("p"))
    seen = seen.select(id_column, "p.to", F.explode("p.words").alias("w"))
    seen = seen.where("w <> ''").select(id_column, "to", F.xxhash64(F.lower("w")).alias("w"))
    counts = seen.groupBy(id_column, "w").agg(
        *[F.sum(F.col("to").bitwiseAND(F.lit(1 << i))).alias(n) for i, n in enumerate(names)]
    )
    logs = counts.select(
        id_column,
        "w",
        *[F.when(F.col(n) > 0, F.log(F.col(n) / (1 << i))).alias(n) for i, n in enumerate(names)],
    )
    drawn = logs.groupBy(id_column).agg(*_draws(F.col("w"), {n: F.col(n) for n in names}))
    return drawn.select(id_column, *[_printed(n).alias(n) for n in names])
