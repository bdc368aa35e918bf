"""Text quality as a ranking: scores learned from pairs of a better and a worse document.

A Bradley-Terry model says how likely document a is preferred to b: sigmoid(s(a) - s(b)), with s
linear in features of the text.  Pairs join a document labelled good with one labelled bad, every
labelled document is in some, and the logistic loss on their feature differences gives the weights.  The cut between good and bad is the
quantile of the training scores that equals the share of bad documents; around it, scores are
mapped to 0..1 so that the cut lies at ``CUT``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.llm.texts import TextFunction, add_text_columns
from tenantferry.llm.training import fit_logistic, labelled, matrix, sigmoid
from tenantferry.operators.ids import assign_ids
from tenantferry.session import materialize

CUT = 0.3
#: Pairs that each document of the more frequent label is in.
PAIRS = 3
#: Weight of the ridge term for each pair, so that it counts the same for few and many documents.
RIDGE = 5 / 60_000
_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)
_SYMBOLS = [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,'\"-"]


def features(text: str) -> list[float]:
    """Signals of junk in a whole text; an empty text has all of them at rest."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * 15
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = int(raw.sum())
    upper, lower = int(raw[_UPPER].sum()), int(raw[_LOWER].sum())
    symbols, distinct = int(raw[_SYMBOLS].sum()), len(set(words))
    pairs = len(set(zip(words, words[1:], strict=False)))
    again = sum(map(str.__eq__, words, words[1:]))
    lines = text.split("\n")
    top = Counter(words).most_common(1)[0][1]
    return [
        np.log1p(n),
        size / n,
        upper / (upper + lower + 1),
        float(upper > lower),
        symbols / size,
        min(1.0, symbols / n),
        min(1.0, raw[124] / n),
        min(1.0, raw[33] / n),
        int(raw[_DIGIT].sum()) / size,
        distinct / n,
        distinct / n**0.75,
        1 - pairs / max(1, n - 1),
        again / n,
        1 - len(set(lines)) / len(lines),
        top / n,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Everything that scoring needs: how to scale features, their weights, and the cut."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float

    def inputs(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        return np.hstack([z, z * z])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.inputs(x) @ self.weights

    def scores(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        x = self.raw(np.array([features(t) for t in texts]))
        return sigmoid(self.slope * (x - self.cut) + np.log(CUT / (1 - CUT)))


def preferences(data: DataFrame, good: int, bad: int) -> DataFrame:
    """Pairs of the features ``better`` and ``worse`` from ``data`` with its numbers of good and bad rows.

    Rows of either label are numbered in the order of a hash.  Those of the more frequent label meet
    ``PAIRS`` of the others each, evenly dealt, so every row is in a pair.
    """

    def numbered(label: int, x: str) -> DataFrame:
        rows = data.where(F.col("label") == label).select(F.xxhash64("doc_id").alias("h"), "doc_id", "x")
        return assign_ids(rows, ["h", "doc_id", "x"], F.lit(0), "place").select("place", F.col("x").alias(x))

    better, worse = numbered(1, "better"), numbered(0, "worse")
    many, few, size = (better, worse, bad) if good > bad else (worse, better, good)
    partners = [(F.col("place") + i * size // PAIRS) % size + 1 for i in range(PAIRS)]
    many = many.withColumn("place", F.explode(F.array(*partners)))
    return many.join(few, "place").select("better", "worse")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Learn from all labelled documents.

    Features are computed once (15 numbers a document) and stay on the executors.  With no row of one
    of the two labels there is nothing to prefer, and every text scores alike.
    """
    width = len(features(""))

    def make() -> TextFunction:
        return lambda texts: [[features(t) for t in texts]]

    known = labelled(docs.select("doc_id", "text"), labels, label)
    data = materialize(add_text_columns(known, "text", "x array<double>", make, keep_text=False))
    columns = [F.col("x")[i] for i in range(width)]
    total, good, *moments = data.agg(
        F.count("*"), F.sum("label"), *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]
    ).first()
    if not total or good in (0, total):
        certain = 10.0 if good else 0.0
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width), -certain, 1.0)
    centre, scale = np.array(moments).reshape(2, width)
    model = QualityModel(centre, scale + 1e-9, np.zeros(2 * width), 0.0, 1.0)

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        better, worse = (model.inputs(matrix(batch, c, width)) for c in ("better", "worse"))
        return better - worse, np.ones(len(better))

    pairs = materialize(preferences(data, good, total - good))
    ridge = RIDGE * PAIRS * max(good, total - good)
    trained = replace(model, weights=fit_logistic(pairs, read, 2 * width, ridge))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"s": trained.raw(matrix(batch, "x", width))})

    # As many documents lie below the cut as are bad: it stands between two neighbours in order.
    bad = total - good
    ranked = assign_ids(data.select("x").mapInArrow(rate, "s double"), ["s"], F.lit(0), "place")
    below, above = (r.s for r in ranked.where(F.col("place").isin(bad, bad + 1)).orderBy("place").collect())
    return replace(trained, cut=float(below + (above - below) * good / total))


def score(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better) of every whole text; null is empty."""

    def make() -> TextFunction:
        return lambda texts: [model.scores(texts).tolist()]

    return add_text_columns(docs, text_column, "quality_score double", make)
