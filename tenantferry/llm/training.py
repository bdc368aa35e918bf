"""Labelled documents, and the logistic fit over all of them that the classifiers share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tenantferry.llm.texts import show_library
from tenantferry.session import materialize

#: Rows of label bits that are broadcast at most, some 60 MB.
MOST_CELLS = 1_000_000


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """All documents with a 0/1 ``label``, which becomes their column ``label``.

    Labels other than 0 and 1 are left out, as are documents labelled more than once in two ways.
    The labels travel to the texts as bits, 64 neighbouring ids to a row, so that texts need no shuffle.
    Only ids so scattered that this takes more than ``MOST_CELLS`` rows are joined one by one.
    """
    clear = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_other"))
        .where("label = _other")
        .select("doc_id", "label")
    )
    if not all(isinstance(t.schema["doc_id"].dataType, IntegralType) for t in (docs, labels)):
        return docs.join(clear, "doc_id")
    cell, place = F.expr("shiftright(bigint(doc_id), 6)"), F.expr("int(doc_id & 63)")
    cells = materialize(clear.groupBy(cell.alias("_cell")).agg(
        F.expr("bit_or(shiftleft(1L, int(doc_id & 63)))").alias("_known"),
        F.expr("bit_or(shiftleft(bigint(label), int(doc_id & 63)))").alias("_ones"),
    ))
    if cells.count() > MOST_CELLS:
        return docs.join(clear, "doc_id")
    found = docs.withColumn("_cell", cell).join(F.broadcast(cells), "_cell").where(F.getbit("_known", place) == 1)
    return found.select(*docs.columns, F.getbit("_ones", place).cast("int").alias("label"))


def matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """A column of arrays of ``width`` numbers, one row each."""
    return np.asarray(batch.column(column).flatten(), float).reshape(-1, width)


def fit_logistic(
    rows: DataFrame,
    read: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    width: int,
    ridge: float = 1.0,
    rounds: int = 40,
) -> np.ndarray:
    """Weights that minimise the logistic loss of ``x @ w`` against 0/1 ``y`` plus a ridge term.

    ``read`` gives x, which has ``width`` columns, and y for a batch of ``rows``.  Every round reads all
    rows, so they should be materialized.  Tasks add up gradient and curvature; only sums leave them.
    """
    show_library(rows)
    w = np.zeros(width)
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], w: np.ndarray = w) -> Iterator[pa.RecordBatch]:
            gradient, hessian = np.zeros(width), np.zeros((width, width))
            for batch in batches:
                x, y = read(batch)
                p = sigmoid(x @ w)
                gradient += x.T @ (p - y)
                hessian += (x.T * np.maximum(p * (1 - p), 1e-6)) @ x
            yield pa.RecordBatch.from_pydict({"sums": [np.vstack([gradient, hessian]).ravel().tolist()]})

        parts = [r.sums for r in rows.mapInArrow(add_up, "sums array<double>").collect()]
        sums = np.sum(parts, axis=0).reshape(width + 1, width)
        step = np.linalg.solve(sums[1:] + ridge * np.eye(width), sums[0] + ridge * w)
        w = w - step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
