"""Ranked lexical search with whole-number scores, computed once per class of like documents.

A document's score for an item depends only on how often the items' words occur in it and on how
long it is.  So documents are reduced to those counts, and documents with equal counts and an equal
length term form a class.  Each class is scored once, and its documents get the score in the order
of their ids.  A search for the best ``k`` documents needs no more than ``k`` of a class.

Items are taken in blocks of bounded text, and every block is compared with all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tenantferry.llm.texts import TextFunction, add_text_columns, show_library
from tenantferry.session import materialize

#: Characters of items in a block, on average.
BLOCK = 1_000_000
#: How strongly long documents are held back, in percent, and how fast repeated words saturate.
LENGTH_SHARE, SATURATION = 90, 8
#: Scores that a task computes at a time.
CELLS = 2_000_000

#: Every byte that is no letter, no digit and no part of a longer character becomes a space.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


def words(text: bytes, piece: int = 1_000_000) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, A to Z in lower case, as lists from pieces of the text."""
    text, start = text.translate(_WORD_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + piece)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_words(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``n_words``, and the numbers of the ``known`` words in its text and their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def make() -> TextFunction:
        number = shared.value.get

        def compute(texts: list[bytes]) -> list:
            sizes, terms, counts = [], [], []
            for text in texts:
                found: Counter = Counter()
                for part in words(text):
                    found.update(map(number, part))
                sizes.append(found.total())
                found.pop(None, None)
                terms.append(sorted(found))
                counts.append([found[t] for t in terms[-1]])
            return [sizes, terms, counts]

        return compute

    whole = docs.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
    return add_text_columns(
        whole, "text", "n_words long, terms array<int>, counts array<int>", make, keep_text=False
    )


def _best(item: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Which candidates are among the ``k`` best of their item; equal scores by smallest first id."""
    order = np.lexsort((first, -score, item))
    ordered = item[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < k]


def score_classes(classes: DataFrame, weights: np.ndarray, items: list[list[int]], k: int) -> DataFrame:
    """``(item, score, members)``: per task, the ``k`` best classes of every item.

    ``classes`` has ``length_term``, ``terms``, ``counts`` and ``members`` (ascending ids).  ``items``
    lists the numbers of every item's words, ``weights`` the weight of each number.
    """
    show_library(classes)
    holders: list[list[int]] = [[] for _ in weights]
    for i, terms in enumerate(items):
        for t in terms:
            holders[t].append(i)
    sizes = np.array([len(h) for h in holders], np.int64)
    flat = np.array([i for h in holders for i in h], np.int64)
    shared = classes.sparkSession.sparkContext.broadcast((weights, sizes, flat, len(items)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, sizes, flat, n_items = shared.value
        starts = np.cumsum(sizes) - sizes
        item, score, first = (np.zeros(0, np.int64) for _ in range(3))
        members = np.zeros(0, object)
        least = np.ones(n_items, np.int64)  # the score from which a class can still be among the best
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            lengths = np.diff(terms.offsets.to_numpy())
            t = terms.flatten().to_numpy()
            tf = counts.flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(batch)), lengths)
            m = batch.column("length_term").to_numpy()[row]
            value = weights[t] * (1_000_000_000 * tf // (1000 * tf + SATURATION * m))
            lists = np.array([*batch.column("members").to_pylist(), None], object)[:-1]
            firsts = np.array([m[0] for m in lists], np.int64)
            work = np.cumsum(np.bincount(row, sizes[t], len(batch)) + n_items)
            ends = np.r_[0, np.cumsum(lengths)]
            low = 0
            while low < len(batch):
                done = work[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(work, done + CELLS, "right")))
                part = slice(ends[low], ends[high])
                reps = sizes[t[part]]
                within = np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps)
                cell = np.repeat(row[part] - low, reps) * n_items + flat[np.repeat(starts[t[part]], reps) + within]
                # Sums of whole numbers below 2^53 are exact in any order.
                sums = np.bincount(cell, np.repeat(value[part], reps), (high - low) * n_items)
                sums = sums.astype(np.int64).reshape(-1, n_items)
                r, i = np.nonzero(sums >= least)
                item, score = np.r_[item, i], np.r_[score, sums[r, i]]
                first, members = np.r_[first, firsts[low + r]], np.r_[members, lists[low + r]]
                chosen = _best(item, score, first, k)
                item, score, first, members = item[chosen], score[chosen], first[chosen], members[chosen]
                full = np.bincount(item, minlength=n_items) == k
                lowest = np.full(n_items, np.iinfo(np.int64).max)
                np.minimum.at(lowest, item, score)
                least[full] = lowest[full]
                low = high
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(score), pa.array(members.tolist(), pa.list_(pa.int64()))],
            names=["item", "score", "members"],
        )

    return classes.mapInArrow(run, "item int, score long, members array<long>")


def _rank_block(docs: DataFrame, block: list, kind: StructField, k: int) -> DataFrame:
    known: dict[bytes, int] = {}
    items = [
        sorted({known.setdefault(w, len(known)) for part in words((text or "").encode()) for w in part})
        for _, text in block
    ]
    bags = materialize(count_words(docs, known).where("n_words > 0"))
    n, total = bags.agg(F.count("*"), F.sum("n_words")).first()
    weights = np.zeros(len(known), np.int64)
    for term, df in bags.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))

    length_term = F.expr(
        f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * cast(n_words as decimal(20)) * {n}) div {total or 1}"
    )
    bag = ["length_term", "terms", "counts"]
    classes = bags.where("size(terms) > 0 and doc_id is not null").select(
        F.col("doc_id").cast("long"), length_term.cast("long").alias("length_term"), "terms", "counts"
    ).withColumn("hash", F.xxhash64(*bag))
    # The hash finds a class and the columns behind it verify it.
    alike = Window.partitionBy("hash", *bag).orderBy("doc_id")
    few = classes.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k)
    classes = few.groupBy("hash", *bag).agg(F.array_sort(F.collect_list("doc_id")).alias("members"))

    found = score_classes(classes, weights, items, k).select("item", "score", F.explode("members").alias("doc_id"))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(
        [(i, item_id) for i, (item_id, _) in enumerate(block)],
        StructType.fromDDL("item int").add("item_id", kind.dataType),
    )
    return found.join(names, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that score highest for every item.

    A word's weight falls with the number of documents that hold it, and its share of the score
    grows with its occurrences and falls with the document's length.  All documents with words count
    towards the statistics.  Scores are above 0; equal ones go by ascending ``doc_id``, a whole number.
    Documents without id are never ranked.  Every row of ``items`` is ranked on its own, also if ids
    repeat; a null or empty text finds nothing.
    """
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK)
    rows = items.select("item_id", "text").withColumn("block", F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))))
    kind, docs = items.schema["item_id"], docs.select("doc_id", "text")
    found = None
    for block in range(max(1, blocks)):
        part = rows.where(F.col("block") == block).select("item_id", "text").collect()
        ranked = _rank_block(docs, part, kind, k)
        found = ranked if found is None else found.unionByName(ranked)
    return found
