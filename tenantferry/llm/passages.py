"""Repeated passages by content-defined chunks.

A gear hash rolls over the bytes of a text: every byte shifts the hash and adds a random number of
its own, so the hash depends on the last 32 bytes only.  A chunk ends where the hash is the least of
``NEAR`` neighbours.  Equal passages are therefore cut alike wherever they stand, and an insertion
changes no more than the chunks around it.

The ``SEED`` bytes before every chunk end are compared by digest across all documents.  Any passage
of ``SEED + NEAR - 1`` bytes holds such a seed whole.  A seed that stood before, in an earlier document
or further up, is extended in both directions to the exact text that the two places have in common.

A text that is equal to an earlier one as a whole is one long passage: a digest of the text finds it, and
it needs no chunks.

Longer chunks mean fewer digests to shuffle, shorter seeds more that agree by chance; the two share
the length of the shortest passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tenantferry.llm.texts import TextFunction, add_text_columns
from tenantferry.session import materialize

SEED, NEAR = 45, 76
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a text's bytes that have a whole seed before them."""
    rolled = GEAR[data]
    reach = 1
    while reach < 32:  # sums over windows of 1, 2, 4, 8, 16 and 32 bytes
        longer = rolled.copy()
        longer[reach:] += rolled[:-reach] << np.uint32(reach)
        rolled, reach = longer, 2 * reach
    rolled = rolled[SEED - 1 :]
    if len(rolled) < NEAR:
        return np.zeros(0, np.int64)
    least = rolled.astype(np.uint64) << np.uint64(32) | np.arange(len(rolled), dtype=np.uint64)
    reach = 1
    while reach < NEAR:  # minima over windows of 1, 2, 4, ... and at last NEAR hashes
        step = min(reach, NEAR - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)  # never fall from one window to the next
    return places[np.append(True, places[1:] != places[:-1])] + SEED


def seeds(text: str) -> tuple[list[int], list[int], list[int]]:
    """Of a text's seeds: their first whole character, that of the first equal seed, and digests.

    Where a short pattern repeats without a break, its first two seeds stand for all.
    """
    raw = text.encode()
    if len(raw) < SEED + NEAR - 1:
        return [], [], []
    data = np.frombuffer(raw, np.uint8)
    starts = chunk_ends(data) - SEED
    characters = np.cumsum((data & 0xC0) != 0x80)
    at = np.where(starts > 0, characters[starts - 1], 0).tolist()
    digest = xxhash.xxh64_intdigest
    digests = [digest(raw[s : s + SEED]) for s in starts.tolist()]
    kept = [i for i, d in enumerate(digests) if i < 2 or not d == digests[i - 1] == digests[i - 2]]
    first: dict[int, int] = {}
    return [at[i] for i in kept], [first.setdefault(digests[i], at[i]) for i in kept], [digests[i] for i in kept]


def _make() -> TextFunction:
    def compute(texts: list[str]) -> list:
        found = [seeds(t) for t in texts]
        offsets = np.zeros(len(found) + 1, np.int32)
        np.cumsum([len(f[0]) for f in found], out=offsets[1:])
        columns = [np.array([x for f in found for x in f[i]], t) for i, t in enumerate((np.int32, np.int32, np.uint64))]
        columns[2] = columns[2].view(np.int64)
        lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(c)) for c in columns]
        return [[len(t) for t in texts], *lists]

    return compute


def _equal(a: str, i: int, b: str, j: int) -> int:
    """Number of equal characters from ``a[i]`` and ``b[j]`` on."""
    most, n, step = min(len(a) - i, len(b) - j), 0, 64
    while step and n < most:
        step = min(step, most - n)
        if a[i + n : i + n + step] == b[j + n : j + n + step]:
            n, step = n + step, 2 * step
        else:
            step //= 2
            most = min(most, n + 2 * step + 1)
    return n


def common_passages(text: str, other: str, places: list[tuple[int, int]], least: int) -> list[tuple[int, int]]:
    """``(start, end)`` in ``text`` of what it has in common with ``other`` around equal ``places``."""
    found: list[tuple[int, int]] = []
    back, other_back = text[::-1], other[::-1]
    done = 0
    for at, there in sorted(places):
        if at < done or max(at - len(text), there - len(other)) >= 0:
            continue  # inside the passage before, or a place in another text with the same id
        start = at - _equal(back, len(text) - at, other_back, len(other) - there)
        end = at + _equal(text, at, other, there)
        if end - start >= least:
            found.append((start, end))
            done = end
    return found


def _whole_copies(texts: DataFrame) -> DataFrame:
    """``(doc_id, h, n_chars, first_doc_id)`` of texts equal to that of a smaller id; ``h`` hashes the text."""
    digest = [F.xxhash64("text").alias("h"), F.xxhash64(F.lit(1), "text").alias("i")]
    whole = texts.select("doc_id", F.length("text").alias("n_chars"), *digest)
    # Grouped by one column more than the join needs, so that Spark can split a text with many copies.
    firsts = whole.groupBy("h", "i", (F.col("h") % 2).alias("odd")).agg(F.min("doc_id").alias("first_doc_id"))
    found = whole.join(firsts.drop("odd"), ["h", "i"]).where("first_doc_id < doc_id")
    return found.select("doc_id", "h", "n_chars", "first_doc_id").distinct()


def repeated_passages(docs: DataFrame, least: int = SEED + NEAR - 1) -> DataFrame:
    """``(doc_id, start, end, first_doc_id)``: passages that stood before.

    Positions count characters, ends are exclusive.  A passage is the longest text around a seed that
    also stands where the seed occurs first, by ``doc_id`` and position: in the document
    ``first_doc_id``, which can be the same one.  It has at least ``least`` characters.  Passages with
    different first documents can overlap.  A text equal to that of a smaller id is one passage.  Rows with a null id, and null or empty texts give nothing.
    Of rows that share an id, every one is compared; their passages come out under that id.
    """
    texts = docs.where("doc_id is not null and text <> ''").select("doc_id", "text")
    copies = materialize(_whole_copies(texts))
    # The key of this join is the id alone, so that its shuffle of the texts serves the joins below too.
    same = F.expr("t.doc_id = c.doc_id and (xxhash64(t.text) ^ c.h) = 0")
    texts = texts.alias("t").join(copies.alias("c"), same, "left_anti").select("doc_id", "text")
    # Chunked anew for each of the two uses: seeds take about as much room as the texts.
    added = "n_chars int, places array<int>, firsts array<int>, digests array<long>"
    cut = add_text_columns(texts, "text", added, _make, keep_text=False)
    pieces = cut.select("doc_id", "n_chars", F.explode(F.arrays_zip("places", "firsts", "digests")).alias("s")).select(
        "doc_id",
        "n_chars",
        F.col("s.places").alias("at"),
        F.col("s.firsts").alias("own"),
        F.col("s.digests").alias("digest"),
    )
    # Grouped by one column more than the join below needs, so that Spark shuffles the few repeated
    # digests once more and can split a digest that a large part of all documents has.
    several = (
        pieces.groupBy("digest", (F.col("digest") % 2).alias("odd"))
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.min_by("own", "doc_id").alias("there"),
            F.count(F.lit(1)).alias("n"),
        )
        .where("n > 1")
        .drop("n", "odd")
    )
    again = pieces.drop("own").join(several, "digest").where("first_doc_id < doc_id or there < at")
    shift = F.col("there") - F.col("at")
    pairs = again.groupBy("doc_id", "first_doc_id").agg(
        F.collect_list(F.struct("at", "there")).alias("places"),
        F.greatest(F.min(shift), F.lit(0)).alias("skipped"),
        (F.max(shift) + F.max("n_chars")).alias("last"),
    )
    # Both joins read the same columns of the same table, so one shuffle of the texts serves both.
    # What two places have in common ends where the later text does, so no more than that travels of the first:
    # a short quotation never copies a whole book.
    first, later = texts.alias("first"), texts.alias("later")
    part = F.substring("first.text", F.col("skipped") + 1, F.col("last") - F.col("skipped"))
    both = (
        pairs.withColumnRenamed("doc_id", "later_doc_id")
        .join(first, F.col("first_doc_id") == F.col("first.doc_id"))
        .select("later_doc_id", "first_doc_id", "places", "skipped", part.alias("other"))
        .join(later, F.col("later_doc_id") == F.col("later.doc_id"))
        .select("doc_id", "first_doc_id", "places", "skipped", "other", "text")
    )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends = [], [], []
            columns = [batch.column(n) for n in ("text", "other", "places", "skipped")]
            for row, (text, other, places, skipped) in enumerate(zip(*columns, strict=True)):
                pairs = [(p["at"], p["there"] - skipped.as_py()) for p in places.as_py()]
                for start, end in common_passages(text.as_py(), other.as_py(), pairs, least):
                    rows.append(row)
                    starts.append(start)
                    ends.append(end)
            ids = [batch.column(n).take(pa.array(rows, pa.int64())) for n in ("doc_id", "first_doc_id")]
            yield pa.RecordBatch.from_arrays(
                [ids[0], pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), ids[1]],
                names=["doc_id", "start", "end", "first_doc_id"],
            )

    kind = texts.schema["doc_id"].dataType
    whole = StructType(
        [
            StructField("doc_id", kind),
            StructField("start", IntegerType()),
            StructField("end", IntegerType()),
            StructField("first_doc_id", kind),
        ]
    )
    found = both.mapInArrow(extend, whole).distinct()
    long_enough = copies.where(F.col("n_chars") >= least)
    return found.unionByName(
        long_enough.select("doc_id", F.lit(0).alias("start"), F.col("n_chars").alias("end"), "first_doc_id")
    )
