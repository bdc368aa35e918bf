"""Exact copies of texts, found through a minimal perfect hash over the digests of earlier texts.

The history is a table of distinct digests, each with the id of the row that stays and the number
of copies so far.  ``build_index`` cuts it into parts of bounded size and gives every part a minimal
perfect hash: ``n`` digests map to the slots 0 to n - 1 without collisions, and a slot holds the full
digest and its row of the history.  The hash also maps unknown digests to some slot, so a lookup
counts only when all bytes of the digest agree.

Arriving texts are grouped by digest before they travel, so a text repeated a million times costs a
row per map task.  ``merge`` looks them up: known ones join their group, the others form new groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenantferry.llm.texts import show_library
from tenantferry.session import materialize

#: Digests in one part of the index, on average; bounds what a task holds.
PART = 50_000
#: A digest with more than this share of all rows is joined by broadcast: fewer than 1 / share digests.
FREQUENT = 0.001

_LEVEL, _SPREAD, _HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of the hash puts every digest (as four 64-bit words) among ``size`` places."""
    mixed = np.full(len(words), level + 1, np.uint64) * _LEVEL
    for column in words.T:
        mixed = (mixed ^ column) * _SPREAD
        mixed ^= mixed >> _HALF
    return (mixed % np.uint64(size)).astype(np.int64)


def build_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray]:
    """A minimal perfect hash of distinct digests (rows of 32 bytes): level sizes and a bit array.

    A level has two places per digest.  Digests alone on their place settle there, which sets the
    place's bit; the others go to the next level.  A digest's slot is the number of set bits before
    its own.
    """
    words, sizes, levels = digests.view(np.uint64), [], []
    while len(words):
        size = 2 * len(words)
        places = _places(words, len(sizes), size)
        alone = np.bincount(places, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        words = words[~alone[places]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def find_slots(sizes: list[int], bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The slot of every digest; unknown digests get any slot, or -1."""
    words, slots = digests.view(np.uint64), np.full(len(digests), -1)
    before, start, left = np.cumsum(bits) - 1, 0, np.arange(len(digests))
    for level, size in enumerate(sizes):
        places = start + _places(words[left], level, size)
        settled = bits[places]
        slots[left[settled]] = before[places[settled]]
        left = left[~settled]
        start += size
    return slots


def _bytes(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint8).reshape(-1, 32)


def group_digests(digests: DataFrame) -> DataFrame:
    """``(digest, keep_id, copies)`` from ``(doc_id, digest)``: the largest id stays, nulls last."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), parts).cast("int").alias("part")


def build_index(history: DataFrame) -> DataFrame:
    """The index of a history ``(digest, keep_id, copies)``: one row per part, fit for Parquet."""
    show_library(history)
    parts = max(1, -(-history.count() // PART))
    ids = history.schema["keep_id"].dataType.simpleString()
    columns = (
        "part int, parts int, level_sizes array<long>, bits binary, digests binary, "
        f"keep_ids array<{ids}>, copies array<long>"
    )
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def build(rows: pa.Table) -> pa.Table:
        digests = _bytes(rows["digest"])
        sizes, bits = build_hash(digests)
        order = np.argsort(find_slots(sizes, bits, digests))
        slots = rows.take(pa.array(order))
        values = [
            rows["part"][0].as_py(), parts, sizes, np.packbits(bits).tobytes(), digests[order].tobytes(),
            slots["keep_id"].to_pylist(), slots["copies"].to_pylist(),
        ]
        return pa.table([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema)

    return history.select("*", _part(F.lit(parts))).groupBy("part").applyInArrow(build, columns)


def merge(index: DataFrame, arrived: DataFrame) -> DataFrame:
    """The history after more texts ``(digest, keep_id, copies)`` arrived, in the same columns.

    ``index`` comes from ``build_index``.  Of a known text the larger id stays.
    """
    show_library(arrived)
    parts = index.agg(F.coalesce(F.max("parts"), F.lit(1))).scalar()
    schema = to_arrow_schema(arrived.schema)

    def look_up(indexed: pa.Table, new: pa.Table) -> pa.Table:
        new = new.select(schema.names)
        if not indexed.num_rows:
            return new.cast(schema)
        part = {n: indexed[n][0] for n in indexed.column_names}
        known = np.frombuffer(part["digests"].as_py(), np.uint8).reshape(-1, 32)
        sizes = part["level_sizes"].as_py()
        bits = np.unpackbits(np.frombuffer(part["bits"].as_py(), np.uint8))[: sum(sizes)].astype(bool)
        digests = _bytes(new["digest"])
        slots = find_slots(sizes, bits, digests)
        member = (slots >= 0) & (known[slots] == digests).all(axis=1)
        arrival = np.full(len(known), -1)
        arrival[slots[member]] = np.flatnonzero(member)
        more = new.take(pa.array(arrival, mask=arrival < 0))
        history = pa.table({
            "digest": [d.tobytes() for d in known],
            "keep_id": pc.max_element_wise(part["keep_ids"].values, more["keep_id"].combine_chunks()),
            "copies": pc.add(part["copies"].values, pc.fill_null(more["copies"], 0).combine_chunks()),
        })
        return pa.concat_tables([history.cast(schema), new.filter(pa.array(~member)).cast(schema)])

    dealt = arrived.select("digest", "keep_id", "copies", _part(parts)).groupBy("part")
    return index.groupBy("part").cogroup(dealt).applyInArrow(look_up, arrived.schema)


def find_copies(docs: DataFrame, is_history: Column) -> DataFrame:
    """``(doc_id, keep_id, copies, digest)`` for every row of ``docs``.

    Rows that are ``is_history`` (a condition on ``doc_id``) are indexed; all others arrive and are
    looked up.  The split decides the work, not the result.  ``keep_id`` is the largest ``doc_id``
    that has the row's text, ``copies`` the number of rows that have it.  A null text is the empty
    text.  A null id is smaller than any other.  Rows with the same id and text all name that id.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    # The split is stored with the digests, so a condition that varies between jobs does no harm.
    digests = materialize(docs.select(
        "doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.coalesce(is_history, F.lit(True)).alias("old")
    ))
    index = materialize(build_index(group_digests(digests.where("old"))))
    groups = materialize(merge(index, group_digests(digests.where("not old"))))

    # Frequent digests would overload the task that joins them; there are few, so they are broadcast.
    many = F.lit(FREQUENT) * digests.count()
    frequent = groups.where(F.col("copies") > many)
    found = digests.join(F.broadcast(frequent), "digest", "left")
    rest = found.where("copies is null").select("doc_id", "digest")
    columns = ["doc_id", "keep_id", "copies", "digest"]
    rare = rest.join(groups.where(F.col("copies") <= many), "digest")
    return found.where("copies is not null").select(*columns).unionByName(rare.select(*columns))
