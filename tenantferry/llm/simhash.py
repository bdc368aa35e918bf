"""Near-duplicate documents by 64-bit similarity fingerprints, verified through pivot distances.

Fingerprints that differ in few bits are found in three exact steps:

1. The 64 bits are cut into ``max_bits + 3`` blocks.  Two fingerprints within ``max_bits`` agree
   on at least three whole blocks, so each is filed once per choice of three blocks, and every
   linked pair meets under some key.  Keys are long enough that strangers rarely share one.
2. In every shared key, members are linked to the smallest one: linear in the group's size, also
   for thousands of near copies.  Components of these links already hold almost all groups whole.
3. Only members of one key that are still in different components are compared with each other.

Every comparison first looks at a table of Hamming distances to reference fingerprints.  Such
distances can differ by no more than the pair's own distance, so a pair is discarded as soon as its
largest difference exceeds ``max_bits``; survivors are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantferry.llm.components import connected_components
from tenantferry.llm.texts import TextFunction, add_text_columns
from tenantferry.session import materialize

#: Reference fingerprints: the bits of 0 and of alternating runs of 32, 16, 8, 4, 2 and 1 ones.
PIVOTS = (0, *(sum(((1 << r) - 1) << s for s in range(0, 64, 2 * r)) for r in (32, 16, 8, 4, 2, 1)))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint(text: str, shingle_words: int = 4, seed: int = 42) -> int:
    """Majority bits of the hashes of all word shingles, as a signed 64-bit integer.

    Only A-Z are lower-cased and only ASCII white space separates words.  Fewer words than a
    shingle has make one shingle; no word at all gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[shingle_words - 1 :] or [len(joined)]
    h = xxhash.xxh64_intdigest
    hashes = np.array([h(joined[s:e], seed) for s, e in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def add_fingerprints(docs: DataFrame, text_column: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint`` (long); a null text counts as empty and gives 0."""

    def make() -> TextFunction:
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    return add_text_columns(docs, text_column, "fingerprint long", make)


def pivot_distances(fp: Column) -> Column:
    """Hamming distances of a fingerprint to every reference fingerprint."""
    return F.array(*[F.bit_count(fp.bitwiseXOR(F.lit(_signed(p)))) for p in PIVOTS])


def _close(x: str, y: str, max_bits: int) -> Column:
    """Pivot test, then exact test, of fingerprint columns ``x``, ``y`` with tables ``x_d``, ``y_d``."""
    gaps = [F.abs(F.col(f"{x}_d")[i] - F.col(f"{y}_d")[i]) for i in range(len(PIVOTS))]
    survives = F.greatest(*gaps) <= max_bits
    return survives & (F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= max_bits)


def _with_distances(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({f"{c}_d": pivot_distances(F.col(c)) for c in columns})


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``(node, root)`` of all fingerprints ``fp`` (distinct) that a chain of close pairs links."""
    count = max_bits + 3
    edges = [round(i * 64 / count) for i in range(count + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [_signed(a | b | c) for a, b, c in combinations(blocks, 3)]
    keys = F.array(
        *[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]
    )
    filed = fingerprints.select("fp", F.explode(keys).alias("key"))
    shared = filed.groupBy("key").agg(F.min("fp").alias("first"), F.count("*").alias("n"))
    members = materialize(
        filed.join(shared.where("n > 1").drop("n"), "key").select("key", "fp", "first")
    )
    stars = _with_distances(members.where("fp <> first").select("fp", "first").distinct(), "fp", "first")
    near = stars.where(_close("fp", "first", max_bits)).select(
        F.col("fp").alias("a"), F.col("first").alias("b")
    )
    found = connected_components(near)

    placed = members.join(found, members["fp"] == found["node"], "left").select(
        "key", "fp", F.coalesce("root", "fp").alias("root")
    )
    mixed = placed.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
    placed = materialize(placed.join(mixed.where("lo < hi").select("key"), "key"))
    sizes = placed.groupBy("key", "root").count()
    main = sizes.groupBy("key").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
    rest = placed.join(main, "key").where("root <> main").select("key", "fp", "root")
    pairs = _with_distances(rest.withColumnRenamed("root", "fp_root"), "fp").join(
        _with_distances(placed.select("key", F.col("fp").alias("other"), "root"), "other"), "key"
    )
    more = pairs.where((F.col("fp_root") != F.col("root")) & _close("fp", "other", max_bits))
    bridges = materialize(more.select(F.col("fp_root").alias("a"), F.col("root").alias("b")).distinct())
    if bridges.isEmpty():
        return found
    return connected_components(
        bridges.unionByName(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row: the smallest id that links reach.

    Equal fingerprints are one node, so copies cost one row each and are never paired.  Rows with
    a null id keep their row; their component is the smallest id among equals, or null.
    """
    prints = materialize(
        add_fingerprints(docs.select(id_column, text_column), text_column, shingle_words).select(
            F.col(id_column).alias("id"), F.col("fingerprint").alias("fp")
        )
    )
    nodes = materialize(prints.groupBy("fp").agg(F.min("id").alias("least")))
    linked = link_fingerprints(nodes.select("fp"), max_bits)
    rooted = nodes.join(linked, nodes["fp"] == linked["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(components, "fp").select(
        F.col("id").alias(id_column), F.col("fp").alias("fingerprint"), "component_id"
    )
