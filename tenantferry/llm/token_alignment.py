"""Where the tokens of two vocabularies end together, and which of their tokens belong together.

A text is encoded with a byte-level vocabulary (A) and with a SentencePiece vocabulary (B).  Both
cover the same bytes, so their tokens are lists of byte ends.  The ends that both lists have cut the
tokens into groups, the smallest runs that cover the same bytes.  They are found by galloping: for
every end of the shorter list, doubling steps and then a binary search find its place in the longer.

The last two tokens of a group form a link.  Counted over a corpus, links tell which A token stands
for a B token most often.  One token of a link always ends with the other's bytes, so the number of
different links is bounded by the vocabularies (some hundred thousand), however large the corpus.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.llm.texts import TextFunction, add_text_columns, show_library
from tenantferry.session import new_work_dir

#: Characters encoded at a time; longer texts are cut between words.
PIECE = 100_000
#: A single space between visible characters.  In both vocabularies a token starts there.
_BETWEEN_WORDS = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")
#: White space that is too long for the pattern matcher of the faster library.
_LONG_SPACE = re.compile(r"\s{10000}")
#: How byte-level vocabularies split texts into words before they merge bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[str, int]:
    """The character that stands for every byte in a byte-level vocabulary, with its byte.

    Visible Latin-1 characters stand for themselves, the others are numbered from U+0100 on.
    """
    visible = {b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabularies:
    """The contents of both vocabulary files, which executors get by broadcast."""

    byte_level: str
    pieces: bytes

    @staticmethod
    def load(byte_level_file: str, piece_file: str) -> Vocabularies:
        with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
            return Vocabularies(a.read(), b.read())


class Aligner:
    """Encodes texts both ways and aligns the tokens."""

    def __init__(self, vocabularies: Vocabularies):
        import sentencepiece
        import tiktoken
        import tokenizers

        self.a = tokenizers.Tokenizer.from_str(vocabularies.byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
        byte_of = byte_characters()
        special = {t["id"] for t in json.loads(vocabularies.byte_level).get("added_tokens", [])}
        self.bytes_a = [
            b"" if i in special else bytes(map(byte_of.__getitem__, self.a.id_to_token(i)))
            for i in range(self.a.get_vocab_size())
        ]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        if any(re.search(rb"[^ ] ", t) for t in self.bytes_b):
            raise ValueError("the model has pieces that continue past a space")
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        # Every id as text, with what can follow it: a token of its own kind, a bar or another group.
        self.n_names = max(len(self.bytes_a), len(self.bytes_b))
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n_names)], object)
        # Merges are numbered in the order in which they apply, so ids serve as ranks.
        ranks = {t: i for i, t in enumerate(self.bytes_a) if t}
        self.fast_a = tiktoken.Encoding("byte_level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a space and the text in both vocabularies; none if either does not give it back."""
        ids_a, ids_b, start = [], [], 0
        while start < len(text):
            cut = _BETWEEN_WORDS.search(text, start + PIECE)
            end = cut.start() if cut else len(text)
            part = text[start:end]
            if len(part) >= 10_000 and _LONG_SPACE.search(part):
                ids_a += self.a.encode(" " + part, add_special_tokens=False).ids
            else:
                ids_a += self.fast_a.encode_ordinary(" " + part)
            ids_b += self.b.encode(part)
            start = end + 1
        # Byte-level tokens always give the text back; pieces do not if it holds their mark for spaces.
        same = b"".join(map(self.bytes_b.__getitem__, ids_b)) == b" " + text.encode()
        return (ids_a, ids_b) if text and same else ([], [])

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids in both vocabularies, and behind how many tokens of each the groups end."""
        ids_a, ids_b = (np.array(ids, np.int64) for ids in self.encode(text))
        ends_a = self.sizes_a[ids_a].cumsum().tolist()
        ends_b = self.sizes_b[ids_b].cumsum().tolist()
        if len(ends_a) <= len(ends_b):
            cuts_a, cuts_b = common_ends(ends_a, ends_b)
        else:
            cuts_b, cuts_a = common_ends(ends_b, ends_a)
        return ids_a, ids_b, np.array(cuts_a, np.int64), np.array(cuts_b, np.int64)

    def describe(self, ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        """The groups as text: A ids, a bar and B ids, with a semicolon between groups."""
        sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        # An A token stands behind the B tokens of earlier groups, a B token behind its own group's A tokens too.
        at_a = np.arange(len(ids_a)) + np.repeat(cuts_b - sizes_b, sizes_a)
        at_b = np.arange(len(ids_b)) + np.repeat(cuts_a, sizes_b)
        tokens = np.empty(len(ids_a) + len(ids_b), np.int64)
        tokens[at_a], tokens[at_b] = ids_a, ids_b
        tokens[at_a[cuts_a - 1]] += self.n_names
        tokens[at_b[cuts_b - 1]] += 2 * self.n_names
        return "".join(self.names[tokens].tolist())[:-1]


def common_ends(short: list[int], long: list[int]) -> tuple[list[int], list[int]]:
    """How many items of two ascending lists stand before and at each value that both have."""
    in_short, in_long, low, size = [], [], 0, len(long)
    for i, end in enumerate(short, 1):
        if low == size:
            break
        if long[low] < end:
            high, step = low, 1
            while high < size and long[high] < end:
                low = high + 1
                high += step
                step *= 2
            low = bisect_left(long, end, low, min(high, size))
            if low == size:
                break
        if long[low] == end:
            low += 1
            in_short.append(i)
            in_long.append(low)
    return in_short, in_long


#: One aligner per pair of vocabularies in each worker, so that tasks share it.
_aligners: dict[int, Aligner] = {}


def align_texts(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """``docs`` without ``text``, with its tokens' groups and links.

    Added are ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (see ``Aligner.describe``), and
    ``links`` with ``times``: every different pair of tokens that ends a group, and how often it does.
    A link is the number ``a * size of B + b``.  Null and empty texts have no tokens, nor have texts
    that a vocabulary does not give back byte by byte.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def make() -> TextFunction:
        key = hash(shared.value)
        aligner = _aligners.get(key) or _aligners.setdefault(key, Aligner(shared.value))
        size_b = len(aligner.bytes_b)

        def compute(texts: list[str]) -> list:
            rows = []
            for text in texts:
                ids_a, ids_b, cuts_a, cuts_b = aligner.align(text)
                links = ids_a[cuts_a - 1] * size_b + ids_b[cuts_b - 1]
                groups = aligner.describe(ids_a, ids_b, cuts_a, cuts_b)
                rows.append((len(ids_a), len(ids_b), len(cuts_a), groups, *np.unique(links, return_counts=True)))
            *plain, links, times = zip(*rows, strict=True) if rows else [[]] * 6
            offsets = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*v, []]).astype(np.int64), kind))
                for v, kind in ((links, pa.int64()), (times, pa.int32()))
            ]
            return [*map(list, plain), *lists]

        return compute

    added = "n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>"
    return add_text_columns(docs, "text", added, make, keep_text=False)


def count_links(aligned: DataFrame) -> DataFrame:
    """``(link, count)``: how often every link occurs in all texts together."""
    pairs = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("p"))
    return pairs.groupBy(F.col("p.links").alias("link")).agg(F.sum("p.times").alias("count"))


def add_link_counts(aligned: DataFrame, counts: DataFrame, size_b: int) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` instead of ``links`` and ``times``.

    ``count_sum`` adds up the corpus counts of a row's links.  ``n_best`` is the number of those that
    no other link of their B token exceeds.
    """
    show_library(aligned)
    table = counts.orderBy("link").toArrow()
    links, count = (table[c].to_numpy() for c in ("link", "count"))
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, links % size_b, count)
    shared = aligned.sparkSession.sparkContext.broadcast((links, count, count == highest[links % size_b]))
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "times", "n_best", "count_sum")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, count, best = shared.value
        for batch in batches:
            column, times = batch.column("links"), batch.column("times").flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), np.diff(column.offsets.to_numpy()))
            at = np.searchsorted(links, column.flatten().to_numpy())
            sums = [np.bincount(row, v, len(batch)).astype(np.int64) for v in (times * best[at], times * count[at])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *map(pa.array, sums)],
                names=[*(f.name for f in kept), "n_best", "count_sum"],
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.mapInArrow(run, f"{columns}, n_best long, count_sum long")


def align_corpus(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Per text: tokens and groups in both vocabularies, and how usual its links are in the corpus.

    Returns ``docs`` without ``text``, with ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` (of the
    groups' description; empty without tokens), ``n_links``, ``n_best`` and ``count_sum``.
    """
    import sentencepiece

    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    aligned = align_texts(docs, vocabularies).withColumn("groups_sha256", digest).drop("groups")
    work = new_work_dir(docs.sparkSession, "alignment")
    aligned.withColumn("n_links", F.col("n_groups")).write.parquet(work)
    aligned = docs.sparkSession.read.parquet(work)
    size_b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces).get_piece_size()
    return add_link_counts(aligned, count_links(aligned), size_b)
