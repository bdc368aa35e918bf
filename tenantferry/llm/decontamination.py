"""Benchmark items inside documents, found by latent semantic retrieval and checked word by word.

Documents are read as overlapping passages.  A passage and an item are vectors of the item words
they hold, weighted by how rare a word is among passages (TF-IDF) and projected to the space of a
randomised singular value decomposition, in which words that go together lie close.  Passages whose
cosine with an item is high are candidates.  A candidate is confirmed if the longest common
subsequence of words covers most of the item, and if it also covers the item's answer: its last
sentence.  Paraphrases keep their word order in most places and pass; mere topics do not.

Long items are cut into parts of passage length, since no single passage is close to all of such an
item.  A close part says where in the document the whole item would stand, and the words there are
compared with the whole item.

A latent space of fixed rank holds only so many parts apart: with more of them, even exact copies lose
their high cosine.  So parts are dealt into blocks of at most ``BLOCK``, each with a space of its own,
and every passage is compared in all of them.

Words that no item has cannot raise a cosine, so they only count for a passage's length.  That
bounds the cosine from above, and most passages are discarded before any vector is computed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.llm.texts import TextFunction, add_text_columns, show_library
from tenantferry.session import materialize

#: What separates words: ASCII characters by a table of bytes, all others by a search.
_BLANK = bytes(i if i > 127 or chr(i).isalnum() or chr(i) == "_" else 32 for i in range(256))
_SEPARATOR = re.compile(r"[^\x00-\x7F\w]")
#: Words in a passage, and from one passage to the next.
PASSAGE, STEP = 48, 16
COSINE, COVERED, ANSWERED = 0.28, 0.65, 0.5
#: Most words in a part of an item, and most parts that share a latent space.
PART, BLOCK = 2 * PASSAGE, 200
#: Words that are counted at a time, and rows of a matrix that are added up together.
COUNTED, SLICE = 1_000_000, 256


def words_of(text: str) -> list[str]:
    """Matches of ``\\w+`` in lower case, several times faster than by a search for each."""
    text = text.lower()
    if not text.isascii():
        text = _SEPARATOR.sub(" ", text)
    return text.encode().translate(_BLANK).decode().split()


def answer_of(text: str) -> list[str]:
    """Words of the last sentence; shorter ones than five words take the words before along."""
    sentences = [words_of(s) for s in re.split(r"[.!?\n]+", text)]
    answer: list[str] = []
    while sentences and len(answer) < 5:
        answer = sentences.pop() + answer
    return answer


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, a whole row of the table at a time as bits."""
    places: dict[str, int] = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        hit = row & places.get(w, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def rows_of(words: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Places of ``numbers`` in the ascending ``words``; the number of words for those not there."""
    at = np.searchsorted(words, numbers)
    there = words[np.minimum(at, len(words) - 1)] == numbers
    return np.where(there, at, len(words)).astype(np.int32)


def parts_of(words: list[str]) -> list[tuple[int, list[str]]]:
    """An item's parts of about equal length, with the place of their first word."""
    count = -(-len(words) // PART)
    edges = [i * len(words) // count for i in range(count + 1)]
    return [(a, words[a:b]) for a, b in zip(edges, edges[1:], strict=False)]


@dataclass(frozen=True)
class LatentSpace:
    """A block of item parts in latent space, with what is needed to bring passages there."""

    first: int  # number of the block's first part
    rows: np.ndarray  # by word number: the word's row in the projection
    projection: np.ndarray  # weighted; the last row is zero and for all words that no part has
    parts: np.ndarray  # unit vectors

    def candidates(
        self, rows: np.ndarray, likely: np.ndarray, length: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """``(passage, part number, cosine)`` of close pairs, for the ``likely`` passages of a text.

        Passages overlap, so steps of ``STEP`` words are projected once and added up.  Many passages
        are compared at a time, but not all of a very long text.
        """
        per_passage = np.arange(PASSAGE // STEP)
        filler = np.full(-len(rows) % STEP + PASSAGE, len(self.projection) - 1, np.int32)
        steps = np.concatenate((rows, filler))[: (len(rows) + PASSAGE) // STEP * STEP].reshape(-1, STEP)
        for at in range(0, len(likely), 256):
            some = likely[at : at + 256]
            wanted = some[:, None] + per_passage
            used = np.zeros(len(steps), bool)
            used[wanted] = True
            projected = self.projection[steps[used]].sum(axis=1)
            vectors = projected[(np.cumsum(used) - 1)[wanted]].sum(axis=1)
            cosines = vectors @ self.parts.T / length[some, None]
            for row, k in zip(*(x.tolist() for x in np.nonzero(cosines >= COSINE)), strict=True):
                yield int(some[row]), self.first + k, float(cosines[row, k])


@dataclass(frozen=True)
class LatentIndex:
    """All items, and the latent spaces of their blocks."""

    ids: list
    words: list[list[str]]
    answers: list[list[str]]
    parts: list[tuple[int, int]]  # item number and first word of every part
    vocabulary: dict[str, int]
    weights: np.ndarray  # by word number; the last is for words that no item has
    spaces: list[LatentSpace]

    def search(self, text: str) -> list[tuple[int, float, float, float]]:
        """``(item number, cosine, covered, answered)`` of the confirmed items of a whole text."""
        words = words_of(text)
        if not words or not self.ids:
            return []
        rest = len(self.vocabulary)
        get = self.vocabulary.get
        numbers = np.fromiter(map(get, words, repeat(rest)), np.int32, len(words))
        squares = self.weights[numbers] ** 2
        sums = np.concatenate(([0.0], np.cumsum(squares)))
        begin = np.arange(0, max(1, len(words) - PASSAGE + STEP), STEP)
        end = np.minimum(begin + PASSAGE, len(words))
        length = sums[end] - sums[begin] + 1e-9
        best: dict[int, tuple[int, float, float, float]] = {}

        def candidates() -> Iterator[tuple[int, int, float]]:
            for space in self.spaces:
                rows = space.rows[numbers]
                known = np.concatenate(([0.0], np.cumsum(squares * (rows < len(space.projection) - 1))))
                likely = np.flatnonzero(known[end] - known[begin] >= COSINE**2 * length)
                if len(likely):
                    yield from space.candidates(rows, likely, np.sqrt(length))

        compared: set[tuple[int, int]] = set()
        for i, part, cosine in candidates():
            k, offset = self.parts[part]
            item, answer = self.words[k], self.answers[k]
            start, spare = int(begin[i]) - offset, 0
            if len(item) > PART:  # its parts point at nearly the same place: one comparison does for all
                place, spare = (k, start // (len(item) // 4)), len(item) // 2
                if place in compared:
                    continue
                compared.add(place)
            near = words[max(0, start - len(item)) : max(0, start + PASSAGE + len(item) + spare)]
            if sum(map(set(near).__contains__, item)) < COVERED * len(item):
                continue  # no subsequence can be longer than the words in common
            covered = common_subsequence(item, near) / len(item)
            if covered < COVERED or covered <= best.get(k, (0, 0.0, 0.0, 0.0))[2]:
                continue
            answered = common_subsequence(answer, near) / len(answer)
            if answered >= ANSWERED:
                best[k] = (k, cosine, covered, answered)
        return [best[k] for k in sorted(best)]


def count_passages(
    texts: Iterator[str], vocabulary: dict[str, int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(passages, sizes, words, times)`` for some texts at a time.

    Of each passage that holds words of the vocabulary, ``sizes`` has how many different ones; their
    numbers and how often they occur follow each other in ``words`` and ``times``.
    """
    size, get = len(vocabulary), vocabulary.get
    found: list[int] = []
    lengths: list[int] = []

    def counted() -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        numbers, length = np.array(found, np.int64), np.array(lengths, np.int64)
        passages = -(-length // PASSAGE)
        begin = np.repeat(np.cumsum(length) - length, length)
        passage = np.repeat(np.cumsum(passages) - passages, length) + (np.arange(len(numbers)) - begin) // PASSAGE
        known = numbers < size
        pairs, times = np.unique(passage[known] * size + numbers[known], return_counts=True)
        _, sizes = np.unique(pairs // size, return_counts=True)
        return int(passages.sum()), sizes.astype(np.int32), (pairs % size).astype(np.int32), times.astype(np.int32)

    for text in texts:
        words = words_of(text)
        found.extend(map(get, words, repeat(size)))
        lengths.append(len(words))
        if len(found) >= COUNTED:
            yield counted()
            found.clear()
            lengths.clear()
    if found:
        yield counted()


def add_products(out: np.ndarray, random: np.ndarray, sizes: np.ndarray, words: np.ndarray, values: np.ndarray) -> None:
    """Add to ``out`` the sum over passages of their unit vector times its product with ``random``.

    ``sizes``, ``words`` and ``values`` list the vectors as ``count_passages`` does.  Passages of one
    size are multiplied together, and so are the passages of one word.
    """
    ends = np.cumsum(sizes)
    for first in range(0, len(sizes), 8192):
        size = sizes[first : first + 8192]
        if not size.any():
            continue
        begin = ends[first] - size[0]
        some = slice(begin, ends[first + len(size) - 1])
        at, value, starts = words[some], values[some].copy(), np.cumsum(size) - size
        products = np.zeros((len(size), random.shape[1]), np.float32)
        for n in np.unique(size[size > 0]):
            rows = np.flatnonzero(size == n)
            places = starts[rows, None] + np.arange(n)
            vectors = value[places]
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            value[places] = vectors
            products[rows] = (vectors[:, None, :] @ random[at[places]])[:, 0]
        passage = np.repeat(np.arange(len(size)), size)
        order = np.argsort(at, kind="stable")
        at, value, passage = at[order], value[order], passage[order]
        edges = np.append(np.flatnonzero(np.diff(at, prepend=-1)), len(at)).tolist()
        for a, b in zip(edges, edges[1:], strict=False):
            out[at[a]] += value[a:b] @ products[passage[a:b]]


def fit(docs: DataFrame, benchmark: DataFrame, rank: int = 192) -> LatentIndex:
    """Index the items of ``benchmark`` (``item_id``, ``text``), which fit into memory as queries.

    Memory and time grow in proportion to the number of blocks of item parts.

    Word weights and the decomposition come from the passages of all documents and of the items.
    Documents are read once and kept as counts of item words.  Tasks multiply their passages with
    random vectors; the sum of these products, one small matrix a block, spans the block's latent space.
    Items without words are left out.
    """
    rows = benchmark.where("text is not null").select("item_id", "text").distinct().collect()
    rows = sorted((r.item_id is None, r.item_id, r.text) for r in rows if words_of(r.text))
    ids, texts = [r[1] for r in rows], [r[2] for r in rows]
    items = [words_of(t) for t in texts]
    parts_of_items = [(k, at, words) for k, item in enumerate(items) for at, words in parts_of(item)]
    vocabulary = {w: i for i, w in enumerate(sorted({w for ws in items for w in ws}))}
    size = len(vocabulary)
    if not items:
        return LatentIndex([], [], [], [], {}, np.ones(1), [])

    show_library(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text for batch in batches for text in batch.column("text").to_pylist() if text)
        for passages, *lists in count_passages(texts, vocabulary):
            columns = {n: [x.tobytes()] for n, x in zip(("sizes", "words", "times"), lists, strict=True)}
            yield pa.RecordBatch.from_pydict({"passages": [passages], **columns})

    counted = "passages long, sizes binary, words binary, times binary"
    counted = materialize(docs.select("text").mapInArrow(count, counted))

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for row in zip(*(batch.column(n) for n in ("sizes", "words", "times")), strict=True):
                yield [np.frombuffer(x.as_buffer(), np.int32) for x in row]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for _, words, _ in lists(batches):
            seen += np.bincount(words, minlength=size)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"word": held, "seen": seen[held]})

    total = (counted.agg(F.sum("passages")).first()[0] or 0) + 1
    seen = np.zeros(size)
    for word, n in counted.mapInArrow(add_up, "word long, seen long").groupBy("word").agg(F.sum("seen")).collect():
        seen[word] = n
    idf = np.log((total + 1) / (seen + 1)) + 0.1
    pieces = [words for _, _, words in parts_of_items]
    blocks = [b.tolist() for b in np.array_split(np.arange(len(pieces)), -(-len(pieces) // BLOCK))]
    block_words = [np.unique([vocabulary[w] for p in b for w in pieces[p]]) for b in blocks]

    def multiplied(block: int, counts: Iterator[list[np.ndarray]]) -> np.ndarray:
        """Sum over passages of their vector, in a block's words, times its product with random vectors."""
        height = len(block_words[block])
        random = np.random.default_rng(block).normal(size=(height, rank)).astype(np.float32)
        out = np.zeros((height, rank))
        for sizes, words, times in counts:
            at = rows_of(block_words[block], words)
            here = at < height
            passage = np.repeat(np.arange(len(sizes)), sizes)[here]
            values = (times * idf[words])[here].astype(np.float32)
            add_products(out, random, np.bincount(passage, minlength=len(sizes)), at[here], values)
        return out

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = list(lists(batches))
        for block in range(len(blocks) if counts else 0):
            product = multiplied(block, counts).astype(np.float32)
            for at in range(0, len(product), SLICE):
                part = product[at : at + SLICE].tobytes()
                yield pa.RecordBatch.from_pydict(
                    {"block": pa.array([block], pa.int32()), "at": pa.array([at], pa.int32()), "part": [part]}
                )

    def sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for r in batch.to_pylist():
                key = r["block"], r["at"]
                sums[key] = sums.get(key, 0.0) + np.frombuffer(r["part"], np.float32).astype(float)
        for (block, at), part in sums.items():
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int32()), "at": pa.array([at], pa.int32()), "part": [part.tobytes()],
            })

    sketches = [np.zeros((len(w), rank)) for w in block_words]
    kind = "block int, at int, part binary"
    products = counted.mapInArrow(multiply, kind).repartition("block", "at").mapInArrow(sum_parts, kind)
    # All sums are computed side by side and written; only then they are read one at a time.
    for row in materialize(products).toLocalIterator():
        part = np.frombuffer(row.part).reshape(-1, rank)
        sketches[row.block][row.at : row.at + len(part)] = part

    def space(block: int) -> LatentSpace:
        sketch = sketches[block]
        numbered = [np.unique([vocabulary[w] for w in pieces[p]], return_counts=True) for p in blocks[block]]
        words, times = (np.concatenate(x) for x in zip(*numbered, strict=True))
        own = multiplied(block, iter([[np.array([len(w) for w, _ in numbered]), words, times]]))
        # Items weigh as much as the corpus, so the space holds both.
        own *= (np.linalg.norm(sketch) or 1.0) / np.linalg.norm(own)
        basis, _, _ = np.linalg.svd(sketch + own, full_matrices=False)
        weighted = idf[block_words[block], None] * basis
        projection = np.vstack([weighted, np.zeros((1, basis.shape[1]))]).astype(np.float32)
        numbers = ([vocabulary[w] for w in pieces[p]] for p in blocks[block])
        vectors = np.array([projection[rows_of(block_words[block], np.array(n))].sum(axis=0) for n in numbers])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12
        return LatentSpace(blocks[block][0], rows_of(block_words[block], np.arange(size + 1)), projection, vectors)

    return LatentIndex(
        ids,
        items,
        [answer_of(t) for t in texts],
        [(k, at) for k, at, _ in parts_of_items],
        vocabulary,
        np.append(idf, np.log(total + 1)),
        [space(b) for b in range(len(blocks))],
    )


def find_leaks(docs: DataFrame, index: LatentIndex) -> DataFrame:
    """``docs`` with ``leaks``: an array of (item number, cosine, covered, answered) per document.

    Item numbers refer to ``index.ids``.  Null and empty texts have no leaks; every row stands for
    itself, also if it repeats another.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def make() -> TextFunction:
        found = shared.value
        return lambda texts: [
            [
                [{"item": k, "cosine": c, "covered": l, "answered": a} for k, c, l, a in found.search(t)]
                for t in texts
            ]
        ]

    kind = "leaks array<struct<item:int,cosine:double,covered:double,answered:double>>"
    return add_text_columns(docs, "text", kind, make)
