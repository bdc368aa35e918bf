"""Exact subword encoding and decoding with a merge-type SentencePiece vocabulary.

The encoder never runs the merge loop over a text.  A sequence of pieces is the merge result of a
text exactly when every two neighbours stay apart if their joined text is merged again.  So the
encoder walks through the text with the longest vocabulary match at each position (all matches
come from one Aho-Corasick pass), accepts a piece if it is compatible with the one before, tries
the next shorter match if not, and steps back when none is left.  A bit field remembers positions
from which the rest cannot be encoded, so no position fails twice.

Pieces never continue past a space into the next word, so words are encoded one by one and the
results of frequent words are reused within a worker.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenantferry.llm.texts import TextFunction, add_text_columns

SPACE = "▁"
#: Words a worker remembers, and the longest it remembers; both bound memory, not the result.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 48


@dataclass(frozen=True)
class Vocabulary:
    """What encoding needs from a model file: merge pieces with scores, and the byte pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    texts: tuple[str, ...]

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        """Read a merge-type model with byte fallback and no text normalisation."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces, by_byte, texts = {}, {}, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            texts.append(piece)
            if model.is_byte(i):
                by_byte[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[piece] = (i, model.get_score(i))
        if len(by_byte) != 256:
            raise ValueError("the model has no complete set of byte pieces")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the model has pieces that continue past a space")
        if any(c not in pieces for p in pieces for c in p):
            raise ValueError("the model has pieces with characters that are no pieces")
        return Vocabulary(pieces, tuple(by_byte[b] for b in range(256)), tuple(texts))


class Codec:
    """Encoder and decoder of one vocabulary; keeps what it has learned about pairs and words."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = vocabulary.pieces
        self.byte_ids = vocabulary.byte_ids
        self.byte_of = {i: b for b, i in enumerate(vocabulary.byte_ids)}
        self.texts = vocabulary.texts
        self.compatible: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            if self.merge(piece) == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self.known: dict[str, tuple[bytes, str]] = {}

    def merge(self, text: str) -> list[str]:
        """Merge a short text by its definition: best score first, leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = self.pieces.get(parts[i] + parts[i + 1])
                if found and (best is None or found[1] > best):
                    best, at = found[1], i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two neighbours stay as they are when their joined text is merged again."""
        pair = (left, right)
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) >= 1_000_000:
                self.compatible.clear()
            known = self.compatible[pair] = self.merge(left + right) == [left, right]
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all pieces."""
        matches: list[list[str]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            matches[end + 1 - len(piece)].append(piece)  # shorter ones come first
        out: list[str] = []
        tries: list[int] = []  # for each accepted piece, how many shorter matches are left
        failed, at, left = 0, 0, len(matches[0])
        while at < len(text):
            options, last = matches[at], out[-1] if out else None
            while left:
                left -= 1
                piece = options[left]
                if not failed >> (at + len(piece)) & 1 and (last is None or self.fits(last, piece)):
                    out.append(piece)
                    tries.append(left)
                    at += len(piece)
                    left = len(matches[at]) if at < len(text) else 0
                    break
            else:
                failed |= 1 << at
                at -= len(out.pop())
                left = tries.pop()
        return out

    def encode_word(self, word: str) -> list[int]:
        ids, start = [], 0
        for i, c in enumerate(word):
            if c not in self.pieces:
                if start < i:
                    ids += [self.pieces[p][0] for p in self.split(word[start:i])]
                ids += [self.byte_ids[b] for b in c.encode()]
                start = i + 1
        if start < len(word):
            ids += [self.pieces[p][0] for p in self.split(word[start:])]
        return ids

    def decode_ids(self, ids: list[int]) -> str:
        """Pieces put together again, runs of byte pieces read as UTF-8; spaces stay marked."""
        out, run = [], bytearray()
        for i in ids:
            byte = self.byte_of.get(i)
            if byte is not None:
                run.append(byte)
                continue
            if run:
                out.append(run.decode("utf-8", "replace"))
                run.clear()
            out.append(self.texts[i])
        return "".join(out) + run.decode("utf-8", "replace")

    def word(self, word: str) -> tuple[bytes, str]:
        """Ids (as 32-bit integers) and decoded text of a word."""
        ids = self.encode_word(word)
        decoded = self.decode_ids(ids)
        found = (np.array(ids, "<i4").tobytes(), word if decoded == word else decoded)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def round_trip(self, text: str) -> tuple[bytes, str]:
        """All ids of a text, and the text that they decode to."""
        if not text:
            return b"", ""
        known, word = self.known, self.word
        found = [
            known.get(w) or word(w) for w in self.words.findall(SPACE + text.replace(" ", SPACE))
        ]
        decoded = "".join([d for _, d in found]).replace(SPACE, " ")
        return b"".join([i for i, _ in found]), decoded[1:]


#: One codec per vocabulary in each worker, so that tasks share what it has learned.
_codecs: dict[int, Codec] = {}


def encode_decode(
    docs: DataFrame, model_file: str, text_column: str = "text", prefix: str = "subword_"
) -> DataFrame:
    """``docs`` with ``<prefix>ids`` (array of int) and ``<prefix>text`` (the ids decoded).

    ``model_file`` is read where the job is submitted; executors get its vocabulary (a few 10,000
    pieces) by broadcast.  There are no begin or end ids.  A null or empty text has no ids and
    decodes to the empty text.  Each row is handled on its own, so repeated rows give equal
    results, and columns that already have an output's name are replaced.
    """
    vocabulary = Vocabulary.load(model_file)
    key = zlib.crc32("\n".join(vocabulary.texts).encode())
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make() -> TextFunction:
        codec = _codecs.get(key)
        if codec is None:
            codec = _codecs[key] = Codec(shared.value)

        def compute(texts: list[str]) -> list:
            found = [codec.round_trip(t) for t in texts]
            offsets = np.zeros(len(found) + 1, "<i4")
            np.cumsum([len(i) // 4 for i, _ in found], out=offsets[1:])
            ids = np.frombuffer(b"".join([i for i, _ in found]), "<i4")
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), [d for _, d in found]]

        return compute

    return add_text_columns(
        docs, text_column, f"`{prefix}ids` array<int>, `{prefix}text` string", make
    )
