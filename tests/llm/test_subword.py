"""The encoder against the sentencepiece library, on random and odd texts."""

import os
import random

import pytest
import sentencepiece

from tenantferry.llm.subword import Codec, Vocabulary, encode_decode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [" ", "  ", "    ", "a", "th", "the", "ing", "\n", "\t", "é", "漢", "▁", "😀", ".", "==", "\x00", "12", "<s>"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_random_texts_encode_and_decode_as_the_library_does(library):
    codec, rng = Codec(Vocabulary.load(MODEL)), random.Random(7)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(5000)]
    texts += [c * n for c in " =ax" for n in range(1, 70)]
    for text in texts:
        ids, decoded = codec.round_trip(text)
        expected = library.encode(text)
        assert memoryview(ids).cast("i").tolist() == expected, text
        assert decoded == library.decode(expected), text


def test_rows_keep_other_columns_and_nulls_count_as_empty(spark, library):
    rows = [(1, "The end", "x"), (1, "The end", "x"), (None, None, "y"), (2, "", None), (3, "ab " * 40000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, subword_text string")
    found = encode_decode(docs, MODEL)
    assert found.columns == ["doc_id", "text", "subword_ids", "subword_text"]
    for row in found.collect():
        assert row.subword_ids == library.encode(row.text or "")
        assert row.subword_text == (row.text or "")
    assert encode_decode(docs.limit(0), MODEL).count() == 0
