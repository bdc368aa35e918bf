"""What is learned from a corpus comes from all of its documents, also from the last ones of many.

All texts, insults and credentials here are made up for the tests.
"""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tenantferry.llm import decontamination, quality, secrets, toxicity


@pytest.fixture(scope="module")
def numbered(spark):
    """25,000 ids with ``last``: whether an id is among the ten with the largest hashes."""
    ids = spark.range(25_000).withColumnRenamed("id", "doc_id").coalesce(4)
    last = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(10).collect()]
    return ids.withColumn("last", F.col("doc_id").isin(last))


def test_quality_learns_from_every_label(spark, numbered):
    good, bad = "A calm sentence about rivers and towns.", "||| !!! BUY BUY BUY 111 |||"
    docs = numbered.select("doc_id", F.when(F.col("last"), bad).otherwise(good).alias("text"))
    labels = numbered.select("doc_id", F.when(F.col("last"), 0).otherwise(1).alias("quality"))
    model = quality.fit(docs, labels)
    assert model.scores([bad])[0] < model.scores([good])[0]


def test_toxicity_learns_from_every_label(spark, numbered):
    insult = F.concat(F.lit("word"), F.translate(F.col("doc_id").cast("string"), "0123456789", "abcdefghij"), F.lit(" blorf"))
    docs = numbered.select("doc_id", F.when(F.col("last"), insult).otherwise("a calm sentence").alias("text"))
    labels = numbered.select("doc_id", F.col("last").cast("int").alias("toxic"))
    assert "blorf" in toxicity.fit(docs, labels).insults


def test_characters_of_secrets_come_from_every_text(spark):
    texts = spark.range(24_000).select(F.concat(F.lit("token=qzqz"), "id").alias("text")).coalesce(4)
    ratio = secrets.train(texts)[17 * (len(secrets.ALPHABET) + 1) + 26]  # "qz"
    after_q = 48_000 + 0.5 * (len(secrets.ALPHABET) + 1)
    assert ratio == pytest.approx(math.log((48_000.5 / after_q) * (len(secrets.ALPHABET) + 1)))


def test_word_weights_come_from_every_document(spark, numbered):
    docs = numbered.select("doc_id", F.when(F.col("last"), "rare words").otherwise("plain words").alias("text"))
    index = decontamination.fit(docs, spark.createDataFrame([(1, "rare words stand here")], "item_id long, text string"))
    weights = {w: index.weights[i] for w, i in index.vocabulary.items()}
    assert weights["rare"] == pytest.approx(math.log(25_002 / 11) + 0.1)
    assert weights["words"] == pytest.approx(math.log(25_002 / 25_001) + 0.1)


def test_words_are_those_of_a_search():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("aB9_ -.\n\x1c\x85\xa0éßİ–«中²٣́ 😀", k=12))
        assert decontamination.words_of(text) == re.findall(r"\w+", text.lower())
