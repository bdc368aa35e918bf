"""Language-model scores with stupid backoff, computed by joins.

The corpus is its own model.  Words and word pairs are counted, and every pair of a document then
meets its count in a join.  A pair that occurs elsewhere scores the share of its first word's
occurrences that it follows; any other backs off to ``BACKOFF`` times its second word's frequency.
An occurrence is no evidence for itself, so every count is less by one.

Words go by a 64-bit hash, but the most frequent ones by a small number, which takes little room in
shuffles.  Their counts, and those of pairs of the most frequent ones, are tables of bounded size that
are broadcast.  So what a shuffle deals out by word or by pair has no key with many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantferry.session import materialize

BACKOFF = 0.4
#: Words that get a number, by falling frequency.
NUMBERED = 524_288
#: Words whose pairs are counted apart.  Any other pair has at most 1 / COMMON of all rows.
COMMON = 500


def _words(docs: DataFrame) -> DataFrame:
    """``(doc_id, w)``: the words of every text that has some, as 64-bit hashes behind a start word's."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != "")
    hashes = F.transform(F.concat(F.array(F.lit("")), words), lambda w: F.xxhash64(w))
    return docs.select("doc_id", hashes.alias("w")).where("size(w) > 1")


def _numbered(pairs: DataFrame, numbers: DataFrame, how: str = "left") -> DataFrame:
    """``pairs`` with a number in place of every numbered word's hash; ``how`` is a kind of join."""
    for column in ("first", "second"):
        known = F.broadcast(numbers.select(F.col("word").alias(column), "number"))
        pairs = pairs.join(known, column, how).withColumn(column, F.coalesce("number", column)).drop("number")
    return pairs


def score_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, score)``: the mean log score per word pair of every whole text.

    Words are what lies between white space.  The first word follows an empty start word.  A null
    or empty text has no pairs and a null score.  Rows that share an id count as one document.
    """
    texts = _words(docs)
    # Every word but the last one of a text comes first in a pair, every word but the start word second.
    uses = F.transform("w", lambda w, i: F.struct(
        w.alias("word"), (i < F.size("w") - 1).cast("int").alias("f"), (i > 0).cast("int").alias("s")
    ))
    words = texts.select(F.inline(uses)).groupBy("word").agg(F.sum("f").alias("f"), F.sum("s").alias("s"))
    words = materialize(words)
    total = words.agg(F.sum("s")).first()[0] or 1
    order = [F.desc(F.col("f") + F.col("s")), F.col("word")]
    numbers = words.orderBy(*order).limit(NUMBERED)
    numbers = materialize(numbers.withColumn("number", F.row_number().over(Window.orderBy(*order)).cast("long")))

    pairs = texts.select("doc_id", F.inline(F.arrays_zip(
        F.slice("w", 1, F.size("w") - 1).alias("first"), F.slice("w", 2, F.size("w") - 1).alias("second")
    )))
    common = numbers.where(F.col("number") <= COMMON)
    known = _numbered(pairs, common, "inner")
    known = known.join(F.broadcast(known.groupBy("first", "second").agg(F.count("*").alias("n"))), ["first", "second"])
    others = _numbered(pairs, numbers).where(
        ~(F.col("first").between(1, COMMON) & F.col("second").between(1, COMMON))
    )
    others = others.withColumn("n", F.count("*").over(Window.partitionBy("first", "second")))
    again = F.col("n") > 1
    found = known.unionByName(others).select(
        "doc_id", F.when(again, F.log(F.col("n") - 1)).otherwise(0.0).alias("log_n"), again.cast("int").alias("seen"),
        F.when(again, F.col("first")).otherwise(F.col("second")).alias("word"),
    )

    def word_part(seen: Column, backs_off: Column) -> Column:
        """What the word itself adds to so many pairs that occur elsewhere and so many that do not."""
        before = F.log(F.greatest(F.col("f") - 1, F.lit(1)))
        alone = F.log(BACKOFF * F.greatest(F.col("s") - 1, F.lit(0.5))) - F.log(F.lit(total))
        return backs_off * alone - seen * before

    seen = F.col("seen")
    found = found.join(F.broadcast(numbers.select(F.col("number").alias("word"), "f", "s")), "word", "left")
    parts = found.groupBy("doc_id", F.when(F.col("f").isNull(), F.col("word")).alias("rare")).agg(
        F.count("*").alias("n"), F.sum(seen).alias("seen"),
        F.sum(F.col("log_n") + F.when(F.col("f").isNull(), 0.0).otherwise(word_part(seen, 1 - seen))).alias("part"),
    )
    # Rows without a rare word need no count.  Their own hash spreads them over the join's tasks.
    parts = parts.withColumn("word", F.coalesce("rare", F.xxhash64("doc_id")))
    rest = F.when(F.col("rare").isNotNull(), word_part(F.col("seen"), F.col("n") - F.col("seen"))).otherwise(0.0)
    # Words that occur once or twice can be left out: they count as much as unknown ones.
    several = words.where("f > 2 or s > 1")
    sums = parts.join(several, "word", "left").na.fill(1, ["f", "s"]).groupBy("doc_id").agg(
        F.sum("n").alias("n_words"), F.sum(F.col("part") + rest).alias("total")
    )
    return docs.select("doc_id").distinct().join(sums, "doc_id", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), (F.col("total") / F.col("n_words")).alias("score")
    )
