"""The operators with production parameters, as functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantferry.llm import (
    decontamination,
    exact_copies,
    language_model,
    neighbours,
    passages,
    quality,
    ranked_search,
    secrets,
    simhash,
    subword,
    token_alignment,
    toxicity,
    weighted_sampling,
)
from tenantferry.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def subword_model(folder: str | None = None) -> str:
    """The merge-type model file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def subword_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of subword ids, and digests of the ids and of the decoded text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = subword.encode_decode(docs, subword_model())
    ids = F.array_join(F.col("subword_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("subword_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("subword_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its similarity fingerprint in hexadecimal and its group of near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def _remainder(parts: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a quality score, learned from four fifths of the labels, and the decision."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    model = quality.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.CUT).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a toxicity score, learned from three quarters of the labels, and the decision."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(4) == 2
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.3).cast("int").alias("predicted"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known format it holds, and where all secrets are."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(docs))
    kinds = F.array(*[F.lit(k) for k in secrets.KINDS])

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ","
        )

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: fingerprints of its text and of an edited text, and how alike they are.

    The edited text has its last half replaced by the beginning of the next document.
    """
    docs = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    sizes = docs.select("doc_id", F.length("text").alias("n_chars"))
    after = materialize(neighbours.next_ids(sizes))
    heads = docs.join(
        after.select(F.col("doc_id").alias("to"), F.col("next_id").alias("doc_id"), "n_chars"), "doc_id"
    ).select(
        F.col("to").alias("doc_id"),
        F.expr("substring(text, 1, n_chars div 2)").alias("head"),
    )
    both = docs.join(heads, "doc_id").select(
        "doc_id", "text", "head", F.expr("left(text, length(text) - length(text) div 2)").alias("kept")
    )
    edited = F.concat("kept", "head")
    # Up to the last space of the kept half, both texts have the same words.
    common = F.expr("left(kept, length(kept) - length(substring_index(kept, ' ', -1)))")
    rest = {
        "fingerprint": F.expr("substring(text, length(common) + 1)"),
        "edited_fingerprint": F.expr("substring(concat(kept, head), length(common) + 1)"),
    }
    prints = weighted_sampling.fingerprint_parts(
        both.withColumn("common", common), "doc_id", F.col("common"), rest
    )
    facts = both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256")
    )
    found = materialize(facts.join(prints, "doc_id", "left").na.fill("", list(rest)))
    following = after.select("doc_id", "next_id").join(
        found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next")), "next_id"
    )
    like = weighted_sampling.likeness
    return found.join(following, "doc_id").select(
        *found.columns,
        like(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        like(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of words and their mean score under the corpus' own word pairs."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that also stand in an earlier document, with their position."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item, with what was covered."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    index = decontamination.fit(docs, _table(spark, folder, "benchmark"))
    found = decontamination.find_leaks(docs, index).select("doc_id", F.explode("leaks").alias("leak"))
    ids = F.array(*[F.lit(i) for i in index.ids]) if index.ids else F.array().cast("array<long>")
    return found.select(
        "doc_id", F.get(ids, F.col("leak.item")).alias("item_id"), "leak.cosine", "leak.covered", "leak.answered"
    )


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the one that stays of all with its text, which is the one with the largest id.

    The older half of the documents, by id, is the history that the newer half is looked up in.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    middle = docs.select(F.percentile_approx("doc_id", 0.5)).scalar()
    found = exact_copies.find_copies(docs, F.col("doc_id") <= middle)
    return found.select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark item: the ten documents that match its words best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def aligned_tokenizations(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how its tokens in two vocabularies align, and how usual their links are."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_alignment.align_corpus(docs, token_alignment.Vocabularies.load(byte_level, subword_model()))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
