"""From raw documents to token ids: the stages that every training corpus goes through.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``folder`` holds the tables
``labels`` and ``benchmark`` beside ``documents``.  ``run`` writes every stage's result as Parquet
and reads it again for the next, so no stage repeats the work before it, also when executors are lost.
Columns of the documents that have the name of a column that a stage computes keep their values; only
the last stage puts its own ``ids`` and ``exact`` in their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantferry.llm import decontamination, secrets, simhash, subword, toxicity
from tenantferry.llm.queries import subword_model
from tenantferry.session import new_work_dir

#: Documents with this toxicity score or more are rejected.
TOXIC = 0.3


def _aside(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with its column ``name``, if it has one, out of the way."""
    return docs.withColumnRenamed(name, f"input {name}")


def _back(found: DataFrame, docs: DataFrame, name: str) -> DataFrame:
    """The columns of ``docs``, with its own column ``name`` instead of the computed one."""
    return found.drop(name).withColumnRenamed(f"input {name}", name).select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose clauses are not toxic, by a model learned from the labelled ones."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.score(_aside(docs, "toxicity_score"), model)
    return _back(scored.where(F.col("toxicity_score") < TOXIC), docs, "toxicity_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id."""
    groups = simhash.near_duplicates(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    index = decontamination.fit(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = decontamination.find_leaks(_aside(docs, "leaks"), index)
    return _back(found.where(F.size("leaks") == 0), docs, "leaks")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    found = secrets.redact(secrets.find_secrets(_aside(docs, "secrets"), secrets.train(docs)))
    changed = F.when(F.size("secrets") > 0, F.length("text").cast("long"))
    found = found.withColumn("n_chars", changed.otherwise(F.col("n_chars")))
    return _back(found, docs, "secrets")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text exactly."""
    coded = subword.encode_decode(docs, subword_model())
    exact = F.col("subword_text") == F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c not in ("text", "ids", "exact")]
    return coded.select(*kept, F.col("subword_ids").alias("ids"), exact.alias("exact"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
