"""The classifiers' held-out accuracy, exact parts of fingerprints, and the whole pipeline."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tenantferry.llm import quality, queries, toxicity


@pytest.mark.parametrize(
    ("query", "label", "least"), [(queries.document_quality, "quality", 0.97), (queries.document_toxicity, "toxic", 0.93)]
)
def test_held_out_accuracy(spark, data_dir, query, label, least):
    folder = f"{data_dir}/sf0.1"
    scored = query(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_classifiers_without_labels_and_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "Fine words. " * 20000, "x"), (None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    for labels in ([], [(1, 1, 1)], [(1, 0, 0), (2, 1, 1), (2, 0, 0), (None, 1, 1), (7, None, 5)]):
        table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        for module, column in ((quality, "quality_score"), (toxicity, "toxicity_score")):
            found = module.score(docs, module.fit(docs, table)).collect()
            assert len(found) == 4 and all(0 <= r[column] <= 1 for r in found)


def test_fingerprints_of_edited_texts(spark, scratch):
    texts = {1: "one two three four", 3: "one two three four", 4: None, 8: "é" * 9, 9: "a b " * 30000, 20: "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, scratch).collect()}
    ids = sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, half = texts[i] or "", len(texts[i] or "") // 2
        edited = text[: len(text) - half] + (texts[after] or "")[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text)
        assert (found[i].edited_fingerprint == found[i].fingerprint) == (found[i].near_edited == 1)
    assert found[1].fingerprint == found[3].fingerprint and found[1].near_next == 1
    assert found[4].fingerprint == "" and found[4].near_next == 0


def test_fingerprints_estimate_weighted_similarity(spark, data_dir):
    found = queries.document_fingerprints(spark, f"{data_dir}/sf0.01").select("doc_id", "near_edited", "near_next")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    ids = sorted(texts)
    after = dict(zip(ids, ids[1:] + ids[:1], strict=True))

    def similarity(x, y):
        x, y = (Counter(w for w in t.lower().split(" ") if w) for t in (x, y))
        return (x & y).total() / max(1, (x | y).total())

    errors = []
    for r in found.collect():
        text, following = texts[r.doc_id], texts[after[r.doc_id]]
        half = len(text) // 2
        errors.append(r.near_edited - similarity(text, text[: len(text) - half] + following[:half]))
        errors.append(r.near_next - similarity(text, following))
    assert abs(sum(errors) / len(errors)) < 0.02
    assert sum(e * e for e in errors) / len(errors) < 0.06**2


def test_pipeline_stages(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    docs = documents
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, f"{data_dir}/sf0.001")
        assert kept.columns == documents.columns, name
        assert stage(spark, docs.limit(0), f"{data_dir}/sf0.001").count() == 0, name
        docs = kept
    found = run(spark, f"{data_dir}/sf0.001")
    assert 100 < found.count() <= documents.count()
    assert found.where("not exact").count() == 0


def test_pipeline_stages_keep_columns_with_clashing_names(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = ["toxicity_score", "leaks", "secrets", "ids", "exact"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({n: F.lit(f"own {n}") for n in names})
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.select(names).distinct().collect() == [tuple(f"own {n}" for n in names)], name
    columns = STAGES[-1][1](spark, docs, folder).columns
    assert len(columns) == len(set(columns)) and columns[-2:] == ["ids", "exact"]
