"""How labels reach their documents."""

import pytest

from tenantferry.llm import training


@pytest.mark.parametrize("most_cells", [training.MOST_CELLS, 0])
def test_labels_meet_documents_of_any_id(spark, monkeypatch, most_cells):
    monkeypatch.setattr(training, "MOST_CELLS", most_cells)
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 64, 127, 2**40, 2**63 - 1, None]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    labels = [(i, n % 2) for n, i in enumerate(ids) if i not in (0, 64)] + [(64, 1), (64, 1), (0, 1), (0, 0), (5, 1), (1, 7)]
    found = training.labelled(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), "toxic").collect()
    expected = [(i, f"text {i}", 1 if i == 64 else n % 2) for n, i in enumerate(ids) if i not in (0, None)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_texts_are_not_shuffled_to_their_labels(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "repeat('word ', 50) as text")
    labels = spark.range(5000).selectExpr("id as doc_id", "int(id % 2) as toxic")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = training.labelled(docs, labels, "toxic")
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.where("label = doc_id % 2").count() == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
