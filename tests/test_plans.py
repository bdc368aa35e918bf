"""Shapes of the physical plans: no Python in the hot path, pruning and pushdown reach the scan."""

from __future__ import annotations

import pytest

from builders import directory, key, plan_tenants
from tenantferry import queries
from tenantferry.plans import jobs, restore, scope


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "extract_users", "extract_memberships", "extract_groups", "purge_task_records",
    "tenant_sizes", "restore_impact_by_plan", "collation_sensitive_links", "orphan_memberships",
])
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_placeholder_filter_and_columns_reach_the_scan(spark, data_dir):
    df = queries.extract_users(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(objid), Not(EqualTo(objid,0))" in text


def test_plan_key_set_is_broadcast(spark, data_dir):
    df = queries.purge_users(spark, f"{data_dir}/sf0.001")
    assert "BroadcastHashJoin" in plan_text(df) or "BroadcastExchange" in plan_text(df)


def test_purge_reads_only_the_name_column_of_users(spark, data_dir):
    df = queries.purge_task_records(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<objname:string,DBSwitch:string>" in text


def test_staged_plan_read_prunes_partitions(spark, scratch, data_dir):
    from tenantferry.sources.staging import StagingStore
    from tenantferry.sources.tables import read_snapshot

    store = StagingStore.create(spark, f"{scratch}/s", read_snapshot(spark, f"{data_dir}/sf0.001"))
    text = plan_text(store.read_plan("staged_users", 3))
    assert "PartitionFilters: [isnotnull(PlanID" in text


def test_hot_key_on_the_large_side_is_split_when_the_join_is_sort_merge(spark):
    from pyspark.sql import functions as F

    from tenantferry.operators.links import delete_where_in

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # half of the rows carry one key, as a service login owning a large share of a log would
        left = spark.range(2_000_000).select(
            F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 5000).cast("string")).alias("name"),
            "id",
        )
        right = spark.range(3000).select(F.col("id").cast("string").alias("k"))
        df = delete_where_in(left, "name", right, "k", exact=True)
        assert df.count() == 1_000_000 + 1_000_000 * 2000 // 5000
        kept = delete_where_in(left, "name", right, "k", exact=True)
        kept.collect()
        assert "skewed" in plan_text(kept)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("exact", [False, True])
def test_task_log_is_not_shuffled_for_logins_that_fit_a_broadcast(spark, monkeypatch, exact):
    users = spark.range(300).selectExpr("concat('u', id) as objname", f"\"{key('edb_a00001')}\" as DBSwitch")
    records = spark.range(1000).selectExpr("id as record_id", "concat('u', id) as Operator")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, shuffled in ((300, False), (299, True)):
            monkeypatch.setattr(scope, "MOST_BROADCAST", most)
            _, names = scope.materialized_scope(plan_tenants(spark, [(1, "edb_a00001")]), users, 1, exact)
            kept = restore.purge_task_records(records, names, exact)
            assert ("Exchange hashpartitioning" in plan_text(kept)) == shuffled
            assert kept.count() == 700
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_groups_are_not_shuffled_for_group_names_that_fit_a_broadcast(spark):
    live = directory(
        spark, users=[{"objid": 1, "objname": "a", "DBSwitch": key("edb_a00001")}],
        memberships=[{"objid": 1, "UserName": "a", "GroupName": "G"}],
        groups=[{"objid": 1, "Objname": "g"}, {"objid": 2, "Objname": "h"}],
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        groups = jobs.backup_extracts(live, plan_tenants(spark, [(1, "edb_a00001")]), 1)["staged_groups"]
        assert "Exchange hashpartitioning" not in plan_text(groups)
        assert [r.Objname for r in groups.collect()] == ["g"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
