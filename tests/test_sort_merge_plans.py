"""The queries give the same answers when no side is small enough to broadcast.

On large tables Catalyst plans sort-merge joins and AQE may split skewed partitions; here every
broadcast is switched off and skew splitting is made eager, so those physical plans are the ones
checked against the reference SQL.
"""

from __future__ import annotations

import pytest

from oracle import assert_same, duckdb_over
from tenantferry import queries
from tenantferry.oracles import reference_sql

NAMES = [
    "extract_memberships", "extract_groups", "purge_task_records", "purge_memberships",
    "restore_users", "restore_groups", "restore_impact_by_plan", "backup_size_by_plan",
    "tenant_sizes", "orphan_memberships", "staged_group_conflicts", "collation_sensitive_links",
    "dangling_staged_memberships", "unscoped_staged_users", "orphan_task_records_after_restore",
    "staged_user_login_conflicts", "group_ancestors", "restore_rerun_drift",
]

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(scope="module")
def sort_merge_session(spark):
    old = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql_without_broadcasts(sort_merge_session, data_dir, name):
    root = f"{data_dir}/odd"
    df = getattr(queries, name)(sort_merge_session, root)
    assert_same(df, duckdb_over(root), reference_sql()[name])
