"""Dry runs: what backups and restores would do, for one plan or for every plan at once.

Nothing is written.  The all-plan reports never loop over plans: each large table is reduced to
rows per folded name (or per folded routing key), and that small table is joined with the
(plan, key) and (plan, login) pairs, so the cost is one pass per table however many plans exist,
and each plan is evaluated against the current tables independently of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantferry.functions.keys import fold
from tenantferry.operators.links import not_in, semi_join_keys
from tenantferry.plans import backup as bk
from tenantferry.plans import restore as rs
from tenantferry.plans.scope import (
    all_plan_keys,
    plan_keys,
    plan_scoped_names,
    scoped_names,
    scoped_users,
)
from tenantferry.sources.tables import Directory


def _rows_by(df: DataFrame, key: Column, name: str, where: Column | None = None) -> DataFrame:
    """(key, rows): rows of ``df`` per folded key, optionally counting only rows ``where``."""
    counted = F.lit(1) if where is None else F.when(where, F.lit(1)).otherwise(F.lit(0))
    return df.groupBy(key.alias("_k")).agg(F.sum(counted).alias(name)).where(F.col("_k").isNotNull())


def _per_plan(pairs: DataFrame, pair_key: str, counts: DataFrame, name: str) -> DataFrame:
    """Sum ``counts`` over each plan's distinct keys."""
    joined = pairs.join(counts, pairs[pair_key] == counts["_k"])
    return joined.groupBy("PlanID").agg(F.sum(name).cast("long").alias(name))


def _with_zeros(plans: DataFrame, parts: list[DataFrame], names: list[str]) -> DataFrame:
    out = plans
    for p in parts:
        out = out.join(p, "PlanID", "left")
    return out.select(
        "PlanID", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )


def backup_size_by_plan(plan_tenants: DataFrame, live: Directory) -> DataFrame:
    """Per plan: qualifying plan rows, and the row counts of its three extracts."""
    plans = plan_tenants.where(F.col("PlanID").isNotNull()).select("PlanID").distinct()
    keys = all_plan_keys(plan_tenants)
    key_rows = keys.groupBy("PlanID").agg(F.count(F.lit(1)).alias("keys"))
    plan_key_pairs = keys.select("PlanID", fold("dbswitch").alias("key")).distinct()
    users = _per_plan(
        plan_key_pairs, "key",
        _rows_by(live.dir_users, fold("DBSwitch"), "users", F.col("objid") != 0), "users",
    )
    names = plan_scoped_names(live.dir_users, keys)
    memberships = _per_plan(
        names, "name_key",
        _rows_by(live.dir_memberships, fold("UserName"), "memberships", F.col("objid") != 0),
        "memberships",
    )
    group_names = bk.plan_scoped_group_names(live.dir_memberships, live.dir_users, keys)
    groups = _per_plan(
        group_names, "group_key",
        _rows_by(live.dir_groups, fold("Objname"), "groups", F.col("objid") != 0), "groups",
    )
    return _with_zeros(
        plans, [key_rows, users, memberships, groups], ["keys", "users", "memberships", "groups"]
    )


_KEYS_ALL = (
    "SELECT PlanID, rtrim(lower('''AGT_TRAD.'',''' || SourceEDB || '.''')) AS k FROM plan_tenants "
    "WHERE PlanID IS NOT NULL AND lower(SourceEDB) LIKE 'edb_a_____'"
)
_USERS_OF = (
    "SELECT rtrim(lower(objname)) FROM dir_users WHERE rtrim(lower(DBSwitch)) IN "
    "(SELECT k FROM ({keys}) WHERE PlanID = p.PlanID)"
).format(keys=_KEYS_ALL)

BACKUP_SIZE_BY_PLAN_SQL = f"""
SELECT p.PlanID,
  (SELECT count(*) FROM ({_KEYS_ALL}) k WHERE k.PlanID = p.PlanID) AS keys,
  (SELECT count(*) FROM dir_users u WHERE u.objid <> 0 AND rtrim(lower(u.DBSwitch)) IN
      (SELECT k FROM ({_KEYS_ALL}) WHERE PlanID = p.PlanID)) AS users,
  (SELECT count(*) FROM dir_memberships m WHERE m.objid <> 0 AND rtrim(lower(m.UserName)) IN ({_USERS_OF})) AS memberships,
  (SELECT count(*) FROM dir_groups g WHERE g.objid <> 0 AND rtrim(lower(g.Objname)) IN
      (SELECT rtrim(lower(GroupName)) FROM dir_memberships WHERE rtrim(lower(UserName)) IN ({_USERS_OF}))) AS groups
FROM (SELECT DISTINCT PlanID FROM plan_tenants WHERE PlanID IS NOT NULL) p
"""


def restore_impact_by_plan(
    plan_tenants: DataFrame, live: Directory, staged_users: DataFrame,
    staged_memberships: DataFrame, staged_groups: DataFrame,
) -> DataFrame:
    """Per plan: rows its restore would delete and insert in each live table."""
    plans = (
        plan_tenants.select("PlanID")
        .unionByName(staged_users.select("PlanID"))
        .unionByName(staged_memberships.select("PlanID"))
        .unionByName(staged_groups.select("PlanID"))
        .where(F.col("PlanID").isNotNull())
        .distinct()
    )
    keys = all_plan_keys(plan_tenants)
    plan_key_pairs = keys.select("PlanID", fold("dbswitch").alias("key")).distinct()
    names = plan_scoped_names(live.dir_users, keys)
    parts = [
        _per_plan(plan_key_pairs, "key", _rows_by(live.dir_users, fold("DBSwitch"), "users_deleted"), "users_deleted"),
        _per_plan(names, "name_key", _rows_by(live.dir_memberships, fold("UserName"), "memberships_deleted"), "memberships_deleted"),
        _per_plan(names, "name_key", _rows_by(live.task_records, fold("Operator"), "task_records_deleted"), "task_records_deleted"),
        _per_plan(names, "name_key", _rows_by(live.task_flows, fold("Starter"), "task_flows_deleted"), "task_flows_deleted"),
        not_in(staged_groups, "Objname", live.dir_groups, "Objname").groupBy("PlanID").agg(
            F.count(F.lit(1)).alias("groups_inserted")
        ),
        staged_users.groupBy("PlanID").agg(F.count(F.lit(1)).alias("users_inserted")),
        staged_memberships.groupBy("PlanID").agg(F.count(F.lit(1)).alias("memberships_inserted")),
    ]
    names_out = [
        "users_deleted", "memberships_deleted", "task_records_deleted", "task_flows_deleted",
        "groups_inserted", "users_inserted", "memberships_inserted",
    ]
    return _with_zeros(plans, parts, names_out)


def _deleted_by_names(table: str, column: str) -> str:
    return f"(SELECT count(*) FROM {table} x WHERE rtrim(lower(x.{column})) IN ({_USERS_OF}))"


RESTORE_IMPACT_BY_PLAN_SQL = f"""
SELECT p.PlanID,
  (SELECT count(*) FROM dir_users u WHERE rtrim(lower(u.DBSwitch)) IN
      (SELECT k FROM ({_KEYS_ALL}) WHERE PlanID = p.PlanID)) AS users_deleted,
  {_deleted_by_names('dir_memberships', 'UserName')} AS memberships_deleted,
  {_deleted_by_names('task_records', 'Operator')} AS task_records_deleted,
  {_deleted_by_names('task_flows', 'Starter')} AS task_flows_deleted,
  (SELECT count(*) FROM staged_groups s WHERE s.PlanID = p.PlanID
      AND rtrim(lower(s.Objname)) NOT IN (SELECT rtrim(lower(Objname)) FROM dir_groups)) AS groups_inserted,
  (SELECT count(*) FROM staged_users s WHERE s.PlanID = p.PlanID) AS users_inserted,
  (SELECT count(*) FROM staged_memberships s WHERE s.PlanID = p.PlanID) AS memberships_inserted
FROM (SELECT PlanID FROM plan_tenants UNION SELECT PlanID FROM staged_users
      UNION SELECT PlanID FROM staged_memberships UNION SELECT PlanID FROM staged_groups) p
WHERE p.PlanID IS NOT NULL
"""


def roundtrip_loss_summary(plan_tenants: DataFrame, live: Directory, plan_id: int | None) -> DataFrame:
    """What backing up a plan and restoring it at once deletes and reinserts, per live table."""
    keys = plan_keys(plan_tenants, plan_id)
    names = scoped_names(live.dir_users, keys)
    staged_users = bk.extract_users(live.dir_users, keys, plan_id)
    staged_memberships = bk.extract_memberships(live.dir_memberships, names, plan_id)
    staged_groups = bk.extract_groups(live.dir_groups, live.dir_memberships, names, plan_id)
    counts = {
        "dir_users": (scoped_users(live.dir_users, keys), staged_users),
        "dir_memberships": (
            semi_join_keys(live.dir_memberships, "UserName", names),
            staged_memberships,
        ),
        "dir_groups": (None, not_in(staged_groups, "Objname", live.dir_groups, "Objname")),
        "task_records": (rs.purged_task_records(live.task_records, names), None),
        "task_flows": (
            semi_join_keys(live.task_flows, "Starter", names),
            None,
        ),
    }
    def count_of(df: DataFrame | None) -> Column:
        if df is None:
            return F.lit(0).cast("long")
        return df.agg(F.count(F.lit(1)).cast("long")).scalar()

    one = plan_tenants.sparkSession.range(1)
    rows = [
        one.select(
            F.lit(table).alias("table_name"),
            count_of(deleted).alias("rows_deleted"),
            count_of(reinserted).alias("rows_reinserted"),
        )
        for table, (deleted, reinserted) in counts.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


_EXTRACT_GROUPS_NOT_LIVE_1 = (
    f"SELECT * FROM ({bk.EXTRACT_GROUPS_SQL}) "
    "WHERE rtrim(lower(Objname)) NOT IN (SELECT rtrim(lower(Objname)) FROM dir_groups)"
)

ROUNDTRIP_LOSS_SUMMARY_SQL = f"""
SELECT 'dir_users' AS table_name,
       (SELECT count(*) FROM dir_users) - (SELECT count(*) FROM ({rs.PURGE_USERS_SQL})) AS rows_deleted,
       (SELECT count(*) FROM ({bk.EXTRACT_USERS_SQL})) AS rows_reinserted
UNION ALL
SELECT 'dir_memberships',
       (SELECT count(*) FROM dir_memberships) - (SELECT count(*) FROM ({rs.PURGE_MEMBERSHIPS_SQL})),
       (SELECT count(*) FROM ({bk.EXTRACT_MEMBERSHIPS_SQL}))
UNION ALL
SELECT 'dir_groups', 0, (SELECT count(*) FROM ({_EXTRACT_GROUPS_NOT_LIVE_1}))
UNION ALL
SELECT 'task_records', (SELECT count(*) FROM ({rs.PURGED_TASK_RECORDS_SQL})), 0
UNION ALL
SELECT 'task_flows',
       (SELECT count(*) FROM task_flows) - (SELECT count(*) FROM ({rs.PURGE_TASK_FLOWS_SQL})), 0
"""
