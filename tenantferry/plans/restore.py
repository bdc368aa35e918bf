"""Restore: cascade-delete a plan's tenants from the live tables, then reload them from staging.

The source statements run one after another, but none reads a table that an earlier one changed
except the table it appends to, so the five new tables are independent expressions over the
tables as they were before the restore:

    dir_memberships' = (dir_memberships ▷ scoped names) ∪all staged memberships of the plan
    task_records'    =  task_records ▷ scoped names
    task_flows'      =  task_flows ▷ scoped names
    dir_users'       = (dir_users ▷ plan keys) ∪all staged users of the plan
    dir_groups'      =  dir_groups ∪all (staged groups of the plan whose name is NOT IN live groups)

Child rows are selected with the live users as they were before the restore, never with the
staged ones.  Task history is deleted and never restored.  Appended rows get new ids after the
largest existing id (see ``operators.ids``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.operators.ids import assign_ids, id_floor
from tenantferry.operators.links import (
    anti_join_keys,
    delete_where_in,
    distinct_for_join,
    not_in,
    semi_join_keys,
)
from tenantferry.operators.rows import append_rows
from tenantferry.plans.scope import filter_plan, scoped_names
from tenantferry.session import run_concurrently
from tenantferry.sources.schemas import (
    GROUP_COPY_COLUMNS,
    MEMBERSHIP_COPY_COLUMNS,
    USER_COPY_COLUMNS,
)
from tenantferry.sources.tables import Directory, Snapshot


def purge_users(users: DataFrame, keys: DataFrame, exact: bool = False) -> DataFrame:
    """Live users whose routing key matches no key of the plan; NULL keys survive."""
    return delete_where_in(users, "DBSwitch", keys, "dbswitch", exact)


def purge_memberships(memberships: DataFrame, names: DataFrame, exact: bool = False) -> DataFrame:
    """Memberships whose user name is no scoped login (``names`` from ``scoped_names``)."""
    return anti_join_keys(memberships, "UserName", names, exact)


def purge_task_records(records: DataFrame, names: DataFrame, exact: bool = False) -> DataFrame:
    """Task records whose operator is no scoped login; replays and late rows kept as they are."""
    return anti_join_keys(records, "Operator", names, exact)


def purged_task_records(records: DataFrame, names: DataFrame, exact: bool = False) -> DataFrame:
    """The task records a restore deletes: the complement of ``purge_task_records``."""
    return semi_join_keys(records, "Operator", names, exact)


def purged_rows(df: DataFrame, column: str, names: DataFrame, exact: bool = False) -> DataFrame:
    """The rows of ``df`` a restore deletes because ``column`` is a scoped login."""
    return semi_join_keys(df, column, names, exact)


def purge_task_flows(flows: DataFrame, names: DataFrame, exact: bool = False) -> DataFrame:
    """Task flows whose starter is no scoped login."""
    return anti_join_keys(flows, "Starter", names, exact)


def restored_user_rows(
    staged_users: DataFrame, users: DataFrame, plan_id: int | None,
) -> DataFrame:
    """The plan's staged users with new ids after the largest live id, in copied-column order."""
    rows = filter_plan(staged_users, plan_id).select(*USER_COPY_COLUMNS)
    return assign_ids(rows, USER_COPY_COLUMNS, id_floor(users))


def restored_membership_rows(
    staged_memberships: DataFrame, memberships: DataFrame, plan_id: int | None,
) -> DataFrame:
    """The plan's staged memberships with new ids after the largest live id."""
    rows = filter_plan(staged_memberships, plan_id).select(*MEMBERSHIP_COPY_COLUMNS)
    return assign_ids(rows, MEMBERSHIP_COPY_COLUMNS, id_floor(memberships))


def inserted_groups(
    groups: DataFrame, staged_groups: DataFrame, plan_id: int | None, exact: bool = False,
) -> DataFrame:
    """The plan's staged groups whose name is NOT IN the live names (three-valued)."""
    staged = filter_plan(staged_groups, plan_id).select(*GROUP_COPY_COLUMNS)
    return not_in(staged, "Objname", groups, "Objname", exact)


def restored_group_rows(
    groups: DataFrame, staged_groups: DataFrame, plan_id: int | None, exact: bool = False,
) -> DataFrame:
    """Inserted groups with new ids after the largest live group id."""
    return assign_ids(
        inserted_groups(groups, staged_groups, plan_id, exact), GROUP_COPY_COLUMNS, id_floor(groups),
    )


def restore_users(
    users: DataFrame, keys: DataFrame, staged_users: DataFrame, plan_id: int | None,
    exact: bool = False,
) -> DataFrame:
    """Surviving users plus the plan's staged users; live columns outside the copy list are NULL
    for the appended rows."""
    survivors = purge_users(users, keys, exact)
    return append_rows(survivors, restored_user_rows(staged_users, users, plan_id))


def restore_memberships(
    memberships: DataFrame, names: DataFrame, staged_memberships: DataFrame, plan_id: int | None,
    exact: bool = False,
) -> DataFrame:
    survivors = purge_memberships(memberships, names, exact)
    appended = restored_membership_rows(staged_memberships, memberships, plan_id)
    return append_rows(survivors, appended)


def restore_groups(
    groups: DataFrame, staged_groups: DataFrame, plan_id: int | None, exact: bool = False,
) -> DataFrame:
    """Live groups unchanged plus the inserted ones; groups are never deleted or updated."""
    return append_rows(groups, restored_group_rows(groups, staged_groups, plan_id, exact))


@dataclass(frozen=True)
class RestoreResult:
    directory: Directory
    archive: DataFrame  # task records that the restore deletes
    new_users: DataFrame  # users that it adds


def restore(
    live: Directory, keys: DataFrame, staged: Snapshot, plan_id: int | None,
    names: DataFrame | None = None, exact: bool = False,
) -> RestoreResult:
    """The five new live tables, all computed from ``live`` as it was before the restore."""
    if names is None:
        names = scoped_names(live.dir_users, keys, exact)
    # The three id assignments checkpoint their rows; they are independent, so they
    # run as concurrent jobs.
    new_users, memberships, groups = run_concurrently([
        lambda: restored_user_rows(staged.staged_users, live.dir_users, plan_id),
        lambda: restore_memberships(
            live.dir_memberships, names, staged.staged_memberships, plan_id, exact
        ),
        lambda: restore_groups(live.dir_groups, staged.staged_groups, plan_id, exact),
    ])
    new = Directory(
        dir_users=append_rows(purge_users(live.dir_users, keys, exact), new_users),
        dir_memberships=memberships,
        dir_groups=groups,
        task_records=purge_task_records(live.task_records, names, exact),
        task_flows=purge_task_flows(live.task_flows, names, exact),
    )
    return RestoreResult(new, purged_task_records(live.task_records, names, exact), new_users)


def orphan_task_records_after_restore(
    records: DataFrame, flows: DataFrame, names: DataFrame,
) -> DataFrame:
    """Task records a restore keeps whose flow it deletes (flows and records purge by other names)."""
    deleted_flow_ids = distinct_for_join(
        semi_join_keys(flows, "Starter", names).select("flow_id").where(F.col("flow_id").isNotNull()),
        "flow_id",
    )
    kept = purge_task_records(records, names)
    return kept.join(deleted_flow_ids, "flow_id", "left_semi").select(*records.columns)


# Reference SQL, plan 1, names folded by rtrim(lower(…)).
_KEYS_1 = (
    "SELECT rtrim(lower('''AGT_TRAD.'',''' || SourceEDB || '.''')) FROM plan_tenants "
    "WHERE PlanID = 1 AND lower(SourceEDB) LIKE 'edb_a_____'"
)
_NAMES_1 = (
    f"SELECT rtrim(lower(objname)) FROM dir_users "
    f"WHERE objname IS NOT NULL AND rtrim(lower(DBSwitch)) IN ({_KEYS_1})"
)


def _not_scoped(column: str) -> str:
    return f"({column} IS NULL OR rtrim(lower({column})) NOT IN ({_NAMES_1}))"


def _order(columns: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in columns)


PURGE_USERS_SQL = f"""
SELECT * FROM dir_users
WHERE DBSwitch IS NULL OR rtrim(lower(DBSwitch)) NOT IN ({_KEYS_1})
"""

PURGE_MEMBERSHIPS_SQL = f"SELECT * FROM dir_memberships WHERE {_not_scoped('UserName')}"
PURGE_TASK_RECORDS_SQL = f"SELECT * FROM task_records WHERE {_not_scoped('Operator')}"
PURGE_TASK_FLOWS_SQL = f"SELECT * FROM task_flows WHERE {_not_scoped('Starter')}"
PURGED_TASK_RECORDS_SQL = (
    f"SELECT * FROM task_records WHERE rtrim(lower(Operator)) IN ({_NAMES_1})"
)

RESTORED_USER_IDS_SQL = f"""
SELECT (SELECT greatest(coalesce(max(objid), 0), 0) FROM dir_users)
       + row_number() OVER (ORDER BY {_order(USER_COPY_COLUMNS)}) AS objid,
       {", ".join(USER_COPY_COLUMNS)}
FROM staged_users WHERE PlanID = 1
"""

RESTORED_MEMBERSHIP_IDS_SQL = f"""
SELECT (SELECT greatest(coalesce(max(objid), 0), 0) FROM dir_memberships)
       + row_number() OVER (ORDER BY {_order(MEMBERSHIP_COPY_COLUMNS)}) AS objid,
       UserName, GroupName, MainDuty
FROM staged_memberships WHERE PlanID = 1
"""

_INSERTED_GROUPS_1 = f"""
SELECT {", ".join(GROUP_COPY_COLUMNS)} FROM staged_groups
WHERE PlanID = 1 AND rtrim(lower(Objname)) NOT IN (SELECT rtrim(lower(Objname)) FROM dir_groups)
"""

RESTORED_GROUP_IDS_SQL = f"""
SELECT (SELECT greatest(coalesce(max(objid), 0), 0) FROM dir_groups)
       + row_number() OVER (ORDER BY {_order(GROUP_COPY_COLUMNS)}) AS objid, *
FROM ({_INSERTED_GROUPS_1})
"""

RESTORE_USERS_SQL = f"{PURGE_USERS_SQL} UNION ALL {RESTORED_USER_IDS_SQL}"
RESTORE_MEMBERSHIPS_SQL = f"{PURGE_MEMBERSHIPS_SQL} UNION ALL {RESTORED_MEMBERSHIP_IDS_SQL}"
RESTORE_GROUPS_SQL = f"SELECT * FROM dir_groups UNION ALL {RESTORED_GROUP_IDS_SQL}"

RESTORE_PLAN_SQL = f"""
WITH c AS (
  SELECT 'dir_users' AS table_name, (SELECT count(*) FROM dir_users) AS rows_before,
         (SELECT count(*) FROM dir_users) - (SELECT count(*) FROM ({PURGE_USERS_SQL})) AS rows_deleted,
         (SELECT count(*) FROM staged_users WHERE PlanID = 1) AS rows_inserted
  UNION ALL
  SELECT 'dir_memberships', (SELECT count(*) FROM dir_memberships),
         (SELECT count(*) FROM dir_memberships) - (SELECT count(*) FROM ({PURGE_MEMBERSHIPS_SQL})),
         (SELECT count(*) FROM staged_memberships WHERE PlanID = 1)
  UNION ALL
  SELECT 'dir_groups', (SELECT count(*) FROM dir_groups), 0,
         (SELECT count(*) FROM ({_INSERTED_GROUPS_1}))
  UNION ALL
  SELECT 'task_records', (SELECT count(*) FROM task_records),
         (SELECT count(*) FROM task_records) - (SELECT count(*) FROM ({PURGE_TASK_RECORDS_SQL})), 0
  UNION ALL
  SELECT 'task_flows', (SELECT count(*) FROM task_flows),
         (SELECT count(*) FROM task_flows) - (SELECT count(*) FROM ({PURGE_TASK_FLOWS_SQL})), 0
)
SELECT table_name, rows_before, rows_deleted, rows_inserted,
       rows_before - rows_deleted + rows_inserted AS rows_after
FROM c
"""

# The same with names as they are stored.
RESTORE_PLAN_EXACT_SQL = RESTORE_PLAN_SQL.replace("rtrim(lower(", "((").replace("lower(SourceEDB)", "SourceEDB")

ORPHAN_TASK_RECORDS_AFTER_RESTORE_SQL = f"""
SELECT * FROM task_records
WHERE {_not_scoped('Operator')}
  AND flow_id IN (SELECT flow_id FROM task_flows WHERE rtrim(lower(Starter)) IN ({_NAMES_1}))
"""
