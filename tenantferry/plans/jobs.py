"""Whole jobs: backup, restore and the migrate entry point that picks one of them.

Each job resolves the plan's keys once and materializes them (and, for a restore, the scoped
logins) into the shared checkpoint folder, so that every statement of the job sees the same key
set even if the plan table changes while it runs.  Reported row counts come from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tenantferry.operators.links import link_keys
from tenantferry.plans import backup as bk
from tenantferry.plans import restore as rs
from tenantferry.plans.scope import filter_plan, held_keys, materialized_scope, scoped_users
from tenantferry.session import count_rows, run_concurrently
from tenantferry.sources import schemas
from tenantferry.sources.live import Change, LiveStore
from tenantferry.sources.staging import StagingStore
from tenantferry.sources.tables import Directory, Snapshot

BACKUP_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("PlanID", T.IntegerType()),
    T.StructField("rows_written", T.LongType()),
])
RESTORE_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_deleted", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])
MIGRATE_REPORT = T.StructType([
    T.StructField("branch", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])


def backup_extracts(
    live: Directory, plan_tenants: DataFrame, plan_id: int | None,
) -> dict[str, DataFrame]:
    """The three extracts of a plan, sharing one materialized key set and scoped-login set.

    The names of its groups are materialized too, so that groups need no shuffle to meet them.
    """
    keys, names = materialized_scope(plan_tenants, live.dir_users, plan_id)
    group_names = held_keys(bk.scoped_group_names(live.dir_memberships, names))
    return {
        "staged_users": bk.extract_users(live.dir_users, keys, plan_id),
        "staged_memberships": bk.extract_memberships(live.dir_memberships, names, plan_id),
        "staged_groups": bk.extract_named_groups(live.dir_groups, group_names, plan_id),
    }


def run_backup(
    spark: SparkSession, live: Directory, plan_tenants: DataFrame, store: StagingStore,
    plan_id: int | None,
) -> DataFrame:
    """Stage the plan's users, memberships and groups as its newest version; report rows now staged.

    Live tables are only read.  A NULL plan id writes nothing and reports nothing.
    """
    return spark.createDataFrame(backup_report(live, plan_tenants, store, plan_id), BACKUP_REPORT)


def backup_report(
    live: Directory, plan_tenants: DataFrame, store: StagingStore, plan_id: int | None,
    report: bool = True, tag: str | None = None,
) -> list[tuple]:
    """Run the backup; (table_name, PlanID, rows_written) per staging table.

    The plan gets a new version in ``store``, marked with ``tag``; earlier ones stay.  With ``report=False`` the rows now staged are not counted and nothing is returned.
    """
    if plan_id is None:
        return []
    version = store.add_backup(plan_id, backup_extracts(live, plan_tenants, plan_id), tag)
    if not report:
        return []
    staged = count_rows(store.plan_snapshot(plan_id, version).tables())
    return [(t, int(plan_id), staged[t]) for t in schemas.STAGING_TABLES]


def run_restore(
    spark: SparkSession, store: LiveStore, plan_tenants: DataFrame, staged: Snapshot,
    plan_id: int | None, archive_location: str | None = None, keep_unchanged: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Cascade-delete and reload ``plan_id``; one report row per live table (see restore_report)."""
    rows = restore_report(
        store, plan_tenants, staged, plan_id, archive_location, keep_unchanged, exact=exact
    )
    return spark.createDataFrame(rows, RESTORE_REPORT)


def restore_report(
    store: LiveStore, plan_tenants: DataFrame, staged: Snapshot, plan_id: int | None,
    archive_location: str | None = None, keep_unchanged: bool = False, tag: str | None = None,
    report: bool = True, exact: bool = False, by_changes: bool = False,
) -> list[tuple]:
    """Cascade-delete and reload ``plan_id`` into a new version of the live store.

    The archive of deleted task records is written first, then all five tables to a new version
    folder, then the manifest switch.  With ``keep_unchanged`` a table with nothing deleted and
    nothing inserted is not rewritten and the new manifest keeps its current files.  Deleted rows
    follow from the written tables: rows before, plus rows inserted, less rows after.  Staging is
    only read.  A NULL plan id writes nothing and reports zero changes.  With ``exact`` names and
    keys match character for character, as on a target with a binary collation.  With ``by_changes``
    users and task history get what changed written beside their files, not all their rows anew; the
    store matches such keys ignoring case, so this does not go with ``exact``.
    """
    if exact and by_changes:
        raise ValueError("exact restores write whole tables")
    before = store.directory()
    if plan_id is None:
        before_counts = count_rows(before.tables())
        return [(n, before_counts[n], 0, 0, before_counts[n]) for n in schemas.LIVE_TABLES]
    keys, names = materialized_scope(plan_tenants, before.dir_users, plan_id, exact)
    result = rs.restore(before, keys, staged, plan_id, names, exact)
    if archive_location:
        result.archive.write.mode("errorifexists").parquet(archive_location)
    inserted = {
        "dir_users": filter_plan(staged.staged_users, plan_id),
        "dir_memberships": filter_plan(staged.staged_memberships, plan_id),
        "dir_groups": rs.inserted_groups(before.dir_groups, staged.staged_groups, plan_id, exact),
    }
    changes = {}
    if by_changes:
        changes = {
            "dir_users": Change(link_keys(keys, "dbswitch"), result.new_users),
            "task_records": Change(names), "task_flows": Change(names),
        }
    unchanged: frozenset[str] = frozenset()
    if keep_unchanged:
        deleted = {
            "dir_users": scoped_users(before.dir_users, keys, exact),
            "dir_memberships": rs.purged_rows(before.dir_memberships, "UserName", names, exact),
            "task_records": result.archive,
            "task_flows": rs.purged_rows(before.task_flows, "Starter", names, exact),
        }
        effects = {("deleted", n): df for n, df in deleted.items() if n not in changes}
        effects |= {("inserted", n): df for n, df in inserted.items() if n not in changes}
        found = run_concurrently([lambda df=df: df.isEmpty() for df in effects.values()])
        touched = {n for (_, n), empty in zip(effects, found, strict=True) if not empty}
        unchanged = frozenset(n for n in schemas.LIVE_TABLES if n not in touched and n not in changes)
    store.publish(result.directory, unchanged, tag=tag, changes=changes)
    if not report:
        return []
    counts = count_rows({
        **{f"before:{n}": df for n, df in before.tables().items()},
        **{f"inserted:{n}": df for n, df in inserted.items()},
        **{f"after:{n}": df for n, df in store.directory().tables().items()},
    })
    rows = []
    for n in schemas.LIVE_TABLES:
        was, new, now = counts[f"before:{n}"], counts.get(f"inserted:{n}", 0), counts[f"after:{n}"]
        rows.append((n, was, was + new - now, new, now))
    return rows


def check_flag(name: str, value) -> int | None:
    """Plan ids and branch flags are integers or NULL, as the procedure's parameters are."""
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"{name} must be an integer or None, got {type(value).__name__}")
    return value


def migrate(
    spark: SparkSession, live_store: LiveStore, staging: StagingStore, plan_tenants: DataFrame,
    plan_id: int | None, is_backup: int | None,
) -> DataFrame:
    """Back up ``plan_id`` when ``is_backup`` is 1, otherwise restore it (NULL included).

    One report row per table written: the rows staged for the plan after a backup, the table's new
    row count after a restore.  A NULL plan id writes nothing in either branch.
    """
    return spark.createDataFrame(
        migrate_report(live_store, staging, plan_tenants, plan_id, is_backup), MIGRATE_REPORT
    )


def migrate_report(
    live_store: LiveStore, staging: StagingStore, plan_tenants: DataFrame,
    plan_id: int | None, is_backup: int | None, tag: str | None = None, report: bool = True,
    keep_unchanged: bool = False, by_changes: bool = False,
) -> list[tuple]:
    """Run one branch; (branch, table_name, rows_written) per table written.

    ``tag`` marks what the branch publishes (the queue passes the request's identity).
    With ``report=False`` the branch skips the row counts it would only report, and returns [].
    A restore uses the plan's newest complete backup.
    """
    plan_id = check_flag("plan_id", plan_id)
    is_backup = check_flag("is_backup", is_backup)
    if plan_id is None:
        return []
    if is_backup == 1:
        rows = backup_report(live_store.directory(), plan_tenants, staging, plan_id, report, tag)
        return [("backup", table, written) for table, _, written in rows]
    rows = restore_report(
        live_store, plan_tenants, staging.plan_snapshot(plan_id), plan_id, tag=tag, report=report,
        keep_unchanged=keep_unchanged, by_changes=by_changes,
    )
    return [("restore", table, after) for table, _, _, _, after in rows]


MIGRATE_SQL = f"""
SELECT 'backup' AS branch, table_name, rows_written FROM ({bk.BACKUP_PLAN_SQL})
"""
