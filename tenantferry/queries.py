"""Query entry points: each takes a session and the folder holding the tables.

The folder holds one ``<table>.parquet`` per table (plan_tenants, migration_requests, the five
live tables and the three staging tables).  Functions that must write (backups, restores, the
request queue, archives, quarantines) write under a fresh folder in the shared checkpoint folder
and return what they wrote, read back; inputs are never modified.  Plan-parameterised queries
default to plan 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantferry.operators.hierarchy import ancestors
from tenantferry.plans import audit, backup, cutover, dryrun, jobs, moves, restore, sync, versions
from tenantferry.plans.scope import (
    all_plan_keys,
    filter_plan,
    plan_keys as resolve_plan_keys,
    plan_tenant_rejects as reject_plan_rows,
    scoped_names,
)
from tenantferry.session import materialize, new_work_dir
from tenantferry.sources import schemas
from tenantferry.sources.live import LiveStore
from tenantferry.sources.staging import StagingStore
from tenantferry.sources.tables import Snapshot, read_directory, read_snapshot, read_table, table_path
from tenantferry.streaming import requests as request_queue
from tenantferry.streaming import task_log


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _keys(spark: SparkSession, root: str, plan_id, exact: bool = False) -> DataFrame:
    return resolve_plan_keys(_t(spark, root, "plan_tenants"), plan_id, exact)


def _names(spark: SparkSession, root: str, plan_id) -> DataFrame:
    return scoped_names(_t(spark, root, "dir_users"), _keys(spark, root, plan_id))


# Plan keys -------------------------------------------------------------------------------------

def plan_keys(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Routing keys of a plan's tenant databases."""
    return _keys(spark, root, plan_id)


def plan_tenant_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Plan rows no job will use, written to a quarantine folder and returned from there."""
    rejects = reject_plan_rows(_t(spark, root, "plan_tenants"))
    location = new_work_dir(spark, "quarantine") + "/plan_tenants"
    rejects.write.mode("errorifexists").parquet(location)
    return spark.read.schema("PlanID int, SourceEDB string, reason string").parquet(location)


# Backup ----------------------------------------------------------------------------------------

def extract_users(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Users a backup of the plan stages: its tenants' users, placeholders skipped, tagged with PlanID."""
    return backup.extract_users(_t(spark, root, "dir_users"), _keys(spark, root, plan_id), plan_id)


def extract_users_exact(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """As extract_users, but names and keys must match character for character."""
    keys = _keys(spark, root, plan_id, exact=True)
    return backup.extract_users(_t(spark, root, "dir_users"), keys, plan_id, exact=True)


def extract_memberships(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Memberships a backup of the plan stages: those of its scoped users' logins."""
    return backup.extract_memberships(
        _t(spark, root, "dir_memberships"), _names(spark, root, plan_id), plan_id
    )


def extract_groups(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Groups a backup of the plan stages: those its scoped users' memberships name."""
    return backup.extract_groups(
        _t(spark, root, "dir_groups"), _t(spark, root, "dir_memberships"),
        _names(spark, root, plan_id), plan_id,
    )


def _written_staging(
    spark: SparkSession, root: str, table: str, extract: DataFrame, plans: DataFrame,
) -> DataFrame:
    """One staging table with the rows of ``plans`` replaced by ``extract``, written in one job.

    Plans without extracted rows end up empty; staged plans that ``plans`` does not name stay.
    """
    others = _t(spark, root, table).join(plans, "PlanID", "left_anti")
    location = f"{new_work_dir(spark, 'backup')}/{table}"
    columns = schemas.SCHEMAS[table].fieldNames()
    rows = others.select(*columns).unionByName(extract.select(*columns))
    rows.hint("rebalance", "PlanID").write.partitionBy("PlanID").parquet(location)
    return spark.read.schema(schemas.SCHEMAS[table]).parquet(location).select(*columns)


def _after_backup(spark: SparkSession, root: str, table: str, extract: DataFrame, plan_id) -> DataFrame:
    plans = spark.createDataFrame([(plan_id,)], "PlanID int")
    return _written_staging(spark, root, table, extract, plans)


def staged_users_after_backup(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """The staged user table after backing up the plan (other plans untouched)."""
    return _after_backup(spark, root, "staged_users", extract_users(spark, root, plan_id), plan_id)


def staged_memberships_after_backup(
    spark: SparkSession, root: str, plan_id: int | None = 1,
) -> DataFrame:
    """The staged membership table after backing up the plan."""
    rows = extract_memberships(spark, root, plan_id)
    return _after_backup(spark, root, "staged_memberships", rows, plan_id)


def staged_groups_after_backup(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """The staged group table after backing up the plan."""
    return _after_backup(spark, root, "staged_groups", extract_groups(spark, root, plan_id), plan_id)


def backup_plan(
    spark: SparkSession, root: str, plan_id: int | None = 1, staging: str | None = None,
) -> DataFrame:
    """Whole backup job into a staging store; reports rows now staged per table.

    ``staging`` is the store's folder, where a later ``restore_plan`` finds the backup; it is laid
    out from the staging tables of ``root`` when first used.  Without it the store is a new one.
    """
    place = staging or new_work_dir(spark, "backup") + "/staging"
    store = StagingStore.open_or_create(spark, place, read_snapshot(spark, root))
    return jobs.run_backup(
        spark, read_directory(spark, root), _t(spark, root, "plan_tenants"), store, plan_id
    )


def _all_plans_store(spark: SparkSession, root: str, table: str, rows: DataFrame) -> DataFrame:
    """Back up every plan of the plan table into a new staging store; returns those plans' rows.

    Every plan of the plan table is replaced, also with zero rows, so stale snapshots of plans
    whose extract is now empty are cleared; staged plans absent from the plan table stay.
    """
    plans = _t(spark, root, "plan_tenants").where(F.col("PlanID").isNotNull())
    plans = plans.select("PlanID").distinct()
    return _written_staging(spark, root, table, rows, plans).join(plans, "PlanID", "left_semi")


def backup_all_plans(spark: SparkSession, root: str) -> DataFrame:
    """Every plan's user extract at once, a user once per plan that covers its tenant."""
    rows = backup.backup_all_plans(
        _t(spark, root, "dir_users"), all_plan_keys(_t(spark, root, "plan_tenants"))
    )
    return _all_plans_store(spark, root, "staged_users", rows)


def backup_all_plans_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Every plan's membership extract at once."""
    rows = backup.backup_all_plans_memberships(
        _t(spark, root, "dir_memberships"), _t(spark, root, "dir_users"),
        all_plan_keys(_t(spark, root, "plan_tenants")),
    )
    return _all_plans_store(spark, root, "staged_memberships", rows)


def backup_all_plans_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every plan's group extract at once."""
    rows = backup.backup_all_plans_groups(
        _t(spark, root, "dir_groups"), _t(spark, root, "dir_memberships"),
        _t(spark, root, "dir_users"), all_plan_keys(_t(spark, root, "plan_tenants")),
    )
    return _all_plans_store(spark, root, "staged_groups", rows)


def backup_size_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: keys, users, memberships and groups each plan's backup would stage."""
    return dryrun.backup_size_by_plan(_t(spark, root, "plan_tenants"), read_directory(spark, root))


# Restore ---------------------------------------------------------------------------------------

def purge_users(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Live users that survive the plan's restore delete."""
    return restore.purge_users(_t(spark, root, "dir_users"), _keys(spark, root, plan_id))


def purge_memberships(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Live memberships that survive the plan's restore delete."""
    return restore.purge_memberships(_t(spark, root, "dir_memberships"), _names(spark, root, plan_id))


def purge_task_records(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Task records that survive the plan's restore delete."""
    return restore.purge_task_records(_t(spark, root, "task_records"), _names(spark, root, plan_id))


def purge_task_flows(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Task flows that survive the plan's restore delete."""
    return restore.purge_task_flows(_t(spark, root, "task_flows"), _names(spark, root, plan_id))


def purged_task_records(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """The task history a restore deletes, written to an archive folder and read back."""
    rows = restore.purged_task_records(_t(spark, root, "task_records"), _names(spark, root, plan_id))
    location = new_work_dir(spark, "archive") + "/task_records"
    rows.write.mode("errorifexists").parquet(location)
    return spark.read.schema(schemas.TASK_RECORDS).parquet(location)


def restore_users(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """The live user table after the plan's restore, appended users numbered after the largest id."""
    return restore.restore_users(
        _t(spark, root, "dir_users"), _keys(spark, root, plan_id),
        _t(spark, root, "staged_users"), plan_id,
    )


def restore_memberships(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """The live membership table after the plan's restore."""
    return restore.restore_memberships(
        _t(spark, root, "dir_memberships"), _names(spark, root, plan_id),
        _t(spark, root, "staged_memberships"), plan_id,
    )


def restore_groups(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """The live group table after the plan's restore: missing staged groups added."""
    return restore.restore_groups(_t(spark, root, "dir_groups"), _t(spark, root, "staged_groups"), plan_id)


def restored_user_ids(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """The users a restore appends, with their new ids."""
    return restore.restored_user_rows(_t(spark, root, "staged_users"), _t(spark, root, "dir_users"), plan_id)


def restored_membership_ids(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """The memberships a restore appends, with their new ids."""
    return restore.restored_membership_rows(
        _t(spark, root, "staged_memberships"), _t(spark, root, "dir_memberships"), plan_id
    )


def restored_group_ids(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """The groups a restore inserts, with their new ids."""
    return restore.restored_group_rows(_t(spark, root, "dir_groups"), _t(spark, root, "staged_groups"), plan_id)


def _live_store(spark: SparkSession, root: str, work: str) -> LiveStore:
    """A live store whose first version points at the given live tables (nothing is copied)."""
    return LiveStore.create(
        spark, f"{work}/live", {n: table_path(root, n) for n in schemas.LIVE_TABLES}
    )


def restore_plan(
    spark: SparkSession, root: str, plan_id: int | None = 1, staging: str | None = None,
    live: str | None = None, exact: bool = False, version: int | None = None,
) -> DataFrame:
    """Whole restore job into a new version of a live store; reports per-table row counts.

    ``staging`` is the folder of a store that ``backup_plan`` has filled, perhaps from another
    directory; without it the staging tables of ``root`` are read.  ``version`` picks one of the plan's
    backups there by number; the newest is the default.  ``live`` is the folder of the
    live store: it starts with the tables of ``root`` when first used, and later calls go on from
    its newest version.  Without it the store is a new one.
    """
    work = new_work_dir(spark, "restore")
    tables = {n: table_path(root, n) for n in schemas.LIVE_TABLES}
    store = LiveStore.open_or_create(spark, live or f"{work}/live", tables)
    if staging:
        staged = StagingStore(spark, staging).plan_snapshot(plan_id, version)
    else:
        staged = read_snapshot(spark, root)
    return jobs.run_restore(
        spark, store, _t(spark, root, "plan_tenants"), staged, plan_id,
        archive_location=f"{work}/archive/task_records", exact=exact,
    )


def restore_plan_exact(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """As restore_plan, but names and keys must match character for character."""
    return restore_plan(spark, root, plan_id, exact=True)


def migrate(
    spark: SparkSession, root: str, plan_id: int | None = 1, is_backup: int | None = 1,
) -> DataFrame:
    """Back up (flag 1) or restore (any other flag) one plan; reports the tables written."""
    work = new_work_dir(spark, "migrate")
    live = _live_store(spark, root, work)
    staging = StagingStore.create(spark, f"{work}/staging", read_snapshot(spark, root))
    return jobs.migrate(spark, live, staging, _t(spark, root, "plan_tenants"), plan_id, is_backup)


def restore_impact_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: rows each plan's restore would delete and insert per live table."""
    return dryrun.restore_impact_by_plan(
        _t(spark, root, "plan_tenants"), read_directory(spark, root),
        _t(spark, root, "staged_users"), _t(spark, root, "staged_memberships"),
        _t(spark, root, "staged_groups"),
    )


def roundtrip_loss_summary(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """What a backup followed at once by a restore of the plan loses, per live table."""
    return dryrun.roundtrip_loss_summary(
        _t(spark, root, "plan_tenants"), read_directory(spark, root), plan_id
    )


def orphan_task_records_after_restore(
    spark: SparkSession, root: str, plan_id: int | None = 1,
) -> DataFrame:
    """Task records a restore keeps whose flow it deletes."""
    return restore.orphan_task_records_after_restore(
        _t(spark, root, "task_records"), _t(spark, root, "task_flows"), _names(spark, root, plan_id)
    )


def post_restore_orphan_memberships(
    spark: SparkSession, root: str, plan_id: int | None = 1,
) -> DataFrame:
    """Memberships of the restored directory that point at no restored user or group."""
    keys = _keys(spark, root, plan_id)
    users = _t(spark, root, "dir_users")
    names = scoped_names(users, keys)
    new_users = restore.purge_users(users, keys).select("objname").unionByName(
        filter_plan(_t(spark, root, "staged_users"), plan_id).select("objname")
    )
    groups = _t(spark, root, "dir_groups")
    new_groups = groups.select("Objname").unionByName(
        restore.inserted_groups(groups, _t(spark, root, "staged_groups"), plan_id).select("Objname")
    )
    new_memberships = restore.purge_memberships(_t(spark, root, "dir_memberships"), names).select(
        *schemas.MEMBERSHIP_COPY_COLUMNS
    ).unionByName(
        filter_plan(_t(spark, root, "staged_memberships"), plan_id).select(
            *schemas.MEMBERSHIP_COPY_COLUMNS
        )
    )
    flagged = audit.orphan_links(new_memberships, new_users, new_groups)
    return flagged.select(
        *schemas.MEMBERSHIP_COPY_COLUMNS, audit.missing_kind("_user_ok", "_group_ok").alias("missing")
    ).where(F.col("missing").isNotNull())


def restore_rerun_drift(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Memberships whose copy count changes when the same restore runs twice."""
    keys = _keys(spark, root, plan_id)
    users = _t(spark, root, "dir_users")
    staged_users = _t(spark, root, "staged_users")
    staged_memberships = filter_plan(_t(spark, root, "staged_memberships"), plan_id)
    first_users = restore.purge_users(users, keys).select(*schemas.USER_COPY_COLUMNS).unionByName(
        filter_plan(staged_users, plan_id).select(*schemas.USER_COPY_COLUMNS)
    )
    first_memberships = restore.purge_memberships(
        _t(spark, root, "dir_memberships"), scoped_names(users, keys)
    ).select(*schemas.MEMBERSHIP_COPY_COLUMNS).unionByName(
        staged_memberships.select(*schemas.MEMBERSHIP_COPY_COLUMNS)
    )
    return audit.restore_rerun_drift(first_users, first_memberships, keys, staged_memberships)


def staged_user_login_conflicts(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Staged users whose login a kept live user already holds."""
    kept = restore.purge_users(_t(spark, root, "dir_users"), _keys(spark, root, plan_id))
    staged = filter_plan(_t(spark, root, "staged_users"), plan_id)
    return audit.staged_user_login_conflicts(kept, staged)


# Moves to another directory ---------------------------------------------------------------------

def tenant_move_preview(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Per user naming a tenant of the plan: is it staged, is it deleted, and its new id."""
    return moves.tenant_move_preview(_t(spark, root, "dir_users"), _t(spark, root, "plan_tenants"), plan_id)


def _target_store(spark: SparkSession, root: str, work: str) -> LiveStore:
    tables = {n: table_path(root, t) for n, t in schemas.TARGET_TABLES.items()}
    return LiveStore.create(spark, f"{work}/target", tables)


def _move(spark: SparkSession, root: str, plan_id: int | None, job):
    """Run a move of a plan from the live tables to the target; the target store and what ``job`` returns."""
    work = new_work_dir(spark, "move")
    target = _target_store(spark, root, work)
    staging = StagingStore.create(spark, f"{work}/staging", read_snapshot(spark, root))
    return target, job(read_directory(spark, root), target, staging, _t(spark, root, "plan_tenants"), plan_id)


def _moved(spark: SparkSession, root: str, plan_id: int | None) -> LiveStore:
    """The target directory after the plan was backed up from the live tables and restored there."""
    return _move(spark, root, plan_id, moves.move_plan)[0]


def _one_table(tables: dict[str, DataFrame], *first: str) -> DataFrame:
    """Rows of the five tables under the target's table names, with the columns of all of them.

    Columns that a table lacks are NULL; those named in ``first`` come before the table's name.
    """
    types: dict[str, tuple[str, str]] = {}
    for table in ("dir_users", "dir_groups", "dir_memberships", "task_flows", "task_records"):
        for field in schemas.SCHEMAS[table]:
            types.setdefault(field.name.lower(), (field.name, field.dataType.simpleString()))
    out = None
    for table, rows in tables.items():
        has = {c.lower(): c for c in rows.columns}
        part = rows.select(*first, F.lit(schemas.TARGET_TABLES[table]).alias("table_name"), *[
            (F.col(has[low]) if low in has else F.lit(None)).cast(kind).alias(name)
            for low, (name, kind) in types.items()
        ])
        out = part if out is None else out.unionByName(part)
    return out


def backup_then_restore_directory(
    spark: SparkSession, root: str, plan_id: int | None = 1,
) -> DataFrame:
    """The target directory's five tables after a plan moved there, in one table of all columns."""
    return _one_table(_moved(spark, root, plan_id).directory().tables())


def relink_moved_parents(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Moves a plan, then repairs the moved rows' parent ids; one row per moved user and group."""
    before = read_directory(spark, root, schemas.TARGET_TABLES)
    last_user, last_group = (
        max(rows.agg(F.max("objid")).first()[0] or 0, 0) for rows in (before.dir_users, before.dir_groups)
    )
    target = _moved(spark, root, plan_id)
    links = moves.relink_moved_parents(target, _t(spark, root, "dir_groups"), last_user, last_group)
    return links.withColumn("table_name", F.replace("table_name", F.lit("dir_"), F.lit("target_")))


def move_task_history(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Moves a plan with its users' task history; returns the target's two task tables in one.

    ``source_id`` is a moved row's old flow or record id, and NULL for rows that were there before.
    """
    _, tables = _move(spark, root, plan_id, moves.move_plan_with_history)
    history = ["source_id", *schemas.TASK_FLOWS.fieldNames(), *schemas.TASK_RECORDS.fieldNames()]
    return _one_table(tables, "source_id").select("table_name", *dict.fromkeys(history))


def move_without_login_clashes(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Moves a plan under new logins where others on the target hold the old ones; one row per such login."""
    return _move(spark, root, plan_id, moves.move_plan_without_clashes)[1]


def sync_moved_plan(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Brings a plan's users and memberships on the target up to date; what happened per identity."""
    target = _target_store(spark, root, new_work_dir(spark, "sync"))
    found = sync.sync_plan(read_directory(spark, root), target, _t(spark, root, "plan_tenants"), plan_id)
    return found.withColumn("table_name", F.replace("table_name", F.lit("dir_"), F.lit("target_")))


def _cutover(spark: SparkSession, root: str) -> tuple[LiveStore, list[cutover.Change]]:
    """The target after all plans were backed up from the live tables and restored there in order."""
    staged = Snapshot(
        backup_all_plans(spark, root),
        backup_all_plans_memberships(spark, root),
        backup_all_plans_groups(spark, root),
    )
    target = _target_store(spark, root, new_work_dir(spark, "cutover"))
    return target, cutover.restore_all_plans(target, _t(spark, root, "plan_tenants"), staged)


def move_all_plans(spark: SparkSession, root: str) -> DataFrame:
    """Backs all plans up, restores them in order onto the target, and reports every restore."""
    _, changes = _cutover(spark, root)
    counts = "rows_before long, rows_deleted long, rows_inserted long, rows_after long"
    return spark.createDataFrame(
        [(c.plan_id, schemas.TARGET_TABLES[c.table], c.before, c.deleted, c.inserted, c.after) for c in changes],
        f"PlanID int, table_name string, {counts}",
    )


def undo_moves(spark: SparkSession, root: str, plan_id: int | None = 2) -> DataFrame:
    """Moves all plans, then takes back the restores from a plan on; one row per row that changes.

    The undo works from the target store's files alone, as it would in a later session.
    """
    target, _ = _cutover(spark, root)
    changed = cutover.undo_from(LiveStore(spark, target.root), plan_id)
    more = F.col("after") - F.col("before")
    return _one_table({
        table: rows.select(
            F.when(more > 0, "returned").otherwise("removed").alias("change"), *schemas.SCHEMAS[table].fieldNames(),
            F.explode(F.sequence(F.lit(1), F.abs(more))).alias("copy"),
        )
        for table, rows in changed.items()
    }, "change")


def move_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per plan: what the target directory lacks, or has too many of, compared with the source."""
    target = read_directory(spark, root, schemas.TARGET_TABLES)
    return moves.move_reconciliation(_t(spark, root, "plan_tenants"), read_directory(spark, root), target)


# Audits ----------------------------------------------------------------------------------------

def routing_key_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Live users whose routing key is not well formed, and why."""
    return audit.routing_key_anomalies(_t(spark, root, "dir_users"))


def cross_tenant_login_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Logins used in more than one tenant."""
    return audit.cross_tenant_login_collisions(_t(spark, root, "dir_users"))


def plan_overlap_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Tenant databases that belong to more than one plan."""
    return audit.plan_overlap_tenants(_t(spark, root, "plan_tenants"))


def orphan_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Live memberships that point at no live user or no live group."""
    return audit.orphan_memberships(
        _t(spark, root, "dir_memberships"), _t(spark, root, "dir_users"), _t(spark, root, "dir_groups")
    )


def dangling_staged_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Staged memberships whose user is not staged in the same plan."""
    return audit.dangling_staged_memberships(
        _t(spark, root, "staged_users"), _t(spark, root, "staged_memberships")
    )


def unscoped_staged_users(spark: SparkSession, root: str) -> DataFrame:
    """Staged users whose routing key is not among their plan's current keys."""
    return audit.unscoped_staged_users(_t(spark, root, "plan_tenants"), _t(spark, root, "staged_users"))


def staged_group_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Staged groups a restore skips as existing, is blocked on, or inserts twice."""
    return audit.staged_group_conflicts(_t(spark, root, "dir_groups"), _t(spark, root, "staged_groups"))


def collation_sensitive_links(spark: SparkSession, root: str) -> DataFrame:
    """Per table: name links to users that hold exactly, only folded, or not at all."""
    return audit.collation_sensitive_links(
        _t(spark, root, "dir_users"),
        {
            "dir_memberships": (_t(spark, root, "dir_memberships"), "UserName"),
            "task_records": (_t(spark, root, "task_records"), "Operator"),
            "task_flows": (_t(spark, root, "task_flows"), "Starter"),
            "staged_memberships": (_t(spark, root, "staged_memberships"), "UserName"),
        },
    )


def dangling_parent_links(spark: SparkSession, root: str) -> DataFrame:
    """Users and groups, live and staged, whose parent id names no live group."""
    return audit.dangling_parent_links(
        _t(spark, root, "dir_users"), _t(spark, root, "dir_groups"),
        _t(spark, root, "staged_users"), _t(spark, root, "staged_groups"),
    )


def tenant_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: users and the memberships, task records and flows linked to them."""
    return audit.tenant_sizes(
        _t(spark, root, "dir_users"), _t(spark, root, "dir_memberships"),
        _t(spark, root, "task_records"), _t(spark, root, "task_flows"),
    )


def staged_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per staging table and plan: rows that repeat whole."""
    return audit.staged_duplicate_rows(read_snapshot(spark, root).tables())


def snapshot_drift_users(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Staged users of the plan against what a backup would stage now."""
    live_rows = backup.extract_users(_t(spark, root, "dir_users"), _keys(spark, root, plan_id), plan_id)
    staged_rows = filter_plan(_t(spark, root, "staged_users"), plan_id)
    return audit.snapshot_drift(live_rows, staged_rows, schemas.USER_COPY_COLUMNS)


def snapshot_drift_memberships(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """Staged memberships of the plan against what a backup would stage now."""
    live_rows = backup.extract_memberships(
        _t(spark, root, "dir_memberships"), _names(spark, root, plan_id), plan_id
    )
    staged_rows = filter_plan(_t(spark, root, "staged_memberships"), plan_id)
    return audit.snapshot_drift(live_rows, staged_rows, schemas.MEMBERSHIP_COPY_COLUMNS)


def plan_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Tenants with live users that no plan covers, and planned tenants without live users."""
    return audit.plan_coverage(_t(spark, root, "plan_tenants"), _t(spark, root, "dir_users"))


def group_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every ancestor of every live group, with the smallest depth."""
    return ancestors(_t(spark, root, "dir_groups"))


# Streams ---------------------------------------------------------------------------------------

def purge_task_records_stream(spark: SparkSession, root: str, plan_id: int | None = 1) -> DataFrame:
    """The streaming purge of the task log, run over all arrived rows; returns its output."""
    work = new_work_dir(spark, "task-log")
    names = materialize(_names(spark, root, plan_id))
    task_log.purge_task_records_stream(
        spark, table_path(root, "task_records"), names, f"{work}/out", f"{work}/checkpoint"
    )
    return spark.read.schema(schemas.TASK_RECORDS).parquet(f"{work}/out")


def _run_queue(spark: SparkSession, root: str):
    work = new_work_dir(spark, "requests")
    live = _live_store(spark, root, work)
    staging = StagingStore.create(spark, f"{work}/staging", read_snapshot(spark, root))
    log = request_queue.run_migration_requests(
        spark, table_path(root, "migration_requests"), live, staging,
        _t(spark, root, "plan_tenants"), f"{work}/log", f"{work}/checkpoint",
    )
    return live, staging, log


def run_migration_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply the request queue in order; one log row per request with the branch it ran."""
    _, _, log = _run_queue(spark, root)
    return log.select("request_id", "requested_at", "PlanID", "ISBackup", "branch")


def request_queue_final_directory(spark: SparkSession, root: str) -> DataFrame:
    """Row count and an order-independent content checksum of each of the eight tables after
    the whole request queue has been applied."""
    live, staging, _ = _run_queue(spark, root)
    tables = live.digests()
    tables |= {n: df.select(F.xxhash64(*df.columns).alias("digest")) for n, df in staging.snapshot().tables().items()}
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.col("digest") % F.lit(1 << 31)), F.lit(0)).alias("checksum"),
        ).select(F.lit(name).alias("table_name"), F.col("rows").cast("long"),
                 F.col("checksum").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backup_versions(spark: SparkSession, root: str) -> DataFrame:
    """Applies the request queue and shows every backup it made, with what changed since the one before."""
    _, staging, log = _run_queue(spark, root)
    tag = F.concat(F.lit("request "), "batch_id", F.lit("/"), "position")
    requests = log.where("branch = 'backup'").select("request_id", "requested_at", tag.alias("tag"))
    changes = versions.version_changes(staging)
    return requests.join(changes, "tag").select("request_id", "requested_at", *[c for c in changes.columns if c != "tag"])


GROUP_ANCESTORS_SQL = """
WITH RECURSIVE edges AS (
  SELECT objid AS child, Parentid AS parent FROM dir_groups
  WHERE objid IS NOT NULL AND Parentid IS NOT NULL AND Parentid <> 0
    AND Parentid IN (SELECT objid FROM dir_groups WHERE objid IS NOT NULL)),
walk(objid, ancestor_id, depth, path) AS (
  SELECT child, parent, 1, [child] FROM edges WHERE child <> parent
  UNION ALL
  SELECT w.objid, e.parent, w.depth + 1, list_append(w.path, w.ancestor_id)
  FROM walk w JOIN edges e ON e.child = w.ancestor_id
  WHERE NOT list_contains(list_append(w.path, w.ancestor_id), e.parent))
SELECT objid, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY objid, ancestor_id
"""
