"""Moves between directories: whole moves, repaired parents, and stores kept between calls."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from builders import directory, key, plan_tenants, snapshot, table
from tenantferry import queries
from tenantferry.functions.keys import match_key
from tenantferry.plans import moves, sync
from tenantferry.sources import schemas
from tenantferry.sources.live import LiveStore
from tenantferry.sources.staging import StagingStore
from tenantferry.sources.tables import read_directory, read_snapshot


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A source and a target directory made up for the tests; plans 1 and 2 share a tenant."""
    root = str(tmp_path_factory.mktemp("tables"))
    a, b = key("edb_a00001"), key("edb_a00002")
    source = directory(
        spark,
        users=[
            {"objid": 5, "objname": "ann", "DBSwitch": a, "Parentid": 10},
            {"objid": 6, "objname": "bob", "DBSwitch": a.upper(), "Parentid": 11},
            {"objid": 7, "objname": "cy", "DBSwitch": b, "Parentid": 0},
            {"objid": 0, "objname": "root", "DBSwitch": a},
        ],
        memberships=[{"objid": 1, "UserName": "ANN ", "GroupName": "sales"}],
        groups=[{"objid": 10, "Objname": "sales", "Parentid": 11}, {"objid": 11, "Objname": "all"}],
    )
    target = directory(
        spark,
        users=[{"objid": 40, "objname": "ann", "DBSwitch": a}, {"objid": 41, "objname": "zoe"}],
        memberships=[{"objid": 3, "UserName": "ann", "GroupName": "old"}, {"objid": 4, "UserName": "zoe"}],
        groups=[{"objid": 90, "Objname": "ALL"}, {"objid": 91, "Objname": "all "}],
        records=[{"record_id": 1, "Operator": "Ann"}, {"record_id": 2, "Operator": None}],
        flows=[{"flow_id": 1, "Starter": "zoe"}],
    )
    tables = source.tables() | {schemas.TARGET_TABLES[n]: df for n, df in target.tables().items()}
    tables |= snapshot(spark, users=[{"PlanID": 1, "objname": "stale"}, {"PlanID": 9, "objname": "x"}]).tables()
    tables["plan_tenants"] = plan_tenants(
        spark, [(1, "edb_a00001"), (2, "edb_a00001"), (2, "EDB_A00002"), (3, "other")]
    )
    at = dt.datetime(2025, 1, 1)
    tables["migration_requests"] = table(spark, "migration_requests", [
        {"request_id": i, "PlanID": p, "ISBackup": b, "requested_at": at + dt.timedelta(hours=i), "requested_by": "ops"}
        for i, (p, b) in enumerate([(1, 1), (1, 0), (2, 1), (None, 1), (1, 1)])
    ])
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def test_a_move_replaces_the_tenants_rows_on_the_target(spark, folder):
    rows = queries.backup_then_restore_directory(spark, folder).collect()
    found = Counter((r.table_name, r.objid or r.record_id or r.flow_id, r.objname or r.UserName) for r in rows)
    assert found == Counter([
        ("target_users", 41, "zoe"), ("target_users", 42, "ann"), ("target_users", 43, "bob"),
        ("target_memberships", 4, "zoe"), ("target_memberships", 5, "ANN "),
        ("target_groups", 90, "ALL"), ("target_groups", 91, "all "), ("target_groups", 92, "sales"),
        ("target_task_records", 2, None), ("target_task_flows", 1, None),
    ])
    unmoved = queries.backup_then_restore_directory(spark, folder, None)
    assert unmoved.count() == 9


def test_moved_parents_point_at_groups_of_the_same_name(spark, folder):
    rows = queries.relink_moved_parents(spark, folder).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("target_groups", 92, "sales", 11, 90),
        ("target_users", 42, "ann", 10, 92),
        ("target_users", 43, "bob", 11, 90),
    ]


def test_plans_are_restored_one_after_another(spark, folder):
    rows = {(r.PlanID, r.table_name): tuple(r)[2:] for r in queries.move_all_plans(spark, folder).collect()}
    assert len(rows) == 15
    assert [rows[p, "target_users"] for p in (1, 2, 3)] == [(2, 1, 2, 3), (3, 2, 3, 4), (4, 0, 0, 4)]
    assert [rows[p, "target_groups"] for p in (1, 2, 3)] == [(2, 0, 1, 3), (3, 0, 0, 3), (3, 0, 0, 3)]
    assert [rows[p, "target_task_records"] for p in (1, 2, 3)] == [(2, 1, 0, 1), (1, 0, 0, 1), (1, 0, 0, 1)]


def test_the_queue_keeps_every_backup(spark, folder):
    found = queries.backup_versions(spark, folder).drop("requested_at").orderBy("request_id").collect()
    # request, plan, version, then rows, added and removed for users, memberships and groups
    assert [tuple(r) for r in found] == [
        (0, 1, 1, 2, 2, 1, 1, 1, 0, 1, 1, 0), (2, 2, 1, 3, 3, 0, 1, 1, 0, 1, 1, 0), (4, 1, 2, 2, 0, 0, 1, 0, 0, 1, 0, 0),
    ]


def test_tables_after_the_whole_queue(spark, folder):
    rows = {r.table_name: r.rows for r in queries.request_queue_final_directory(spark, folder).collect()}
    assert rows == {
        "dir_users": 3, "dir_memberships": 1, "dir_groups": 2, "task_records": 0, "task_flows": 0,
        "staged_users": 6, "staged_memberships": 2, "staged_groups": 2,
    }


def test_a_backup_is_restored_by_a_later_call_onto_another_directory(spark, folder, scratch):
    queries.backup_plan(spark, folder, 1, staging=f"{scratch}/staging")
    elsewhere = f"{scratch}/other"
    for live, name in schemas.TARGET_TABLES.items():
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{elsewhere}/{live}.parquet")
    spark.read.parquet(f"{folder}/plan_tenants.parquet").write.parquet(f"{elsewhere}/plan_tenants.parquet")
    stores = {"staging": f"{scratch}/staging", "live": f"{scratch}/live"}
    for expected in ((2, 1, 2, 3), (3, 2, 2, 3)):  # the second call goes on from the first one's result
        report = {r.table_name: tuple(r)[1:] for r in queries.restore_plan(spark, elsewhere, 1, **stores).collect()}
        assert report["dir_users"] == expected


def test_tables_may_be_named_in_the_catalog(spark):
    from tenantferry.sources.tables import scan_table

    table(spark, "dir_groups", [{"objid": 1, "Objname": "g"}]).select("Objname", "objid").createOrReplaceTempView("crm_groups")
    read = scan_table(spark, "crm_groups", "dir_groups")
    assert read.columns == schemas.SCHEMAS["dir_groups"].fieldNames() and read.first().Objname == "g"


def _run(spark, folder, scratch, job):
    """Run a move of plan 1 and return its target store."""
    target = LiveStore.create(
        spark, f"{scratch}/target", {n: f"{folder}/{t}.parquet" for n, t in schemas.TARGET_TABLES.items()}
    )
    staging = StagingStore.create(spark, f"{scratch}/staging", read_snapshot(spark, folder))
    plans = spark.read.parquet(f"{folder}/plan_tenants.parquet")
    return target, job(read_directory(spark, folder), target, staging, plans, 1)


def test_others_keep_what_their_login_owns(spark, data_dir, scratch):
    """Users who stay have the same groups and history before and after a move with equal logins."""
    folder = f"{data_dir}/sf0.01"
    target, report = _run(spark, folder, scratch, moves.move_plan_without_clashes)
    held = {r.login: r.new_login for r in report.collect()}
    assert held
    before = read_directory(spark, folder, schemas.TARGET_TABLES).tables()
    for table, column in (("dir_memberships", "UserName"), ("task_records", "Operator"), ("task_flows", "Starter")):
        then, now = (
            Counter(map(tuple, rows.where(match_key(column).isin(list(held))).collect()))
            for rows in (before[table], target.directory().tables()[table])
        )
        assert then == now, table
    new = {n for n in held.values() if n}
    arrived = {r[0] for r in target.directory().dir_users.select("objname").collect()}
    assert new & arrived and len(new) == len([n for n in held.values() if n])


def test_a_second_sync_only_keeps(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"

    def synced(source, target, staging, plans, plan_id):
        return [sync.sync_plan(source, target, plans, plan_id).collect() for _ in range(2)]

    target, (first, second) = _run(spark, folder, scratch, synced)
    assert sum(r.inserted for r in first) and sum(r.updated for r in first) and sum(r.deleted for r in first)
    assert {(r.updated, r.inserted, r.deleted) for r in second} == {(0, 0, 0)}
    assert sum(r.kept for r in second) == sum(r.kept + r.updated + r.inserted for r in first)
    # Whoever was there already keeps id and parent, unless deleted.
    then = {(r.objid, r.Parentid) for r in spark.read.parquet(f"{folder}/target_users.parquet").collect()}
    now = {(r.objid, r.Parentid) for r in target.directory().dir_users.collect()}
    assert len(then - now) == sum(r.deleted for r in first if r.table_name == "dir_users")


def test_only_moved_history_is_joined_with_its_old_ids(spark, scratch):
    then = dt.datetime(2024, 1, 1)
    a = key("edb_a00001")

    def history(login, *ids):
        return {
            "flows": [{"flow_id": i, "Starter": login, "started_at": then, "status": "done"} for i in ids],
            "records": [{"record_id": i, "flow_id": i, "Operator": login, "ts": then, "event_type": "x"} for i in ids],
        }

    source = directory(spark, users=[{"objid": 1, "objname": "ann", "DBSwitch": a}], **history("ann", 3, 8))
    target = directory(spark, users=[{"objid": 1, "objname": "zoe", "DBSwitch": key("edb_a00009")}], **history("zoe", 5))
    for name, rows in target.tables().items():
        rows.write.parquet(f"{scratch}/in/{name}")
    live = LiveStore.create(spark, f"{scratch}/live", {n: f"{scratch}/in/{n}" for n in target.tables()})
    staging = StagingStore.create(spark, f"{scratch}/staging", snapshot(spark))
    plans = plan_tenants(spark, [(1, "edb_a00001")])
    moved = moves.move_plan_with_history(source, live, staging, plans, 1)
    records = moved["task_records"]
    assert sorted((r.record_id, r.flow_id, r.source_id) for r in records.collect()) == [(5, 5, None), (6, 6, 3), (7, 7, 8)]
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftOuter.*\n.*Filter .*record_id", plan)
