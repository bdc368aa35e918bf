"""Hand-built cases for the migration rules that are easy to get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import column, directory, key, plan_tenants, snapshot, table
from tenantferry.operators.links import not_in
from tenantferry.plans import backup as bk
from tenantferry.plans import jobs
from tenantferry.plans import restore as rs
from tenantferry.plans.scope import plan_keys, plan_tenant_rejects, scoped_names
from tenantferry.sources import schemas
from tenantferry.sources.live import LiveStore
from tenantferry.sources.staging import StagingStore
from tenantferry.sources.tables import read_table

A, B = "edb_a00001", "edb_a00002"


def _plans(spark):
    return plan_tenants(spark, [(1, A)])


def test_tenant_pattern_wildcards_case_and_length(spark):
    rows = [
        (1, "edb_a00001"), (1, "edbXa00015"), (1, "edb_a010"), (1, "edb_a000011"),
        (1, "edb_b00020"), (1, None), (1, "EDB_A00002"), (1, "edb_a00003 "), (1, "edb-a00037"),
        (1, "edb_a00001"), (None, "edb_a00099"), (2, "edb_a00005"),
    ]
    pt = plan_tenants(spark, rows)
    keys = column(plan_keys(pt, 1), "dbswitch")
    assert keys == sorted([
        key("edb_a00001"), key("edb_a00001"), key("edbXa00015"), key("EDB_A00002"),
        key("edb-a00037"),
    ])
    assert plan_keys(pt, None).count() == 0
    exact = column(plan_keys(pt, 1, exact=True), "dbswitch")
    assert key("EDB_A00002") not in exact and key("edb_a00001") in exact
    rejects = {(r["SourceEDB"], r["reason"]) for r in plan_tenant_rejects(pt).collect()}
    assert rejects == {
        ("edb_a010", "pattern"), ("edb_a000011", "pattern"), ("edb_b00020", "pattern"),
        (None, "null_name"), ("edb_a00003 ", "pattern"), ("edb_a00099", "null_plan"),
    }


def test_routing_key_is_one_string_compared_whole(spark):
    d = directory(spark, users=[
        {"objid": 1, "objname": "ann", "DBSwitch": key(A)},
        {"objid": 2, "objname": "bob", "DBSwitch": f"{A}."},
        {"objid": 3, "objname": "cat", "DBSwitch": key(A).upper() + "  "},
    ])
    keys = plan_keys(_plans(spark), 1)
    assert column(bk.extract_users(d.dir_users, keys, 1), "objname") == ["ann", "cat"]
    exact_keys = plan_keys(_plans(spark), 1, exact=True)
    assert column(bk.extract_users(d.dir_users, exact_keys, 1, exact=True), "objname") == ["ann"]


def test_names_match_ignoring_case_and_trailing_spaces(spark):
    d = directory(
        spark,
        users=[{"objid": 1, "objname": "Ann", "DBSwitch": key(A)}],
        memberships=[
            {"objid": 5, "UserName": "ANN ", "GroupName": "g1", "MainDuty": 1},
            {"objid": 6, "UserName": " Ann", "GroupName": "g1", "MainDuty": 1},
        ],
    )
    names = scoped_names(d.dir_users, plan_keys(_plans(spark), 1))
    got = bk.extract_memberships(d.dir_memberships, names, 1)
    assert column(got, "UserName") == ["ANN "]


def _q4(spark):
    return directory(
        spark,
        users=[
            {"objid": 0, "objname": "root", "DBSwitch": key(A)},
            {"objid": 7, "objname": "ann", "DBSwitch": key(A)},
        ],
        memberships=[
            {"objid": 3, "UserName": "root", "GroupName": "g1", "MainDuty": 1},
            {"objid": 0, "UserName": "ann", "GroupName": "g2", "MainDuty": 1},
        ],
        groups=[
            {"objid": 11, "Objname": "g1", "Objorder": 1},
            {"objid": 12, "Objname": "g2", "Objorder": 2},
        ],
    )


def test_placeholder_rows_are_skipped_only_in_the_copied_table(spark):
    d = _q4(spark)
    ex = jobs.backup_extracts(d, _plans(spark), 1)
    assert column(ex["staged_users"], "objname") == ["ann"]
    assert [(r["UserName"], r["GroupName"]) for r in ex["staged_memberships"].collect()] == [("root", "g1")]
    assert column(ex["staged_groups"], "Objname") == ["g1", "g2"]
    assert column(ex["staged_users"], "PlanID") == [1]


def _restore(spark, live, snap, plan_id=1, plans=None):
    keys = plan_keys(plans if plans is not None else _plans(spark), plan_id)
    return rs.restore(live, keys, snap, plan_id).directory


def test_restore_deletes_placeholder_user_and_reloads_staged(spark):
    d = _q4(spark)
    ex = jobs.backup_extracts(d, _plans(spark), 1)
    snap = snapshot(spark)
    snap = type(snap)(ex["staged_users"], ex["staged_memberships"], ex["staged_groups"])
    new = _restore(spark, d, snap)
    assert column(new.dir_users, "objname") == ["ann"]
    assert column(new.dir_groups, "Objname") == ["g1", "g2"]


def test_task_history_is_lost_and_child_rows_use_old_users(spark):
    d = directory(
        spark,
        users=[
            {"objid": 1, "objname": "old", "DBSwitch": key(A)},
            {"objid": 2, "objname": "bob", "DBSwitch": key(B)},
        ],
        records=[
            {"record_id": 1, "Operator": "old", "event_type": "submit"},
            {"record_id": 2, "Operator": "new", "event_type": "submit"},
            {"record_id": 3, "Operator": "bob", "event_type": "submit"},
            {"record_id": 4, "Operator": None, "event_type": "submit"},
            {"record_id": 4, "Operator": None, "event_type": "submit"},
        ],
        flows=[{"flow_id": 9, "Starter": "OLD "}, {"flow_id": 10, "Starter": "new"}],
    )
    snap = snapshot(spark, users=[{"PlanID": 1, "objname": "new", "DBSwitch": key(A)}])
    new = _restore(spark, d, snap)
    assert column(new.task_records, "record_id") == [2, 3, 4, 4]
    assert column(new.task_flows, "flow_id") == [10]
    assert column(new.dir_users, "objname") == ["bob", "new"]


@pytest.mark.parametrize(
    "live, expected",
    [(["g1"], ["g2"]), (["g1", None], []), ([], [None, "g1", "g2"])],
)
def test_not_in_is_three_valued(spark, live, expected):
    staged = table(spark, "staged_groups", [{"PlanID": 1, "Objname": n, "Objorder": 1} for n in ["g1", "g2", None]])
    groups = table(spark, "dir_groups", [{"objid": i + 1, "Objname": n, "Objorder": 1} for i, n in enumerate(live)])
    assert column(not_in(staged, "Objname", groups, "Objname"), "Objname") == sorted(expected, key=lambda v: (v is None, v))


def test_live_groups_win_and_same_named_staged_groups_are_all_inserted(spark):
    d = directory(spark, groups=[{"objid": 4, "Objname": "g1", "Memo": "live", "Objorder": 1}])
    snap = snapshot(spark, groups=[
        {"PlanID": 1, "Objname": "G1", "Memo": "staged", "Objorder": 1},
        {"PlanID": 1, "Objname": "g2", "Memo": "staged", "Objorder": 1},
        {"PlanID": 1, "Objname": "g2", "Memo": "staged", "Objorder": 1},
    ])
    new = _restore(spark, d, snap).dir_groups
    rows = sorted((r["objid"], r["Objname"], r["Memo"]) for r in new.collect())
    assert rows == [(4, "g1", "live"), (5, "g2", "staged"), (6, "g2", "staged")]


def test_logins_repeat_across_tenants_without_a_check(spark):
    d = directory(spark, users=[{"objid": 3, "objname": "ann", "DBSwitch": key(B)}])
    snap = snapshot(spark, users=[{"PlanID": 1, "objname": "ann", "DBSwitch": key(A)}])
    new = _restore(spark, d, snap).dir_users
    assert sorted((r["objid"], r["objname"]) for r in new.collect()) == [(3, "ann"), (4, "ann")]


def test_deletes_use_current_tenants_and_inserts_use_plan_id(spark):
    d = directory(spark, users=[{"objid": 1, "objname": "ann", "DBSwitch": key(A)}])
    empty = snapshot(spark)
    assert _restore(spark, d, empty).dir_users.count() == 0
    no_tenants = plan_tenants(spark, [(2, "bad")])
    snap = snapshot(spark, users=[{"PlanID": 2, "objname": "zed", "DBSwitch": key(B)}])
    kept = _restore(spark, d, snap, plan_id=2, plans=no_tenants).dir_users
    assert column(kept, "objname") == ["ann", "zed"]


def test_parent_ids_are_copied_unchanged(spark):
    d = directory(
        spark,
        users=[{"objid": 1, "objname": "ann", "DBSwitch": key(A)}],
        memberships=[{"objid": 2, "UserName": "ann", "GroupName": "child", "MainDuty": 1}],
        groups=[
            {"objid": 10, "Objname": "parent", "Objorder": 1},
            {"objid": 11, "Parentid": 10, "Objname": "child", "Objorder": 1},
        ],
    )
    staged = jobs.backup_extracts(d, _plans(spark), 1)["staged_groups"]
    assert [(r["Objname"], r["Parentid"]) for r in staged.collect()] == [("child", 10)]


def test_extra_live_columns_are_null_for_restored_rows(spark):
    d = directory(spark, users=[{"objid": 5, "objname": "bob", "DBSwitch": key(B)}])
    users = d.dir_users.withColumn("email", F.lit("bob@example.invalid"))
    snap = snapshot(spark, users=[{"PlanID": 1, "objname": "ann", "DBSwitch": key(A)}])
    new = rs.restore_users(users, plan_keys(_plans(spark), 1), snap.staged_users, 1)
    got = sorted((r["objname"], r["email"]) for r in new.collect())
    assert got == [("ann", None), ("bob", "bob@example.invalid")]


def test_migrate_flag_picks_branch_and_null_plan_changes_nothing(spark, scratch):
    d = _q4(spark)
    locations = {}
    for name, df in d.tables().items():
        locations[name] = f"{scratch}/in/{name}"
        df.write.parquet(locations[name])
    live = LiveStore.create(spark, f"{scratch}/live", locations)
    staging = StagingStore.create(spark, f"{scratch}/staging", snapshot(spark))
    pt = _plans(spark)
    out = jobs.migrate(spark, live, staging, pt, 1, 1).collect()
    assert {r["branch"] for r in out} == {"backup"}
    assert {r["table_name"]: r["rows_written"] for r in out} == {
        "staged_users": 1, "staged_memberships": 1, "staged_groups": 2,
    }
    assert jobs.migrate(spark, live, staging, pt, None, 0).count() == 0
    assert live.current_version() == 0
    for flag in (0, 2, None):
        out = jobs.migrate(spark, live, staging, pt, 1, flag).collect()
        assert {r["branch"] for r in out} == {"restore"}
    assert live.current_version() == 3
    # the membership staged without its user is appended again on every rerun
    members = live.directory().dir_memberships.where(F.col("UserName") == "root").count()
    assert members == 3
    with pytest.raises(TypeError):
        jobs.migrate(spark, live, staging, pt, "1", 1)


def test_backup_is_idempotent_and_clears_an_emptied_plan(spark, scratch):
    d = _q4(spark)
    old = snapshot(spark, users=[
        {"PlanID": 1, "objname": "stale", "DBSwitch": key(A)},
        {"PlanID": 2, "objname": "other", "DBSwitch": key(B)},
    ])
    store = StagingStore.create(spark, f"{scratch}/staging", old)
    jobs.run_backup(spark, d, _plans(spark), store, 1).collect()
    first = sorted(tuple(r) for r in store.read("staged_users").collect())
    jobs.run_backup(spark, d, _plans(spark), store, 1).collect()
    assert sorted(tuple(r) for r in store.read("staged_users").collect()) == first
    assert column(store.read("staged_users"), "objname") == ["ann", "other"]
    nobody = plan_tenants(spark, [(1, "edb_a99999")])
    report = jobs.run_backup(spark, d, nobody, store, 1).collect()
    assert {r["rows_written"] for r in report} == {0}
    assert column(store.read("staged_users"), "objname") == ["other"]
    assert store.read("staged_users").columns == schemas.STAGED_USERS.fieldNames()


def test_null_plan_id_changes_nothing_through_every_job(spark, data_dir):
    from tenantferry import queries

    root = f"{data_dir}/sf0.001"
    assert queries.backup_plan(spark, root, None).count() == 0
    assert queries.migrate(spark, root, None, 0).count() == 0
    assert queries.extract_users(spark, root, None).count() == 0
    report = queries.restore_plan(spark, root, None).collect()
    assert len(report) == 5 and {(r["rows_deleted"], r["rows_inserted"]) for r in report} == {(0, 0)}
    assert all(r["rows_before"] == r["rows_after"] for r in report)
    losses = queries.roundtrip_loss_summary(spark, root, None).collect()
    assert {(r["rows_deleted"], r["rows_reinserted"]) for r in losses} == {(0, 0)}
    staged = read_table(spark, root, "staged_users")
    after = queries.staged_users_after_backup(spark, root, None)
    assert sorted(map(tuple, after.collect()), key=repr) == sorted(map(tuple, staged.collect()), key=repr)


def test_restore_report_adds_up(spark, data_dir):
    from tenantferry import queries

    for r in queries.restore_plan(spark, f"{data_dir}/sf0.001", 2).collect():
        assert r["rows_after"] == r["rows_before"] - r["rows_deleted"] + r["rows_inserted"]
        if r["table_name"] == "dir_groups":
            assert r["rows_deleted"] == 0
        if r["table_name"].startswith("task_"):
            assert r["rows_inserted"] == 0


def test_tenant_names_count_stored_characters(spark):
    names = ["edb_aİ0001", "EDB\nA00001", "edb😀a00001", "edb_aİ001", "edb_a00001 ", "xedb_a0000", "edb_a0000\n1"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    from tenantferry.functions.keys import is_tenant_name

    for exact, expected in ((False, [0, 1, 2]), (True, [0, 2])):
        found = {r.name for r in df.where(is_tenant_name("name", exact)).collect()}
        assert found == {names[i] for i in expected}
