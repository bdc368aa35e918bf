"""Round trips through the staging store and the versioned live store."""

from __future__ import annotations

import datetime as dt
import re
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from builders import directory, key, snapshot, table
from tenantferry.operators.links import LINK_KEY
from tenantferry.plans.versions import version_changes
from tenantferry.sources import schemas
from tenantferry.sources.files import create_records
from tenantferry.sources.live import Change, LiveStore
from tenantferry.sources.staging import StagingStore


def _snap(spark):
    return snapshot(spark, users=[
        {"PlanID": 1, "objname": "a1", "DBSwitch": key("edb_a00001")},
        {"PlanID": 1, "objname": "a1", "DBSwitch": key("edb_a00001")},
        {"PlanID": 2, "objname": "b1", "DBSwitch": key("edb_a00002")},
    ])


def test_staging_round_trip_keeps_rows_and_schema(spark, scratch):
    store = StagingStore.create(spark, f"{scratch}/s", _snap(spark))
    got = sorted((r["PlanID"], r["objname"]) for r in store.read("staged_users").collect())
    assert got == [(1, "a1"), (1, "a1"), (2, "b1")]
    assert store.read_plan("staged_users", 2).count() == 1
    assert store.read_plan("staged_users", None).count() == 0


def _extracts(spark, *names):
    return {
        t: rows.drop("PlanID") for t, rows in snapshot(spark, users=[{"objname": n} for n in names]).tables().items()
    }


def _names(rows):
    return sorted(r["objname"] for r in rows.collect())


def test_every_backup_is_a_version_of_its_plan(spark, scratch):
    store = StagingStore.create(spark, f"{scratch}/s", _snap(spark))
    assert store.add_backup(2, _extracts(spark, "b2", "b3")) == 1
    assert store.add_backup(2, _extracts(spark)) == 2
    assert store.add_backup(7, _extracts(spark, "c1")) == 1
    assert _names(store.read("staged_users")) == ["a1", "a1", "c1"]
    again = StagingStore.open_or_create(spark, f"{scratch}/s", snapshot(spark))
    assert [_names(again.read_plan("staged_users", 2, v)) for v in (0, 1, 2, None)] == [["b1"], ["b2", "b3"], [], []]
    assert again.read_plan("staged_users", 7, 0).count() == 0
    with pytest.raises(ValueError, match="no version 3"):
        again.read_plan("staged_users", 2, 3)
    changes = {(r.PlanID, r.version): (r.users, r.users_added, r.users_removed) for r in version_changes(again).collect()}
    assert changes == {(2, 1): (2, 2, 1), (2, 2): (0, 0, 2), (7, 1): (1, 1, 0)}


def test_publish_switches_all_tables_and_refuses_inputs(spark, scratch):
    d = directory(spark, users=[{"objid": 1, "objname": "u"}])
    locations = {}
    for name, df in d.tables().items():
        locations[name] = f"{scratch}/in/{name}"
        df.write.parquet(locations[name])
    store = LiveStore.create(spark, f"{scratch}/live", locations)
    assert store.current_version() == 0
    new = store.directory()
    written = store.publish(type(new)(**{**new.tables(), "dir_users": new.dir_users.limit(0)}))
    assert store.current_version() == 1
    reopened = LiveStore(spark, f"{scratch}/live")
    assert reopened.locations() == written
    assert reopened.directory().dir_users.count() == 0
    with pytest.raises(ValueError):
        store.publish(reopened.directory(), location=written["dir_users"].rsplit("/", 1)[0])
    assert store.current_version() == 1


def test_restore_rewrites_all_tables_unless_asked_to_keep_unchanged(spark, scratch):
    from builders import plan_tenants
    from tenantferry.plans import jobs

    d = directory(
        spark,
        users=[{"objid": 1, "objname": "ann", "DBSwitch": key("edb_a00001")}],
        records=[{"record_id": 1, "Operator": "bob", "event_type": "submit"}],
    )
    locations = {}
    for name, df in d.tables().items():
        locations[name] = f"{scratch}/in/{name}"
        df.write.parquet(locations[name])
    plans = plan_tenants(spark, [(1, "edb_a00001")])
    for keep, root in [(False, "all"), (True, "keep")]:
        store = LiveStore.create(spark, f"{scratch}/{root}", locations)
        report = jobs.run_restore(spark, store, plans, snapshot(spark), 1, keep_unchanged=keep)
        changed = {n for n, p in store.locations().items() if p != locations[n]}
        if keep:
            assert changed == {"dir_users"}
        else:
            assert changed == set(locations)
        rows = {r["table_name"]: (r["rows_deleted"], r["rows_after"]) for r in report.collect()}
        assert rows["dir_users"] == (1, 0) and rows["task_records"] == (0, 1)
        assert store.directory().task_records.count() == 1


def test_second_writer_cannot_replace_a_published_version(spark, scratch):
    empty = directory(spark)
    for name, df in empty.tables().items():
        df.write.parquet(f"{scratch}/in/{name}")
    first = LiveStore.create(spark, f"{scratch}/live", {n: f"{scratch}/in/{n}" for n in empty.tables()})
    second = LiveStore(spark, f"{scratch}/live")
    assert second.current_version() == 0
    first.publish(empty)
    with pytest.raises(RuntimeError, match="another writer"):
        second.publish(empty)
    second.publish(empty)
    assert second.current_version() == 2


def test_of_writers_at_the_same_moment_exactly_one_succeeds(spark, scratch):
    empty = directory(spark)
    places = {n: f"{scratch}/in/{n}" for n in empty.tables()}
    stores = [LiveStore.open_or_create(spark, f"{scratch}/live", places) for _ in range(6)]
    assert {s.current_version() for s in stores} == {0}
    start = threading.Barrier(len(stores))

    def publish(number):
        start.wait()
        try:
            stores[number].switch(places, f"writer {number}")
        except RuntimeError:
            return None
        return f"writer {number}"

    with ThreadPoolExecutor(len(stores)) as pool:
        winners = [w for w in pool.map(publish, range(len(stores))) if w]
    assert winners == [LiveStore(spark, f"{scratch}/live").last_tag()]


def test_names_are_given_once_without_hard_links_too(spark, scratch):
    """Other file systems than local disks go by a rename that refuses to replace."""
    context = spark.sparkContext
    jvm, conf = context._jvm, context._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.test.link./data", f"file://{scratch}")
    try:
        place = "viewfs://test/data/names/one.json"
        assert [create_records(spark, place, [{"a": n}]) for n in range(3)] == [True, False, False]
        assert [r.a for r in spark.read.json(place).collect()] == [0]
    finally:
        conf.unset("fs.viewfs.mounttable.test.link./data")


def test_a_stopped_backup_leaves_the_one_before(spark, scratch):
    store = StagingStore.create(spark, f"{scratch}/s", _snap(spark))
    store.add_backup(1, _extracts(spark, "good"))
    broken = _extracts(spark, "bad")
    broken["staged_groups"] = broken["staged_groups"].withColumn("Memo", F.raise_error(F.lit("stopped"))).unionByName(
        table(spark, "staged_groups", [{"Objname": "g"}]).drop("PlanID").withColumn("Memo", F.raise_error(F.lit("stopped")))
    )
    with pytest.raises(Exception, match="stopped"):
        store.add_backup(1, broken)
    assert _names(store.read_plan("staged_users", 1)) == ["good"]
    assert _names(store.read("staged_users")) == ["b1", "good"]
    assert store.add_backup(1, _extracts(spark, "better")) == 2


def test_a_stopped_layout_is_laid_out_again(spark, scratch):
    bad = _snap(spark)
    bad = type(bad)(**{**bad.tables(), "staged_users": bad.staged_users.withColumn("Memo", F.raise_error(F.lit("stopped")))})
    with pytest.raises(Exception, match="stopped"):
        StagingStore.open_or_create(spark, f"{scratch}/s", bad)
    store = StagingStore.open_or_create(spark, f"{scratch}/s", _snap(spark))
    assert _names(store.read("staged_users")) == ["a1", "a1", "b1"]


@pytest.mark.parametrize("most_changes", [100, 2])
def test_changes_by_key_give_the_same_directory_as_whole_tables(spark, scratch, data_dir, monkeypatch, most_changes):
    from tenantferry.plans import jobs
    from tenantferry.sources import live, schemas
    from tenantferry.sources.tables import read_snapshot, read_table, table_path

    monkeypatch.setattr(live, "MOST_CHANGES", most_changes)
    root = f"{data_dir}/sf0.001"
    places = {n: table_path(root, n) for n in schemas.LIVE_TABLES}
    plans, staged = read_table(spark, root, "plan_tenants"), read_snapshot(spark, root)
    whole, changed = (LiveStore.create(spark, f"{scratch}/{n}", places) for n in ("whole", "changed"))
    for plan in (5, 1, 5, 2):
        jobs.restore_report(whole, plans, staged, plan, report=False)
        jobs.restore_report(changed, plans, staged, plan, report=False, keep_unchanged=True, by_changes=True)
    assert (changed.locations()["task_records"] == places["task_records"]) == (most_changes == 100)
    reopened = LiveStore(spark, changed.root).directory().tables()
    for name, rows in whole.directory().tables().items():
        assert rows.count() and rows.exceptAll(reopened[name]).isEmpty(), name
        assert reopened[name].exceptAll(rows).isEmpty(), name


def test_backups_between_restores_by_changes_see_the_changed_users(spark, scratch):
    from builders import plan_tenants
    from tenantferry.plans import jobs

    tenant = key("edb_a00001")
    d = directory(spark, users=[{"objid": 1, "objname": "ann", "DBSwitch": tenant}])
    places = {name: f"{scratch}/in/{name}" for name in d.tables()}
    for name, df in d.tables().items():
        df.write.parquet(places[name])
    live = LiveStore.create(spark, f"{scratch}/live", places)
    staging = StagingStore.create(spark, f"{scratch}/staging", snapshot(
        spark, users=[{"PlanID": 1, "objname": n, "DBSwitch": tenant} for n in ("bob", "cy")]
    ))
    plans = plan_tenants(spark, [(1, "edb_a00001")])
    for is_backup in (0, 1, 0):
        jobs.migrate_report(live, staging, plans, 1, is_backup, report=False, keep_unchanged=True, by_changes=True)
    assert live.locations()["dir_users"] == places["dir_users"] and len(live.changes("dir_users")) == 2
    row = version_changes(staging).first()
    assert (row.version, row.users, row.users_added, row.users_removed) == (1, 2, 0, 0)
    assert sorted((r.objid, r.objname) for r in live.directory().dir_users.collect()) == [(4, "bob"), (5, "cy")]


def test_versions_are_compared_whole_but_shuffled_as_digests(spark, scratch):
    store = StagingStore.create(spark, f"{scratch}/s", snapshot(spark))
    then = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    for memo, time in ((None, then), ("", then), ("", then + dt.timedelta(microseconds=1)), ("", then + dt.timedelta(microseconds=1))):
        rows = [{"objname": "a", "Memo": memo, "RegTime": time}, {"objname": "b"}, {"objname": "b"}]
        store.add_backup(1, {t: r.drop("PlanID") for t, r in snapshot(spark, users=rows).tables().items()})
    changes = version_changes(store)
    found = sorted((r.version, r.users, r.users_added, r.users_removed) for r in changes.collect())
    assert found == [(1, 3, 3, 0), (2, 3, 1, 1), (3, 3, 1, 1), (4, 3, 0, 0)]
    shuffled = re.findall(r"hashpartitioning\((.*)\)", changes._jdf.queryExecution().toString())
    assert any("_row" in s for s in shuffled) and not any("objname" in s for s in shuffled)


def test_whole_tables_are_packed_closely(spark, scratch):
    live = directory(spark, memberships=[{"objid": 1, "UserName": "u", "GroupName": "g", "MainDuty": 1}])
    for name, rows in live.tables().items():
        rows.write.parquet(f"{scratch}/in/{name}")
    store = LiveStore.create(spark, f"{scratch}/live", {n: f"{scratch}/in/{n}" for n in live.tables()})
    written = Path(store.publish(store.directory())["dir_memberships"].removeprefix("file:"))
    files = [p.name for p in written.glob("*.parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    assert store.directory().dir_memberships.count() == 1


def test_digests_of_changed_tables_are_those_of_live_rows_and_shuffle_no_other_columns(spark, scratch):
    live = directory(spark, records=[{"record_id": i, "Operator": f"u{i % 3}"} for i in range(9)] + [{"record_id": 9}])
    for name, df in live.tables().items():
        df.write.parquet(f"{scratch}/in/{name}")
    store = LiveStore.create(spark, f"{scratch}/live", {n: f"{scratch}/in/{n}" for n in schemas.LIVE_TABLES})
    gone = Change(spark.createDataFrame([("u1",)], f"{LINK_KEY} string"))
    store.publish(store.directory(), frozenset(schemas.LIVE_TABLES) - {"task_records"}, changes={"task_records": gone})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        digests, rows = store.digests()["task_records"], store.directory().task_records
        expected = sorted(r[0] for r in rows.select(F.xxhash64(*rows.columns)).collect())
        assert sorted(r.digest for r in digests.collect()) == expected and len(expected) == 7
        plan = digests._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above = plan[: plan.index("Exchange hashpartitioning")]
    assert "digest" in above and "record_id" not in above
