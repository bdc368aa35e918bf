"""The request queue and the streaming task-log purge: order, resume and exactly-once output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import directory, key, plan_tenants, snapshot, table
from tenantferry.plans.scope import plan_keys, scoped_names
from tenantferry.session import materialize
from tenantferry.sources import schemas
from tenantferry.sources.live import LiveStore
from tenantferry.sources.staging import StagingStore
from tenantferry.streaming import requests as queue
from tenantferry.streaming import task_log

A = "edb_a00001"
T0 = dt.datetime(2025, 1, 1, 8, 0)


def _requests(spark):
    rows = [
        {"request_id": 10, "PlanID": 1, "ISBackup": 1, "requested_at": T0 + dt.timedelta(hours=1), "requested_by": "ops"},
        {"request_id": 20, "PlanID": 1, "ISBackup": 0, "requested_at": T0 + dt.timedelta(hours=2), "requested_by": "ops"},
        {"request_id": 30, "PlanID": None, "ISBackup": 1, "requested_at": T0 + dt.timedelta(hours=3), "requested_by": "ops"},
        {"request_id": 20, "PlanID": 1, "ISBackup": 2, "requested_at": T0 + dt.timedelta(hours=4), "requested_by": "dba"},
        {"request_id": 40, "PlanID": 1, "ISBackup": None, "requested_at": T0, "requested_by": "dba"},
    ]
    return table(spark, "migration_requests", rows)


def _stores(spark, scratch):
    d = directory(
        spark,
        users=[{"objid": 1, "objname": "ann", "DBSwitch": key(A)}, {"objid": 2, "objname": "bob"}],
        memberships=[{"objid": 1, "UserName": "ann", "GroupName": "g1", "MainDuty": 1}],
        groups=[{"objid": 1, "Objname": "g1", "Objorder": 1}],
        records=[{"record_id": 1, "Operator": "ann", "event_type": "submit"}],
        flows=[{"flow_id": 1, "Starter": "ann", "status": "done"}],
    )
    locations = {}
    for name, df in d.tables().items():
        locations[name] = f"{scratch}/in/{name}"
        df.write.parquet(locations[name])
    live = LiveStore.create(spark, f"{scratch}/live", locations)
    staging = StagingStore.create(spark, f"{scratch}/staging", snapshot(spark))
    return live, staging


def test_queue_runs_in_order_and_logs_each_branch(spark, scratch):
    live, staging = _stores(spark, scratch)
    _requests(spark).write.parquet(f"{scratch}/requests")
    log = queue.run_migration_requests(
        spark, f"{scratch}/requests", live, staging, plan_tenants(spark, [(1, A)]),
        f"{scratch}/log", f"{scratch}/ckpt",
    )
    got = sorted((r["requested_at"], r["request_id"], r["branch"]) for r in log.collect())
    assert [(i, b) for _, i, b in got] == [
        (40, "restore"), (10, "backup"), (20, "restore"), (30, "skipped"), (20, "restore"),
    ]
    assert live.current_version() == 3
    # the 08:00 restore runs first, with nothing staged, and deletes ann; the 09:00 backup then
    # stages nobody, so ann never comes back
    assert [r["objname"] for r in live.directory().dir_users.orderBy("objname").collect()] == ["bob"]
    again = queue.run_migration_requests(
        spark, f"{scratch}/requests", live, staging, plan_tenants(spark, [(1, A)]),
        f"{scratch}/log", f"{scratch}/ckpt",
    )
    assert again.count() == 5 and live.current_version() == 3


def test_queue_resumes_after_the_last_completed_request(spark, scratch):
    live, staging = _stores(spark, scratch)
    log = f"{scratch}/log"
    done = [(40, T0, 1, None, "dba", 0, 0, "restore"), (10, T0 + dt.timedelta(hours=1), 1, 1, "ops", 0, 1, "backup")]
    spark.createDataFrame(done, queue.LOG_SCHEMA).write.parquet(log)
    queue.apply_requests(spark, _requests(spark), live, staging, plan_tenants(spark, [(1, A)]), log)
    entries = spark.read.schema(queue.LOG_SCHEMA).parquet(log)
    assert entries.count() == 5
    assert entries.groupBy("request_id", "requested_at").count().where(F.col("count") > 1).count() == 0
    assert live.current_version() == 2


def test_queue_does_not_repeat_a_restore_published_before_a_stop(spark, scratch):
    from tenantferry.plans.jobs import migrate_report

    live, staging = _stores(spark, scratch)
    # the first request's restore was published, then the process stopped before logging it
    migrate_report(live, staging, plan_tenants(spark, [(1, A)]), 1, None, tag="request 0/0")
    assert live.current_version() == 1
    queue.apply_requests(
        spark, _requests(spark), live, staging, plan_tenants(spark, [(1, A)]), f"{scratch}/log"
    )
    assert live.current_version() == 3
    assert spark.read.schema(queue.LOG_SCHEMA).parquet(f"{scratch}/log").count() == 5


def test_stream_purge_restarts_without_losing_or_repeating_rows(spark, scratch):
    users = table(spark, "dir_users", [{"objid": 1, "objname": "Ann", "DBSwitch": key(A)}])
    names = materialize(scoped_names(users, plan_keys(plan_tenants(spark, [(1, A)]), 1)))
    source = f"{scratch}/records"
    first = [
        {"record_id": 1, "Operator": "ann ", "event_type": "submit"},
        {"record_id": 2, "Operator": "svc.flowrunner", "event_type": "approve"},
        {"record_id": 3, "Operator": None, "event_type": "comment"},
    ]
    # a replayed copy and a late row arrive in the second file
    second = [
        {"record_id": 2, "Operator": "svc.flowrunner", "event_type": "approve"},
        {"record_id": 4, "Operator": "ANN", "event_type": "reject"},
        {"record_id": 5, "Operator": "bob", "event_type": "submit", "ts": T0 - dt.timedelta(days=3)},
    ]
    table(spark, "task_records", first).coalesce(1).write.parquet(f"{source}/part=1")
    args = (spark, source, names, f"{scratch}/out", f"{scratch}/ckpt")
    task_log.purge_task_records_stream(*args)
    task_log.purge_task_records_stream(*args)
    table(spark, "task_records", second).coalesce(1).write.parquet(f"{source}/part=2")
    task_log.purge_task_records_stream(*args)
    out = spark.read.schema(schemas.TASK_RECORDS).parquet(f"{scratch}/out")
    assert sorted(r["record_id"] for r in out.collect()) == [2, 2, 3, 5]


def test_equal_request_in_a_later_batch_runs_and_an_empty_queue_gives_an_empty_log(spark, scratch):
    live, staging = _stores(spark, scratch)
    plans, source = plan_tenants(spark, [(1, A)]), f"{scratch}/requests"
    args = (spark, source, live, staging, plans, f"{scratch}/log", f"{scratch}/ckpt")
    request = _requests(spark).where("request_id = 40")
    request.limit(0).write.parquet(source)
    assert queue.run_migration_requests(*args).count() == 0
    for n in (1, 2):
        request.write.mode("append").parquet(source)
        assert queue.run_migration_requests(*args).count() == n
        assert live.current_version() == n


def test_stream_purge_keeps_its_first_login_set(spark, scratch):
    source = f"{scratch}/records"
    rows = [{"record_id": i, "Operator": o, "event_type": "submit"} for i, o in ((1, "ann"), (2, "bob"))]
    for part, login in ((1, "ann"), (2, "bob")):  # the second start is given other users
        users = table(spark, "dir_users", [{"objid": 1, "objname": login, "DBSwitch": key(A)}])
        names = scoped_names(users, plan_keys(plan_tenants(spark, [(1, A)]), 1))
        table(spark, "task_records", rows).coalesce(1).write.parquet(f"{source}/part={part}")
        task_log.purge_task_records_stream(spark, source, names, f"{scratch}/out", f"{scratch}/ckpt")
    out = spark.read.schema(schemas.TASK_RECORDS).parquet(f"{scratch}/out")
    assert sorted(r["record_id"] for r in out.collect()) == [2, 2]
