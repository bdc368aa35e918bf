"""Restoring many plans in one pass, and taking such a cutover back from any plan on.

Restores run in ascending PlanID, each on the directory that the one before left.  What a restore
deletes follows from the plans' keys alone, so no table has to be read once per plan:

- a user row is deleted by the first plan, after the one that added it, that names its tenant;
- a login is deleted by every plan that deletes a user row of that name, and takes its memberships
  and task history along, again by the first such plan after the one that added a row;
- a group is added by the first plan that stages its name, unless the directory has it.

So every row gets two marks: ``added_by``, the plan whose restore added it (NULL if it was there
before), and ``removed_by``, the plan whose restore deleted it (NULL if it is still there).  Rows are
written once, removed ones beside the live ones.  The directory as it stood before any plan is then
a filter on the marks, which is all that an undo needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantferry.functions.keys import fold
from tenantferry.operators.bags import bag_difference
from tenantferry.operators.ids import assign_ids
from tenantferry.operators.links import delete_where_in
from tenantferry.plans.scope import all_plan_keys
from tenantferry.session import materialize, run_concurrently
from tenantferry.sources import schemas
from tenantferry.sources.live import LiveStore
from tenantferry.sources.tables import Snapshot

_MARKS = "added_by int, removed_by int"
_LIVE, _REMOVED = "live", "removed"

#: Which staging table fills a live table, and the column that links a live table to logins.
_STAGED = {live: (staged, columns) for staged, (live, columns) in schemas.STAGING_SOURCES.items()}
_LOGIN = {"dir_memberships": "UserName", "task_records": "Operator", "task_flows": "Starter"}


@dataclass(frozen=True)
class Change:
    """How many rows of a table a restore found, deleted and added."""

    plan_id: int
    table: str
    before: int
    deleted: int
    inserted: int

    @property
    def after(self) -> int:
        return self.before - self.deleted + self.inserted


def _plans_by(pairs: DataFrame, key: Column) -> DataFrame:
    """``(key, plans)``: the plans of every key, shaped so that Spark can split a hot key's join.

    There are no more plans in a row than plans exist.  See ``links.distinct_for_join`` for the hash.
    """
    keyed = pairs.select(F.xxhash64(key).alias("hash"), key.alias("key"), "PlanID").where("key is not null")
    return keyed.groupBy("hash", "key").agg(F.collect_set("PlanID").alias("plans")).drop("hash")


def _mark_removed(rows: DataFrame, column: str, plans: DataFrame) -> DataFrame:
    """``rows`` with ``removed_by``: the first of its key's plans after the one that added it."""
    later = F.filter("plans", lambda p: F.col("added_by").isNull() | (p > F.col("added_by")))
    found = rows.join(plans, fold(rows[column]) == plans["key"], "left")
    return found.withColumn("removed_by", F.array_min(later)).drop("key", "plans")


def _added_groups(staged: DataFrame, live: DataFrame) -> DataFrame:
    """The staged groups that restores add: ``name NOT IN (live names)`` as each of them finds it.

    A NULL name in the live table blocks every insert, and an empty live table admits every row of
    the first plan, NULL names included.
    """
    rows, names = live.agg(F.count("*"), F.count("Objname")).first()
    named = staged.where("Objname is not null")
    firsts = named.groupBy(fold("Objname").alias("_name")).agg(F.min("PlanID").alias("_first"))
    new = delete_where_in(named, "Objname", live, "Objname")
    new = new.join(firsts, (fold(new["Objname"]) == F.col("_name")) & (F.col("PlanID") == F.col("_first")))
    new = new.select(*staged.columns)
    if rows > names:
        return staged.where(F.lit(False))
    if rows:
        return new
    first = staged.agg(F.min("PlanID")).first()[0]
    blank = staged.where((F.col("PlanID") == first) & F.col("Objname").isNull())
    if blank.isEmpty():
        return new
    return staged.where(F.col("PlanID") == first)


def _with_added(live: DataFrame, staged: DataFrame, columns: list[str]) -> DataFrame:
    """Live rows and staged rows in one table; staged ones carry their place among all staged rows."""
    placed = assign_ids(staged.select("PlanID", *columns), ["PlanID", *columns], F.lit(0))
    return live.withColumn("added_by", F.lit(None).cast("int")).unionByName(
        placed.withColumnRenamed("PlanID", "added_by")
    )


def _renumber(rows: DataFrame, plans: list[int]) -> DataFrame:
    """Turn places into row ids that follow the largest id which each restore finds.

    Only counts and largest ids per pair of marks come to the driver.
    """
    groups = rows.groupBy("added_by", "removed_by").agg(F.min("objid").alias("low"), F.max("objid").alias("high"))
    found = [r for r in groups.collect() if r.high is not None]
    shift: dict[int | None, int] = {None: 0}
    for plan in plans:
        there = [
            r.high + shift[r.added_by] for r in found
            if (r.added_by is None or r.added_by < plan) and (r.removed_by is None or r.removed_by >= plan)
        ]
        own = [r.low for r in found if r.added_by == plan]
        shift[plan] = max([0, *there]) - min(own, default=1) + 1
    shifts = rows.sparkSession.createDataFrame([(p, s) for p, s in shift.items() if p is not None], "plan int, shift long")
    moved = rows.join(F.broadcast(shifts), rows["added_by"] == shifts["plan"], "left")
    return moved.withColumn("objid", F.col("objid") + F.coalesce("shift", F.lit(0))).select(*rows.columns)


def _write(store: LiveStore, tables: dict[str, DataFrame]) -> None:
    """Write marked tables to a new folder, live and removed rows apart, and publish the live ones."""
    folder = store.new_folder()

    def write(name: str, rows: DataFrame) -> None:
        state = F.when(F.col("removed_by").isNull(), F.lit(_LIVE)).otherwise(F.lit(_REMOVED))
        place = f"{folder}/{name}"
        rows.withColumn("state", state).write.partitionBy("state").parquet(place)
        # A state without rows has no folder yet.
        for part in (_LIVE, _REMOVED):
            rows.limit(0).write.mode("append").parquet(f"{place}/state={part}")

    run_concurrently([lambda n=n, rows=rows: write(n, rows) for n, rows in tables.items()])
    store.switch({n: f"{folder}/{n}/state={_LIVE}" for n in tables})


def _marked(store: LiveStore) -> dict[str, DataFrame]:
    """The marked tables behind the store's newest version, which a cutover or an undo must have written."""
    tables = {}
    for name, place in store.locations().items():
        folder, _, state = place.rpartition("/")
        if state != f"state={_LIVE}" or store.changes(name):
            raise RuntimeError("the newest version of the directory was not written by a cutover")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.SCHEMAS[name])
        tables[name] = store.spark.read.schema(f"{schema}, {_MARKS}").parquet(folder).drop("state")
    return tables


def restore_all_plans(target: LiveStore, plan_tenants: DataFrame, staged: Snapshot) -> list[Change]:
    """Restore all plans of ``plan_tenants`` in ascending order onto ``target``, in one new version.

    The result equals one restore after the other, row ids included.  Every table is read and written
    once, however many plans there are.  Returns what each restore changed in each table; the list of
    plan numbers is small and comes to the driver.  Staged rows of other plans are not restored.
    """
    plans = sorted(
        r.PlanID for r in plan_tenants.where("PlanID is not null").select("PlanID").distinct().collect()
    )
    live, backups = target.directory().tables(), staged.tables()

    def added(name: str) -> DataFrame:
        table, _ = _STAGED[name]
        return backups[table].where(F.col("PlanID").isin(plans))

    def with_added(name: str, rows: DataFrame) -> DataFrame:
        return _with_added(live[name], rows, _STAGED[name][1])

    keys = materialize(_plans_by(all_plan_keys(plan_tenants), fold("dbswitch")))
    users = materialize(_mark_removed(with_added("dir_users", added("dir_users")), "DBSwitch", keys))
    gone = users.where("removed_by is not null").select("objname", F.col("removed_by").alias("PlanID"))
    logins = materialize(_plans_by(gone, fold("objname")))

    def marked(name: str) -> DataFrame:
        rows = live[name].withColumn("added_by", F.lit(None).cast("int"))
        if name in _STAGED:
            rows = with_added(name, added(name))
        return _mark_removed(rows, _LOGIN[name], logins)

    groups = with_added("dir_groups", _added_groups(added("dir_groups"), live["dir_groups"]))
    tables = {
        "dir_users": _renumber(users, plans),
        "dir_groups": _renumber(materialize(groups.withColumn("removed_by", F.lit(None).cast("int"))), plans),
        "dir_memberships": _renumber(materialize(marked("dir_memberships")), plans),
        "task_records": marked("task_records"),
        "task_flows": marked("task_flows"),
    }
    _write(target, tables)
    counted = None
    for name, rows in _marked(target).items():
        part = rows.groupBy("added_by", "removed_by").count().withColumn("name", F.lit(name))
        counted = part if counted is None else counted.unionByName(part)
    counts = counted.collect()
    changes = []
    for name in schemas.LIVE_TABLES:
        own = [r for r in counts if r.name == name]
        now = sum(r["count"] for r in own if r.added_by is None)
        for plan in plans:
            deleted = sum(r["count"] for r in own if r.removed_by == plan)
            inserted = sum(r["count"] for r in own if r.added_by == plan)
            changes.append(Change(plan, name, now, deleted, inserted))
            now = changes[-1].after
    return changes


def undo_from(target: LiveStore, plan_id: int | None) -> dict[str, DataFrame]:
    """Return ``target`` to where it stood before the first restore of a plan >= ``plan_id``.

    Works from the files of the last cutover, so also in a later session, and again for an earlier
    plan.  It refuses a directory that has changed since.  A NULL plan undoes nothing.  Returns the
    rows that differ per table, with the number of copies ``after`` and ``before`` the undo.
    """
    then = _marked(target)
    there, undone = F.lit(True), F.lit(False)
    if plan_id is not None:
        there = F.col("added_by").isNull() | (F.col("added_by") < plan_id)
        undone = F.coalesce(F.col("removed_by") >= plan_id, F.lit(False))
        kept = F.when(~undone, F.col("removed_by"))
        _write(target, {n: rows.where(there).withColumn("removed_by", kept) for n, rows in then.items()})
    return {
        n: bag_difference(
            rows.where(there & undone), rows.where(~there & F.col("removed_by").isNull()),
            schemas.SCHEMAS[n].fieldNames(), "after", "before",
        )
        for n, rows in then.items()
    }
