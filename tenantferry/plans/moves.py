"""Moving plans from one directory to another: previews, whole moves, repairs, later checks.

A move is a backup from the source directory followed by a restore onto the target, with the
staging store between them.  Restores copy parent ids as they are, so they still hold the source's
group ids afterwards; ``relink_moved_parents`` turns them into the target's.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.functions.keys import is_tenant_name, match_key
from tenantferry.operators.bags import copy_counts
from tenantferry.operators.ids import assign_ids, id_floor
from tenantferry.operators.links import (
    LINK_KEY,
    anti_join_keys,
    delete_where_in,
    distinct_for_join,
    link_keys,
    semi_join,
    semi_join_keys,
    with_link_flag,
)
from tenantferry.operators.rows import append_rows
from tenantferry.plans import backup
from tenantferry.plans.jobs import backup_extracts, backup_report, restore_report
from tenantferry.plans.restore import purge_users, purged_rows, restore
from tenantferry.plans.scope import all_plan_keys, filter_plan, materialized_scope, plan_keys
from tenantferry.session import materialize
from tenantferry.sources import schemas
from tenantferry.sources.live import LiveStore
from tenantferry.sources.schemas import USER_COPY_COLUMNS
from tenantferry.sources.staging import StagingStore
from tenantferry.sources.tables import Directory


def tenant_move_preview(users: DataFrame, plan_tenants: DataFrame, plan_id: int | None) -> DataFrame:
    """What a backup and then a restore of the plan would do to each user that names its tenants.

    A user names a tenant if its routing key holds the tenant's name and a dot, whatever stands
    around them; only well-made keys are staged or deleted.  Names are looked up per distinct
    routing key, by equality on each of its 11-character pieces.
    """
    tenants = filter_plan(plan_tenants, plan_id).where(is_tenant_name("SourceEDB"))
    pieces = F.expr("transform(sequence(1, greatest(length(DBSwitch) - 10, 1)), i -> substring(DBSwitch, i, 11))")
    named = users.select("DBSwitch").where("DBSwitch is not null").distinct().select(
        "DBSwitch", F.explode(pieces).alias("piece")
    )
    dotted = tenants.select(F.concat("SourceEDB", F.lit(".")).alias("name"))
    named = semi_join(named, F.lower("piece"), dotted.select(F.lower("name").alias("name")), "name", exact=True)
    rows = semi_join(users, "DBSwitch", named, "DBSwitch", exact=True)
    keys = plan_keys(plan_tenants, plan_id)
    rows = with_link_flag(rows, "DBSwitch", keys, "dbswitch", "deleted")
    rows = rows.withColumn("staged", F.col("deleted") & F.coalesce(F.col("objid") != 0, F.lit(False)))
    new = assign_ids(rows.where("staged"), [*USER_COPY_COLUMNS, "objid"], id_floor(users), "new_objid")
    rest = rows.where("not staged").withColumn("new_objid", F.lit(None).cast("long"))
    columns = ["objid", "objname", "DBSwitch", "staged", "deleted", "new_objid"]
    return new.select(*columns).unionByName(rest.select(*columns))


def move_plan(
    source: Directory, target: LiveStore, staging: StagingStore, plan_tenants: DataFrame,
    plan_id: int | None,
) -> None:
    """Back the plan up from ``source`` and restore it onto ``target``; ``source`` is only read."""
    backup_report(source, plan_tenants, staging, plan_id, report=False)
    restore_report(target, plan_tenants, staging.plan_snapshot(plan_id), plan_id, report=False)


def move_plan_with_history(
    source: Directory, target: LiveStore, staging: StagingStore, plan_tenants: DataFrame,
    plan_id: int | None,
) -> dict[str, DataFrame]:
    """Move a plan as ``move_plan`` does, its users' task flows and records included.

    The history is staged with the backup, and ``restore_with_history`` reads it from there.
    """
    if plan_id is not None:
        extracts = backup_extracts(source, plan_tenants, plan_id)
        _, names = materialized_scope(plan_tenants, source.dir_users, plan_id)
        extracts["staged_task_flows"] = purged_rows(source.task_flows, "Starter", names)
        extracts["staged_task_records"] = purged_rows(source.task_records, "Operator", names)
        staging.add_backup(plan_id, extracts)
    return restore_with_history(target, staging, plan_tenants, plan_id)


def restore_with_history(
    target: LiveStore, staging: StagingStore, plan_tenants: DataFrame, plan_id: int | None,
) -> dict[str, DataFrame]:
    """Restore a plan from ``staging``, its task history included; returns both task tables.

    Moved flows and records get ids after the target's largest ones, in the order of their old ids,
    which ``source_id`` holds.  Copies of a record stay copies.  A record points at its flow's new id,
    or at none if the flow did not move.
    """
    before = target.directory()
    ids = {"task_flows": "flow_id", "task_records": "record_id"}
    if plan_id is None:
        return {t: getattr(before, t).withColumn("source_id", F.lit(None).cast("long")) for t in ids}
    staged = {live: staging.read_plan(t, plan_id).drop("PlanID") for t, live in schemas.HISTORY_TABLES.items()}
    new = {
        table: materialize(assign_ids(
            staged[table].select(F.col(column).alias("source_id")).where("source_id is not null").distinct(),
            ["source_id"], id_floor(getattr(before, table), column), "new_id",
        ))
        for table, column in ids.items()
    }

    def renumbered(rows: DataFrame, column: str, table: str) -> DataFrame:
        found = rows.join(new[table], rows[column] == new[table]["source_id"], "left")
        return found.withColumn(column, F.col("new_id")).select(*rows.columns)

    flows = renumbered(staged["task_flows"], "flow_id", "task_flows")
    records = renumbered(renumbered(staged["task_records"], "record_id", "task_records"), "flow_id", "task_flows")
    keys, names = materialized_scope(plan_tenants, before.dir_users, plan_id)
    after = restore(before, keys, staging.plan_snapshot(plan_id), plan_id, names).directory
    target.publish(replace(
        after, task_flows=append_rows(after.task_flows, flows), task_records=append_rows(after.task_records, records)
    ))

    def with_source(rows: DataFrame, column: str, moved: DataFrame) -> DataFrame:
        # Rows that were there before have smaller ids than any moved row, so they need no join.
        first = F.coalesce(moved.agg(F.min("new_id")).scalar(), F.lit(0))
        stayed = rows.where(F.col(column).isNull() | (F.col(column) < first))
        arrived = rows.where(F.col(column) >= first)
        arrived = arrived.join(moved, arrived[column] == moved["new_id"], "left").drop("new_id")
        return stayed.withColumn("source_id", F.lit(None).cast("long")).unionByName(arrived)

    after = target.directory()
    return {table: with_source(getattr(after, table), column, new[table]) for table, column in ids.items()}


def move_plan_without_clashes(
    source: Directory, target: LiveStore, staging: StagingStore, plan_tenants: DataFrame,
    plan_id: int | None,
) -> DataFrame:
    """Move a plan so that its users share no login with the target's other users.

    A login is held if a target user who stays has it.  What belongs to a held login is not deleted,
    and users and memberships that would arrive with one get a new login instead: the held one with a
    number behind a tilde that ends no name in either directory.  Returns one row per held login that
    this affects, with the rows that were renamed and spared.
    """
    counts = ["users_renamed", "memberships_renamed", "memberships_spared", "task_records_spared", "task_flows_spared"]
    before = target.directory()
    if plan_id is None:
        empty = ", ".join(f"{c} long" for c in counts)
        return target.spark.createDataFrame([], f"login string, new_login string, {empty}")
    backup_report(source, plan_tenants, staging, plan_id, report=False)
    staged = staging.plan_snapshot(plan_id)
    keys, names = materialized_scope(plan_tenants, before.dir_users, plan_id)
    held = materialize(link_keys(purge_users(before.dir_users, keys), "objname"))
    held = distinct_for_join(held, LINK_KEY)

    links = {"dir_users": "objname", "dir_memberships": "UserName", "task_records": "Operator", "task_flows": "Starter"}
    used = None
    for table, column in links.items():
        for directory in (source, before):
            number = F.regexp_extract(F.rtrim(column), r"~([0-9]{1,17})$", 1)
            part = getattr(directory, table).select(F.when(number != "", number.cast("long")).alias("n"))
            used = part if used is None else used.unionByName(part)
    suffix = f"~{(used.agg(F.max('n')).first()[0] or 0) + 1}"

    def renamed(rows: DataFrame, column: str) -> DataFrame:
        found = rows.join(held, match_key(rows[column]) == held[LINK_KEY], "left")
        login = F.when(F.col(LINK_KEY).isNotNull(), F.concat(LINK_KEY, F.lit(suffix))).otherwise(F.col(column))
        return found.withColumn(column, login).drop(LINK_KEY)

    arriving = replace(
        staged,
        staged_users=renamed(staged.staged_users, "objname"),
        staged_memberships=renamed(staged.staged_memberships, "UserName"),
    )
    free = distinct_for_join(materialize(anti_join_keys(names, LINK_KEY, held, exact=True)), LINK_KEY)
    target.publish(restore(before, keys, arriving, plan_id, free).directory)

    spared = materialize(semi_join_keys(names, LINK_KEY, held, exact=True))
    parts = [
        (staged.staged_users, "objname", held), (staged.staged_memberships, "UserName", held),
        *((getattr(before, t), c, distinct_for_join(spared, LINK_KEY)) for t, c in list(links.items())[1:]),
    ]
    out = None
    for (rows, column, logins), count in zip(parts, counts, strict=True):
        found = semi_join_keys(rows, column, logins).groupBy(match_key(column).alias("login")).agg(
            F.count("*").alias("n")
        )
        part = found.select("login", *[(F.col("n") if c == count else F.lit(0)).cast("long").alias(c) for c in counts])
        out = part if out is None else out.unionByName(part)
    sums = out.groupBy("login").agg(*[F.sum(c).alias(c) for c in counts])
    arrives = F.col("users_renamed") + F.col("memberships_renamed") > 0
    return sums.select("login", F.when(arrives, F.concat("login", F.lit(suffix))).alias("new_login"), *counts)


def relink_moved_parents(
    target: LiveStore, source_groups: DataFrame, last_user: int, last_group: int,
) -> DataFrame:
    """Repair the parent ids of users and groups that a move appended to ``target``.

    Appended rows are those with ids after ``last_user`` and ``last_group``, the largest ones from
    before the move.  A parent becomes the target's group of the same name, the one with the
    smallest id; it becomes NULL if there is none.  Parents 0 and NULL stay.  Publishes the
    repaired tables and returns one row per appended row with both parent ids.
    """
    now = target.directory()
    found = now.dir_groups.groupBy(match_key("Objname").alias("name")).agg(F.min("objid").alias("repaired"))
    names = source_groups.select(F.col("objid").alias("parent"), match_key("Objname").alias("name"))
    parents = materialize(names.join(found, "name").groupBy("parent").agg(F.min("repaired").alias("repaired")))

    def relinked(rows: DataFrame, last: int) -> DataFrame:
        moved = rows.where(F.col("objid") > last)
        moved = moved.join(parents, moved["Parentid"] == parents["parent"], "left")
        kept = F.col("Parentid").isNull() | (F.col("Parentid") == 0)
        return moved.withColumn("repaired", F.when(kept, F.col("Parentid")).otherwise(F.col("repaired")))

    def written(rows: DataFrame, moved: DataFrame, last: int) -> DataFrame:
        before = rows.where(F.col("objid").isNull() | (F.col("objid") <= last))
        return before.unionByName(moved.withColumn("Parentid", F.col("repaired")).select(*rows.columns))

    users, groups = relinked(now.dir_users, last_user), relinked(now.dir_groups, last_group)
    repaired = replace(
        now,
        dir_users=written(now.dir_users, users, last_user),
        dir_groups=written(now.dir_groups, groups, last_group),
    )
    target.publish(repaired, frozenset({"dir_memberships", "task_records", "task_flows"}))

    def reported(rows: DataFrame, table: str, name: str) -> DataFrame:
        return rows.select(
            F.lit(table).alias("table_name"), "objid", F.col(name).alias("name"),
            F.col("Parentid").alias("source_parentid"), F.col("repaired").alias("target_parentid"),
        )

    return reported(users, "dir_users", "objname").unionByName(reported(groups, "dir_groups", "Objname"))


def move_reconciliation(plan_tenants: DataFrame, source: Directory, target: Directory) -> DataFrame:
    """Per plan: users, memberships and groups that the target lacks or has too many of.

    All plans are compared in one pass over each table.  Users count as the same by login and
    routing key, memberships by user and group name.
    """
    keys = all_plan_keys(plan_tenants)

    def folded(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select("PlanID", *[match_key(c).alias(c) for c in columns])

    def compared(kind: str, there: DataFrame, here: DataFrame) -> DataFrame:
        counts = copy_counts(there, here, there.columns, "there", "here")
        lacking = F.col("there") - F.col("here")
        return counts.groupBy("PlanID").agg(
            F.sum(F.greatest(lacking, F.lit(0))).alias(f"{kind}_missing"),
            F.sum(F.greatest(-lacking, F.lit(0))).alias(f"{kind}_extra"),
        )

    users = [folded(backup.backup_all_plans(d.dir_users, keys), "objname", "DBSwitch") for d in (source, target)]
    memberships = [
        folded(backup.backup_all_plans_memberships(d.dir_memberships, d.dir_users, keys), "UserName", "GroupName")
        for d in (source, target)
    ]
    groups = backup.backup_all_plans_groups(source.dir_groups, source.dir_memberships, source.dir_users, keys)
    lost = delete_where_in(groups, "Objname", target.dir_groups, "Objname")
    out = plan_tenants.where("PlanID is not null").select("PlanID").distinct()
    for part in (
        compared("users", *users),
        compared("memberships", *memberships),
        lost.groupBy("PlanID").agg(F.count("*").alias("groups_missing")),
    ):
        out = out.join(part, "PlanID", "left")
    return out.na.fill(0, out.columns[1:])


# Reference SQL, plan 1, names folded by rtrim(lower(…)).
_KEYS = (
    "SELECT rtrim(lower('''AGT_TRAD.'',''' || SourceEDB || '.''')) FROM plan_tenants "
    "WHERE PlanID = 1 AND lower(SourceEDB) LIKE 'edb_a_____'"
)
TENANT_MOVE_PREVIEW_SQL = f"""
WITH named AS (
  SELECT *, coalesce(rtrim(lower(DBSwitch)) IN ({_KEYS}), false) AS deleted FROM dir_users u
  WHERE EXISTS (SELECT 1 FROM plan_tenants WHERE PlanID = 1 AND lower(SourceEDB) LIKE 'edb_a_____'
                AND contains(lower(u.DBSwitch), lower(SourceEDB) || '.'))),
flagged AS (SELECT *, deleted AND coalesce(objid <> 0, false) AS staged FROM named)
SELECT objid, objname, DBSwitch, staged, deleted,
       CASE WHEN staged THEN (SELECT greatest(coalesce(max(objid), 0), 0) FROM dir_users) + row_number() OVER (
         PARTITION BY staged ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in [*USER_COPY_COLUMNS, "objid"])}
       ) END AS new_objid
FROM flagged
"""


def _identities(users: str, memberships: str) -> tuple[str, str]:
    """SQL for (plan, login, routing key) and (plan, user, group) as staged from two tables."""
    plans = (
        "(SELECT DISTINCT PlanID, rtrim(lower('''AGT_TRAD.'',''' || SourceEDB || '.''')) AS k "
        "FROM plan_tenants WHERE PlanID IS NOT NULL AND lower(SourceEDB) LIKE 'edb_a_____')"
    )
    scoped = f"{users} u JOIN {plans} p ON rtrim(lower(u.DBSwitch)) = p.k"
    return (
        f"SELECT PlanID, rtrim(lower(objname)) AS a, rtrim(lower(DBSwitch)) AS b FROM {scoped} WHERE objid <> 0",
        f"SELECT PlanID, n AS a, rtrim(lower(GroupName)) AS b FROM {memberships} m JOIN "
        f"(SELECT DISTINCT PlanID, rtrim(lower(objname)) AS n FROM {scoped}) ON rtrim(lower(m.UserName)) = n "
        "WHERE objid <> 0",
    )


def _excess(left: str, right: str) -> str:
    """SQL for the number of rows of ``left`` beyond those of ``right``, for the outer row's plan."""
    return f"(SELECT count(*) FROM ({left} EXCEPT ALL {right}) x WHERE x.PlanID = plans.PlanID)"


_SOURCE = _identities("dir_users", "dir_memberships")
_TARGET = _identities("target_users", "target_memberships")
_ANY_LINK = _SOURCE[1].replace("WHERE objid <> 0", "")  # placeholders lead to groups as well
MOVE_RECONCILIATION_SQL = f"""
SELECT PlanID, {_excess(_SOURCE[0], _TARGET[0])} AS users_missing, {_excess(_TARGET[0], _SOURCE[0])} AS users_extra,
       {_excess(_SOURCE[1], _TARGET[1])} AS memberships_missing,
       {_excess(_TARGET[1], _SOURCE[1])} AS memberships_extra,
       (SELECT count(*) FROM dir_groups g JOIN (SELECT DISTINCT PlanID, b FROM ({_ANY_LINK})) l
          ON rtrim(lower(g.Objname)) = l.b
        WHERE g.objid <> 0 AND l.PlanID = plans.PlanID AND NOT EXISTS (
          SELECT 1 FROM target_groups t WHERE rtrim(lower(t.Objname)) = l.b)) AS groups_missing
FROM (SELECT DISTINCT PlanID FROM plan_tenants WHERE PlanID IS NOT NULL) plans
"""


def _scoped(users: str, where: str = "true") -> str:
    """SQL for the folded logins of plan 1's users in a table."""
    return (
        f"(SELECT rtrim(lower(objname)) FROM {users} "
        f"WHERE {where} AND objname IS NOT NULL AND rtrim(lower(DBSwitch)) IN ({_KEYS}))"
    )


def _largest(column: str, table: str) -> str:
    return f"(SELECT greatest(coalesce(max({column}), 0), 0) FROM {table})"


_FLOW_COLUMNS = "Starter, started_at, status, template, title"
MOVE_TASK_HISTORY_SQL = f"""
WITH flows AS (
  SELECT *, row_number() OVER (ORDER BY flow_id) + {_largest("flow_id", "target_task_flows")} AS new_id
  FROM task_flows WHERE rtrim(lower(Starter)) IN {_scoped("dir_users")}),
records AS (
  SELECT *, dense_rank() OVER (ORDER BY record_id) + {_largest("record_id", "target_task_records")} AS new_id
  FROM task_records WHERE rtrim(lower(Operator)) IN {_scoped("dir_users")}),
all_flows AS (
  SELECT flow_id AS source_id, new_id AS flow_id, {_FLOW_COLUMNS} FROM flows
  UNION ALL
  SELECT NULL, flow_id, {_FLOW_COLUMNS} FROM target_task_flows
  WHERE Starter IS NULL OR rtrim(lower(Starter)) NOT IN {_scoped("target_users")}),
all_records AS (
  SELECT r.record_id AS source_id, f.new_id AS flow_id, r.new_id AS record_id, Operator, ts, event_type, comment
  FROM records r LEFT JOIN flows f ON f.flow_id = r.flow_id
  UNION ALL
  SELECT NULL, flow_id, record_id, Operator, ts, event_type, comment FROM target_task_records
  WHERE Operator IS NULL OR rtrim(lower(Operator)) NOT IN {_scoped("target_users")})
SELECT 'target_task_flows' AS table_name, source_id, flow_id, {_FLOW_COLUMNS},
       NULL AS record_id, NULL AS Operator, NULL AS ts, NULL AS event_type, NULL AS comment FROM all_flows
UNION ALL
SELECT 'target_task_records', source_id, flow_id, NULL, NULL, NULL, NULL, NULL,
       record_id, Operator, ts, event_type, comment FROM all_records
"""

_HELD = (
    "(SELECT rtrim(lower(objname)) FROM target_users WHERE objname IS NOT NULL "
    f"AND (DBSwitch IS NULL OR rtrim(lower(DBSwitch)) NOT IN ({_KEYS})))"
)


def _affected(table: str, column: str, number: int, where: str) -> str:
    """SQL for the rows of a table that name a held login, counted in the column of that number."""
    ones = ", ".join("1" if i == number else "0" for i in range(5))
    return f"SELECT rtrim(lower({column})), {ones} FROM {table} WHERE {where} AND rtrim(lower({column})) IN {_HELD}"


# The new login holds for tables in which no name ends with a tilde and a number.
MOVE_WITHOUT_LOGIN_CLASHES_SQL = f"""
WITH affected(login, a, b, c, d, e) AS (
  {_affected("dir_users", "objname", 0, f"objid <> 0 AND rtrim(lower(DBSwitch)) IN ({_KEYS})")}
  UNION ALL
  {_affected("dir_memberships", "UserName", 1, f"objid <> 0 AND rtrim(lower(UserName)) IN {_scoped('dir_users')}")}
  UNION ALL
  {_affected("target_memberships", "UserName", 2, f"rtrim(lower(UserName)) IN {_scoped('target_users')}")}
  UNION ALL
  {_affected("target_task_records", "Operator", 3, f"rtrim(lower(Operator)) IN {_scoped('target_users')}")}
  UNION ALL
  {_affected("target_task_flows", "Starter", 4, f"rtrim(lower(Starter)) IN {_scoped('target_users')}")})
SELECT login, CASE WHEN sum(a + b) > 0 THEN login || '~1' END AS new_login,
       sum(a) AS users_renamed, sum(b) AS memberships_renamed, sum(c) AS memberships_spared,
       sum(d) AS task_records_spared, sum(e) AS task_flows_spared
FROM affected GROUP BY login
"""
