"""Pre-migration audits: the data conditions under which a backup or restore surprises.

Every audit that counts over a large table first aggregates that table by its (folded) name
column, so the shuffle carries one row per distinct name and map task, and a service login that
owns a tenth of the task log costs no more than any other login.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.functions.keys import fold, is_tenant_name, routing_key_issue
from tenantferry.operators.bags import bag_difference, extra_copies
from tenantferry.operators.links import distinct_for_join, link_keys, with_link_flag
from tenantferry.plans import backup as bk
from tenantferry.plans import restore as rs
from tenantferry.plans.restore import purge_memberships
from tenantferry.plans.scope import all_plan_keys, scoped_names
from tenantferry.sources.schemas import MEMBERSHIP_COPY_COLUMNS, USER_COPY_COLUMNS


def routing_key_anomalies(users: DataFrame) -> DataFrame:
    """Live users whose routing key is not well formed, with the kind of defect."""
    return users.select("objid", "objname", "DBSwitch", routing_key_issue("DBSwitch").alias("issue")).where(
        F.col("issue").isNotNull()
    )


ROUTING_KEY_ANOMALIES_SQL = r"""
SELECT objid, objname, DBSwitch,
  CASE WHEN DBSwitch IS NULL THEN 'null'
       WHEN regexp_full_match(rtrim(DBSwitch), '''AGT_TRAD\.'',''edb_a[0-9]{5}\.''') THEN 'trailing_space'
       WHEN regexp_full_match(lower(rtrim(DBSwitch)), '''agt_trad\.'',''edb_a[0-9]{5}\.''') THEN 'case'
       ELSE 'malformed' END AS issue
FROM dir_users
WHERE DBSwitch IS NULL OR NOT regexp_full_match(DBSwitch, '''AGT_TRAD\.'',''edb_a[0-9]{5}\.''')
"""


def cross_tenant_login_collisions(users: DataFrame) -> DataFrame:
    """Folded logins that occur under two or more folded routing keys."""
    grouped = users.groupBy(fold("objname").alias("login")).agg(
        F.countDistinct(fold("DBSwitch")).alias("tenants"), F.count(F.lit(1)).alias("users")
    )
    return grouped.where(F.col("tenants") >= 2).select(
        "login", F.col("tenants").cast("long"), F.col("users").cast("long")
    )


CROSS_TENANT_LOGIN_COLLISIONS_SQL = """
SELECT rtrim(lower(objname)) AS login, count(DISTINCT rtrim(lower(DBSwitch))) AS tenants,
       count(*) AS users
FROM dir_users GROUP BY 1 HAVING count(DISTINCT rtrim(lower(DBSwitch))) >= 2
"""


def plan_overlap_tenants(plan_tenants: DataFrame) -> DataFrame:
    """Tenant databases named by two or more plans, with the plans in ascending order."""
    rows = plan_tenants.where(F.col("PlanID").isNotNull() & is_tenant_name("SourceEDB"))
    grouped = rows.groupBy(F.lower("SourceEDB").alias("tenant")).agg(
        F.sort_array(F.collect_set("PlanID")).alias("plans")
    )
    return grouped.where(F.size("plans") >= 2)


PLAN_OVERLAP_TENANTS_SQL = """
SELECT lower(SourceEDB) AS tenant, list_sort(list_distinct(list(PlanID))) AS plans
FROM plan_tenants
WHERE PlanID IS NOT NULL AND lower(SourceEDB) LIKE 'edb_a_____'
GROUP BY 1 HAVING count(DISTINCT PlanID) >= 2
"""


def missing_kind(user_ok: str, group_ok: str) -> F.Column:
    """'user', 'group' or 'both' from two link flags; NULL when both links hold."""
    return (
        F.when(~F.col(user_ok) & ~F.col(group_ok), F.lit("both"))
        .when(~F.col(user_ok), F.lit("user"))
        .when(~F.col(group_ok), F.lit("group"))
    )


def orphan_links(memberships: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Memberships with flags ``_user_ok`` / ``_group_ok`` against the given users and groups."""
    flagged = with_link_flag(memberships, "UserName", users, "objname", "_user_ok")
    return with_link_flag(flagged, "GroupName", groups, "Objname", "_group_ok")


def orphan_memberships(memberships: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Live memberships that point at no live user, no live group, or neither."""
    flagged = orphan_links(memberships, users, groups)
    return flagged.select(
        "objid", *MEMBERSHIP_COPY_COLUMNS, missing_kind("_user_ok", "_group_ok").alias("missing")
    ).where(F.col("missing").isNotNull())


def _orphan_sql(m: str, u: str, g: str, cols: str) -> str:
    user_ok = f"rtrim(lower(UserName)) IN (SELECT rtrim(lower(objname)) FROM {u} WHERE objname IS NOT NULL)"
    group_ok = f"rtrim(lower(GroupName)) IN (SELECT rtrim(lower(Objname)) FROM {g} WHERE Objname IS NOT NULL)"
    return f"""
SELECT {cols}, CASE WHEN NOT coalesce({user_ok}, false) AND NOT coalesce({group_ok}, false) THEN 'both'
                    WHEN NOT coalesce({user_ok}, false) THEN 'user' ELSE 'group' END AS missing
FROM {m}
WHERE NOT coalesce({user_ok}, false) OR NOT coalesce({group_ok}, false)
"""


ORPHAN_MEMBERSHIPS_SQL = _orphan_sql(
    "dir_memberships", "dir_users", "dir_groups", "objid, UserName, GroupName, MainDuty"
)


def dangling_staged_memberships(staged_users: DataFrame, staged_memberships: DataFrame) -> DataFrame:
    """Staged memberships whose user is not staged in the same plan."""
    users = distinct_for_join(staged_users.select(
        F.col("PlanID").alias("_plan"), fold("objname").alias("_name")
    ).where(F.col("_plan").isNotNull() & F.col("_name").isNotNull()), "_plan", "_name")
    cond = (staged_memberships["PlanID"] == users["_plan"]) & (
        fold(staged_memberships["UserName"]) == users["_name"]
    )
    return staged_memberships.join(users, cond, "left_anti")


DANGLING_STAGED_MEMBERSHIPS_SQL = """
SELECT * FROM staged_memberships m
WHERE NOT EXISTS (SELECT 1 FROM staged_users u
                  WHERE u.PlanID = m.PlanID AND rtrim(lower(u.objname)) = rtrim(lower(m.UserName)))
"""


def unscoped_staged_users(plan_tenants: DataFrame, staged_users: DataFrame) -> DataFrame:
    """Staged users whose routing key is NULL or not among their own plan's current keys."""
    keys = distinct_for_join(all_plan_keys(plan_tenants).select(
        F.col("PlanID").alias("_plan"), fold("dbswitch").alias("_key")
    ), "_plan", "_key")
    cond = (staged_users["PlanID"] == keys["_plan"]) & (fold(staged_users["DBSwitch"]) == keys["_key"])
    return staged_users.join(keys, cond, "left_anti").select("PlanID", "objname", "DBSwitch")


UNSCOPED_STAGED_USERS_SQL = """
SELECT PlanID, objname, DBSwitch FROM staged_users s
WHERE NOT EXISTS (
  SELECT 1 FROM plan_tenants p
  WHERE p.PlanID = s.PlanID AND lower(p.SourceEDB) LIKE 'edb_a_____'
    AND rtrim(lower('''AGT_TRAD.'',''' || p.SourceEDB || '.''')) = rtrim(lower(s.DBSwitch)))
"""


def staged_group_conflicts(groups: DataFrame, staged_groups: DataFrame) -> DataFrame:
    """Staged groups a restore skips as existing, is blocked on, or inserts more than once."""
    live_names = groups.select(fold("Objname").alias("_k"))
    live_nonempty = live_names.exists()
    live_has_null = live_names.where(F.col("_k").isNull()).exists()
    flagged = with_link_flag(staged_groups, "Objname", groups, "Objname", "_exists")
    keyed = flagged.withColumn("_name", fold("Objname"))
    # grouped with a hash of the key as well, so the count table gets its own shuffle under the
    # join back and AQE can split a name staged very many times (see distinct_for_join)
    copies = keyed.groupBy(
        F.xxhash64("PlanID", "_name").alias("_chash"),
        F.col("PlanID").alias("_cplan"), F.col("_name").alias("_cname"),
    ).agg(F.count(F.lit(1)).alias("copies"))
    joined = keyed.join(
        copies,
        keyed["PlanID"].eqNullSafe(copies["_cplan"]) & keyed["_name"].eqNullSafe(copies["_cname"]),
    ).select("PlanID", "Objname", "_exists", "copies")
    outcome = (
        F.when(live_nonempty & live_has_null, F.lit("blocked"))
        .when(F.col("Objname").isNull() & live_nonempty, F.lit("null_name"))
        .when(F.col("_exists"), F.lit("exists"))
        .otherwise(F.lit("new"))
    )
    out = joined.select(
        "PlanID", "Objname", outcome.alias("outcome"), F.col("copies").cast("long").alias("copies")
    )
    return out.where((F.col("outcome") != "new") | (F.col("copies") > 1))


STAGED_GROUP_CONFLICTS_SQL = """
WITH s AS (
  SELECT PlanID, Objname,
    CASE WHEN EXISTS (SELECT 1 FROM dir_groups) AND EXISTS (SELECT 1 FROM dir_groups WHERE Objname IS NULL) THEN 'blocked'
         WHEN Objname IS NULL AND EXISTS (SELECT 1 FROM dir_groups) THEN 'null_name'
         WHEN rtrim(lower(Objname)) IN (SELECT rtrim(lower(Objname)) FROM dir_groups WHERE Objname IS NOT NULL) THEN 'exists'
         ELSE 'new' END AS outcome,
    count(*) OVER (PARTITION BY PlanID, rtrim(lower(Objname))) AS copies
  FROM staged_groups)
SELECT * FROM s WHERE outcome <> 'new' OR copies > 1
"""


def _name_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct stored name: the pre-aggregation every link count starts from."""
    return df.groupBy(F.col(column).alias("_name")).agg(F.count(F.lit(1)).alias("_rows"))


def collation_sensitive_links(
    users: DataFrame, tables: dict[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Per table: rows whose user name links exactly, only when folded, not at all, or is NULL."""
    exact_names = link_keys(users, "objname", exact=True).withColumnRenamed("_link_key", "_e")
    folded_names = link_keys(users, "objname").withColumnRenamed("_link_key", "_f")
    parts = []
    for table_name, (df, column) in tables.items():
        counts = _name_counts(df, column)
        j = counts.join(exact_names, counts["_name"] == exact_names["_e"], "left").join(
            folded_names, fold(counts["_name"]) == folded_names["_f"], "left"
        )
        rows = F.col("_rows")
        parts.append(j.agg(
            F.sum(F.when(F.col("_e").isNotNull(), rows).otherwise(0)).alias("exact"),
            F.sum(F.when(F.col("_e").isNull() & F.col("_f").isNotNull(), rows).otherwise(0)).alias("folded_only"),
            F.sum(F.when(F.col("_name").isNotNull() & F.col("_e").isNull() & F.col("_f").isNull(), rows).otherwise(0)).alias("unmatched"),
            F.sum(F.when(F.col("_name").isNull(), rows).otherwise(0)).alias("null_name"),
        ).select(F.lit(table_name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["exact", "folded_only", "unmatched", "null_name"]]
    )


def _links_sql(table: str, column: str) -> str:
    exact = f"{column} IN (SELECT objname FROM dir_users WHERE objname IS NOT NULL)"
    folded = f"rtrim(lower({column})) IN (SELECT rtrim(lower(objname)) FROM dir_users WHERE objname IS NOT NULL)"
    return f"""
SELECT '{table}' AS table_name,
  count(*) FILTER (WHERE {exact}) AS exact,
  count(*) FILTER (WHERE NOT {exact} AND {folded}) AS folded_only,
  count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {exact} AND NOT {folded}) AS unmatched,
  count(*) FILTER (WHERE {column} IS NULL) AS null_name
FROM {table}"""


COLLATION_SENSITIVE_LINKS_SQL = " UNION ALL ".join([
    _links_sql("dir_memberships", "UserName"),
    _links_sql("task_records", "Operator"),
    _links_sql("task_flows", "Starter"),
    _links_sql("staged_memberships", "UserName"),
])


def dangling_parent_links(
    users: DataFrame, groups: DataFrame, staged_users: DataFrame, staged_groups: DataFrame,
) -> DataFrame:
    """Users and groups, live and staged, whose parent id names no live group."""
    ids = distinct_for_join(
        groups.select(F.col("objid").alias("_gid")).where(F.col("_gid").isNotNull()), "_gid"
    )
    sources = [
        ("dir_users", users, None, "objname"),
        ("dir_groups", groups, None, "Objname"),
        ("staged_users", staged_users, "PlanID", "objname"),
        ("staged_groups", staged_groups, "PlanID", "Objname"),
    ]
    parts = []
    for table_name, df, plan_col, name_col in sources:
        plan = F.col(plan_col) if plan_col else F.lit(None).cast("int")
        rows = df.select(
            F.lit(table_name).alias("table_name"), plan.alias("PlanID"),
            F.col(name_col).alias("name"), F.col("Parentid"),
        ).where(F.col("Parentid").isNotNull() & (F.col("Parentid") != 0))
        parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(ids, out["Parentid"] == ids["_gid"], "left_anti")


DANGLING_PARENT_LINKS_SQL = """
SELECT * FROM (
  SELECT 'dir_users' AS table_name, CAST(NULL AS INTEGER) AS PlanID, objname AS name, Parentid FROM dir_users
  UNION ALL SELECT 'dir_groups', NULL, Objname, Parentid FROM dir_groups
  UNION ALL SELECT 'staged_users', PlanID, objname, Parentid FROM staged_users
  UNION ALL SELECT 'staged_groups', PlanID, Objname, Parentid FROM staged_groups)
WHERE Parentid IS NOT NULL AND Parentid <> 0
  AND Parentid NOT IN (SELECT objid FROM dir_groups WHERE objid IS NOT NULL)
"""


def tenant_sizes(
    users: DataFrame, memberships: DataFrame, records: DataFrame, flows: DataFrame,
) -> DataFrame:
    """Per folded routing key: its users and the memberships, task records and flows of their logins.

    Each linked table is first reduced to (folded name, rows), then joined with the distinct
    (tenant, folded login) pairs, so a row linked to two tenants counts for both and a hot login
    is one row in the join.
    """
    tenant_logins = distinct_for_join(users.select(
        fold("DBSwitch").alias("dbswitch"), fold("objname").alias("_login")
    ).where(F.col("dbswitch").isNotNull() & F.col("_login").isNotNull()), "dbswitch", "_login")
    sizes = users.where(F.col("DBSwitch").isNotNull()).groupBy(
        fold("DBSwitch").alias("dbswitch")
    ).agg(F.count(F.lit(1)).cast("long").alias("users"))
    for name, df, column in [
        ("memberships", memberships, "UserName"),
        ("task_records", records, "Operator"),
        ("task_flows", flows, "Starter"),
    ]:
        counts = df.groupBy(fold(column).alias("_login")).agg(F.count(F.lit(1)).alias("_rows")).where(
            F.col("_login").isNotNull()
        )
        per_tenant = tenant_logins.join(counts, "_login").groupBy("dbswitch").agg(
            F.sum("_rows").cast("long").alias(name)
        )
        sizes = sizes.join(per_tenant, "dbswitch", "left")
    return sizes.select(
        "dbswitch", "users",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["memberships", "task_records", "task_flows"]],
    )


TENANT_SIZES_SQL = """
WITH t AS (SELECT DISTINCT rtrim(lower(DBSwitch)) AS dbswitch, rtrim(lower(objname)) AS login
           FROM dir_users WHERE DBSwitch IS NOT NULL AND objname IS NOT NULL)
SELECT d.dbswitch,
  (SELECT count(*) FROM dir_users u WHERE rtrim(lower(u.DBSwitch)) = d.dbswitch) AS users,
  (SELECT count(*) FROM dir_memberships m WHERE rtrim(lower(m.UserName)) IN (SELECT login FROM t WHERE t.dbswitch = d.dbswitch)) AS memberships,
  (SELECT count(*) FROM task_records r WHERE rtrim(lower(r.Operator)) IN (SELECT login FROM t WHERE t.dbswitch = d.dbswitch)) AS task_records,
  (SELECT count(*) FROM task_flows f WHERE rtrim(lower(f.Starter)) IN (SELECT login FROM t WHERE t.dbswitch = d.dbswitch)) AS task_flows
FROM (SELECT DISTINCT rtrim(lower(DBSwitch)) AS dbswitch FROM dir_users WHERE DBSwitch IS NOT NULL) d
"""


def staged_duplicate_rows(snapshot_tables: dict[str, DataFrame]) -> DataFrame:
    """Per staging table and plan: rows beyond the first copy of each whole row."""
    parts = [
        extra_copies(df, ["PlanID"]).select(F.lit(name).alias("table_name"), "PlanID", "extra_copies")
        for name, df in snapshot_tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("extra_copies") > 0)


STAGED_DUPLICATE_ROWS_SQL = """
SELECT * FROM (
  SELECT 'staged_users' AS table_name, PlanID, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staged_users d WHERE d.PlanID IS NOT DISTINCT FROM s.PlanID)) AS extra_copies
  FROM staged_users s GROUP BY PlanID
  UNION ALL
  SELECT 'staged_memberships', PlanID, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staged_memberships d WHERE d.PlanID IS NOT DISTINCT FROM s.PlanID))
  FROM staged_memberships s GROUP BY PlanID
  UNION ALL
  SELECT 'staged_groups', PlanID, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staged_groups d WHERE d.PlanID IS NOT DISTINCT FROM s.PlanID))
  FROM staged_groups s GROUP BY PlanID)
WHERE extra_copies > 0
"""


def staged_user_login_conflicts(kept_users: DataFrame, staged_plan_users: DataFrame) -> DataFrame:
    """Pairs of a staged user and a kept live user holding the same (folded) login."""
    live = kept_users.select(
        F.col("objid").alias("live_objid"), F.col("objname").alias("live_objname"),
        F.col("DBSwitch").alias("live_dbswitch"),
    )
    return staged_plan_users.select("objname").join(
        live, fold(staged_plan_users["objname"]) == fold(live["live_objname"])
    )


def snapshot_drift(live_rows: DataFrame, staged_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows whose copy counts differ between what a backup stages now and the snapshot."""
    return bag_difference(live_rows, staged_rows, columns, "live_copies", "staged_copies")


def restore_rerun_drift(
    first_users: DataFrame, first_memberships: DataFrame, keys: DataFrame,
    staged_plan_memberships: DataFrame,
) -> DataFrame:
    """Membership triples whose copy count changes when the same restore runs a second time.

    The second run deletes the memberships of logins that are in scope after the first run and
    appends the staged memberships again; memberships never compare by objid.
    """
    names_after_one = scoped_names(first_users, keys)
    second = purge_memberships(first_memberships, names_after_one).select(
        *MEMBERSHIP_COPY_COLUMNS
    ).unionByName(staged_plan_memberships.select(*MEMBERSHIP_COPY_COLUMNS))
    return bag_difference(
        first_memberships.select(*MEMBERSHIP_COPY_COLUMNS), second, MEMBERSHIP_COPY_COLUMNS,
        "copies_after_one", "copies_after_two",
    )




def _drift_sql(columns: list[str], live: str, staged: str) -> str:
    same = " AND ".join(f"l.{c} IS NOT DISTINCT FROM s.{c}" for c in columns)
    cols = ", ".join(columns)
    out = ", ".join(f"coalesce(l.{c}, s.{c}) AS {c}" for c in columns)
    return f"""
WITH l AS (SELECT {cols}, count(*) AS n FROM ({live}) GROUP BY ALL),
     s AS (SELECT {cols}, count(*) AS n FROM ({staged}) GROUP BY ALL)
SELECT {out}, coalesce(l.n, 0) AS live_copies, coalesce(s.n, 0) AS staged_copies
FROM l FULL OUTER JOIN s ON {same}
WHERE coalesce(l.n, 0) <> coalesce(s.n, 0)
"""


SNAPSHOT_DRIFT_USERS_SQL = _drift_sql(
    USER_COPY_COLUMNS, bk.EXTRACT_USERS_SQL, "SELECT * FROM staged_users WHERE PlanID = 1"
)
SNAPSHOT_DRIFT_MEMBERSHIPS_SQL = _drift_sql(
    MEMBERSHIP_COPY_COLUMNS, bk.EXTRACT_MEMBERSHIPS_SQL,
    "SELECT * FROM staged_memberships WHERE PlanID = 1",
)

STAGED_USER_LOGIN_CONFLICTS_SQL = f"""
SELECT s.objname, u.objid AS live_objid, u.objname AS live_objname, u.DBSwitch AS live_dbswitch
FROM staged_users s JOIN ({rs.PURGE_USERS_SQL}) u ON rtrim(lower(s.objname)) = rtrim(lower(u.objname))
WHERE s.PlanID = 1
"""

_RESTORED_1 = f"""
ru AS (SELECT objname, DBSwitch FROM ({rs.PURGE_USERS_SQL})
       UNION ALL SELECT objname, DBSwitch FROM staged_users WHERE PlanID = 1),
rg AS (SELECT Objname FROM dir_groups UNION ALL SELECT Objname FROM ({rs._INSERTED_GROUPS_1})),
rm AS (SELECT UserName, GroupName, MainDuty FROM ({rs.PURGE_MEMBERSHIPS_SQL})
       UNION ALL SELECT UserName, GroupName, MainDuty FROM staged_memberships WHERE PlanID = 1)
"""

POST_RESTORE_ORPHAN_MEMBERSHIPS_SQL = "WITH " + _RESTORED_1 + _orphan_sql(
    "rm", "ru", "rg", "UserName, GroupName, MainDuty"
)

RESTORE_RERUN_DRIFT_SQL = f"""
WITH {_RESTORED_1},
scoped1 AS (SELECT rtrim(lower(objname)) AS n FROM ru WHERE rtrim(lower(DBSwitch)) IN ({rs._KEYS_1})),
m2 AS (SELECT * FROM rm WHERE UserName IS NULL OR rtrim(lower(UserName)) NOT IN (SELECT n FROM scoped1 WHERE n IS NOT NULL)
       UNION ALL SELECT UserName, GroupName, MainDuty FROM staged_memberships WHERE PlanID = 1),
c1 AS (SELECT UserName, GroupName, MainDuty, count(*) AS n FROM rm GROUP BY ALL),
c2 AS (SELECT UserName, GroupName, MainDuty, count(*) AS n FROM m2 GROUP BY ALL)
SELECT coalesce(c1.UserName, c2.UserName) AS UserName, coalesce(c1.GroupName, c2.GroupName) AS GroupName,
       coalesce(c1.MainDuty, c2.MainDuty) AS MainDuty,
       coalesce(c1.n, 0) AS copies_after_one, coalesce(c2.n, 0) AS copies_after_two
FROM c1 FULL OUTER JOIN c2 ON c1.UserName IS NOT DISTINCT FROM c2.UserName
  AND c1.GroupName IS NOT DISTINCT FROM c2.GroupName AND c1.MainDuty IS NOT DISTINCT FROM c2.MainDuty
WHERE coalesce(c1.n, 0) <> coalesce(c2.n, 0)
"""


def plan_coverage(plan_tenants: DataFrame, users: DataFrame) -> DataFrame:
    """Per folded routing key: live users, the plans that name it, and whether it is covered.

    status is 'unplanned' for a tenant with live users that no plan names, 'empty' for a planned
    tenant with no live users, 'planned' otherwise.  Users are counted per key before the join.
    """
    user_counts = users.where(F.col("DBSwitch").isNotNull()).groupBy(
        fold("DBSwitch").alias("dbswitch")
    ).agg(F.count(F.lit(1)).cast("long").alias("users"))
    plans = all_plan_keys(plan_tenants).groupBy(fold("dbswitch").alias("dbswitch")).agg(
        F.sort_array(F.collect_set("PlanID")).alias("plans")
    )
    joined = user_counts.join(plans, "dbswitch", "full")
    users_col = F.coalesce(F.col("users"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("plans").isNull(), F.lit("unplanned"))
        .when(users_col == 0, F.lit("empty"))
        .otherwise(F.lit("planned"))
    )
    return joined.select(
        "dbswitch", users_col.alias("users"),
        F.coalesce(F.col("plans"), F.array().cast("array<int>")).alias("plans"), status.alias("status"),
    )


PLAN_COVERAGE_SQL = """
WITH u AS (SELECT rtrim(lower(DBSwitch)) AS dbswitch, count(*) AS users FROM dir_users
           WHERE DBSwitch IS NOT NULL GROUP BY 1),
     p AS (SELECT rtrim(lower('''AGT_TRAD.'',''' || SourceEDB || '.''')) AS dbswitch,
                  list_sort(list_distinct(list(PlanID))) AS plans
           FROM plan_tenants WHERE PlanID IS NOT NULL AND lower(SourceEDB) LIKE 'edb_a_____' GROUP BY 1)
SELECT coalesce(u.dbswitch, p.dbswitch) AS dbswitch, coalesce(u.users, 0) AS users,
       coalesce(p.plans, CAST([] AS INTEGER[])) AS plans,
       CASE WHEN p.plans IS NULL THEN 'unplanned' WHEN coalesce(u.users, 0) = 0 THEN 'empty'
            ELSE 'planned' END AS status
FROM u FULL OUTER JOIN p ON u.dbswitch = p.dbswitch
"""
