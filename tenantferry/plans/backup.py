"""Backup: stage a plan's users, their memberships and their groups.

The three extracts share two intermediate results, neither filtered on ``objid``:

* scoped users: live users whose routing key matches a key of the plan;
* scoped memberships: live memberships whose user name matches a scoped user's login.

Only the table being copied skips placeholder rows (``objid`` 0 or NULL).  A placeholder user is
therefore not staged while its memberships are, and a placeholder membership is not staged while
its group is, so the membership and group extracts are built from the scoped sets, never from the
previous extract's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.functions.keys import match_key
from tenantferry.operators.links import (
    distinct_for_join,
    link_keys,
    select_referenced,
    semi_join_keys,
)
from tenantferry.operators.rows import filter_sentinel
from tenantferry.plans.scope import (
    plan_scoped_names,
    plan_scoped_users,
    scoped_users,
    tag_plan,
)
from tenantferry.sources.schemas import (
    GROUP_COPY_COLUMNS,
    MEMBERSHIP_COPY_COLUMNS,
    USER_COPY_COLUMNS,
)


not_placeholder = filter_sentinel


def extract_users(
    users: DataFrame, keys: DataFrame, plan_id: int | None, exact: bool = False,
) -> DataFrame:
    """PlanID and the 16 user columns of the plan's scoped users, placeholders skipped."""
    picked = not_placeholder(scoped_users(users, keys, exact))
    return tag_plan(picked, plan_id, USER_COPY_COLUMNS)


def scoped_memberships(
    memberships: DataFrame, names: DataFrame, exact: bool = False,
) -> DataFrame:
    """Live memberships of the scoped logins (``names`` from ``scoped_names``), any objid."""
    return semi_join_keys(memberships, "UserName", names, exact)


def extract_memberships(
    memberships: DataFrame, names: DataFrame, plan_id: int | None, exact: bool = False,
) -> DataFrame:
    """PlanID and the 3 membership columns of the scoped logins' memberships, placeholders skipped."""
    picked = semi_join_keys(not_placeholder(memberships), "UserName", names, exact)
    return tag_plan(picked, plan_id, MEMBERSHIP_COPY_COLUMNS)


def extract_groups(
    groups: DataFrame, memberships: DataFrame, names: DataFrame, plan_id: int | None,
    exact: bool = False,
) -> DataFrame:
    """PlanID and the 7 group columns of groups named by a scoped membership, placeholders skipped."""
    bridge = scoped_memberships(memberships, names, exact)
    picked = select_referenced(not_placeholder(groups), "Objname", bridge, "GroupName", exact)
    return tag_plan(picked, plan_id, GROUP_COPY_COLUMNS)


def scoped_group_names(memberships: DataFrame, names: DataFrame, exact: bool = False) -> DataFrame:
    """Distinct link keys of the groups that a scoped membership names."""
    return link_keys(scoped_memberships(memberships, names, exact), "GroupName", exact)


def extract_named_groups(
    groups: DataFrame, group_names: DataFrame, plan_id: int | None, exact: bool = False,
) -> DataFrame:
    """``extract_groups`` for names that are known already (from ``scoped_group_names``)."""
    picked = semi_join_keys(not_placeholder(groups), "Objname", group_names, exact)
    return tag_plan(picked, plan_id, GROUP_COPY_COLUMNS)


def staged_after_backup(staged: DataFrame, extract: DataFrame, plan_id: int | None) -> DataFrame:
    """A staging table after replacing ``plan_id``'s rows with ``extract``.

    Other plans' rows, NULL plan ids included, stay; the old rows of the plan go even when the
    extract is empty.  A NULL plan id leaves the table unchanged.
    """
    if plan_id is None:
        return staged
    kept = staged.where(~F.col("PlanID").eqNullSafe(F.lit(int(plan_id))))
    return kept.unionByName(extract.select(*staged.columns))


def backup_all_plans(users: DataFrame, keys_by_plan: DataFrame, exact: bool = False) -> DataFrame:
    """extract_users for every plan at once: a user once per plan covering its tenant."""
    pairs = not_placeholder(plan_scoped_users(users, keys_by_plan, exact))
    return pairs.select("PlanID", *USER_COPY_COLUMNS)


def backup_all_plans_memberships(
    memberships: DataFrame, users: DataFrame, keys_by_plan: DataFrame, exact: bool = False,
) -> DataFrame:
    """extract_memberships for every plan: a membership once per plan whose scoped users it links."""
    names = plan_scoped_names(users, keys_by_plan, exact)
    rows = not_placeholder(memberships)
    joined = rows.join(names, match_key(rows["UserName"], exact) == names["name_key"])
    return joined.select("PlanID", *MEMBERSHIP_COPY_COLUMNS)


def plan_scoped_group_names(
    memberships: DataFrame, users: DataFrame, keys_by_plan: DataFrame, exact: bool = False,
) -> DataFrame:
    """(PlanID, group_key): distinct folded group names reached by each plan's scoped memberships.

    Memberships are first reduced to distinct (user, group) name pairs, which collapses repeated
    rows and the company-wide groups before the join with the plans.
    """
    names = plan_scoped_names(users, keys_by_plan, exact)
    links = memberships.select(
        match_key("UserName", exact).alias("name_key"),
        match_key("GroupName", exact).alias("group_key"),
    ).where(F.col("name_key").isNotNull() & F.col("group_key").isNotNull()).distinct()
    return distinct_for_join(links.join(names, "name_key").select("PlanID", "group_key"), "PlanID", "group_key")


def backup_all_plans_groups(
    groups: DataFrame, memberships: DataFrame, users: DataFrame, keys_by_plan: DataFrame,
    exact: bool = False,
) -> DataFrame:
    """extract_groups for every plan: a group once per plan whose scoped memberships name it."""
    reached = plan_scoped_group_names(memberships, users, keys_by_plan, exact)
    rows = not_placeholder(groups)
    joined = rows.join(reached, match_key(rows["Objname"], exact) == reached["group_key"])
    return joined.select("PlanID", *GROUP_COPY_COLUMNS)


# Reference SQL for the extracts, plan 1, with keys and names folded by rtrim(lower(…)).
_KEYS_OF_PLAN_1 = (
    "SELECT rtrim(lower('''AGT_TRAD.'',''' || SourceEDB || '.''')) FROM plan_tenants "
    "WHERE PlanID = 1 AND lower(SourceEDB) LIKE 'edb_a_____'"
)
_SCOPED_NAMES_OF_PLAN_1 = (
    f"SELECT rtrim(lower(objname)) FROM dir_users WHERE rtrim(lower(DBSwitch)) IN ({_KEYS_OF_PLAN_1})"
)
_USER_COLS = ", ".join(USER_COPY_COLUMNS)
_GROUP_COLS = ", ".join(GROUP_COPY_COLUMNS)

EXTRACT_USERS_SQL = f"""
SELECT CAST(1 AS INTEGER) AS PlanID, {_USER_COLS}
FROM dir_users
WHERE objid <> 0 AND rtrim(lower(DBSwitch)) IN ({_KEYS_OF_PLAN_1})
"""

EXTRACT_USERS_EXACT_SQL = f"""
SELECT CAST(1 AS INTEGER) AS PlanID, {_USER_COLS}
FROM dir_users
WHERE objid <> 0 AND DBSwitch IN (
    SELECT '''AGT_TRAD.'',''' || SourceEDB || '.''' FROM plan_tenants
    WHERE PlanID = 1 AND SourceEDB LIKE 'edb_a_____')
"""

EXTRACT_MEMBERSHIPS_SQL = f"""
SELECT CAST(1 AS INTEGER) AS PlanID, UserName, GroupName, MainDuty
FROM dir_memberships
WHERE objid <> 0 AND rtrim(lower(UserName)) IN ({_SCOPED_NAMES_OF_PLAN_1})
"""

EXTRACT_GROUPS_SQL = f"""
SELECT CAST(1 AS INTEGER) AS PlanID, {_GROUP_COLS}
FROM dir_groups
WHERE objid <> 0 AND rtrim(lower(Objname)) IN (
    SELECT rtrim(lower(GroupName)) FROM dir_memberships
    WHERE rtrim(lower(UserName)) IN ({_SCOPED_NAMES_OF_PLAN_1}))
"""

STAGED_USERS_AFTER_BACKUP_SQL = f"""
SELECT PlanID, {_USER_COLS} FROM staged_users WHERE PlanID IS DISTINCT FROM 1
UNION ALL {EXTRACT_USERS_SQL}
"""

STAGED_MEMBERSHIPS_AFTER_BACKUP_SQL = f"""
SELECT PlanID, UserName, GroupName, MainDuty FROM staged_memberships
WHERE PlanID IS DISTINCT FROM 1
UNION ALL {EXTRACT_MEMBERSHIPS_SQL}
"""

STAGED_GROUPS_AFTER_BACKUP_SQL = f"""
SELECT PlanID, {_GROUP_COLS} FROM staged_groups WHERE PlanID IS DISTINCT FROM 1
UNION ALL {EXTRACT_GROUPS_SQL}
"""

BACKUP_PLAN_SQL = f"""
SELECT 'staged_users' AS table_name, CAST(1 AS INTEGER) AS PlanID,
       (SELECT count(*) FROM ({EXTRACT_USERS_SQL})) AS rows_written
UNION ALL
SELECT 'staged_memberships', 1, (SELECT count(*) FROM ({EXTRACT_MEMBERSHIPS_SQL}))
UNION ALL
SELECT 'staged_groups', 1, (SELECT count(*) FROM ({EXTRACT_GROUPS_SQL}))
"""

_ALL_KEYS = (
    "SELECT DISTINCT PlanID, rtrim(lower('''AGT_TRAD.'',''' || SourceEDB || '.''')) AS k "
    "FROM plan_tenants WHERE PlanID IS NOT NULL AND lower(SourceEDB) LIKE 'edb_a_____'"
)

BACKUP_ALL_PLANS_SQL = f"""
SELECT p.PlanID, {", ".join("u." + c for c in USER_COPY_COLUMNS)}
FROM dir_users u, (SELECT DISTINCT PlanID FROM plan_tenants WHERE PlanID IS NOT NULL) p
WHERE u.objid <> 0 AND EXISTS (
    SELECT 1 FROM ({_ALL_KEYS}) k WHERE k.PlanID = p.PlanID AND k.k = rtrim(lower(u.DBSwitch)))
"""

BACKUP_ALL_PLANS_MEMBERSHIPS_SQL = f"""
SELECT p.PlanID, m.UserName, m.GroupName, m.MainDuty
FROM dir_memberships m, (SELECT DISTINCT PlanID FROM plan_tenants WHERE PlanID IS NOT NULL) p
WHERE m.objid <> 0 AND EXISTS (
    SELECT 1 FROM dir_users u JOIN ({_ALL_KEYS}) k ON k.k = rtrim(lower(u.DBSwitch))
    WHERE k.PlanID = p.PlanID AND rtrim(lower(u.objname)) = rtrim(lower(m.UserName)))
"""

BACKUP_ALL_PLANS_GROUPS_SQL = f"""
SELECT p.PlanID, {", ".join("g." + c for c in GROUP_COPY_COLUMNS)}
FROM dir_groups g, (SELECT DISTINCT PlanID FROM plan_tenants WHERE PlanID IS NOT NULL) p
WHERE g.objid <> 0 AND EXISTS (
    SELECT 1 FROM dir_memberships m
    JOIN dir_users u ON rtrim(lower(u.objname)) = rtrim(lower(m.UserName))
    JOIN ({_ALL_KEYS}) k ON k.k = rtrim(lower(u.DBSwitch))
    WHERE k.PlanID = p.PlanID AND rtrim(lower(m.GroupName)) = rtrim(lower(g.Objname)))
"""
