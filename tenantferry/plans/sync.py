"""Repeating a move: the target follows the source, and people already there keep their ids.

Rows belong together when they have the same identity, the login with the tenant's routing key for
users and the login with the group for memberships, ignoring case and trailing spaces.  Among rows of
one identity, those with equal contents are paired first and stay as they are.  The others are paired
in order and updated, source rows that are left over are inserted, and target rows deleted.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantferry.functions.keys import match_key
from tenantferry.operators.ids import assign_ids, id_floor
from tenantferry.operators.links import link_keys, semi_join_keys
from tenantferry.operators.rows import append_rows, filter_sentinel
from tenantferry.plans import backup
from tenantferry.plans.restore import restored_group_rows
from tenantferry.plans.scope import materialized_scope, scoped_users
from tenantferry.session import materialize
from tenantferry.sources import schemas
from tenantferry.sources.live import LiveStore
from tenantferry.sources.tables import Directory

_IDENTITY = ["_name", "_partner", "_no_partner"]


def match_rows(source: DataFrame, target: DataFrame, identity: tuple[str, str], columns: list[str]) -> DataFrame:
    """All rows of both sides with their ``_fate``: kept, updated, inserted or deleted.

    ``columns`` are those that make up the contents.  Updated rows of both sides have a ``_pair``
    number, which with the identity tells which belong together.
    """
    name, partner = (match_key(c) for c in identity)
    rows = source.withColumn("_source", F.lit(True)).unionByName(target.withColumn("_source", F.lit(False)))
    rows = rows.select(
        "*", name.alias("_name"), F.coalesce(partner, F.lit("")).alias("_partner"), partner.isNull().alias("_no_partner")
    )

    def numbered(rows: DataFrame, keys: list[str], number: str, fewest: str) -> DataFrame:
        """Number the rows of each side within ``keys``, and add the smaller side's size."""
        whole = Window.partitionBy(*keys)
        sizes = [F.count(F.when(F.col("_source") == s, 1)).over(whole) for s in (True, False)]
        order = Window.partitionBy(*keys, "_source").orderBy("objid", *columns)
        return rows.withColumn(fewest, F.least(*sizes)).withColumn(number, F.row_number().over(order))

    rows = numbered(rows, [*_IDENTITY, *columns], "_copy", "_equal").withColumn("_same", F.col("_copy") <= F.col("_equal"))
    rows = numbered(rows, [*_IDENTITY, "_same"], "_pair", "_both")
    alone = F.when(F.col("_source"), "inserted").otherwise("deleted")
    fate = F.when(F.col("_same"), "kept").when(F.col("_pair") <= F.col("_both"), "updated").otherwise(alone)
    return rows.withColumn("_fate", fate).drop("_copy", "_equal", "_same", "_both")


def _synchronised(matched: DataFrame, rest: DataFrame, columns: list[str], own: list[str], target: DataFrame) -> DataFrame:
    """The new target table: ``rest`` and the matched rows, where updated ones keep their ``own`` columns."""
    contents = [c for c in columns if c not in own]
    here = matched.where("not _source")
    new = matched.where("_source and _fate = 'updated'").select(*_IDENTITY, "_pair", *contents)
    updated = here.where("_fate = 'updated'").drop(*contents).join(new, [*_IDENTITY, "_pair"])
    inserted = matched.where("_source and _fate = 'inserted'").select(*columns)
    kept = here.where("_fate = 'kept'")
    out = rest
    for part in (kept, updated):
        out = out.unionByName(part.select(*rest.columns))
    return append_rows(out, assign_ids(inserted, columns, id_floor(target)))


def sync_plan(source: Directory, target: LiveStore, plan_tenants: DataFrame, plan_id: int | None) -> DataFrame:
    """Bring the plan's users and memberships on ``target`` up to date with ``source``.

    Updated users keep their id and parent.  Groups that the target lacks are added, and task history
    stays.  Returns one row per table and identity with the number of rows of every fate.
    """
    now = target.directory()
    counts = ["kept", "updated", "inserted", "deleted"]
    if plan_id is None:
        columns = ", ".join(f"{c} long" for c in counts)
        return target.spark.createDataFrame([], f"table_name string, name string, partner string, {columns}")
    keys, names = materialized_scope(plan_tenants, source.dir_users, plan_id)
    there, here = (filter_sentinel(scoped_users(d.dir_users, keys)) for d in (source, now))
    people = materialize(there.select("objname", F.lit(True).alias("new")).unionByName(here.select("objname", F.lit(False).alias("new"))))
    new_names, all_names = link_keys(people.where("new"), "objname"), link_keys(people, "objname")

    users = materialize(match_rows(
        there, here, ("objname", "DBSwitch"), [c for c in schemas.USER_COPY_COLUMNS if c != "Parentid"]
    ))
    memberships = materialize(match_rows(
        filter_sentinel(semi_join_keys(source.dir_memberships, "UserName", new_names)),
        filter_sentinel(semi_join_keys(now.dir_memberships, "UserName", all_names)),
        ("UserName", "GroupName"), schemas.MEMBERSHIP_COPY_COLUMNS,
    ))

    def others(rows: DataFrame, column: str, keyset: DataFrame) -> DataFrame:
        """Rows that take no part: another tenant's or person's, and placeholders."""
        placeholder = F.coalesce(F.col("objid") == 0, F.lit(True))
        apart = rows.where(~placeholder).join(keyset, match_key(rows[column]) == keyset[keyset.columns[0]], "left_anti")
        return rows.where(placeholder).unionByName(apart)

    scope = link_keys(keys, "dbswitch")
    groups = backup.extract_groups(source.dir_groups, source.dir_memberships, names, plan_id)
    target.publish(replace(
        now,
        dir_users=_synchronised(
            users, others(now.dir_users, "DBSwitch", scope), schemas.USER_COPY_COLUMNS, ["Parentid"], now.dir_users
        ),
        dir_memberships=_synchronised(
            memberships, others(now.dir_memberships, "UserName", all_names), schemas.MEMBERSHIP_COPY_COLUMNS, [],
            now.dir_memberships,
        ),
        dir_groups=append_rows(now.dir_groups, restored_group_rows(now.dir_groups, groups, plan_id)),
    ), frozenset({"task_records", "task_flows"}))

    def report(table: str, rows: DataFrame) -> DataFrame:
        # A kept or updated pair is counted by its target row.
        once = rows.where("not _source or _fate = 'inserted'")
        return once.groupBy(*_IDENTITY).agg(*[F.count(F.when(F.col("_fate") == c, 1)).alias(c) for c in counts]).select(
            F.lit(table).alias("table_name"), F.col("_name").alias("name"),
            F.when(~F.col("_no_partner"), F.col("_partner")).alias("partner"), *counts,
        )

    return report("dir_users", users).unionByName(report("dir_memberships", memberships))


# Reference SQL, plan 1, names folded by rtrim(lower(…)).
_KEYS = (
    "SELECT rtrim(lower('''AGT_TRAD.'',''' || SourceEDB || '.''')) FROM plan_tenants "
    "WHERE PlanID = 1 AND lower(SourceEDB) LIKE 'edb_a_____'"
)


def _people(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE objid <> 0 AND rtrim(lower(DBSwitch)) IN ({_KEYS}))"


def _names(table: str) -> str:
    return f"SELECT rtrim(lower(objname)) FROM {_people(table)}"


def _fates(table: str, source: str, target: str, name: str, partner: str, columns: list[str]) -> str:
    """SQL for the report on one table: copies per contents first, then per identity."""
    contents = ", ".join(columns)
    return f"""
SELECT '{table}' AS table_name, name, partner, sum(least(s, t)) AS kept,
       least(sum(s), sum(t)) - sum(least(s, t)) AS updated,
       sum(s) - least(sum(s), sum(t)) AS inserted, sum(t) - least(sum(s), sum(t)) AS deleted
FROM (
  SELECT rtrim(lower({name})) AS name, rtrim(lower({partner})) AS partner, sum(s) AS s, sum(t) AS t
  FROM (SELECT 1 AS s, 0 AS t, {contents} FROM {source} UNION ALL SELECT 0, 1, {contents} FROM {target})
  GROUP BY {contents})
GROUP BY name, partner
"""


SYNC_MOVED_PLAN_SQL = _fates(
    "target_users", _people("dir_users"), _people("target_users"), "objname", "DBSwitch",
    [c for c in schemas.USER_COPY_COLUMNS if c != "Parentid"],
) + "UNION ALL" + _fates(
    "target_memberships",
    f"(SELECT * FROM dir_memberships WHERE objid <> 0 AND rtrim(lower(UserName)) IN ({_names('dir_users')}))",
    "(SELECT * FROM target_memberships WHERE objid <> 0 AND rtrim(lower(UserName)) IN "
    f"({_names('dir_users')} UNION ALL {_names('target_users')}))",
    "UserName", "GroupName", schemas.MEMBERSHIP_COPY_COLUMNS,
)
