"""Which tenants, keys and users a migration plan covers.

A plan row names a tenant database; only names that fit the tenant pattern (ignoring case) yield
a routing key, spelled as stored.  Scoped users are the live users whose routing key matches one
of the plan's keys: every extract and purge is defined through them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.functions.keys import is_tenant_name, match_key, routing_key
from tenantferry.operators.links import LINK_KEY, distinct_for_join, link_keys, semi_join
from tenantferry.operators.rows import filter_like
from tenantferry.session import materialize

#: Logins or group names of a plan that are broadcast at most, some 160 MB.
MOST_BROADCAST = 2_000_000


def filter_plan(df: DataFrame, plan_id: int | None) -> DataFrame:
    """Rows of ``plan_id``; a NULL plan id matches nothing, as SQL equality does."""
    if plan_id is None:
        return df.where(F.lit(False))
    return df.where(F.col("PlanID") == F.lit(int(plan_id)))


def tag_plan(df: DataFrame, plan_id: int | None, columns: list[str]) -> DataFrame:
    """``columns`` of ``df`` with the plan id as a first ``PlanID`` column."""
    return df.select(F.lit(plan_id).cast("int").alias("PlanID"), *[F.col(c) for c in columns])


def plan_keys(plan_tenants: DataFrame, plan_id: int | None, exact: bool = False) -> DataFrame:
    """Routing keys of ``plan_id``'s tenants: one ``dbswitch`` per qualifying plan row.

    Repeated plan rows repeat the key; NULL and non-matching names are skipped.
    """
    rows = filter_like(filter_plan(plan_tenants, plan_id), "SourceEDB", exact)
    return rows.select(routing_key("SourceEDB").alias("dbswitch"))


PLAN_KEYS_SQL = """
SELECT '''AGT_TRAD.'',''' || SourceEDB || '.''' AS dbswitch
FROM plan_tenants
WHERE PlanID = 1 AND lower(SourceEDB) LIKE 'edb_a_____'
"""


def all_plan_keys(plan_tenants: DataFrame, exact: bool = False) -> DataFrame:
    """(PlanID, dbswitch) for every qualifying plan row with a non-NULL plan id."""
    rows = plan_tenants.where(F.col("PlanID").isNotNull() & is_tenant_name("SourceEDB", exact))
    return rows.select("PlanID", routing_key("SourceEDB").alias("dbswitch"))


def plan_tenant_rejects(plan_tenants: DataFrame) -> DataFrame:
    """Plan rows that yield no key, with a reason: 'null_name', 'pattern' or 'null_plan'."""
    reason = (
        F.when(F.col("SourceEDB").isNull(), F.lit("null_name"))
        .when(~is_tenant_name("SourceEDB"), F.lit("pattern"))
        .when(F.col("PlanID").isNull(), F.lit("null_plan"))
    )
    return plan_tenants.select("PlanID", "SourceEDB", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


PLAN_TENANT_REJECTS_SQL = """
SELECT PlanID, SourceEDB,
       CASE WHEN SourceEDB IS NULL THEN 'null_name'
            WHEN NOT (lower(SourceEDB) LIKE 'edb_a_____') THEN 'pattern'
            ELSE 'null_plan' END AS reason
FROM plan_tenants
WHERE SourceEDB IS NULL OR NOT (lower(SourceEDB) LIKE 'edb_a_____') OR PlanID IS NULL
"""


def scoped_users(users: DataFrame, keys: DataFrame, exact: bool = False) -> DataFrame:
    """Live users whose routing key matches one of ``keys``; any objid, each user once."""
    return semi_join(users, "DBSwitch", keys, "dbswitch", exact)


def scoped_names(users: DataFrame, keys: DataFrame, exact: bool = False) -> DataFrame:
    """Distinct link keys of the scoped users' login names: what purges delete by."""
    return link_keys(scoped_users(users, keys, exact), "objname", exact)


def plan_scoped_names(users: DataFrame, keys_by_plan: DataFrame, exact: bool = False) -> DataFrame:
    """(PlanID, name_key): distinct folded login names of each plan's scoped users.

    The key set is joined by folded key after its own distinct, so a user is paired once with
    each plan that covers its tenant however many of that plan's keys match.
    """
    keys = distinct_for_join(
        keys_by_plan.select("PlanID", match_key("dbswitch", exact).alias("key")), "PlanID", "key"
    )
    pairs = users.select(
        match_key("DBSwitch", exact).alias("key"), match_key("objname", exact).alias("name_key")
    ).where(F.col("key").isNotNull())
    return distinct_for_join(
        pairs.join(keys, "key").select("PlanID", "name_key").where(F.col("name_key").isNotNull()),
        "PlanID", "name_key",
    )


def plan_scoped_users(users: DataFrame, keys_by_plan: DataFrame, exact: bool = False) -> DataFrame:
    """Each live user paired once with every plan whose keys match its routing key."""
    keys = distinct_for_join(
        keys_by_plan.select("PlanID", match_key("dbswitch", exact).alias("_plan_key")),
        "PlanID", "_plan_key",
    )
    return users.join(keys, match_key(users["DBSwitch"], exact) == keys["_plan_key"]).drop(
        "_plan_key"
    )


def held_keys(keys: DataFrame) -> DataFrame:
    """``keys`` (the output of ``link_keys``), checkpointed and ready to be joined with large tables.

    Up to ``MOST_BROADCAST`` keys, once counted, are broadcast: Spark would expect as many as the table
    they come from has rows, and shuffle the other side for them.  More are grouped anew, which costs two
    small shuffles of distinct keys.  A checkpoint keeps the hash partitioning of the rows it stored, which
    would let a sort-merge join read the keys without a shuffle stage and so keep AQE from splitting a hot
    key on the other side.
    """
    keys = materialize(keys)
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST else distinct_for_join(keys, LINK_KEY)


def materialized_scope(
    plan_tenants: DataFrame, users: DataFrame, plan_id: int | None, exact: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The plan's key set and scoped-login set, each checkpointed once.

    The logins are computed from the checkpointed keys, so every later step of a job sees one
    consistent scope even if the plan table or the live users change while the job runs.
    """
    keys = materialize(plan_keys(plan_tenants, plan_id, exact))
    return keys, held_keys(scoped_names(users, keys, exact))
