"""Declared schemas of the directory, task, plan and staging tables, and the copy lists.

Tables are always read with these schemas, never by inference, so that a file with a drifted type
fails at read time instead of silently changing a join key.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 16 user columns a backup copies and a restore reloads, in table order.
USER_COPY_COLUMNS = [
    "Parentid", "objname", "objjc", "objexplain", "Memo", "UserID", "RegTime", "DBSwitch",
    "DisTime", "FailTime", "Lisens", "Servadd", "pwdn", "LoginNum", "LastOnTime", "LastPwdTime",
]
# The 3 membership columns copied.
MEMBERSHIP_COPY_COLUMNS = ["UserName", "GroupName", "MainDuty"]
# The 7 group columns copied.
GROUP_COPY_COLUMNS = ["Parentid", "Objname", "Objjc", "Objorder", "Objexplain", "Memo", "DefaultWF"]

_USER_TYPES = {
    "Parentid": _L, "objname": _S, "objjc": _S, "objexplain": _S, "Memo": _S, "UserID": _S,
    "RegTime": _TS, "DBSwitch": _S, "DisTime": _TS, "FailTime": _TS, "Lisens": _S,
    "Servadd": _S, "pwdn": _S, "LoginNum": _I, "LastOnTime": _TS, "LastPwdTime": _TS,
}
_MEMBERSHIP_TYPES = {"UserName": _S, "GroupName": _S, "MainDuty": _I}
_GROUP_TYPES = {
    "Parentid": _L, "Objname": _S, "Objjc": _S, "Objorder": _I, "Objexplain": _S, "Memo": _S,
    "DefaultWF": _S,
}

PLAN_TENANTS = _schema(("PlanID", _I), ("SourceEDB", _S))
MIGRATION_REQUESTS = _schema(
    ("request_id", _L), ("PlanID", _I), ("ISBackup", _I), ("requested_at", _TS),
    ("requested_by", _S),
)
DIR_USERS = _schema(("objid", _L), *[(c, _USER_TYPES[c]) for c in USER_COPY_COLUMNS])
DIR_MEMBERSHIPS = _schema(("objid", _L), *[(c, _MEMBERSHIP_TYPES[c]) for c in MEMBERSHIP_COPY_COLUMNS])
DIR_GROUPS = _schema(("objid", _L), *[(c, _GROUP_TYPES[c]) for c in GROUP_COPY_COLUMNS])
TASK_FLOWS = _schema(
    ("flow_id", _L), ("Starter", _S), ("started_at", _TS), ("status", _S), ("template", _S),
    ("title", _S),
)
TASK_RECORDS = _schema(
    ("record_id", _L), ("flow_id", _L), ("Operator", _S), ("ts", _TS), ("event_type", _S),
    ("comment", _S),
)
STAGED_USERS = _schema(("PlanID", _I), *[(c, _USER_TYPES[c]) for c in USER_COPY_COLUMNS])
STAGED_MEMBERSHIPS = _schema(("PlanID", _I), *[(c, _MEMBERSHIP_TYPES[c]) for c in MEMBERSHIP_COPY_COLUMNS])
STAGED_GROUPS = _schema(("PlanID", _I), *[(c, _GROUP_TYPES[c]) for c in GROUP_COPY_COLUMNS])

SCHEMAS: dict[str, T.StructType] = {
    "plan_tenants": PLAN_TENANTS,
    "migration_requests": MIGRATION_REQUESTS,
    "dir_users": DIR_USERS,
    "dir_memberships": DIR_MEMBERSHIPS,
    "dir_groups": DIR_GROUPS,
    "task_flows": TASK_FLOWS,
    "task_records": TASK_RECORDS,
    "staged_users": STAGED_USERS,
    "staged_memberships": STAGED_MEMBERSHIPS,
    "staged_groups": STAGED_GROUPS,
}

LIVE_TABLES = ["dir_users", "dir_memberships", "dir_groups", "task_records", "task_flows"]
STAGING_TABLES = ["staged_users", "staged_memberships", "staged_groups"]
# Names of a second directory's tables, for moves from the live tables to another system.
TARGET_TABLES = {
    "dir_users": "target_users",
    "dir_memberships": "target_memberships",
    "dir_groups": "target_groups",
    "task_records": "target_task_records",
    "task_flows": "target_task_flows",
}

# Task history is staged only for moves that carry it along.
HISTORY_TABLES = {"staged_task_flows": "task_flows", "staged_task_records": "task_records"}


def staging_schema(table: str) -> T.StructType:
    """The schema of a staging table, those of task history included."""
    if table in HISTORY_TABLES:
        return T.StructType([T.StructField("PlanID", _I), *SCHEMAS[HISTORY_TABLES[table]].fields])
    return SCHEMAS[table]


# Which live table each staging table is a copy of, and its copy list.
STAGING_SOURCES = {
    "staged_users": ("dir_users", USER_COPY_COLUMNS),
    "staged_memberships": ("dir_memberships", MEMBERSHIP_COPY_COLUMNS),
    "staged_groups": ("dir_groups", GROUP_COPY_COLUMNS),
}
