"""Tool calls of conversations, linked to their results and written as canonical JSON.

Calls meet their results by a join on the conversation and the call's id.  A call may use results
of earlier calls; its level is one more than the highest level among those, so sorting by
``(level, turn, call_id)`` gives a topological order of any conversation without gathering it in
one task.  Arguments are parsed once, checked against the tool's schema, and written with sorted
keys and no spaces.  Everything is joins, aggregations and built-in JSON functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantferry.session import materialize

#: Argument types a schema may name, and how parsed JSON describes them.
TYPES = {
    "string": "^STRING",
    "integer": "^BIGINT",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "boolean": "^BOOLEAN",
    "array": "^ARRAY",
    "object": "^OBJECT",
}
Schema = dict[str, dict[str, tuple[str, bool]]]
_KEY = ["conv_id", "call_id"]


def levels(links: DataFrame) -> DataFrame:
    """``(conv_id, call_id, level)`` for calls with links ``(conv_id, call_id, uses)``.

    ``uses`` names a call of the same conversation.  Calls that use none have level 0 and are
    absent; calls on a cycle, or that depend on one, are absent from the result too but present in
    ``links``.  One round per level.
    """
    waiting = materialize(links.distinct())
    placed = None
    while not waiting.isEmpty():
        users = waiting.select(*_KEY).distinct()
        blocked = waiting.join(users.withColumnRenamed("call_id", "uses"), ["conv_id", "uses"], "left_semi")
        free = users.join(blocked.select(*_KEY).distinct(), _KEY, "left_anti")
        if placed is None:
            done = free.withColumn("level", F.lit(1))
        else:
            below = placed.select("conv_id", F.col("call_id").alias("uses"), "level")
            known = links.join(free, _KEY, "left_semi").join(below, ["conv_id", "uses"], "left")
            done = known.groupBy(*_KEY).agg((F.coalesce(F.max("level"), F.lit(0)) + 1).alias("level"))
        done = materialize(done)
        if done.isEmpty():
            break
        placed = done if placed is None else materialize(placed.unionByName(done))
        waiting = materialize(waiting.join(done, _KEY, "left_anti"))
    if placed is None:
        return waiting.select(*_KEY, F.lit(0).alias("level"))
    return placed


def argument_errors(tool: Column, arguments: Column, schemas: Schema) -> Column:
    """Sorted messages about a call's parsed arguments; an empty array if all is well."""
    checks = [F.when(arguments.isNull(), F.lit("arguments are no JSON object"))]
    known = F.coalesce(tool.isin(*schemas), F.lit(False))
    checks.append(F.when(~known, F.concat(F.lit("unknown tool "), F.coalesce(tool, F.lit("null")))))
    for name, fields in schemas.items():
        for field, (kind, required) in fields.items():
            value = F.try_variant_get(arguments, f"$.{field}", "variant")
            right = F.schema_of_variant(value).rlike(TYPES[kind])
            missing = value.isNull() | F.is_variant_null(value)
            wrong = F.when(missing, F.lit(f"{field} is missing") if required else F.lit(None)).when(
                ~right, F.lit(f"{field} is no {kind}")
            )
            checks.append(F.when((tool == name) & arguments.isNotNull(), wrong))
    return F.array_sort(F.array_compact(F.array(*checks)))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Schema) -> DataFrame:
    """One row per call: ``conv_id, call_id, turn, level, errors, json``.

    ``calls`` has ``conv_id, call_id, turn, tool, arguments`` (JSON text) and ``uses`` (array of
    call ids); ``results`` has ``conv_id, call_id, turn, content``.  ``schemas`` gives for every
    tool its argument names with type and whether they are required.

    An id used twice in a conversation belongs to its earliest call, and the earliest result
    answers it.  Results without a call, calls without an id, and other columns are left out.
    ``level`` is null for calls that wait for each other.  Uses of unknown calls are reported as
    an error and do not delay a call.  ``json`` has the keys arguments, id, result and tool.
    """
    first = (
        calls.where("call_id is not null and conv_id is not null")
        .groupBy(*_KEY)
        .agg(F.min(F.struct("turn", "tool", "arguments", "uses")).alias("c"))
        .select(*_KEY, "c.*")
    )
    first = materialize(first)
    answers = results.groupBy(*_KEY).agg(F.min(F.struct("turn", "content"))["content"].alias("result"))
    uses = first.select(*_KEY, F.explode(F.array_distinct("uses")).alias("uses")).where("uses is not null")
    names = first.select("conv_id", F.col("call_id").alias("uses"))
    known = uses.join(names, ["conv_id", "uses"], "left_semi").select(*_KEY, "uses")
    lost = uses.join(names, ["conv_id", "uses"], "left_anti").groupBy(*_KEY).agg(F.min("uses").alias("lost"))
    known = materialize(known)
    placed = levels(known)
    waits = known.select(*_KEY).distinct().join(placed, _KEY, "left_anti").withColumn("waits", F.lit(True))

    parsed = F.try_parse_json("arguments")
    parsed = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)
    linked = (
        first.withColumn("parsed", parsed)
        .join(answers, _KEY, "left")
        .join(placed, _KEY, "left")
        .join(waits, _KEY, "left")
        .join(lost, _KEY, "left")
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("lost").isNotNull(), F.concat(F.lit("uses unknown call "), "lost")),
            F.when(F.col("waits"), F.lit("waits for itself")),
            F.when(F.col("result").isNull(), F.lit("no result")),
        )
    )
    text = F.to_json(
        F.struct(
            F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "result", "tool"
        ),
        {"ignoreNullFields": "false"},
    )
    return linked.select(
        *_KEY,
        "turn",
        F.when(F.col("waits"), None).otherwise(F.coalesce("level", F.lit(0))).alias("level"),
        F.concat(argument_errors(F.col("tool"), F.col("parsed"), schemas), problems).alias("errors"),
        text.alias("json"),
    )
