"""Applying the queue of backup and restore requests in order, as a stream.

Each micro-batch of requests is sorted by (requested_at, request_id) and applied one request at a
time through ``migrate``; every call sees the staging and live tables the previous call left.
Requests are control records, a handful per batch, so a batch is brought to the driver to be
run in order; the work of each request runs as Spark jobs.  A completion log (one Parquet row per
finished request) is appended after each call.  After a stop, the stream's checkpoint replays the
unfinished batch and the log lets it skip the requests already done, so none is repeated or lost;
a restore published just before a stop is recognised by the request tag on its manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantferry.plans.jobs import migrate_report
from tenantferry.sources.live import LiveStore
from tenantferry.sources.staging import StagingStore
from tenantferry.streaming.sources import path_exists, stream_table

LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("PlanID", T.IntegerType()),
    T.StructField("ISBackup", T.IntegerType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("branch", T.StringType()),
])

_ORDER = ["requested_at", "request_id", "PlanID", "ISBackup", "requested_by"]


def branch_of(plan_id, is_backup) -> str:
    if plan_id is None:
        return "skipped"
    return "backup" if is_backup == 1 else "restore"


def _completed(spark: SparkSession, log_location: str, batch_id: int) -> set[int]:
    """Positions of a batch's finished requests; other batches' entries are not read."""
    if not path_exists(spark, log_location):
        return set()
    log = spark.read.schema(LOG_SCHEMA).parquet(log_location)
    return {r[0] for r in log.where(F.col("batch_id") == batch_id).select("position").collect()}


def apply_requests(
    spark: SparkSession, batch: DataFrame, live: LiveStore, staging: StagingStore,
    plan_tenants: DataFrame, log_location: str, batch_id: int = 0,
) -> None:
    """Run one batch of requests in (requested_at, request_id) order, skipping finished ones.

    A request is known by its batch and its position there, so equal requests all run.
    """
    done = _completed(spark, log_location, batch_id)
    ordered = batch.orderBy(*[F.col(c).asc_nulls_first() for c in _ORDER])
    for position, r in enumerate(ordered.collect()):
        if position in done:
            continue
        branch = branch_of(r["PlanID"], r["ISBackup"])
        tag = f"request {batch_id}/{position}"
        # A request whose result is already published but whose log row is missing (a stop between
        # the two) is complete; running it again would append rows or stage a version twice.
        already_published = branch != "skipped" and tag == (
            live.last_tag() if branch == "restore" else staging.latest(r["PlanID"])[2]
        )
        if branch != "skipped" and not already_published:
            migrate_report(
                live, staging, plan_tenants, r["PlanID"], r["ISBackup"], tag=tag, report=False,
                keep_unchanged=True, by_changes=True,
            )
        entry = tuple(r[f] for f in LOG_SCHEMA.fieldNames()[:5]) + (batch_id, position, branch)
        spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            log_location
        )


def run_migration_requests(
    spark: SparkSession, requests_location: str, live: LiveStore, staging: StagingStore,
    plan_tenants: DataFrame, log_location: str, checkpoint: str,
) -> DataFrame:
    """Apply every available request, then return the completion log."""
    stream = stream_table(spark, requests_location, "migration_requests")
    query = (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: apply_requests(
                spark, batch, live, staging, plan_tenants, log_location, batch_id
            )
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, log_location):  # the queue was empty
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log_location)


RUN_MIGRATION_REQUESTS_SQL = """
SELECT request_id, requested_at, PlanID, ISBackup,
       CASE WHEN PlanID IS NULL THEN 'skipped' WHEN ISBackup = 1 THEN 'backup' ELSE 'restore' END
       AS branch
FROM migration_requests
"""
