"""Purging a moved plan's users' actions from the task record log as it arrives.

The log is a stream; the scoped logins are a static key set, computed once from the live users as
they were before the restore and materialized, so every micro-batch filters against the same
set.  The filter is a stream-static left anti join: stateless, so late rows are never dropped for
lateness and replayed copies pass through like any other row.  The file sink with a checkpoint
location commits each micro-batch exactly once, so a restarted query neither loses nor repeats
output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantferry.operators.links import anti_join_keys, distinct_for_join
from tenantferry.streaming.sources import path_exists, stream_table


def surviving_records(stream: DataFrame, names: DataFrame) -> DataFrame:
    """Stream rows whose operator is no scoped login; NULL operators survive."""
    return anti_join_keys(stream, "Operator", names)


def purge_task_records_stream(
    spark: SparkSession, records_location: str, names: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, wait: bool = True,
):
    """Start (and by default run to the end of the available input) the streaming purge.

    The login set of the first start is kept beside the checkpoint and used again by every restart,
    whatever ``names`` holds by then: a restore may have changed the users meanwhile.
    """
    kept = f"{checkpoint.rstrip('/')}-logins"
    if not path_exists(spark, f"{kept}/_SUCCESS"):
        names.write.mode("append").parquet(kept)  # a set: rows of a stopped attempt do no harm
    names = distinct_for_join(spark.read.schema(names.schema).parquet(kept), names.columns[0])
    stream = stream_table(spark, records_location, "task_records", max_files_per_trigger)
    query = (
        surviving_records(stream, names)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query
