"""What each backup of a plan changed, compared with the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.sources import schemas
from tenantferry.sources.staging import FIRST_RUN, StagingStore

_NAMES = {"staged_users": "users", "staged_memberships": "memberships", "staged_groups": "groups"}


def version_changes(store: StagingStore) -> DataFrame:
    """One row per backup: its plan, version and tag, and per table its rows and what changed.

    ``users_added`` counts the rows held in excess of the version before, ``users_removed`` those that
    the version before holds in excess; the same for memberships and groups.  Rows are compared
    whole, NULL equal to NULL, by a digest of all their columns, so that only digests are shuffled.
    All versions of all plans are compared in one pass over each table.
    """
    backups = store.versions().select("PlanID", "version", "run", "tag")
    first = backups.select("PlanID").distinct().select(
        "PlanID", F.lit(0).alias("version"), F.lit(FIRST_RUN).alias("run")
    )
    runs = backups.drop("tag").unionByName(first)
    out = backups.drop("run")
    for table, name in _NAMES.items():
        columns = schemas.STAGING_SOURCES[table][1]
        rows = store.all_versions(table).join(F.broadcast(runs), ["PlanID", "run"])
        # JSON leaves NULLs out, which tells them from empty texts.
        whole = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]), {"ignoreNullFields": "true"})
        rows = rows.select("PlanID", "version", F.unhex(F.sha2(whole, 256)).alias("_row"))
        own = rows.select("PlanID", "version", "_row", F.lit(1).alias("_now"), F.lit(0).alias("_was"))
        earlier = rows.select(
            "PlanID", (F.col("version") + 1).alias("version"), "_row", F.lit(0).alias("_now"), F.lit(1).alias("_was")
        )
        copies = own.unionByName(earlier).groupBy("PlanID", "version", "_row").agg(
            F.sum("_now").alias("_now"), F.sum("_was").alias("_was")
        )
        more = F.col("_now") - F.col("_was")
        sums = copies.groupBy("PlanID", "version").agg(
            F.sum("_now").alias(name),
            F.sum(F.greatest(more, F.lit(0))).alias(f"{name}_added"),
            F.sum(F.greatest(-more, F.lit(0))).alias(f"{name}_removed"),
        )
        out = out.join(sums, ["PlanID", "version"], "left").na.fill(0, sums.columns[2:])
    return out

