"""Session helpers: the shared work folder and lineage cuts.

Jobs write intermediate and output tables under the folder that the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  A machine-local folder is used only
when that setting is absent and Spark runs in local mode (tests and single-machine runs).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, app_name: str = "tenantferry") -> SparkSession:
    """A session with the settings the jobs are tuned for; an existing session is reused."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; created under the local temp folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenantferry-ckpt-"))
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for work tables: ``spark.checkpoint.dir`` as configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run; never reused, never cleared."""
    return f"{shared_root(spark)}/tenantferry/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later actions read the checkpointed files, so every step of a job sees the same rows even if
    the inputs change meanwhile, and a lost executor costs a re-read, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def count_rows(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one Spark job (one small aggregate per table)."""
    if not tables:
        return {}
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["t"]: int(r["n"]) for r in out.collect()}


def run_concurrently(actions: list[Callable[[], object]], max_workers: int = 8) -> list[object]:
    """Run independent Spark actions (such as writes of different tables) as concurrent jobs.

    Spark schedules jobs submitted from several driver threads side by side, so small writes
    share the cluster instead of queueing.  The first failure is raised after all have ended.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
