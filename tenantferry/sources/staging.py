"""The staging store: every backup of every plan, each complete or not there at all.

A backup writes its three tables to folders of its own, ``<table>/PlanID=<n>/run=<id>``, and is then
listed in a small file, which gives it the plan's next version number.  Files are never changed, so
a backup that stops half-way leaves the version before it in place, and a restore that has begun goes
on reading what it started with.  The rows that the store was laid out with are every plan's version 0.
Reading a plan prunes to the folder of one version.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantferry.session import run_concurrently
from tenantferry.sources import schemas
from tenantferry.sources.files import create_records
from tenantferry.sources.tables import Snapshot

#: The run that every plan's version 0 belongs to.
FIRST_RUN = "initial"


class StagingStore:
    """Versioned staging tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._layout: str | None = None

    def _listed(self) -> DataFrame:
        """One row per finished backup, and one without plan that names the folder of the tables."""
        return self.spark.read.schema("PlanID int, version int, run string, tag string").json(f"{self.root}/_backups")

    def path(self, table: str) -> str:
        if self._layout is None:
            self._layout = self._listed().where("PlanID is null").first().run
        return f"{self.root}/{self._layout}/{table}"

    @classmethod
    def create(cls, spark: SparkSession, root: str, snapshot: Snapshot) -> "StagingStore":
        """Lay out a new store from existing staging tables (all plans).

        If this stops half-way there is no store yet, and the next call lays it out anew.
        """
        store = cls(spark, root)
        store._layout = f"tables-{uuid.uuid4().hex[:8]}"

        def writer(name: str, df: DataFrame):
            ordered = df.select(*schemas.SCHEMAS[name].fieldNames(), F.lit(FIRST_RUN).alias("run"))
            return lambda: ordered.sortWithinPartitions("PlanID").write.partitionBy("PlanID", "run").parquet(
                store.path(name)
            )

        run_concurrently([writer(n, df) for n, df in snapshot.tables().items()])
        listed = {"PlanID": None, "version": 0, "run": store._layout, "tag": None}
        # If another job laid the store out meanwhile, its tables count.
        return store if create_records(spark, f"{store.root}/_backups/layout.json", [listed]) else cls(spark, root)

    @classmethod
    def open_or_create(cls, spark: SparkSession, root: str, snapshot: Snapshot) -> "StagingStore":
        """The store that an earlier job left at ``root``, or else a new one from ``snapshot``."""
        store = cls(spark, root)
        try:
            if not store._listed().isEmpty():
                return store
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        return cls.create(spark, root, snapshot)

    def versions(self, plan_id: int | None = None) -> DataFrame:
        """``(PlanID, version, run, tag)`` of the finished backups, of one plan or of all."""
        backups = self._listed().where("PlanID is not null")
        return backups if plan_id is None else backups.where(F.col("PlanID") == int(plan_id))

    def latest(self, plan_id: int) -> tuple[int, str, str | None]:
        """Number, run and tag of the plan's newest version."""
        found = self.versions(plan_id).orderBy(F.desc("version")).first()
        return (found.version, found.run, found.tag) if found else (0, FIRST_RUN, None)

    def add_backup(self, plan_id: int, extracts: dict[str, DataFrame], tag: str | None = None) -> int:
        """Write a plan's extracts (which may be empty) as its next version; returns the number.

        ``extracts`` has the three staging tables, and the plan's task history if that is to be kept.
        """
        run, plan_id = uuid.uuid4().hex, int(plan_id)

        def writer(table: str, rows: DataFrame):
            columns = [c for c in schemas.staging_schema(table).fieldNames() if c != "PlanID"]
            place = f"{self.path(table)}/PlanID={plan_id}/run={run}"
            return lambda: rows.select(*columns).write.parquet(place)

        run_concurrently([writer(t, rows) for t, rows in extracts.items()])
        version = self.latest(plan_id)[0] + 1
        while not create_records(
            self.spark, f"{self.root}/_backups/{plan_id}-{version:09d}.json",
            [{"PlanID": plan_id, "version": version, "run": run, "tag": tag}],
        ):
            version += 1  # another backup of the plan finished just before
        return version

    def all_versions(self, table: str) -> DataFrame:
        """All rows ever staged in a table, by finished backups or others, with their ``run``."""
        schema = schemas.staging_schema(table)
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        rows = self.spark.read.schema(f"{kinds}, run string").parquet(self.path(table))
        return rows.select(*schema.fieldNames(), "run")

    def read_plan(self, table: str, plan_id: int | None, version: int | None = None) -> DataFrame:
        """One plan's rows in its newest version, or in the one of that number."""
        rows = self.all_versions(table)
        if plan_id is None:
            return rows.where(F.lit(False)).drop("run")
        if version is None:
            run = self.latest(plan_id)[1]
        elif version == 0:
            run = FIRST_RUN
        else:
            found = self.versions(plan_id).where(F.col("version") == version).first()
            if found is None:
                raise ValueError(f"plan {plan_id} has no version {version}")
            run = found.run
        return rows.where((F.col("PlanID") == int(plan_id)) & (F.col("run") == run)).drop("run")

    def plan_snapshot(self, plan_id: int | None, version: int | None = None) -> Snapshot:
        """The three tables of one plan, as ``read_plan`` reads them."""
        return Snapshot(**{n: self.read_plan(n, plan_id, version) for n in schemas.STAGING_TABLES})

    def snapshot(self) -> Snapshot:
        """The newest version of every plan."""
        newest = self.versions().groupBy("PlanID").agg(F.max_by("run", "version").alias("run")).collect()
        current = F.lit(FIRST_RUN)
        if newest:  # a map of plan numbers, which prunes folders as a plain comparison does
            runs = F.create_map(*[F.lit(v) for r in newest for v in (r.PlanID, r.run)])
            current = F.coalesce(F.try_element_at(runs, F.col("PlanID")), current)
        return Snapshot(**{
            n: self.all_versions(n).where(F.col("run") == current).drop("run") for n in schemas.STAGING_TABLES
        })

    def read(self, table: str) -> DataFrame:
        """All plans of one staging table, each in its newest version."""
        return self.snapshot().tables()[table]
