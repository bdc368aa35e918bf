"""The live store: the five live tables, switched together through a manifest.

Parquet files cannot be updated in place, and Spark refuses to overwrite a table that the same
query reads.  A restore therefore writes all five new tables to a fresh version folder and only
then writes a new manifest version naming them.  Readers resolve the newest manifest, so they see
either the old directory or the new one, never a mix; a restore that fails part-way leaves the old
manifest current.  Manifests are small files under ``root/_manifests``, one per version.  A version's
file is created whole and only if there is none yet, so of two writers that publish the same version
exactly one succeeds.  Each attempt writes its tables to a
fresh folder, so rerunning a failed restore never collides with the files of the failed attempt,
and a manifest may carry a tag (the request that published it), so that a caller resuming after
a stop can tell whether its last restore was already published.

Where rows are deleted by a key, a version can also name changes instead of new files: the rows added
and the keys deleted.  A row is live unless its key was deleted in a version after the one that added it.
So a restore of one plan writes as much as the plan has, not the whole table.  After ``MOST_CHANGES``
changes the table is written whole again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantferry.functions.keys import match_key
from tenantferry.operators.links import LINK_KEY, distinct_for_join
from tenantferry.operators.rows import append_rows
from tenantferry.session import run_concurrently
from tenantferry.sources import schemas
from tenantferry.sources.files import create_records
from tenantferry.sources.tables import Directory, scan_table

#: Tables that can be changed by keys, with the column that a deleted key matches.
KEYED = {"dir_users": "DBSwitch", "task_records": "Operator", "task_flows": "Starter"}
MOST_CHANGES = 100


@dataclass(frozen=True)
class Change:
    """What a restore does to a table: the distinct folded keys it deletes, and the rows it adds."""

    deleted: DataFrame
    added: DataFrame | None = None


def _normalise(path: str) -> str:
    p = path.rstrip("/")
    return p[len("file:"):] if p.startswith("file:") else p


class LiveStore:
    """Versioned live tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: tuple[int, dict[str, str], str | None, dict[str, list[str]]] | None = None

    @property
    def manifest_root(self) -> str:
        return f"{self.root}/_manifests"

    @classmethod
    def create(cls, spark: SparkSession, root: str, locations: dict[str, str]) -> "LiveStore":
        """Start a store whose version 0 points at existing table locations (nothing is copied)."""
        store = cls(spark, root)
        store._write_manifest(0, locations)
        return store

    @classmethod
    def open_or_create(cls, spark: SparkSession, root: str, locations: dict[str, str]) -> "LiveStore":
        """The store that an earlier job left at ``root``, or else a new one over ``locations``."""
        store = cls(spark, root)
        try:
            if not store._manifests().isEmpty():
                return store
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        store._create_manifest(0, locations)  # if another job has just done so, its tables count
        return store

    def _create_manifest(
        self, version: int, locations: dict[str, str], tag: str | None = None, changes: dict[str, list[str]] | None = None,
    ) -> bool:
        rows = [
            {"table_name": n, "location": locations[n], "tag": tag, "version": version, "changes": (changes or {}).get(n, [])}
            for n in schemas.LIVE_TABLES
        ]
        return create_records(self.spark, f"{self.manifest_root}/{version:09d}.json", rows)

    def _write_manifest(
        self, version: int, locations: dict[str, str], tag: str | None = None, changes: dict[str, list[str]] | None = None,
    ) -> None:
        if not self._create_manifest(version, locations, tag, changes):
            self.refresh()
            raise RuntimeError(f"version {version} was published by another writer; run again")
        self._known = (version, dict(locations), tag, dict(changes or {}))

    def _manifests(self) -> DataFrame:
        return self.spark.read.schema(
            "table_name string, location string, tag string, version int, changes array<string>"
        ).json(self.manifest_root)

    def _newest(self) -> tuple[int, dict[str, str], str | None, dict[str, list[str]]]:
        """The newest manifest (five rows of metadata); remembered after this store writes one."""
        if self._known is None:
            m = self._manifests()
            newest = m.where(F.col("version") == m.agg(F.max("version")).scalar()).collect()
            self._known = (
                newest[0]["version"], {r["table_name"]: r["location"] for r in newest},
                newest[0]["tag"], {r["table_name"]: r["changes"] or [] for r in newest},
            )
        return self._known

    def last_tag(self) -> str | None:
        """The tag of the newest manifest, or None."""
        return self._newest()[2]

    def refresh(self) -> None:
        """Forget the remembered manifest, for when another process may have published."""
        self._known = None

    def current_version(self) -> int:
        return self._newest()[0]

    def locations(self) -> dict[str, str]:
        """Where each table was last written whole; ``changes`` tells what has changed since."""
        return dict(self._newest()[1])

    def changes(self, table: str) -> list[str]:
        """Folders of the changes since the table was last written whole, oldest first."""
        return list(self._newest()[3].get(table, []))

    def _read(self, name: str, **computed: Column) -> DataFrame:
        """A table's live rows, or only what is ``computed`` from each of them."""
        rows, changes = scan_table(self.spark, self.locations()[name], name), self.changes(name)
        if not changes:
            return rows.select(*[c.alias(n) for n, c in computed.items()]) if computed else rows
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.SCHEMAS[name])
        read = self.spark.read
        added = read.schema(f"{columns}, _since int").parquet(*[f"{c}/added" for c in changes])
        deleted = read.schema(f"{LINK_KEY} string, _gone int").parquet(*[f"{c}/deleted" for c in changes])
        last = distinct_for_join(deleted.groupBy(LINK_KEY).agg(F.max("_gone").alias("_gone")), LINK_KEY, "_gone")
        rows = rows.withColumn("_since", F.lit(0)).unionByName(added)
        if computed:
            rows = rows.select(KEYED[name], "_since", *[c.alias(n) for n, c in computed.items()])
        found = rows.join(last, match_key(KEYED[name]) == F.col(LINK_KEY), "left")
        return found.where("_gone is null or _gone <= _since").select(*(computed or schemas.SCHEMAS[name].fieldNames()))

    def digests(self) -> dict[str, DataFrame]:
        """Per table one ``digest`` for each live row, a hash of all its columns.

        Rows are hashed before deleted keys are looked up, so a shuffle carries keys and hashes only.
        """
        return {n: self._read(n, digest=F.xxhash64(*schemas.SCHEMAS[n].fieldNames())) for n in schemas.LIVE_TABLES}

    def directory(self) -> Directory:
        return Directory(**{n: self._read(n) for n in schemas.LIVE_TABLES})

    def new_folder(self) -> str:
        """A fresh folder for the tables of the next version."""
        return f"{self.root}/v{self.current_version() + 1:06d}-{uuid.uuid4().hex[:8]}"

    def switch(self, locations: dict[str, str], tag: str | None = None) -> None:
        """Publish tables that are already written as the next version."""
        self._write_manifest(self.current_version() + 1, locations, tag)

    def publish(
        self, directory: Directory, unchanged: frozenset[str] = frozenset(),
        tag: str | None = None, location: str | None = None, changes: dict[str, Change] | None = None,
    ) -> dict[str, str]:
        """Write the tables to a new version folder, then switch the manifest to them.

        Tables named in ``unchanged`` are not rewritten: the new manifest keeps their current
        location.  Of those in ``changes`` only the change is written, unless they have many already.  ``location`` overrides the fresh version folder; an output location that is
        also a current input location is refused.
        """
        locations = self.locations()
        current = {_normalise(p) for p in locations.values()}
        folder = (location or self.new_folder()).rstrip("/")
        changes = {n: c for n, c in (changes or {}).items() if len(self.changes(n)) < MOST_CHANGES}
        out = {n: f"{folder}/{n}" for n in schemas.LIVE_TABLES if n not in unchanged and n not in changes}
        clash = sorted(n for n, p in out.items() if _normalise(p) in current)
        if clash:
            raise ValueError(f"output location equals an input location for {clash}")

        def writer(name: str, df: DataFrame):
            # Whole tables are written once per restore, so they are packed closer than Spark's default.
            return lambda: df.select(*schemas.SCHEMAS[name].fieldNames()).write.mode(
                "errorifexists"
            ).parquet(out[name], compression="zstd")

        version = self.current_version() + 1

        def change_writers(name: str, change: Change) -> list:
            place, empty = f"{folder}/{name}", self.spark.createDataFrame([], schemas.SCHEMAS[name])
            added = empty if change.added is None else append_rows(empty, change.added)
            return [
                lambda: added.withColumn("_since", F.lit(version)).write.parquet(f"{place}/added"),
                lambda: change.deleted.select(LINK_KEY, F.lit(version).alias("_gone")).write.parquet(f"{place}/deleted"),
            ]

        writers = [writer(n, df) for n, df in directory.tables().items() if n in out]
        run_concurrently(writers + [w for n, c in changes.items() for w in change_writers(n, c)])
        new_locations = {n: out.get(n, locations[n]) for n in schemas.LIVE_TABLES}
        kept = {n: self.changes(n) + [f"{folder}/{n}"] * (n in changes) for n in schemas.LIVE_TABLES if n not in out}
        self._write_manifest(version, new_locations, tag, kept)
        return new_locations
