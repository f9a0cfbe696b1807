"""Tables that streaming jobs keep up to date at a cost that follows the batch, not the table.

Rows are dealt to hash buckets by key.  A batch rewrites only the buckets that hold its keys; for every
other bucket the new version points to the files an earlier one wrote.  Which files make up a version
is noted in its manifest, and a version counts once its commit marker exists, so a batch that Spark
replays starts from the same state and writes the same version again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import snapshots

BUCKET = "state_bucket"


class KeyedTables:
    """The tables below ``root``, as one streaming job reads and writes them.

    ``buckets`` is fixed by the first version.  More buckets mean smaller rewrites and more files.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root, buckets
        self.manifest: dict[str, dict[str, int]] = {}
        self.before: dict[str, dict[str, int]] = {}
        self.version = self.previous = None
        self.own: set[str] = set()

    def _path(self, name: str, bucket: str, version: int) -> str:
        return f"{snapshots.version_path(self.root, version)}/{name}/{BUCKET}={bucket}"

    def _manifest_of(self, version: int | None) -> dict[str, dict[str, int]]:
        if version is None or version == self.version:
            return dict(self.manifest) if version is not None else {}
        stored = json.loads(snapshots.read_text(self.spark, f"{snapshots.version_path(self.root, version)}/manifest"))
        self.buckets = stored["buckets"]
        return stored["tables"]

    def begin(self, version: int) -> int | None:
        """Start writing ``version``; returns the committed version it builds on, if any."""
        self.previous = snapshots.latest_before(self.spark, self.root, version)
        self.manifest = self._manifest_of(self.previous)
        self.before, self.version = dict(self.manifest), version
        return self.previous

    def latest(self) -> KeyedTables:
        """Point reads at the newest committed version."""
        self.previous = snapshots.latest_before(self.spark, self.root)
        self.manifest = self._manifest_of(self.previous)
        return self

    def _bucket(self, column: str):
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame | None:
        """All rows of a table, or those whose first key column is among ``keys``; None before there are any."""
        found = self.manifest.get(name, {})
        if not found:
            return None
        if keys is None:
            return self.spark.read.parquet(*[self._path(name, b, v) for b, v in found.items()])
        column = keys.columns[0]
        wanted = {str(r[0]) for r in keys.select(self._bucket(column)).distinct().collect()} & found.keys()
        # Without a bucket to read, any one gives the columns; the join leaves no row of it.
        paths = [self._path(name, b, found[b]) for b in wanted or list(found)[:1]]
        return self.spark.read.parquet(*paths).join(keys.distinct(), column, "left_semi")

    def replace(self, name: str, rows: DataFrame, key: list[str], gone: DataFrame | None = None,
                base: DataFrame | None = None) -> None:
        """Put ``rows`` in the place of all rows with their ``key``, or with the keys ``gone`` if given.

        ``base`` is what the table holds before its first version.
        """
        found = dict(self.manifest.get(name, {}))
        path = f"{snapshots.version_path(self.root, self.version)}/{name}"
        rows.write.mode("overwrite").parquet(f"{path}_changes")
        rows = self.spark.read.schema(rows.schema).parquet(f"{path}_changes")
        gone = (rows if gone is None else gone).select(*key).distinct()
        touched = None
        if found or base is None:
            touched = {str(r[0]) for r in gone.select(self._bucket(key[0])).distinct().collect()}
            paths = [self._path(name, b, found[b]) for b in touched & found.keys()]
            base = self.spark.read.parquet(*paths) if paths else None
        kept = rows if base is None else base.select(*rows.columns).join(gone, key, "left_anti").unionByName(rows)
        (kept.withColumn(BUCKET, self._bucket(key[0])).repartition(BUCKET).write.mode("overwrite")
         .partitionBy(BUCKET).parquet(path))
        names = [f.getPath().getName() for f in snapshots.files(self.spark, path)]
        written = {n.partition("=")[2] for n in names if n.startswith(BUCKET)}
        for bucket in touched or []:
            found.pop(bucket, None)
        self.manifest[name] = found | dict.fromkeys(written, self.version)
        self.own |= {self._path(name, b, self.version) for b in written}

    def commit(self, frames: dict[str, DataFrame] | None = None) -> None:
        """Write ``frames`` that belong to this version alone, the manifest and the marker.

        Then bucket files that this object wrote and that neither this version nor the one before
        needs are removed.
        """
        snapshots.write_text(self.spark, f"{snapshots.version_path(self.root, self.version)}/manifest",
                             json.dumps({"buckets": self.buckets, "tables": self.manifest}))
        snapshots.write_version(self.spark, self.root, self.version, frames or {})
        needed = {self._path(name, b, v) for tables in (self.before, self.manifest) for name, found in tables.items() for b, v in found.items()}
        for path in self.own - needed:
            snapshots.remove(self.spark, path)
        self.own &= needed
