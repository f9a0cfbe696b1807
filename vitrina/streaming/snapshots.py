"""Versioned table snapshots written by streaming micro-batches.

Each micro-batch writes the next version of its tables into ``{root}/v=<batch id>``
and then a commit marker.  A batch reads the newest committed version *older than its
own id*, so when Spark replays a batch after a failure it recomputes the same version
from the same input and overwrites it: nothing is applied twice and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def files(spark: SparkSession, path: str) -> list:
    fs, p = _fs(spark, path)
    return list(fs.listStatus(p)) if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text, "utf-8"))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(row[0] for row in spark.read.text(path).collect())


def remove(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix(f"/{MARKER}")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version:012d}"


def latest_before(spark: SparkSession, root: str, version: int | None = None) -> int | None:
    """The newest committed version below ``version`` (or overall), or None."""
    got = [v for v in committed_versions(spark, root) if version is None or v < version]
    return got[-1] if got else None


def read_version(spark: SparkSession, root: str, version: int, name: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{version_path(root, version)}/{name}")


def read_outputs(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of ``name`` that the committed versions wrote, each its own."""
    versions = committed_versions(spark, root)
    if not versions:
        raise ValueError(f"no committed version under {root}")
    return spark.read.parquet(*[f"{version_path(root, v)}/{name}" for v in versions])


def write_version(spark: SparkSession, root: str, version: int, frames: dict[str, DataFrame]) -> None:
    """Write all frames of one version, then its commit marker."""
    base = version_path(root, version)
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    fs, p = _fs(spark, f"{base}/{MARKER}")
    fs.create(p, True).close()
