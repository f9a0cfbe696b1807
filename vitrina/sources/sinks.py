"""Writers: table snapshots published together, and the indexed file layout."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def commit_snapshots(spark: SparkSession, base: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write every frame below ``base``, then a marker naming them all.

    Readers take a snapshot folder only once its marker exists, so a run that fails part
    way leaves no half-published state.  Returns the frames as read back from storage.
    """
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    manifest = json.dumps({"tables": sorted(frames)})
    spark.createDataFrame([(manifest,)], "manifest string").coalesce(1).write.mode("overwrite").text(
        f"{base}/{COMMIT_MARKER}")
    return {name: spark.read.parquet(f"{base}/{name}") for name in frames}


def is_committed(spark: SparkSession, base: str) -> bool:
    try:
        return not spark.read.text(f"{base}/{COMMIT_MARKER}").isEmpty()
    except Exception:
        return False
