"""Readers for the store tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, TimestampNTZType, TimestampType

from .schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table.  With ``declared`` the declared schema is imposed on the file.

    Reading under the declared schema keeps column types fixed whatever the file says,
    and lets the Parquet reader prune columns and push filters into the scan.
    """
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def read_table_strict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and fail unless every declared column can be read as declared.

    Each column of the file is cast to its declared type; a missing column or a type
    whose values might not fit raises before any row is written anywhere.
    """
    raw = spark.read.parquet(table_path(data_dir, name))
    declared = SCHEMAS[name]
    have = {f.name: f.dataType for f in raw.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise ValueError(f"{name}: columns {missing} are missing from {table_path(data_dir, name)}")
    bad = [f.name for f in declared.fields
           if have[f.name] != f.dataType and not _castable(have[f.name], f.dataType)]
    if bad:
        raise ValueError(f"{name}: columns {bad} cannot be read as declared")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def _castable(src: DataType, dst: DataType) -> bool:
    """Whether every value of ``src`` has an equal one in ``dst``; times may gain or lose their zone."""
    digits = {IntegerType: (10, 0), LongType: (19, 0)}

    def room(kind):
        return (kind.precision - kind.scale, kind.scale) if isinstance(kind, DecimalType) else digits.get(type(kind))

    if room(src) and room(dst):
        return all(have <= can for have, can in zip(room(src), room(dst)))
    times = (TimestampType, TimestampNTZType)
    return type(src) is type(dst) or isinstance(src, times) and isinstance(dst, times)
