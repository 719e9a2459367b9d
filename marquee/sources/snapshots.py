"""Versioned table snapshots.

A change that touches several tables writes all of them under a new version
folder, then appends one row to the version log. Readers take the newest
version present in the log, so a run that dies half way leaves no visible
trace, and a version is never overwritten in place.

Layout::

    <root>/v=<id>/<table>/part-*.parquet
    <root>/_versions/part-*.parquet      (version, path, high_water, committed_at, tables, issued)

A version holds the tables that its change wrote; ``issued`` has the highest id
ever given out in each of them, so that the id of a deleted row never returns.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("high_water", T.LongType()),
    T.StructField("committed_at", T.LongType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("issued", T.MapType(T.StringType(), T.LongType())),
])


def write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                  high_water: int | None = None) -> str:
    """Write every table of one change, then mark the version complete.

    Tables are written in the given order; a later one may read an earlier
    one back (pass a callable's result after the write). Returns the path.
    """
    root = root.rstrip("/")
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/v={version}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    mark_complete(spark, root, version, path, high_water, list(tables))
    return path


def mark_complete(spark: SparkSession, root: str, version: str, path: str, high_water: int | None,
                  tables: list[str] | None = None, issued: dict[str, int] | None = None) -> None:
    row = [(version, path, high_water, time.time_ns(), tables, issued)]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/_versions")


def new_version_path(root: str) -> tuple[str, str]:
    """A fresh (version id, path) for callers that write tables one by one."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return version, f"{root.rstrip('/')}/v={version}"


def latest_version(spark: SparkSession, root: str) -> Row | None:
    """The newest complete version, or None when nothing was committed yet."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root.rstrip('/')}/_versions")
        return log.orderBy(F.desc("committed_at"), F.desc("version")).first()
    except AnalysisException:
        return None


def versions(spark: SparkSession, root: str) -> list[Row]:
    """Every complete version, oldest first; empty when nothing was committed."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root.rstrip('/')}/_versions")
        return log.orderBy("committed_at", "version").collect()
    except AnalysisException:
        return []


def read_version_table(spark: SparkSession, version_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{version_path}/{name}")
