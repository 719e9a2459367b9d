"""Bringing a stored Parquet table to the current schema at start-up.

Missing columns are added as nullable with their declared types; columns in
storage but not in the schema are kept, never dropped; old rows stay. Files
written under different schemas are read together with Parquet schema merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources import files


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table with ``schema`` at ``path`` when nothing is stored there."""
    if not files.exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)


def evolve(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table at ``path`` seen through ``schema``, extra columns kept."""
    ensure_table(spark, path, schema)
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    present = set(stored.columns)
    declared = [(stored[f.name].cast(f.dataType) if f.name in present
                 else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    extra = [c for c in stored.columns if c not in {f.name for f in schema.fields}]
    return stored.select(*declared, *extra)
