"""Relational database exchange over JDBC.

Reads split a table into parallel slices by ranges of a numeric key, with
the number of slices bounding the open connections; the declared Spark types
are applied to the result instead of relying on the database's mapping.
Writes append in batches and never replace existing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_SLICES = 8
DEFAULT_BATCH = 1000


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """(min, max) of ``key`` in ``table``, computed by the database."""
    q = f"(SELECT MIN({key}) AS LO, MAX({key}) AS HI FROM {table}) B"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", q)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    row = reader.load().first()
    return (int(row[0] or 0), int(row[1] or 0))


def read_sliced(spark: SparkSession, url: str, table: str, schema: T.StructType, key: str,
                slices: int = DEFAULT_SLICES, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries on ``key``.

    Every row is read exactly once whatever the slice count: the first and
    last slices are open-ended, so rows outside the sampled bounds are kept.
    """
    lo, hi = key_bounds(spark, url, table, key, properties)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", key).option("lowerBound", str(lo))
              .option("upperBound", str(max(hi, lo + 1))).option("numPartitions", str(slices))
              .option("customSchema", _ddl(schema)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_whole(spark: SparkSession, url: str, table: str, schema: T.StructType,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read a (small) table in one query with the declared schema."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("customSchema", _ddl(schema)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def append_rows(df: DataFrame, url: str, table: str, text_columns: list[str] | None = None,
                batch_size: int = DEFAULT_BATCH, connections: int = DEFAULT_SLICES,
                properties: dict[str, str] | None = None) -> None:
    """Insert the rows of ``df`` into ``table`` in batches over at most
    ``connections`` parallel connections. The table is created when missing,
    with ``text_columns`` as VARCHAR(255); existing rows are never replaced."""
    writer = (df.coalesce(connections).write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("numPartitions", str(connections)))
    if text_columns:
        writer = writer.option("createTableColumnTypes",
                               ", ".join(f"{c} VARCHAR(255)" for c in text_columns))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
