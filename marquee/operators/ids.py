"""Dense, ordered id assignment without a single-task global sort.

New rows get ``start + rank`` where rank is the 1-based position in a given
order. A global ``row_number()`` would pull every row into one task. Instead
the rows are range-partitioned on the order (sampled bounds, so partitions
are balanced whatever the key values) and sorted within each partition;
``monotonically_increasing_id`` then numbers rows by (partition, position).
The per-partition row counts (one row per partition, so their size is fixed
by the partition count, not the data) give each partition's offset. The
numbered rows are checkpointed so the counts and the ids come from one
evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage

_POSITION_BITS = 33


def assign_ids(df: DataFrame, order_cols: list[str], start: int, id_col: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1-based rank of each row by ``order_cols``.

    ``order_cols`` must be unique per row. ``partitions`` defaults to the
    session's shuffle partition count.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = cut_lineage(df.repartitionByRange(n, *order_cols)
                           .sortWithinPartitions(*order_cols)
                           .withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    position = F.col("_mid") - F.shiftleft(part, _POSITION_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return (numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.lit(start) + F.col("_before") + position + 1).cast("bigint"))
            .drop("_part", "_before", "_mid"))


def max_id(df: DataFrame, col: str) -> int:
    """Largest stored id, 0 for an empty table (one aggregate row to the driver)."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0
