"""Request feeds as streams, and an exactly-once commit log for micro-batch output.

A feed is a folder that a producer appends Parquet files to in arrival order
(``received_at``). It is read with its declared schema, so a malformed file
fails the batch instead of changing the schema.

Redelivered copies of a request are dropped by ``seq``, however far apart they
arrive, and a request that reaches the log late is never lost. For that, the
state keeps one number for each request seen; it lives in RocksDB, on disk.

Micro-batch output goes through :func:`commit_batch`: the batch is written to
a fresh folder, then one row (batch id, path) is appended to the root's commit
log. A batch id already in the log is skipped, so a batch that is run again
after a failure (Spark replays it from the same offsets) is applied once.
Readers take only logged folders; folders of attempts that died before their
log row are never read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.LongType()),
])


def feed_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A streaming frame over the Parquet files of ``folder``, oldest first.

    ``files_per_batch`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def drop_redelivered(stream: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Each request once, the first copy that arrives."""
    return stream.dropDuplicates(list(keys))


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, resuming from ``checkpoint``, then stop.

    Raises the query's error if a batch fails; the next run resumes from the
    last committed batch.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state in RocksDB: state larger than memory, and required by
    ``transformWithStateInPandas``. Fixed in a query's checkpoint at its first run."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id to folder of every committed batch under ``root`` (first commit wins)."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(_log_path(root)).collect()
    except AnalysisException:
        return {}
    out: dict[int, str] = {}
    for r in sorted(rows, key=lambda r: r.committed_at):
        out.setdefault(r.batch_id, r.path)
    return out


def commit_batch(spark: SparkSession, root: str, batch_id: int,
                 write: Callable[[str], None]) -> str | None:
    """Run ``write(folder)`` for a batch not yet committed, then log it.

    Returns the new folder, or None when the batch was committed before.
    """
    if batch_id in committed(spark, root):
        return None
    path = f"{root.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
    write(path)
    spark.createDataFrame([(batch_id, path, time.time_ns())], LOG_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(_log_path(root))
    return path


def commit_frame(spark: SparkSession, root: str, batch_id: int, df: DataFrame) -> str | None:
    """Commit the rows of ``df`` as Parquet, each tagged with ``batch_id``."""
    tagged = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return commit_batch(spark, root, batch_id, lambda path: tagged.write.parquet(path))


def read_committed(spark: SparkSession, root: str, schema: T.StructType,
                   batches: Iterable[int] | None = None) -> DataFrame:
    """The rows of every committed batch of ``root``, or of those in ``batches``, in one scan.

    ``schema`` is that of the committed frames; ``batch_id`` is added.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    wanted = None if batches is None else set(batches)
    paths = [p for b, p in sorted(committed(spark, root).items()) if wanted is None or b in wanted]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*paths)
