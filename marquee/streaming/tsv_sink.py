"""Export records fed batch by batch into a gzip tab-separated folder.

The header is given. The folder gets it once, as its first file, when the
sink starts on a folder without it. Each record is rendered like the batch
exports (:mod:`marquee.functions.records`); empty records and records equal
to the header (ignoring case) are dropped.

A micro-batch first commits its lines with their ``seq`` (the manifest),
then writes them, in arrival order, as one gzip file named after the batch
id, moved into the folder in one step. File names sort in batch order. A
batch run again after a failure finds its manifest and, if present, its file,
and writes nothing twice. One file per micro-batch keeps the ordering and the
atomic move simple; the batch size is bounded by the feed's files per trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.records import is_empty_record, matches_header, render_line
from marquee.sources import files
from marquee.streaming import feeds

LINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def _header_literal(header: list[str]) -> Column:
    return F.array(*[F.lit(h).cast("string") for h in header])


def record_lines(records: DataFrame, header: list[str]) -> DataFrame:
    """seq, received_at and line of every distinct record that is written."""
    head = _header_literal(header)
    kept = feeds.drop_redelivered(records).filter(
        ~is_empty_record(F.col("fields")) & ~matches_header(F.col("fields"), head))
    return kept.select("seq", "received_at", render_line(F.col("fields")).alias("line"))


def _file_name(folder: str, index: int) -> str:
    return f"{folder.rstrip('/')}/part-{index:012d}.txt.gz"


def _write_text(df: DataFrame):
    return lambda path: files.write_lines(df, path)


def run_tsv_sink(spark: SparkSession, feed_folder: str, header: list[str], folder: str,
                 out_root: str, files_per_batch: int | None = None) -> None:
    """Append everything that arrived in ``feed_folder`` to ``folder``.

    ``out_root`` holds the checkpoint and the manifest of written lines.
    """
    header_line = spark.range(1).coalesce(1).select(render_line(_header_literal(header)).alias("line"))
    files.publish_single(spark, _write_text(header_line), _file_name(folder, 0))
    manifest = f"{out_root.rstrip('/')}/manifest"
    stream = record_lines(
        feeds.feed_stream(spark, feed_folder, schemas.TABLES["export_records"], files_per_batch),
        header)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        feeds.commit_frame(session, manifest, batch_id, batch)
        lines = session.read.parquet(feeds.committed(session, manifest)[batch_id])
        if lines.isEmpty():
            return
        ordered = lines.repartition(1).sortWithinPartitions("received_at", "seq").select("line")
        files.publish_single(session, _write_text(ordered), _file_name(folder, batch_id + 1))

    feeds.run_available(stream.writeStream.foreachBatch(sink), f"{out_root.rstrip('/')}/_checkpoint")


def written_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """seq and line of every record line written so far."""
    return feeds.read_committed(spark, f"{out_root.rstrip('/')}/manifest", LINE_SCHEMA) \
        .select("seq", "line")
