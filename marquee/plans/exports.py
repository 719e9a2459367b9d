"""Export queries: records to gzip tab-separated folders, and accounts to JSON.

Each export writes into ``folder`` (a fresh folder under the shared checkpoint
directory by default) and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import work_dir
from marquee.sinks import tsv
from marquee.sources.tables import read_requests


def tsv_append_first_row_header(spark: SparkSession, base: str,
                                folder: str | None = None) -> DataFrame:
    """Records as tab-separated lines under the first record as header, dropping
    repeated headers and empty records."""
    records = read_requests(spark, base, "export_records").select("seq", "fields")
    return tsv.export_first_row_header(spark, records, folder or work_dir(spark, "tsv_first_row"))


def tsv_append_declared_header(spark: SparkSession, base: str,
                               folder: str | None = None) -> DataFrame:
    """Records as tab-separated lines under the header the first record declares."""
    records = read_requests(spark, base, "export_records").select("seq", "fields", "headers")
    return tsv.export_declared_header(spark, records, folder or work_dir(spark, "tsv_declared"))


def tsv_append_frame(spark: SparkSession, frame: DataFrame, columns: list[str],
                     folder: str | None = None) -> DataFrame:
    """Append a table of string ``columns`` (plus ``seq``) as quoted gzip
    tab-separated text with its column names; returns each row's record text."""
    tsv.export_frame(spark, frame.select(*columns), folder or work_dir(spark, "tsv_frame"))
    return frame.select("seq", tsv.frame_record(columns).alias("record"))


def line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct line of the text files in ``folder`` with its number of copies."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.groupBy(F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("copies"))
