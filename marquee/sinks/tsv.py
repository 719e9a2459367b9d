"""Gzip tab-separated exports with one logical header.

Three export styles, each appending to a folder of gzip parts:

* first-row header: the first record with elements is the header; later
  records equal to it (ignoring case) and empty records are dropped;
* declared header: each record carries the column names it declares; the first
  such list is the header; records without one are rejected;
* frame: a table written as quoted delimited text with its column names.

Records are rendered without quoting (null as ``None``). Output of one run is
globally ordered by ``seq`` (a range-partitioned sort), and file names sort in
write order across runs, so the header line comes before every data line.
A later run that finds existing output writes no header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.records import (is_empty_record, matches_header, quote_value,
                                       render_line)
from marquee.session import cut_lineage
from marquee.sources import files

LINE_SCHEMA = "seq bigint, kind string, line string"


def _array_literal(values: list[str | None] | None) -> Column:
    if values is None:
        return F.lit(None).cast("array<string>")
    return F.array(*[F.lit(v).cast("string") for v in values]) if values else \
        F.array().cast("array<string>")


def _write_ordered(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Append the non-null lines of ``lines`` to ``folder`` in (seq, header-first) order."""
    ordered = (lines.filter(F.col("line").isNotNull())
               .orderBy("seq", F.when(F.col("kind") == "header", 0).otherwise(1)).select("line"))
    files.append_in_order(spark, lambda p: files.write_lines(ordered, p), folder, ".txt.gz")


def first_row_header_lines(records: DataFrame, header: tuple[int, list] | None) -> DataFrame:
    """Lines of a first-row-header export given the (seq, fields) of the header.

    With ``header`` None (an earlier run already wrote one) every record with
    elements is data.
    """
    if header is None:
        return records.filter(~is_empty_record(F.col("fields"))).select(
            "seq", F.lit("data").alias("kind"), render_line(F.col("fields")).alias("line"))
    hseq, hfields = header
    lit = _array_literal(hfields)
    data = records.filter((F.col("seq") > hseq) & ~is_empty_record(F.col("fields"))
                          & ~matches_header(F.col("fields"), lit))
    head = records.sparkSession.createDataFrame([(hseq, "header", None)], LINE_SCHEMA) \
        .withColumn("line", render_line(lit))
    return head.unionByName(data.select("seq", F.lit("data").alias("kind"),
                                        render_line(F.col("fields")).alias("line")))


def find_first_row_header(records: DataFrame) -> tuple[int, list] | None:
    """(seq, fields) of the lowest-seq record with elements; one row to the driver."""
    row = (records.filter(~is_empty_record(F.col("fields")))
           .agg(F.min_by(F.struct("seq", "fields"), "seq").alias("h")).first()["h"])
    return None if row is None else (row["seq"], list(row["fields"]))


def export_first_row_header(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Append ``records`` (seq, fields; one per seq) to ``folder``.

    A folder with existing output means the header was written before: this
    run writes none and drops no record as a repeated header.
    """
    resumed = bool(files.data_files(spark, folder))
    header = None if resumed else find_first_row_header(records)
    lines = cut_lineage(first_row_header_lines(records, header))
    _write_ordered(spark, lines, folder)
    return lines


def export_declared_header(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Append ``records`` (seq, fields, headers) under the first declared header.

    Records without ``headers`` are rejected (kind ``rejected``, not written).
    """
    row = (records.filter(F.col("headers").isNotNull())
           .agg(F.min_by(F.struct("seq", "headers"), "seq").alias("h")).first()["h"])
    rejected = records.filter(F.col("headers").isNull()).select(
        "seq", F.lit("rejected").alias("kind"), F.lit(None).cast("string").alias("line"))
    if row is None:
        lines = rejected
    else:
        hseq, hnames = row["seq"], list(row["headers"])
        lit = _array_literal(hnames)
        kept = records.filter(F.col("headers").isNotNull() & ~is_empty_record(F.col("fields"))
                              & ~matches_header(F.col("fields"), lit))
        head = spark.createDataFrame([(hseq, "header", None)], LINE_SCHEMA) \
            .withColumn("line", render_line(lit))
        lines = (head.unionByName(kept.select("seq", F.lit("data").alias("kind"),
                                              render_line(F.col("fields")).alias("line")))
                 .unionByName(rejected))
    lines = cut_lineage(lines)
    _write_ordered(spark, lines, folder)
    return lines


CSV_OPTIONS = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"', "nullValue": "",
    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n", "compression": "gzip", "encoding": "UTF-8",
}


def frame_record(columns: list[str]) -> Column:
    """The delimited text of one frame row, as the CSV writer renders it."""
    return F.concat_ws("\t", *[quote_value(F.col(c)) for c in columns])


def export_frame(spark: SparkSession, frame: DataFrame, folder: str) -> None:
    """Append a flat string table as quoted gzip tab-separated text.

    Values holding a tab, a double quote, a carriage return or a newline are
    quoted with inner quotes doubled; null and empty values are written as
    nothing; spaces are kept. Each file starts with the column names.
    """
    def write(path: str) -> None:
        w = frame.write
        for k, v in CSV_OPTIONS.items():
            w = w.option(k, v)
        w.csv(path)
    files.append_in_order(spark, write, folder, ".csv.gz")
