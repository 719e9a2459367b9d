"""Columns made from Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows in an Arrow batch at most, so that a batch of long texts fits a Python worker.
ROWS_PER_BATCH = 500
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(frame: DataFrame) -> DataFrame:
    """``frame``, with the session set to Arrow batches of ROWS_PER_BATCH rows or fewer."""
    conf = frame.sparkSession.conf
    rows = int(conf.get(_BATCH_ROWS))
    if rows <= 0 or rows > ROWS_PER_BATCH:
        conf.set(_BATCH_ROWS, str(ROWS_PER_BATCH))
    return frame


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Arrow batches of ``rows`` rows for what runs meanwhile, for rows of a few bytes."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def add_columns(frame: DataFrame, reads: Sequence[str], fields: str,
                make: Callable[..., list[pa.Array]], keep: Sequence[str] | None = None) -> DataFrame:
    """``frame`` with the columns named in ``fields`` (DDL), without a shuffle.

    make gets one Arrow array for each column in ``reads`` and returns one for
    each new field. ``keep`` names the input columns to return (all by default);
    an input column that has the name of a new one is replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names}
    kept = [c for c in (frame.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([*frame.select(*kept).schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(*(batch.column(c) for c in reads))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], schema.names)

    inputs = list(dict.fromkeys([*kept, *reads]))
    return small_batches(frame).select(*inputs).mapInArrow(run, schema)


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, and all of them in ``document``, safe from new columns of the same names."""
    return docs.select(*columns, F.struct(*docs.columns).alias("document"))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends in them.

    A null text is as an empty one.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
