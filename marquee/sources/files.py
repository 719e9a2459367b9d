"""Small file-system helpers over the Hadoop FileSystem of the session.

Used by the exporters to append to a folder so that file names sort in write
order: each run writes into a hidden staging folder, then moves its parts
into the target with a name that starts with a time stamp and the part
number. Readers skip names starting with ``_`` or ``.``, so a run that stops
half way leaves nothing visible.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Visible files of ``folder`` in name order; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(status.getPath().toString())
    return sorted(names)


def append_in_order(spark: SparkSession, writer, folder: str, suffix: str) -> list[str]:
    """Run ``writer(staging_path)`` and move the resulting parts into ``folder``.

    The new files are named ``<time stamp>-<part>`` so every later run sorts
    after every earlier one. Returns the new file paths.
    """
    folder = folder.rstrip("/")
    stamp = f"{time.time_ns():020d}"
    staging = f"{folder}/_staging-{stamp}-{uuid.uuid4().hex[:8]}"
    writer(staging)
    fs, sp = _fs(spark, staging)
    moved = []
    parts = sorted((s.getPath() for s in fs.listStatus(sp)
                    if s.isFile() and s.getPath().getName().startswith("part-")),
                   key=lambda path: path.getName())
    jvm = spark.sparkContext._jvm
    for i, src in enumerate(parts):
        dst = jvm.org.apache.hadoop.fs.Path(f"{folder}/part-{stamp}-{i:05d}{suffix}")
        if not fs.rename(src, dst):
            raise OSError(f"could not move {src} to {dst}")
        moved.append(dst.toString())
    fs.delete(sp, True)
    return moved


def write_lines(df: DataFrame, path: str) -> None:
    """Write a one-column string frame as gzip UTF-8 text, one line per row."""
    df.write.option("compression", "gzip").option("lineSep", "\n").text(path)


def publish_single(spark: SparkSession, writer, target: str) -> bool:
    """Write one file with ``writer(staging_path)`` and move it to ``target``.

    The move is atomic, so ``target`` either holds the whole file or does not
    exist. Returns False (writing nothing) when ``target`` already exists.
    """
    if exists(spark, target):
        return False
    folder, name = target.rsplit("/", 1)
    staging = f"{folder}/_staging-{name}-{uuid.uuid4().hex[:8]}"
    writer(staging)
    fs, sp = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(sp)
             if s.isFile() and s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise OSError(f"expected one part file in {staging}, found {len(parts)}")
    jvm = spark.sparkContext._jvm
    if not fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {parts[0]} to {target}")
    fs.delete(sp, True)
    return True
