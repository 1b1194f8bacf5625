"""Merging the small files that streams leave in a dataset partitioned by year and date.

A stream writes every micro-batch into folders of its own below the dates (``year=/date=/stream_batch=``). Compaction
gives each date with several files a single one, directly in the date's folder; dates with one
file keep it where it is. Both layouts are read together by :func:`read_streamed_dates`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.sources.partitioned import DEFAULT_KEYS, write_partitioned
from ergflow.sources.progress import completed, mark_done, read_existing
from ergflow.streaming.sinks import BATCH_COLUMN

log = logging.getLogger(__name__)


def read_streamed_dates(spark: SparkSession, path: str) -> DataFrame:
    """The dataset with its batch numbers in ``stream_batch``, null for rows of merged files."""
    dates = f"{path.rstrip('/')}/year=*/date=*"
    rows = read_existing(spark, [f"{dates}/{BATCH_COLUMN}=*", f"{dates}/*.parquet"], basePath=path)
    if rows is None:
        raise FileNotFoundError(f"no data files below {path}")
    return rows if BATCH_COLUMN in rows.columns else rows.withColumn(BATCH_COLUMN, F.lit(None).cast("int"))


def _layout(spark: SparkSession, path: str) -> DataFrame:
    """Rows and data files per date; needs the footers of the files only."""
    dates = f"{path.rstrip('/')}/year=*/date=*"
    counts = None
    for files in (f"{dates}/{BATCH_COLUMN}=*", f"{dates}/*.parquet"):
        part = read_existing(spark, [files], basePath=path)
        if part is not None:
            part = part.groupBy(*DEFAULT_KEYS, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
            counts = part if counts is None else counts.union(part)
    return counts.groupBy(*DEFAULT_KEYS).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def compact_dates(spark: SparkSession, path: str) -> DataFrame:
    """Leave one data file in every date folder of the streamed dataset at ``path``.

    Returns ``year, date, rows, files_before, files_after``. Rows of dates with several files are first written aside,
    complete and counted; only then do they replace the dates, by dynamic partition overwrite. A run that finds an earlier
    one stopped in between repeats that replacement from the rows set aside. Dates that have one file are not touched, so
    a second run writes nothing. Run it between runs of the stream, and after a stop run it again before the stream goes on: its
    last micro-batch must not be repeated over merged dates. The rows set aside stay below ``_compaction``.
    """
    root = f"{path.rstrip('/')}/_compaction"
    steps = completed(spark, f"{root}/steps")
    started = sorted(int(s.removeprefix("aside-")) for s in steps if s.startswith("aside-"))
    run = started[-1] if started else -1
    if run >= 0 and f"placed-{run}" not in steps:
        log.info("repeating the replacement of run %d, which was stopped", run)
        _place(spark, path, root, run)
    else:
        run += 1
        before = _layout(spark, path)
        before.write.mode("overwrite").parquet(f"{root}/{run}/before")
        dates = [r.date for r in spark.read.parquet(f"{root}/{run}/before").where("files > 1").select("date").collect()]
        if dates:
            rows = read_streamed_dates(spark, path).where(F.col("date").isin(dates)).drop(BATCH_COLUMN)
            write_partitioned(rows, f"{root}/{run}/rows", rebalance=True)  # hot dates by several tasks
            _same_rows(spark, root, run, spark.read.parquet(f"{root}/{run}/rows").groupBy("date").agg(F.count(F.lit(1)).alias("found")))
            mark_done(spark, f"{root}/steps", f"aside-{run}")
            _place(spark, path, root, run)
    before = spark.read.parquet(f"{root}/{run}/before").select("date", F.col("files").alias("files_before"))
    after = _layout(spark, path).withColumnRenamed("files", "files_after")
    return after.join(before, "date").select(*DEFAULT_KEYS, "rows", "files_before", "files_after")


def _place(spark: SparkSession, path: str, root: str, run: int) -> None:
    """Replace the merged dates by the rows set aside, which may be repeated."""
    write_partitioned(spark.read.parquet(f"{root}/{run}/rows"), path, overwrite="dynamic")
    _same_rows(spark, root, run, _layout(spark, path).select("date", F.col("rows").alias("found")))
    mark_done(spark, f"{root}/steps", f"placed-{run}")


def _same_rows(spark: SparkSession, root: str, run: int, found: DataFrame) -> None:
    """Stop, before anything is marked as done, if a merged date has not the rows it had before."""
    merged = spark.read.parquet(f"{root}/{run}/before").where("files > 1")
    wrong = merged.join(found, "date", "left").where(~F.col("rows").eqNullSafe(F.col("found")))
    if not wrong.isEmpty():
        raise RuntimeError(f"merged dates differ in their rows from those before: see {root}/{run}")
