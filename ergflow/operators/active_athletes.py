"""Distinct athletes of any period, estimated from one small summary per day.

A summary is a HyperLogLog sketch of at most a few kilobytes. Merging sketches counts an athlete once, however
often they occur, and merging a day twice changes nothing. The second property makes long periods cheap: a period of 365
days is two overlapping ones of 256, and those are made by doubling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.sources.progress import read_existing

SKETCH_BITS = 14  # standard error 0.8%
EPOCH = dt.date(1970, 1, 1)


def daily_summaries(rows: DataFrame) -> DataFrame:
    """``(month, date, athletes)``: the sketch of each date in ``rows(date, athlete_id)``."""
    sketches = rows.groupBy("date").agg(F.hll_sketch_agg("athlete_id", SKETCH_BITS).alias("athletes"))
    return sketches.select(F.date_format("date", "yyyy-MM").alias("month"), "date", "athletes")


def add_to_summaries(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add newly arrived ``rows(date, athlete_id)`` to the summaries stored at ``path``.

    Only the months of their dates are rewritten, and within them only those dates change. Adding rows
    again changes nothing, so a stopped run is simply repeated.
    """
    new = daily_summaries(rows).checkpoint()
    stored = read_existing(spark, [f"{path}/month=*"], basePath=path)
    if stored is not None:
        months = new.select("month").distinct()
        old = stored.withColumn("month", F.date_format("date", "yyyy-MM")).join(months, "month", "left_semi").select(new.columns)
        summary = F.when(F.count("athletes") == 1, F.first("athletes")).otherwise(F.hll_union_agg("athletes"))  # others stay as they are
        new = new.union(old).groupBy("month", "date").agg(summary.alias("athletes")).checkpoint()
    new.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def _merged(x: Column, y: Column) -> Column:
    return F.coalesce(F.hll_union(x, y), x, y)


def athletes_in_periods(summaries: DataFrame, days: list[int]) -> DataFrame:
    """Per stored date the distinct athletes of the periods of so many ``days`` that end on it.

    ``summaries`` holds ``(date, athletes)``. Returns ``date`` and ``athletes_<n>d`` for every n.
    """
    stored = summaries.select(F.datediff("date", F.lit(EPOCH)).alias("day"), F.col("athletes").alias("period"))
    # Dates without rows can still end a doubled part of a longer period.
    reach = max(days)
    span = stored.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low is not null")
    level = span.select(F.explode(F.sequence("low", "high")).alias("day")).join(stored, "day", "left").checkpoint()
    result = stored.select("day")

    def before(table: DataFrame, shift: int) -> DataFrame:
        return table.select((F.col("day") + shift).alias("day"), F.col("period").alias("earlier"))

    length = 1
    while length <= reach:
        for n in days:
            if length <= n < 2 * length:
                whole = level.join(before(level, n - length), "day", "left").select("day", F.hll_sketch_estimate(_merged(F.col("period"), F.col("earlier"))).alias(f"athletes_{n}d"))
                result = result.join(whole, "day")
        level = level.join(before(level, length), "day", "left").select("day", _merged(F.col("period"), F.col("earlier")).alias("period")).checkpoint()
        length *= 2
    return result.select(F.date_add(F.lit(EPOCH), F.col("day")).alias("date"), *[f"athletes_{n}d" for n in days])
