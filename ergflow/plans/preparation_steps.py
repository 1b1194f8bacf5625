"""Single steps of the preparation applied to the whole measurements table, so each
step can be inspected and tested on its own: the date parts, the row ids and the
clustering that brings each date's rows into one writer task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.functions.calendar import date_as_written, year_of
from ergflow.operators.preparation import prepare_measurements
from ergflow.operators.transforms import add_row_id
from ergflow.plans.sql_common import DATE_AS_WRITTEN
from ergflow.sources.partitioned import cluster_by_keys
from ergflow.sources.tables import read_measurements


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: the ten-character prefix of the start time, the date it reads as and its year."""
    m = read_measurements(spark, tables_dir)
    return m.select(
        "measurement_id", "ingest_ts", F.col("startTime").alias("start_time"),
        F.substring("startTime", 1, 10).alias("date_prefix"),
        date_as_written("startTime").alias("date"),
        year_of(date_as_written("startTime")).alias("year"),
    )


DATE_PARTS_SQL = f"""SELECT measurement_id, ingest_ts, startTime AS start_time, substr(startTime, 1, 10) AS date_prefix,
  {DATE_AS_WRITTEN} AS date, CAST(year({DATE_AS_WRITTEN}) AS INTEGER) AS year
FROM measurements"""


def row_id_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct row ids and whether every id is non-negative."""
    ids = add_row_id(read_measurements(spark, tables_dir).select("measurement_id"))
    return ids.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("exercise_id").alias("distinct_ids"),
        F.bool_and(F.col("exercise_id") >= 0).alias("all_non_negative"),
    )


ROW_ID_SUMMARY_SQL = """SELECT count(*) AS rows, count(*) AS distinct_ids, TRUE AS all_non_negative FROM measurements"""


def cluster_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prepared date: the number of tasks holding its rows after the write clustering
    (one each, which gives one file per date directory)."""
    clustered = cluster_by_keys(prepare_measurements(read_measurements(spark, tables_dir)))
    tagged = clustered.select("year", "date", F.spark_partition_id().alias("_task"))
    return tagged.groupBy("year", "date").agg(
        F.count_distinct("_task").alias("tasks"), F.count(F.lit(1)).alias("rows")
    )


CLUSTER_BY_DATE_SQL = f"""WITH d AS (SELECT {DATE_AS_WRITTEN} AS date FROM measurements)
SELECT CAST(year(date) AS INTEGER) AS year, date, CAST(1 AS BIGINT) AS tasks, count(*) AS rows
FROM d WHERE year(date) >= 2019 GROUP BY date"""
