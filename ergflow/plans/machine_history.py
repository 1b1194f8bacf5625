"""Reports that follow machines and athletes through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ergflow.operators.active_athletes import add_to_summaries, athletes_in_periods
from ergflow.operators.firmware import firmware_in_force
from ergflow.operators.sessions import clean_sessions, dated_rows
from ergflow.plans.sql_common import CLEAN_SESSIONS_CTE, DATE_AS_WRITTEN
from ergflow.session import checkpoint_root, scratch_path
from ergflow.sources.tables import read_measurements

MIN_YEAR = 2019


def session_firmware_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firmware each clean session ran on, to compare sessions before and after an update."""
    return firmware_in_force(clean_sessions(read_measurements(spark, tables_dir)))


SESSION_FIRMWARE_IN_FORCE_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
s AS (SELECT measurement_id, device.id AS device_id, date, ingest_ts, device.firmware AS own FROM clean),
k AS (SELECT device_id, date, arg_max(own, (ingest_ts, measurement_id)) AS firmware FROM s
  WHERE own IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL)
SELECT measurement_id, s.device_id, s.date, coalesce(own, k.firmware) AS firmware,
  CASE WHEN own IS NOT NULL THEN s.date ELSE k.date END AS known_on
FROM s ASOF LEFT JOIN k ON s.device_id = k.device_id AND s.date >= k.date"""


def rolling_active_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes active in the week, four weeks and year up to each date, from stored daily summaries."""
    checkpoint_root(spark)
    path = scratch_path(spark, "daily_athletes")
    add_to_summaries(spark, dated_rows(read_measurements(spark, tables_dir), MIN_YEAR).select("date", "athlete_id"), path)
    return athletes_in_periods(spark.read.parquet(path), [7, 28, 365])
