"""Clean sessions for outside researchers, without telling who rowed them."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.operators.sessions import clean_sessions
from ergflow.session import scratch_path
from ergflow.sources.tables import read_measurements

# Spark hides the values of settings with "secret" in their name from its logs.
SECRET_SETTING = "spark.ergflow.export.secret"
MIN_ATHLETES = 5


def athlete_codes(sessions: DataFrame, secret: str) -> DataFrame:
    """``(athlete_id, athlete_code)`` for every athlete; a code cannot be worked out without the secret.

    The secret travels with the task's code, not as a literal that query plans would show.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            codes = [hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest()[:32] for i in ids.to_pylist()]
            yield pa.RecordBatch.from_arrays([ids, pa.array(codes, pa.string())], ["athlete_id", "athlete_code"])

    return sessions.select("athlete_id").distinct().mapInArrow(run, "athlete_id bigint, athlete_code string")


def export_sessions(measurements: DataFrame, export_path: str, codes_path: str, secret: str) -> None:
    """Write the export to ``export_path`` and the table of athlete codes to ``codes_path``, which stays in the house.

    Days become months, and a month's sessions of one label are withheld if fewer than five athletes rowed them.
    """
    spark = measurements.sparkSession
    sessions = clean_sessions(measurements).withColumn("month", F.trunc("date", "month"))
    athlete_codes(sessions, secret).write.parquet(codes_path)
    codes = spark.read.parquet(codes_path).withColumnRenamed("athlete_id", "_owner")
    shown = (
        sessions.groupBy(F.col("month").alias("_month"), F.col("label").alias("_label"))
        .agg(F.count_distinct("athlete_id").alias("_athletes"))
        .where(F.col("_athletes") >= MIN_ATHLETES)
    )
    (
        sessions.join(shown, (F.col("month") == F.col("_month")) & F.col("label").eqNullSafe(F.col("_label")), "left_semi")
        .join(codes, F.col("athlete_id").eqNullSafe(F.col("_owner")))
        .select("athlete_code", "month", "label", "distance_m", "duration_s", "heart_rate")
        .sortWithinPartitions("athlete_code", "month")  # a join may leave rows in the order of the ids
        .write.parquet(export_path)
    )


def pseudonymised_research_export(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The export as researchers get it.

    The secret comes from the setting ``spark.ergflow.export.secret``, so that later exports give an
    athlete the same code. Without it, a new one serves this export only.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    export_path, codes_path = scratch_path(spark, "research-export"), scratch_path(spark, "athlete-codes")
    export_sessions(read_measurements(spark, tables_dir), export_path, codes_path, secret)
    return spark.read.parquet(export_path)


# All columns but the codes, whose values depend on the secret.
PSEUDONYMISED_RESEARCH_EXPORT_SQL = """WITH latest AS (
  SELECT * FROM measurements QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY ingest_ts DESC) = 1),
dated AS (
  SELECT *, replace(exercise_type, 'METER_ENDURANCE', 'METER') AS label,
    CASE WHEN regexp_matches(startTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(startTime, 1, 10) AS DATE) END AS date
  FROM latest),
clean AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM dated WHERE year(date) >= 2019),
shown AS (SELECT month, label FROM clean GROUP BY 1, 2 HAVING count(DISTINCT athlete_id) >= 5)
SELECT athlete_id, c.month, c.label, distance_m, duration_s, heart_rate
FROM clean c JOIN shown s ON c.month = s.month AND c.label IS NOT DISTINCT FROM s.label"""
