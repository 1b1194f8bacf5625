"""How athletes take to the machines: totals for a dashboard, tags used together and drop-out.

All reports read clean sessions: the latest delivery of each measurement, dated 2019 on.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ergflow.functions.calendar import year_of
from ergflow.functions.labels import tag_set, valid_distance
from ergflow.operators.sessions import clean_sessions
from ergflow.plans.sql_common import CLEAN_SESSIONS_CTE, VALID_DISTANCE
from ergflow.session import checkpoint_root
from ergflow.sources.tables import read_measurements


def session_totals_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, athletes and metres for every combination of year, label and machine model, with all subtotals.

    ``all_years``, ``all_labels`` and ``all_models`` tell a subtotal from a value that is null.
    Sessions are first added up per athlete, so the eight levels are built from far fewer rows.
    """
    levels = {"year": "all_years", "label": "all_labels", "model": "all_models"}
    per_athlete = (
        clean_sessions(read_measurements(spark, tables_dir))
        .groupBy(year_of("date").alias("year"), "label", F.col("device.model").alias("model"), "athlete_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(valid_distance()).alias("metres"))
    )
    return (
        per_athlete.cube(*levels)
        .agg(
            *[(F.grouping(column) == 1).alias(flag) for column, flag in levels.items()],
            F.sum("n").alias("sessions"),
            F.count_distinct("athlete_id").alias("athletes"),
            F.sum("metres").alias("distance_m"),
        )
    )


SESSION_TOTALS_CUBE_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
s AS (SELECT CAST(year(date) AS INTEGER) AS year, label, device.model AS model, athlete_id, {VALID_DISTANCE} AS metres FROM clean)
SELECT year, label, model, grouping(year) = 1 AS all_years, grouping(label) = 1 AS all_labels, grouping(model) = 1 AS all_models,
  count(*) AS sessions, count(DISTINCT athlete_id) AS athletes, sum(metres) AS distance_m
FROM s GROUP BY CUBE (year, label, model)"""


def tags_used_together(sessions: DataFrame, per_mille: int = 1) -> DataFrame:
    """Sets of two or more tags that at least ``per_mille`` of a thousand tagged sessions carry together.

    ``lift`` says how much more often they meet than they would by chance. Frequent sets are grown with FP-growth,
    which splits the sessions by tag and never lists the rare sets.
    """
    checkpoint_root(sessions.sparkSession)
    tagged = sessions.select(tag_set().alias("items")).where(F.size("items") > 0).checkpoint()
    total = tagged.count()
    # Slightly below the share, as its product with the total may be rounded up; the exact bound follows.
    grown = FPGrowth(minSupport=per_mille / 1000 * (1 - 1e-9)).fit(tagged).freqItemsets
    frequent = grown.where(F.col("freq") * 1000 >= total * per_mille).checkpoint()
    shares = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("tag"), (F.col("freq") / total).alias("share"))
    sets = frequent.where(F.size("items") > 1).select(F.array_sort("items").alias("tags"), F.col("freq").alias("sessions"))
    return (
        sets.withColumn("tag", F.explode("tags")).join(shares, "tag")
        .groupBy("tags", "sessions").agg(F.product("share").alias("by_chance"))
        .select("tags", "sessions", (F.col("sessions") / total / F.col("by_chance")).alias("lift"))
    )


def frequent_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags that athletes use together in at least one of a thousand tagged sessions."""
    return tags_used_together(clean_sessions(read_measurements(spark, tables_dir)))


def dropout_curve(sessions: DataFrame, end: str = "2021-12-31", silent_days: int = 180) -> DataFrame:
    """Kaplan-Meier estimate of how long athletes of each first year keep training, as seen on the day ``end``.

    An athlete without a session in the last ``silent_days`` days has dropped out. The others are still active: they
    count as at risk for the days they have lasted, but not as dropped out.
    """
    last_day = F.lit(end).cast("date")
    athletes = (
        sessions.where((F.col("date") <= last_day) & F.col("athlete_id").isNotNull())
        .groupBy("athlete_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    )
    lasted = athletes.groupBy(year_of("first").alias("cohort"), F.date_diff("last", "first").alias("days")).agg(
        F.count(F.lit(1)).alias("athletes"), F.count_if(F.date_diff(last_day, "last") > silent_days).alias("dropped_out")
    )
    # At most one row per cohort and day from here on.
    by_cohort = Window.partitionBy("cohort")
    at_risk = F.sum("athletes").over(by_cohort.orderBy(F.desc("days")))
    staying = F.product(1 - F.col("dropped_out") / F.col("at_risk")).over(by_cohort.orderBy("days"))
    return (
        lasted.withColumn("at_risk", at_risk).where("dropped_out > 0")
        .select("cohort", "days", "at_risk", "dropped_out", staying.alias("active_share"))
    )


def athlete_dropout_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long athletes keep training before they drop out, by the year of their first session."""
    return dropout_curve(clean_sessions(read_measurements(spark, tables_dir)))


ATHLETE_DROPOUT_CURVE_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
a AS (SELECT min(date) AS first, max(date) AS last FROM clean
  WHERE date <= DATE '2021-12-31' AND athlete_id IS NOT NULL GROUP BY athlete_id),
d AS (SELECT CAST(year(first) AS INTEGER) AS cohort, CAST(last - first AS INTEGER) AS days, count(*) AS athletes,
  count(*) FILTER (DATE '2021-12-31' - last > 180) AS dropped_out FROM a GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(athletes) OVER (PARTITION BY cohort ORDER BY days DESC) AS BIGINT) AS at_risk FROM d)
SELECT cohort, days, at_risk, dropped_out, product(1 - dropped_out / at_risk) OVER (PARTITION BY cohort ORDER BY days) AS active_share
FROM r WHERE dropped_out > 0"""
