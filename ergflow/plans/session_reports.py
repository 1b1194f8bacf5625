"""Reports over clean sessions: the latest delivery of each measurement, dated 2019 on.

Every function takes ``(spark, tables_dir)``, reads the ``measurements`` table and
returns a lazy DataFrame. Aggregations are partial (map-side combined) and keyed
by columns with bounded skew; windows run only over pre-aggregated rows.
Each query's DuckDB expected-result SQL sits next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ergflow.functions.calendar import utc_date, year_of
from ergflow.functions.labels import positive, split_words, tag_set, valid_distance
from ergflow.operators.calibration import machine_effects
from ergflow.operators.sessions import bursts, clean_sessions, concurrent_sessions, longest_streaks, with_start_instant
from ergflow.operators.training_load import fitness_and_fatigue
from ergflow.plans.sql_common import CLEAN_SESSIONS_CTE, UNICODE_SPACE_CHARS, VALID_DISTANCE, sql_trim
from ergflow.sources.tables import read_measurements


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sessions(read_measurements(spark, tables_dir))


def daily_exercise_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sessions and distinct athletes per day and normalised label."""
    return (
        _clean(spark, tables_dir)
        .groupBy("date", "label")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("athlete_id").alias("athletes"))
    )


DAILY_EXERCISE_COUNTS_SQL = f"""WITH {CLEAN_SESSIONS_CTE}
SELECT date, label, count(*) AS sessions, count(DISTINCT athlete_id) AS athletes
FROM clean GROUP BY date, label"""


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, active days, athletes and valid distance per year."""
    return (
        _clean(spark, tables_dir)
        .groupBy(year_of("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("date").alias("active_dates"),
            F.count_distinct("athlete_id").alias("athletes"),
            F.sum(valid_distance()).alias("total_distance_m"),
        )
    )


YEARLY_SUMMARY_SQL = f"""WITH {CLEAN_SESSIONS_CTE}
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS sessions, count(DISTINCT date) AS active_dates,
       count(DISTINCT athlete_id) AS athletes, sum({VALID_DISTANCE}) AS total_distance_m
FROM clean GROUP BY 1"""


def athlete_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete and day: sessions, valid distance and positive duration."""
    return (
        _clean(spark, tables_dir)
        .groupBy("athlete_id", "date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum(valid_distance()).alias("distance_m"),
            F.sum(positive("duration_s")).alias("duration_s"),
        )
    )


ATHLETE_DAILY_TOTALS_SQL = f"""WITH {CLEAN_SESSIONS_CTE}
SELECT athlete_id, date, count(*) AS sessions, sum({VALID_DISTANCE}) AS distance_m,
       sum(CASE WHEN duration_s > 0 THEN duration_s END) AS duration_s
FROM clean GROUP BY athlete_id, date"""


def athlete_personal_bests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest time per athlete and set distance over distance-type (METER) sessions."""
    considered = _clean(spark, tables_dir).where(
        (F.col("label") == "METER") & valid_distance().isNotNull() & (F.col("duration_s") > 0)
    )
    best = considered.groupBy("athlete_id", "distance_m").agg(
        F.min(F.struct("duration_s", "date")).alias("_best"), F.count(F.lit(1)).alias("sessions")
    )
    return best.select(
        "athlete_id", "distance_m",
        F.col("_best.duration_s").alias("best_duration_s"), F.col("_best.date").alias("best_date"),
        "sessions",
    )


ATHLETE_PERSONAL_BESTS_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
considered AS (SELECT * FROM clean WHERE label = 'METER' AND distance_m > 0 AND distance_m <= 100000
               AND duration_s > 0),
best AS (SELECT athlete_id, distance_m, min(duration_s) AS best_duration_s, count(*) AS sessions
         FROM considered GROUP BY athlete_id, distance_m)
SELECT b.athlete_id, b.distance_m, b.best_duration_s,
       (SELECT min(c.date) FROM considered c WHERE c.athlete_id = b.athlete_id
          AND c.distance_m = b.distance_m AND c.duration_s = b.best_duration_s) AS best_date,
       b.sessions
FROM best b"""


def top_athletes_by_distance(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` athletes by total valid distance, ranked 1..top."""
    totals = (
        _clean(spark, tables_dir)
        .groupBy("athlete_id")
        .agg(F.sum(valid_distance()).alias("total_distance_m"), F.count(F.lit(1)).alias("sessions"))
        .where(F.col("total_distance_m").isNotNull())
    )
    order = [F.col("total_distance_m").desc(), F.col("athlete_id").asc()]
    # The limit runs as a per-partition top-k before one small final merge.
    leaders = totals.orderBy(*order).limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "athlete_id", "total_distance_m", "sessions")


TOP_ATHLETES_BY_DISTANCE_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
t AS (SELECT athlete_id, sum({VALID_DISTANCE}) AS total_distance_m, count(*) AS sessions
      FROM clean GROUP BY athlete_id HAVING sum({VALID_DISTANCE}) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_distance_m DESC, athlete_id) AS INTEGER) AS rank,
       athlete_id, total_distance_m, sessions
FROM t ORDER BY total_distance_m DESC, athlete_id LIMIT 100"""


def athlete_weekly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete and ISO week (starting Monday): sessions and valid distance."""
    return (
        _clean(spark, tables_dir)
        .groupBy("athlete_id", F.trunc("date", "week").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum(valid_distance()).alias("distance_m"))
    )


ATHLETE_WEEKLY_VOLUME_SQL = f"""WITH {CLEAN_SESSIONS_CTE}
SELECT athlete_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS sessions,
       sum({VALID_DISTANCE}) AS distance_m
FROM clean GROUP BY 1, 2"""


def rolling_7day_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete and active day: valid distance and sessions over that day and the six before.

    Sessions are first totalled per (athlete, day); the range window then runs over
    at most one row per calendar day of each athlete.
    """
    daily = (
        _clean(spark, tables_dir)
        .groupBy("athlete_id", "date")
        .agg(F.sum(valid_distance()).alias("_dist"), F.count(F.lit(1)).alias("_sessions"))
    )
    w = Window.partitionBy("athlete_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.select(
        "athlete_id", "date",
        F.sum("_dist").over(w).alias("distance_7d_m"),
        F.sum("_sessions").over(w).alias("sessions_7d"),
    )


ROLLING_7DAY_DISTANCE_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
daily AS (SELECT athlete_id, date, sum({VALID_DISTANCE}) AS d, count(*) AS n FROM clean GROUP BY 1, 2)
SELECT a.athlete_id, a.date, sum(b.d) AS distance_7d_m, sum(b.n) AS sessions_7d
FROM daily a JOIN daily b ON a.athlete_id = b.athlete_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.athlete_id, a.date"""


def athlete_training_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete: active days, the longest run of consecutive active days and its start."""
    active = _clean(spark, tables_dir).select("athlete_id", "date").distinct()
    return longest_streaks(active)


ATHLETE_TRAINING_STREAKS_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
d AS (SELECT DISTINCT athlete_id, date FROM clean),
i AS (SELECT athlete_id, date, date - CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY date) AS INTEGER) AS g
      FROM d),
r AS (SELECT athlete_id, g, count(*) AS len, min(date) AS s FROM i GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY len DESC, s) AS k FROM r)
SELECT athlete_id, (SELECT count(*) FROM d WHERE d.athlete_id = ranked.athlete_id) AS active_days,
       CAST(len AS INTEGER) AS longest_streak_days, s AS streak_start
FROM ranked WHERE k = 1"""


def session_bursts(spark: SparkSession, tables_dir: str, gap_seconds: int = 7200) -> DataFrame:
    """Bursts of each athlete's sessions starting within two hours of the previous one."""
    timed = with_start_instant(_clean(spark, tables_dir)).where(F.col("instant").isNotNull())
    return bursts(timed, gap_seconds)


SESSION_BURSTS_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
t AS (SELECT athlete_id, TRY_CAST(startTime AS TIMESTAMPTZ) AS inst FROM clean
      WHERE regexp_matches(startTime,
        '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')),
g AS (SELECT *, CASE WHEN lag(inst) OVER w IS NULL OR inst - lag(inst) OVER w > INTERVAL 2 HOUR THEN 1 ELSE 0 END AS s
      FROM t WHERE inst IS NOT NULL WINDOW w AS (PARTITION BY athlete_id ORDER BY inst)),
b AS (SELECT *, sum(s) OVER (PARTITION BY athlete_id ORDER BY inst ROWS UNBOUNDED PRECEDING) AS bid FROM g)
SELECT athlete_id, min(inst) AS burst_start, max(inst) AS burst_end, count(*) AS sessions
FROM b GROUP BY athlete_id, bid"""


def monthly_label_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sessions per month with one count column per clean label.

    Conditional counts in one aggregation: the label set is fixed, so no extra pass
    to discover pivot values is needed.
    """
    label = F.col("label")
    known = ["METER", "TIME", "TIME_ENDURANCE", "INTERVAL"]
    return (
        _clean(spark, tables_dir)
        .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
        .agg(
            F.count_if(label == "METER").alias("meter_sessions"),
            F.count_if(label == "TIME").alias("time_sessions"),
            F.count_if(label == "TIME_ENDURANCE").alias("time_endurance_sessions"),
            F.count_if(label == "INTERVAL").alias("interval_sessions"),
            F.count_if(label.isNull() | ~label.isin(*known)).alias("other_sessions"),
        )
    )


MONTHLY_LABEL_PIVOT_SQL = f"""WITH {CLEAN_SESSIONS_CTE}
SELECT strftime(date, '%Y-%m') AS month,
  count(*) FILTER (WHERE label = 'METER') AS meter_sessions,
  count(*) FILTER (WHERE label = 'TIME') AS time_sessions,
  count(*) FILTER (WHERE label = 'TIME_ENDURANCE') AS time_endurance_sessions,
  count(*) FILTER (WHERE label = 'INTERVAL') AS interval_sessions,
  count(*) FILTER (WHERE label IS NULL OR label NOT IN ('METER','TIME','TIME_ENDURANCE','INTERVAL'))
    AS other_sessions
FROM clean GROUP BY 1"""


def athlete_monthly_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes of each first-active-month cohort counted in each month they train.

    Sessions reduce to one row per (athlete, month) first; the cohort is the minimum
    month over that athlete's few rows, so no join is needed.
    """
    monthly = _clean(spark, tables_dir).select("athlete_id", F.trunc("date", "month").alias("_m")).distinct()
    monthly = monthly.withColumn("_cohort", F.min("_m").over(Window.partitionBy("athlete_id")))
    return (
        monthly.groupBy("_cohort", "_m")
        .agg(F.count(F.lit(1)).alias("athletes"))
        .select(
            F.date_format("_cohort", "yyyy-MM").alias("cohort"),
            F.date_format("_m", "yyyy-MM").alias("activity_month"),
            F.months_between("_m", "_cohort").cast("int").alias("months_since"),
            "athletes",
        )
    )


ATHLETE_MONTHLY_COHORTS_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
m AS (SELECT DISTINCT athlete_id, date_trunc('month', date) AS m FROM clean),
c AS (SELECT athlete_id, min(m) AS cohort FROM m GROUP BY 1)
SELECT strftime(c.cohort, '%Y-%m') AS cohort, strftime(m.m, '%Y-%m') AS activity_month,
       CAST(datediff('month', c.cohort, m.m) AS INTEGER) AS months_since, count(*) AS athletes
FROM m JOIN c USING (athlete_id) GROUP BY 1, 2, 3"""


def heart_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean session: count, min, max and mean of its non-NULL heart-rate samples.

    Computed with array functions on each row, however long the list; no explode.
    """
    samples = F.filter(F.coalesce(F.col("heart_rate"), F.array().cast("array<int>")), lambda x: x.isNotNull())
    n = F.size(samples)
    total = F.aggregate(samples, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return _clean(spark, tables_dir).select(
        "measurement_id",
        n.cast("long").alias("samples"),
        F.when(n > 0, F.array_min(samples)).alias("hr_min"),
        F.when(n > 0, F.array_max(samples)).alias("hr_max"),
        F.when(n > 0, total / n).alias("hr_avg"),
    )


HEART_RATE_SUMMARY_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
s AS (SELECT measurement_id, list_filter(coalesce(heart_rate, []::INTEGER[]), lambda x: x IS NOT NULL) AS hr FROM clean)
SELECT measurement_id, CAST(len(hr) AS BIGINT) AS samples, list_min(hr) AS hr_min, list_max(hr) AS hr_max,
       CASE WHEN len(hr) > 0 THEN list_sum(hr) / len(hr) END AS hr_avg
FROM s"""


def heart_rate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete: heart-rate samples per intensity zone over all clean sessions.

    Zone counts are taken per session with array filters, then summed per athlete,
    so the shuffle carries one small row per session rather than one per sample.
    """
    hr = F.coalesce(F.col("heart_rate"), F.array().cast("array<int>"))

    def zone(lo: int | None, hi: int | None):
        def keep(x):
            cond = x.isNotNull()
            if lo is not None:
                cond = cond & (x >= lo)
            if hi is not None:
                cond = cond & (x < hi)
            return cond

        return F.size(F.filter(hr, keep)).cast("long")

    per_session = _clean(spark, tables_dir).select(
        "athlete_id",
        zone(None, 120).alias("z1"), zone(120, 140).alias("z2"), zone(140, 160).alias("z3"), zone(160, None).alias("z4"),
    )
    return (
        per_session.groupBy("athlete_id")
        .agg(F.sum("z1").alias("zone1"), F.sum("z2").alias("zone2"), F.sum("z3").alias("zone3"), F.sum("z4").alias("zone4"))
        .where("zone1 + zone2 + zone3 + zone4 > 0")
    )


HEART_RATE_ZONES_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
s AS (SELECT athlete_id, unnest(heart_rate) AS x FROM clean)
SELECT athlete_id, count(*) FILTER (WHERE x < 120) AS zone1,
       count(*) FILTER (WHERE x >= 120 AND x < 140) AS zone2,
       count(*) FILTER (WHERE x >= 140 AND x < 160) AS zone3,
       count(*) FILTER (WHERE x >= 160) AS zone4
FROM s WHERE x IS NOT NULL GROUP BY athlete_id"""


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sessions per tag, folding case and surrounding Unicode white space."""
    return (
        _clean(spark, tables_dir)
        .select(F.explode(tag_set()).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


TAG_COUNTS_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
t AS (SELECT DISTINCT measurement_id, lower({sql_trim('tag')}) AS tag
      FROM (SELECT measurement_id, unnest(tags) AS tag FROM clean))
SELECT tag, count(*) AS sessions FROM t WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag"""


def device_model_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, athletes and machines per device model and year."""
    return (
        _clean(spark, tables_dir)
        .groupBy(F.col("device.model").alias("model"), year_of("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("athlete_id").alias("athletes"),
            F.count_distinct("device.id").alias("devices"),
        )
    )


DEVICE_MODEL_USAGE_SQL = f"""WITH {CLEAN_SESSIONS_CTE}
SELECT device.model AS model, CAST(year(date) AS INTEGER) AS year, count(*) AS sessions,
       count(DISTINCT athlete_id) AS athletes, count(DISTINCT device.id) AS devices
FROM clean GROUP BY 1, 2"""


USABLE_LABELS = ("METER_ENDURANCE", "METER", "TIME", "TIME_ENDURANCE", "INTERVAL")


def label_quality_by_firmware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of clean sessions per firmware version whose exercise label is unusable:
    missing, unknown or any spelling other than the five labels."""
    usable = F.coalesce(F.col("exercise_type").isin(*USABLE_LABELS), F.lit(False))
    return (
        _clean(spark, tables_dir)
        .where(F.col("device.firmware").isNotNull())
        .groupBy(F.col("device.firmware").alias("firmware"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(~usable).alias("unusable_sessions"))
        .withColumn("unusable_share", F.col("unusable_sessions") / F.col("sessions"))
    )


LABEL_QUALITY_BY_FIRMWARE_SQL = f"""WITH {CLEAN_SESSIONS_CTE}
SELECT device.firmware AS firmware, count(*) AS sessions,
       count(*) FILTER (WHERE exercise_type IS NULL OR exercise_type NOT IN {USABLE_LABELS}) AS unusable_sessions,
       count(*) FILTER (WHERE exercise_type IS NULL OR exercise_type NOT IN {USABLE_LABELS}) / count(*) AS unusable_share
FROM clean WHERE device.firmware IS NOT NULL GROUP BY 1"""


def firmware_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day in use, sessions and machines per firmware version."""
    return (
        _clean(spark, tables_dir)
        .where(F.col("device.firmware").isNotNull())
        .groupBy(F.col("device.firmware").alias("firmware"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("device.id").alias("devices"),
        )
    )


FIRMWARE_ROLLOUT_SQL = f"""WITH {CLEAN_SESSIONS_CTE}
SELECT device.firmware AS firmware, min(date) AS first_date, max(date) AS last_date, count(*) AS sessions,
       count(DISTINCT device.id) AS devices
FROM clean WHERE device.firmware IS NOT NULL GROUP BY 1"""


def top_athletes_per_day(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """Per day, the athletes with the ``top`` highest daily distances (dense ranking)."""
    daily = (
        _clean(spark, tables_dir)
        .groupBy("date", "athlete_id")
        .agg(F.sum(valid_distance()).alias("distance_m"))
        .where(F.col("distance_m").isNotNull())
    )
    w = Window.partitionBy("date").orderBy(F.col("distance_m").desc())
    ranked = daily.withColumn("rank", F.dense_rank().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("date", "rank", "athlete_id", "distance_m")


TOP_ATHLETES_PER_DAY_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
d AS (SELECT date, athlete_id, sum({VALID_DISTANCE}) AS distance_m FROM clean GROUP BY 1, 2
      HAVING sum({VALID_DISTANCE}) IS NOT NULL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY date ORDER BY distance_m DESC) AS INTEGER) AS rank FROM d)
SELECT date, rank, athlete_id, distance_m FROM r WHERE rank <= 3"""


def notes_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences and sessions per case-folded word of the notes.

    Words are first counted per session (collapsing repeats inside one note before
    the shuffle), then per word.
    """
    words = _clean(spark, tables_dir).select(
        "measurement_id", F.explode(split_words(F.lower("notes"))).alias("word")
    )
    per_session = words.groupBy("word", "measurement_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy("word").agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("sessions"))


NOTES_WORD_COUNTS_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
w AS (SELECT measurement_id, unnest(regexp_split_to_array(lower(notes), '[{UNICODE_SPACE_CHARS}]+')) AS word
      FROM clean WHERE notes IS NOT NULL)
SELECT word, count(*) AS occurrences, count(DISTINCT measurement_id) AS sessions FROM w WHERE word <> ''
GROUP BY word"""


def ingest_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of arrival lag in days, per year of the recorded date.

    Lags are reduced to a histogram (year, lag, count) first, a few hundred rows per
    year, and the percentiles are read off its running totals.
    """
    clean = _clean(spark, tables_dir)
    lag = F.datediff(utc_date("ingest_ts"), F.col("date"))
    hist = clean.groupBy(year_of("date").alias("year"), lag.alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("year").orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(Window.partitionBy("year")))

    def pct(percent: int):
        # Integer arithmetic: cum / total >= percent / 100 without rounding error.
        reached = F.col("cum") * 100 >= F.lit(percent) * F.col("total")
        return F.min(F.when(reached, F.col("lag"))).cast("int")

    return hist.groupBy("year").agg(
        F.max("total").alias("sessions"),
        pct(50).alias("p50"), pct(90).alias("p90"), pct(99).alias("p99"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


INGEST_LAG_PERCENTILES_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
l AS (SELECT CAST(year(date) AS INTEGER) AS year,
             CAST(CAST(timezone('UTC', ingest_ts) AS DATE) - date AS INTEGER) AS lag FROM clean),
r AS (SELECT year, lag, row_number() OVER (PARTITION BY year ORDER BY lag) AS k, count(*) OVER (PARTITION BY year) AS n
      FROM l)
SELECT year, max(n) AS sessions,
  min(lag) FILTER (WHERE k * 100 >= 50 * n) AS p50,
  min(lag) FILTER (WHERE k * 100 >= 90 * n) AS p90,
  min(lag) FILTER (WHERE k * 100 >= 99 * n) AS p99,
  max(lag) AS max_lag_days
FROM r GROUP BY year"""


def athlete_pace_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete and month: METER sessions with a usable pace, their mean and best
    pace per 500 m, to follow fitness over time. Mean and minimum are mergeable, so
    the hot athlete's months aggregate map-side like any other."""
    pace = F.col("duration_s") * 500 / F.col("distance_m")
    timed = _clean(spark, tables_dir).where(
        (F.col("label") == "METER") & valid_distance().isNotNull() & (F.col("duration_s") > 0)
    )
    return timed.groupBy("athlete_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(pace).alias("avg_pace_500m_s"),
        F.min(pace).alias("best_pace_500m_s"),
    )


ATHLETE_PACE_TREND_SQL = f"""WITH {CLEAN_SESSIONS_CTE}
SELECT athlete_id, strftime(date, '%Y-%m') AS month, count(*) AS sessions,
  avg(duration_s * 500 / distance_m) AS avg_pace_500m_s, min(duration_s * 500 / distance_m) AS best_pace_500m_s
FROM clean WHERE label = 'METER' AND distance_m > 0 AND distance_m <= 100000 AND duration_s > 0
GROUP BY 1, 2"""


def shared_device_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared machine (used by more than one athlete in clean sessions) and month:
    sessions and distinct athletes, to size gym fleets.

    Both sides of the join are aggregates (one row per machine and month, one per
    machine), so a machine used by very many athletes is one row, not a hot key.
    """
    used = _clean(spark, tables_dir).where(F.col("device.id").isNotNull()).select(
        F.col("device.id").alias("device_id"), "athlete_id", F.date_format("date", "yyyy-MM").alias("month")
    )
    monthly = used.groupBy("device_id", "month").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("athlete_id").alias("athletes")
    )
    shared = (
        used.groupBy("device_id").agg(F.count_distinct("athlete_id").alias("_all"))
        .where(F.col("_all") > 1).select("device_id")
    )
    return monthly.join(shared, "device_id", "left_semi")


SHARED_DEVICE_MONTHLY_USAGE_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
u AS (SELECT device.id AS device_id, athlete_id, strftime(date, '%Y-%m') AS month FROM clean WHERE device.id IS NOT NULL),
s AS (SELECT device_id FROM u GROUP BY device_id HAVING count(DISTINCT athlete_id) > 1)
SELECT device_id, month, count(*) AS sessions, count(DISTINCT athlete_id) AS athletes
FROM u WHERE device_id IN (SELECT device_id FROM s) GROUP BY 1, 2"""


def device_fault_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine and month of clean sessions: sessions with an impossible distance
    (zero, negative or beyond 100 km, sentinels included), a zero duration or an empty
    heart-rate list, and the share of sessions with any of them, to find faulty machines."""
    d, t, hr = F.col("distance_m"), F.col("duration_s"), F.col("heart_rate")
    bad_distance = d.isNotNull() & ((d <= 0) | (d > 100_000))
    zero_duration = t == 0
    empty_hr = hr.isNotNull() & (F.size(hr) == 0)
    faulty = F.coalesce(bad_distance | zero_duration | empty_hr, F.lit(False))
    sessions = _clean(spark, tables_dir).where(F.col("device.id").isNotNull())
    return (
        sessions.groupBy(F.col("device.id").alias("device_id"), F.date_format("date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(bad_distance).alias("bad_distance"),
            F.count_if(zero_duration).alias("zero_duration"),
            F.count_if(empty_hr).alias("empty_heart_rate"),
            F.avg(faulty.cast("double")).alias("fault_share"),
        )
    )


DEVICE_FAULT_REPORT_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
f AS (SELECT device.id AS device_id, strftime(date, '%Y-%m') AS month,
        coalesce(distance_m IS NOT NULL AND (distance_m <= 0 OR distance_m > 100000), FALSE) AS bd,
        coalesce(duration_s = 0, FALSE) AS zd,
        coalesce(heart_rate IS NOT NULL AND len(heart_rate) = 0, FALSE) AS eh
      FROM clean WHERE device.id IS NOT NULL)
SELECT device_id, month, count(*) AS sessions, count(*) FILTER (WHERE bd) AS bad_distance,
  count(*) FILTER (WHERE zd) AS zero_duration, count(*) FILTER (WHERE eh) AS empty_heart_rate,
  avg(CASE WHEN bd OR zd OR eh THEN 1.0 ELSE 0.0 END) AS fault_share
FROM f GROUP BY 1, 2"""


MAX_DURATION_S = 86_400


def athlete_fitness_fatigue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete and active day: minutes trained, and the fitness and fatigue that follow from them."""
    daily = (
        _clean(spark, tables_dir)
        .where((F.col("duration_s") > 0) & (F.col("duration_s") <= MAX_DURATION_S))
        .groupBy("athlete_id", "date")
        .agg((F.sum("duration_s") / 60).alias("load_min"))
    )
    return fitness_and_fatigue(daily)


ATHLETE_FITNESS_FATIGUE_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
daily AS (SELECT athlete_id, date, sum(duration_s) / 60 AS load_min FROM clean
          WHERE duration_s > 0 AND duration_s <= 86400 GROUP BY 1, 2)
SELECT a.athlete_id, a.date, a.load_min,
       sum(b.load_min / 42 * pow(41 / 42, a.date - b.date)) AS fitness,
       sum(b.load_min / 7 * pow(6 / 7, a.date - b.date)) AS fatigue
FROM daily a JOIN daily b ON a.athlete_id IS NOT DISTINCT FROM b.athlete_id AND b.date <= a.date
GROUP BY 1, 2, 3"""


def machine_session_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine: sessions that run at the same time as another one, which points to a wrong
    clock or a machine id used twice."""
    seconds, start = F.col("duration_s"), F.col("instant")
    used = with_start_instant(_clean(spark, tables_dir)).where(
        F.col("device.id").isNotNull() & (seconds > 0) & (seconds <= MAX_DURATION_S) & start.isNotNull()
        & ~F.col("startTime").rlike(r"\.[0-9]{7}")  # finer than a microsecond: not a form devices write
    )
    begin = F.unix_micros(start)
    return concurrent_sessions(
        used.select(
            F.col("device.id").alias("device_id"), "measurement_id",
            begin.alias("begin_us"), (begin + F.round(seconds * 1_000_000).cast("long")).alias("end_us"),
        ),
        "device_id", "measurement_id",
    )


MACHINE_SESSION_OVERLAPS_SQL = f"""WITH {CLEAN_SESSIONS_CTE},
t AS (SELECT device.id AS device_id, measurement_id, epoch_us(TRY_CAST(startTime AS TIMESTAMPTZ)) AS s,
        epoch_us(TRY_CAST(startTime AS TIMESTAMPTZ)) + CAST(round(duration_s * 1000000) AS BIGINT) AS e
      FROM clean WHERE device.id IS NOT NULL AND duration_s > 0 AND duration_s <= 86400 AND regexp_matches(startTime,
        '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')),
u AS (SELECT * FROM t WHERE s IS NOT NULL),
running AS (SELECT a.device_id, a.measurement_id,
              count(*) FILTER (WHERE b.s <= a.s AND a.s < b.e) AS at_start,
              count(*) FILTER (WHERE b.s < a.e AND a.s < b.e) AS during
            FROM u a JOIN u b USING (device_id) GROUP BY 1, 2)
SELECT device_id, count(*) AS sessions, count(*) FILTER (WHERE during > 1) AS overlapping_sessions,
       max(at_start) AS max_concurrent
FROM running GROUP BY 1"""


def machine_calibration_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, the factor by which it stretches rowing times, whoever uses it.

    An ability is one athlete's usual time over one set distance.
    """
    used = _clean(spark, tables_dir).where(
        F.col("exercise_type").isin("METER", "METER_ENDURANCE") & valid_distance().isNotNull()
        & (F.col("duration_s") > 0) & (F.col("duration_s") <= MAX_DURATION_S) & F.col("device.id").isNotNull()
    )
    effects = machine_effects(
        used.select(
            F.concat_ws(" ", F.coalesce(F.col("athlete_id").cast("string"), F.lit("-")), "distance_m").alias("ability"),
            F.col("device.id").alias("device_id"), F.ln("duration_s").alias("log_time"),
        ),
        "ability", "device_id", "log_time",
    )
    return effects.select("device_id", "group_id", "sessions", F.exp("effect").alias("time_factor"))
