"""Audits over raw measurement rows, repeats included: drops, labels, duplicates,
versions, lateness, file quality, offsets, skew, sketches and sampling.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ergflow.functions.calendar import date_as_written, start_instant, start_offset_text, utc_date, year_of
from ergflow.functions.labels import normalize_label, unicode_trim
from ergflow.operators.sessions import dated_rows, latest_version
from ergflow.plans.sql_common import DATE_AS_WRITTEN, LABEL, UTC_ARRIVAL_DATE, sql_trim
from ergflow.sources.tables import read_measurements


def etl_drop_reasons(spark: SparkSession, tables_dir: str, min_year: int = 2019) -> DataFrame:
    """Every row of the preparation with the reason it is kept or dropped."""
    m = read_measurements(spark, tables_dir)
    date = date_as_written("startTime")
    reason = (
        F.when(F.col("startTime").isNull(), "no_start_time")
        .when(date.isNull(), "invalid_date")
        .when(F.year(date) < min_year, "before_2019")
        .otherwise("kept")
    )
    return m.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


ETL_DROP_REASONS_SQL = f"""SELECT CASE WHEN startTime IS NULL THEN 'no_start_time'
  WHEN ({DATE_AS_WRITTEN}) IS NULL THEN 'invalid_date'
  WHEN year({DATE_AS_WRITTEN}) < 2019 THEN 'before_2019' ELSE 'kept' END AS reason, count(*) AS rows
FROM measurements GROUP BY 1"""


def exercise_label_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw exercise type, its normalised label and its row count."""
    m = read_measurements(spark, tables_dir)
    counts = m.groupBy(F.col("exercise_type").alias("raw_label")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_label", normalize_label("raw_label").alias("label"), "rows")


EXERCISE_LABEL_MAPPING_SQL = f"""SELECT exercise_type AS raw_label, {LABEL} AS label, count(*) AS rows
FROM measurements GROUP BY exercise_type"""


def year_field_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(reported year, derived year) pairs where the reported year is missing or wrong."""
    dated = dated_rows(read_measurements(spark, tables_dir))
    derived = year_of("date")
    return (
        dated.where(F.col("year").isNull() | (F.col("year") != derived))
        .groupBy(F.col("year").alias("reported_year"), derived.alias("derived_year"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


YEAR_FIELD_MISMATCH_SQL = f"""WITH d AS (SELECT year, {DATE_AS_WRITTEN} AS date FROM measurements)
SELECT year AS reported_year, CAST(year(date) AS INTEGER) AS derived_year, count(*) AS rows
FROM d WHERE date IS NOT NULL AND (year IS NULL OR year <> year(date)) GROUP BY 1, 2"""


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical rows delivered more than once, with their size.

    Rows equal in ``(measurement_id, ingest_ts)`` are identical in every column, so
    grouping on that pair finds the copies without hashing whole rows.
    """
    m = read_measurements(spark, tables_dir)
    return (
        m.groupBy("measurement_id", "ingest_ts")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


EXACT_DUPLICATE_ROWS_SQL = """SELECT measurement_id, ingest_ts, count(*) AS copies
FROM measurements GROUP BY measurement_id, ingest_ts HAVING count(*) >= 2"""


def conflicting_measurement_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered with differing content after collapsing exact copies."""
    m = read_measurements(spark, tables_dir)
    # One shuffle by id serves both the copy collapse and the per-id count.
    versions = m.select("measurement_id", "ingest_ts").repartition("measurement_id").distinct()
    return (
        versions.groupBy("measurement_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .where(F.col("versions") >= 2)
    )


CONFLICTING_MEASUREMENT_IDS_SQL = """WITH v AS (SELECT DISTINCT * FROM measurements)
SELECT measurement_id, count(*) AS versions, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM v GROUP BY measurement_id HAVING count(*) >= 2"""


def latest_measurement_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per measurement id: the version that arrived last, all columns unchanged."""
    return latest_version(read_measurements(spark, tables_dir))


LATEST_MEASUREMENT_VERSION_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY measurement_id ORDER BY ingest_ts DESC) AS rn FROM measurements)
WHERE rn = 1"""


def measurement_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct version of each id with its validity interval by arrival time."""
    m = read_measurements(spark, tables_dir)
    # One shuffle by id serves both the copy collapse and the per-id window.
    versions = (
        m.select("measurement_id", "ingest_ts", "exercise_type", "distance_m", "duration_s")
        .repartition("measurement_id")
        .dropDuplicates(["measurement_id", "ingest_ts"])
    )
    w = Window.partitionBy("measurement_id").orderBy("ingest_ts")
    nxt = F.lead("ingest_ts").over(w)
    return versions.select(
        "measurement_id",
        F.col("ingest_ts").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "exercise_type", "distance_m", "duration_s",
    )


MEASUREMENT_VERSION_HISTORY_SQL = """WITH v AS (SELECT DISTINCT measurement_id, ingest_ts, exercise_type, distance_m,
  duration_s FROM measurements)
SELECT measurement_id, ingest_ts AS valid_from,
  lead(ingest_ts) OVER (PARTITION BY measurement_id ORDER BY ingest_ts) AS valid_to,
  lead(ingest_ts) OVER (PARTITION BY measurement_id ORDER BY ingest_ts) IS NULL AS is_current,
  exercise_type, distance_m, duration_s
FROM v"""


def late_arrival_report(spark: SparkSession, tables_dir: str, late_after_days: int = 2) -> DataFrame:
    """Per arrival date: rows, dated rows, rows arriving over two days late, worst lateness."""
    m = read_measurements(spark, tables_dir).select("startTime", "ingest_ts")
    arrival = utc_date("ingest_ts")
    date = date_as_written("startTime")
    lateness = F.datediff(arrival, date)
    return m.groupBy(arrival.alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(date).alias("dated_rows"),
        F.count_if(lateness > late_after_days).alias("late_rows"),
        F.max(lateness).cast("int").alias("max_lateness_days"),
    )


LATE_ARRIVAL_REPORT_SQL = f"""WITH d AS (SELECT {UTC_ARRIVAL_DATE} AS arrival_date, {DATE_AS_WRITTEN} AS date
  FROM measurements)
SELECT arrival_date, count(*) AS rows, count(date) AS dated_rows,
  count(*) FILTER (WHERE arrival_date - date > 2) AS late_rows,
  CAST(max(arrival_date - date) AS INTEGER) AS max_lateness_days
FROM d GROUP BY arrival_date"""


def source_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing source file: rows, rows without a valid date or usable label, repeats.

    Copies share ``(measurement_id, ingest_ts)``, so each file's distinct rows are
    counted on that pair in a first aggregation, then summed per file.
    """
    m = read_measurements(spark, tables_dir)
    bad_date = date_as_written("startTime").isNull()
    blank_label = F.col("exercise_type").isNull() | (unicode_trim("exercise_type") == "")
    per_version = m.groupBy("source_file", "measurement_id", "ingest_ts").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(bad_date).alias("_bad_date"),
        F.count_if(blank_label).alias("_blank"),
    )
    return per_version.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.sum("_bad_date").alias("invalid_date_rows"),
        F.sum("_blank").alias("blank_label_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
    )


SOURCE_FILE_QUALITY_SQL = f"""SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE ({DATE_AS_WRITTEN}) IS NULL) AS invalid_date_rows,
  count(*) FILTER (WHERE exercise_type IS NULL OR {sql_trim('exercise_type')} = '')
    AS blank_label_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM measurements m2 WHERE m2.source_file = m.source_file))
    AS repeated_rows
FROM measurements m GROUP BY source_file"""


def utc_offset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per written offset and how often the UTC date differs from the written date."""
    m = read_measurements(spark, tables_dir).select("startTime")
    offset = start_offset_text("startTime")
    instant = start_instant("startTime")
    differs = utc_date(instant) != date_as_written("startTime")
    has_offset = ~offset.isin("none", "unparsed")
    return m.groupBy(offset.alias("offset")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.max(has_offset.cast("int")) == 1, F.count_if(has_offset & differs)).alias("utc_date_differs"),
    )


UTC_OFFSET_PROFILE_SQL = """WITH p AS (SELECT startTime,
  coalesce(regexp_matches(startTime,
    '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
    AND TRY_CAST(replace(substr(startTime, 1, 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL, FALSE) AS ok,
  regexp_extract(startTime, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) AS off FROM measurements),
o AS (SELECT CASE WHEN NOT ok THEN 'unparsed' WHEN off = '' THEN 'none' ELSE off END AS "offset",
  CASE WHEN ok AND off <> '' THEN CAST(timezone('UTC', TRY_CAST(startTime AS TIMESTAMPTZ)) AS DATE)
    <> CAST(substr(startTime, 1, 10) AS DATE) END AS differs FROM p)
SELECT "offset", count(*) AS rows,
  CASE WHEN "offset" IN ('none', 'unparsed') THEN NULL ELSE count(*) FILTER (WHERE differs) END AS utc_date_differs
FROM o GROUP BY 1"""


def date_skew_report(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` dates by row count, with their share of all dated rows."""
    dated = dated_rows(read_measurements(spark, tables_dir).select("startTime"))
    per_date = dated.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    # Scalar subquery: the total is computed once and inlined, no cross join.
    total = dated.select(F.count(F.lit(1))).scalar()
    order = [F.col("rows").desc(), F.col("date").asc()]
    leaders = per_date.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "date", "rows", (F.col("rows") / total).alias("share"),
    )


DATE_SKEW_REPORT_SQL = f"""WITH d AS (SELECT {DATE_AS_WRITTEN} AS date FROM measurements),
c AS (SELECT date, count(*) AS rows FROM d WHERE date IS NOT NULL GROUP BY date)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, date) AS INTEGER) AS rank, date, rows,
       rows / (SELECT sum(rows) FROM c) AS share
FROM c ORDER BY rows DESC, date LIMIT 20"""


def approx_daily_distinct_athletes(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct athletes per day (2019 on), mergeable map-side."""
    dated = dated_rows(read_measurements(spark, tables_dir).select("startTime", "athlete_id"), 2019)
    return dated.groupBy("date").agg(F.approx_count_distinct("athlete_id", rsd).alias("approx_athletes"))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantile sketches of positive durations per clean label."""
    from ergflow.operators.sessions import clean_sessions

    clean = clean_sessions(read_measurements(spark, tables_dir)).where(F.col("duration_s") > 0)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("label").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "label", "sessions",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_frequent_athletes(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Athletes holding at least ``share`` of all rows, with their row counts.

    Counts come from a partial (map-side combined) aggregation, so the hot athlete
    costs one counter per task; the total row count is a scalar subquery.
    """
    m = read_measurements(spark, tables_dir).select("athlete_id")
    total = m.select(F.count(F.lit(1))).scalar()
    counts = m.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


def bernoulli_sample_measurements(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Each row kept independently with probability ``fraction``; same seed, same sample."""
    return read_measurements(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


def date_partition_file_plan(
    spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000, min_year: int = 2019
) -> DataFrame:
    """Per output directory ``year=/date=`` of the job: rows it will receive and the
    number of files (and writer tasks) needed to keep each file under
    ``rows_per_file``, for choosing ``--files-per-date`` when dates are skewed."""
    dated = dated_rows(read_measurements(spark, tables_dir).select("startTime"), min_year)
    per_date = dated.groupBy(year_of("date").alias("year"), "date").agg(F.count(F.lit(1)).alias("rows"))
    return per_date.withColumn("files_needed", F.ceil(F.col("rows") / F.lit(rows_per_file)).cast("long"))


DATE_PARTITION_FILE_PLAN_SQL = f"""WITH d AS (SELECT {DATE_AS_WRITTEN} AS date FROM measurements)
SELECT CAST(year(date) AS INTEGER) AS year, date, count(*) AS rows, CAST(ceil(count(*) / 1000000) AS BIGINT) AS files_needed
FROM d WHERE year(date) >= 2019 GROUP BY date"""


def correction_impact_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorded date, the sessions that a later delivery corrected or moved to another date.

    These are the output partitions that a rerun rewrites. First and latest delivery of an id
    come from one aggregation.
    """
    m = read_measurements(spark, tables_dir)
    content = F.struct(*[c for c in m.columns if c not in ("measurement_id", "ingest_ts", "source_file")])
    versions = m.groupBy("measurement_id").agg(
        F.min_by(content, "ingest_ts").alias("first"), F.max_by(content, "ingest_ts").alias("latest")
    ).where(~F.col("first").eqNullSafe(F.col("latest")))
    dates = versions.select(
        date_as_written("latest.startTime").alias("now"), date_as_written("first.startTime").alias("before")
    )
    moved = ~F.col("now").eqNullSafe(F.col("before"))
    touched = dates.select(F.explode(F.array(
        F.struct(F.col("now").alias("date"), F.lit(1).alias("here"), F.lit(0).alias("away")),
        F.struct(F.col("before").alias("date"), F.lit(0).alias("here"), moved.cast("int").alias("away")),
    )).alias("t")).select("t.*").where((F.year("date") >= 2019) & (F.col("here") + F.col("away") > 0))
    return touched.groupBy("date").agg(F.sum("here").alias("corrected_sessions"), F.sum("away").alias("moved_away"))


CORRECTION_IMPACT_BY_DATE_SQL = f"""WITH d AS (
  SELECT * EXCLUDE (source_file), {DATE_AS_WRITTEN} AS date FROM measurements),
v AS (SELECT measurement_id, arg_min(d, ingest_ts) AS a, arg_max(d, ingest_ts) AS b FROM d GROUP BY 1),
c AS (SELECT a.date AS was, b.date AS now FROM v WHERE (a.startTime, a.exercise_type, a.year, a.athlete_id, a.device,
  a.distance_m, a.duration_s, a.heart_rate, a.tags, a.notes) IS DISTINCT FROM (b.startTime, b.exercise_type, b.year,
  b.athlete_id, b.device, b.distance_m, b.duration_s, b.heart_rate, b.tags, b.notes)),
t AS (SELECT now AS date, 1 AS here, 0 AS away FROM c UNION ALL
  SELECT was, 0, 1 FROM c WHERE was IS DISTINCT FROM now)
SELECT date, CAST(sum(here) AS BIGINT) AS corrected_sessions, CAST(sum(away) AS BIGINT) AS moved_away
FROM t WHERE year(date) >= 2019 GROUP BY date"""
