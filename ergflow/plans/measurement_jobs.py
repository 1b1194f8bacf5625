"""The preparation and the partitioned dataset it writes: the job itself, its
overwrite modes, read-back with partition pruning, recovery after a failed write,
incremental refresh by arrival month, an upserted curated table and the row map.

Datasets are written under the session's ``spark.checkpoint.dir`` in a new folder
per call and left in place, since the returned frames read them lazily.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StructField, StructType

from ergflow.functions.calendar import date_as_written, recovered_date, utc_date
from ergflow.job import dataset_path, run_typed, write_prepared
from ergflow.operators.preparation import prepare_measurements
from ergflow.operators.rowwise import add_attributes_row, map_rows, output_schema, pace_per_500m_row
from ergflow.operators.sessions import latest_version
from ergflow.operators.transforms import DEFAULT_BATCH_BITS
from ergflow.plans.sql_common import DATE_AS_WRITTEN, LABEL, sql_trim
from ergflow.session import checkpoint_root, scratch_path
from ergflow.sources.keyed_table import finished_steps, merge_step, read_keyed_table
from ergflow.sources.partitioned import partition_layout, read_partitioned, write_partitioned
from ergflow.sources.progress import completed, mark_done
from ergflow.sources.tables import read_measurements


def prepare_measurements_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preparation over every measurements row, key kept."""
    return prepare_measurements(read_measurements(spark, tables_dir), keep_key=True)


PREPARE_MEASUREMENTS_SQL = f"""WITH d AS (SELECT *, {DATE_AS_WRITTEN} AS date FROM measurements)
SELECT measurement_id, startTime AS start_time, {LABEL} AS exercise_type, CAST(year(date) AS INTEGER) AS year,
  athlete_id, device, distance_m, duration_s, heart_rate, tags, notes, source_file, ingest_ts, date,
  CAST(0 AS BIGINT) AS attr0, TRUE AS attr1
FROM d WHERE year(date) >= 2019"""


def prepare_with_legacy_year_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preparation with the filter on the input's own ``year`` field."""
    return prepare_measurements(read_measurements(spark, tables_dir), keep_key=True, legacy_year_filter=True)


PREPARE_WITH_LEGACY_YEAR_FILTER_SQL = f"""WITH d AS (SELECT *, {DATE_AS_WRITTEN} AS date FROM measurements
  WHERE year >= 2019)
SELECT measurement_id, startTime AS start_time, {LABEL} AS exercise_type, CAST(year(date) AS INTEGER) AS year,
  athlete_id, device, distance_m, duration_s, heart_rate, tags, notes, source_file, ingest_ts, date,
  CAST(0 AS BIGINT) AS attr0, TRUE AS attr1
FROM d"""


def _written_schema(prepared: DataFrame) -> StructType:
    """Schema of the dataset on read-back: data columns, then ``year int`` and ``date date``."""
    data = [f for f in prepared.schema.fields if f.name not in ("year", "date")]
    return StructType(data + [StructField("year", IntegerType()), StructField("date", DateType())])


def _read_back(spark: SparkSession, path: str, prepared: DataFrame) -> DataFrame:
    return read_partitioned(spark, path, _written_schema(prepared))


def _typed_dataset(spark: SparkSession, tables_dir: str, name: str) -> tuple[DataFrame, str]:
    """Run the typed job into a new folder; returns (prepared frame, dataset path)."""
    m = read_measurements(spark, tables_dir)
    out = scratch_path(spark, name)
    target = run_typed(spark, m, out)
    return prepare_measurements(m, keep_key=False), target


def measurements_to_partitioned_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job on typed input: prepare, drop the key, overwrite the year/date dataset, read back."""
    prepared, target = _typed_dataset(spark, tables_dir, "measurements_to_partitioned_parquet")
    return _read_back(spark, target, prepared)


MEASUREMENTS_TO_PARTITIONED_PARQUET_SQL = f"""WITH d AS (SELECT *, {DATE_AS_WRITTEN} AS date FROM measurements)
SELECT startTime AS start_time, {LABEL} AS exercise_type, athlete_id, device, distance_m, duration_s,
  heart_rate, tags, notes, source_file, ingest_ts, CAST(0 AS BIGINT) AS attr0, TRUE AS attr1,
  CAST(year(date) AS INTEGER) AS year, date
FROM d WHERE year(date) >= 2019"""


def partition_layout_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and data files per ``year=/date=`` directory of the written dataset."""
    prepared, target = _typed_dataset(spark, tables_dir, "partition_layout_summary")
    return partition_layout(_read_back(spark, target, prepared)).select("year", "date", "rows", "files")


PARTITION_LAYOUT_SUMMARY_SQL = f"""WITH d AS (SELECT {DATE_AS_WRITTEN} AS date FROM measurements)
SELECT CAST(year(date) AS INTEGER) AS year, date, count(*) AS rows, CAST(1 AS BIGINT) AS files
FROM d WHERE year(date) >= 2019 GROUP BY date"""


def static_overwrite_replaces_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full write, then a static overwrite with 2020 rows only: only 2020 dates remain."""
    prepared, target = _typed_dataset(spark, tables_dir, "static_overwrite")
    write_prepared(prepared.where(F.col("year") == 2020), target.rsplit("/", 1)[0], overwrite="static")
    back = _read_back(spark, target, prepared)
    return back.groupBy("year", "date").agg(F.count(F.lit(1)).alias("rows"))


STATIC_OVERWRITE_REPLACES_ALL_SQL = f"""WITH d AS (SELECT {DATE_AS_WRITTEN} AS date FROM measurements)
SELECT CAST(year(date) AS INTEGER) AS year, date, count(*) AS rows FROM d WHERE year(date) = 2020 GROUP BY date"""


def dynamic_overwrite_replaces_touched_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full write, then a dynamic overwrite with 2020 METER rows: only their dates change."""
    prepared, target = _typed_dataset(spark, tables_dir, "dynamic_overwrite")
    second = prepared.where((F.col("year") == 2020) & (F.col("exercise_type") == "METER"))
    write_prepared(second, target.rsplit("/", 1)[0], overwrite="dynamic")
    back = _read_back(spark, target, prepared)
    return back.groupBy("year", "date").agg(F.count(F.lit(1)).alias("rows"))


DYNAMIC_OVERWRITE_REPLACES_TOUCHED_DATES_SQL = f"""WITH d AS (SELECT {DATE_AS_WRITTEN} AS date,
  {LABEL} AS label FROM measurements),
p AS (SELECT * FROM d WHERE year(date) >= 2019),
touched AS (SELECT DISTINCT date FROM p WHERE year(date) = 2020 AND label = 'METER')
SELECT CAST(year(date) AS INTEGER) AS year, date, count(*) AS rows FROM p
WHERE date NOT IN (SELECT date FROM touched) OR label = 'METER' GROUP BY date"""


def read_back_date_range(
    spark: SparkSession, tables_dir: str, first: str = "2020-03-01", last: str = "2020-03-31"
) -> DataFrame:
    """Stored rows per date and label for one month, reading only that month's partitions.

    The predicate is on the partition columns, so the scan lists and opens only the
    matching ``year=/date=`` directories (``PartitionFilters`` in the plan).
    """
    prepared, target = _typed_dataset(spark, tables_dir, "read_back_date_range")
    lo, hi = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    back = _read_back(spark, target, prepared).where(
        F.col("year").between(lo.year, hi.year) & F.col("date").between(F.lit(lo), F.lit(hi))
    )
    return back.groupBy("date", "exercise_type").agg(F.count(F.lit(1)).alias("rows"))


READ_BACK_DATE_RANGE_SQL = f"""WITH d AS (SELECT {DATE_AS_WRITTEN} AS date, {LABEL} AS exercise_type FROM measurements)
SELECT date, exercise_type, count(*) AS rows FROM d
WHERE date BETWEEN DATE '2020-03-01' AND DATE '2020-03-31' GROUP BY 1, 2"""


def _stop_mid_write(stop_from: dt.date):
    """A write-stage step that fails the tasks holding dates from ``stop_from`` on,
    after the other tasks have written their files. ``rand()`` keeps the check in
    the writing stage: Catalyst does not move non-deterministic filters."""

    def hook(df: DataFrame) -> DataFrame:
        fail = (F.col("date") >= F.lit(stop_from)) & (F.rand() >= 0)
        return df.where(F.when(fail, F.raise_error(F.lit("write stopped"))).otherwise(F.lit(True)))

    return hook


def rerun_after_interrupted_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the partitioned job during its write, rerun it, and read back the result.

    The first attempt fails inside its writing stage; Spark's commit protocol keeps
    task output in a hidden staging folder until job commit, so nothing of it is
    visible. The rerun with the same arguments then leaves exactly one clean run.
    """
    m = read_measurements(spark, tables_dir)
    out = scratch_path(spark, "rerun_after_interrupted_write")
    prepared = prepare_measurements(m, keep_key=False)
    middle = prepared.agg(F.percentile_approx(F.unix_date("date"), 0.5)).first()[0]
    if middle is None:  # no rows: nothing to interrupt
        return _read_back(spark, run_typed(spark, m, out), prepared)
    stop_from = dt.date(1970, 1, 1) + dt.timedelta(days=middle)
    try:
        write_partitioned(prepared, dataset_path(out), before_write=_stop_mid_write(stop_from))
        raise RuntimeError("the interrupted attempt was expected to fail")
    except Exception as exc:  # the stopped attempt must fail; anything else is re-raised
        if "write stopped" not in str(exc):
            raise
    target = run_typed(spark, m, out)
    return _read_back(spark, target, prepared)


def _utc_month(ts: str = "ingest_ts"):
    """Calendar month of a timestamp in UTC, as ``yyyy-MM`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def _month_end_exclusive(month: str) -> dt.datetime:
    y, mo = (int(x) for x in month.split("-"))
    y, mo = (y + 1, 1) if mo == 12 else (y, mo + 1)
    return dt.datetime(y, mo, 1, tzinfo=dt.timezone.utc)


def _arrived_in(month: str):
    """Rows of an arrival month, as a range that Parquet statistics can use to skip row groups."""
    start = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
    return (F.col("ingest_ts") >= F.lit(start)) & (F.col("ingest_ts") < F.lit(_month_end_exclusive(month)))


def _new_arrivals(measurements: DataFrame, steps: set[str]) -> list[tuple[str, str, DataFrame]]:
    """``(step, month, rows)`` per arrival month with rows later than all ``steps`` so far, in order.

    A step is named for the latest arrival it holds, so a load in the middle of a month is followed by one of the
    month's other rows. The calendar bounds the number of months.
    """
    if steps:
        measurements = measurements.where(F.col("ingest_ts") > F.timestamp_micros(F.lit(int(max(steps)))))
    last = F.max(F.unix_micros("ingest_ts")).alias("last")
    months = measurements.groupBy(_utc_month().alias("month")).agg(last).orderBy("month").collect()
    return [(f"{row['last']:020d}", row["month"], measurements.where(_arrived_in(row["month"]))) for row in months]


def refresh_by_arrival_month(spark: SparkSession, measurements: DataFrame, output_path: str) -> str:
    """Load measurements month by month of arrival, rewriting only touched date partitions.

    For each arrival month, in order, the month's new rows are prepared and join those already stored under
    the same dates, which they replace by dynamic partition overwrite; every other date keeps its files and is not
    read. Dates with very many rows get several files. A marker before and after each month shows a restarted run
    whether one was stopped while it was put in place: its dates are then prepared again from all ``measurements`` that
    had arrived, so these must still hold the earlier rows. Later runs load what arrived since. Row ids
    carry the number of the load, so they stay unique for about a thousand loads.
    """
    checkpoint_root(spark)
    root, target = output_path.rstrip("/"), dataset_path(output_path)
    done = completed(spark, f"{root}/_progress")
    stopped = bool(completed(spark, f"{root}/_begun") - done)
    for step, _, arrived in _new_arrivals(measurements, done):
        rows = prepare_measurements(arrived, keep_key=False, id_batch=len(done))
        dates = [r.date for r in rows.select("date").distinct().collect()]
        if stopped:
            so_far = measurements.where(F.col("ingest_ts") <= F.timestamp_micros(F.lit(int(step))))
            rows = prepare_measurements(so_far, keep_key=False, id_batch=len(done)).where(F.col("date").isin(dates))
        elif done:
            rows = rows.unionByName(_read_back(spark, target, rows).where(F.col("date").isin(dates)))
        if dates or not done:
            mark_done(spark, f"{root}/_begun", step)
            write_prepared(rows, output_path, overwrite="dynamic", rebalance=True)
        mark_done(spark, f"{root}/_progress", step)
        done.add(step)
        stopped = False
    return target


def incremental_date_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month refresh of the partitioned dataset; ends equal to a full load."""
    m = read_measurements(spark, tables_dir)
    out = scratch_path(spark, "incremental_date_refresh")
    target = refresh_by_arrival_month(spark, m, out)
    return _read_back(spark, target, prepare_measurements(m, keep_key=False))


# Row ids of recovered rows carry this batch number, which tells them from all others in a dataset.
RECOVERY_BATCH = 1023


def _is_recovered(row_id: str = "exercise_id"):
    return F.shiftright(row_id, 63 - DEFAULT_BATCH_BITS) == RECOVERY_BATCH


def recover_start_times(spark: SparkSession, measurements: DataFrame, output_path: str) -> str:
    """Add the rows that the preparation rejected, but whose start time is a date in another spelling.

    ``output_path`` holds the prepared dataset of ``measurements``, key kept. Only the dates that gain
    rows are rewritten: their rows are first written aside together with the recovered ones, then
    put in place. A marker after either step lets a restarted run go on from there; a run after the
    last marker adds nothing. Rows that still have no date go to ``_quarantine`` in the same folder.
    """
    root, target = output_path.rstrip("/"), dataset_path(output_path)
    steps, aside = completed(spark, f"{root}/_recovery"), f"{root}/_recovered_dates"
    rejected = measurements.where(date_as_written("startTime").isNull()).withColumn("_date", recovered_date("startTime"))
    respelled = rejected.where(F.col("_date").isNotNull()).withColumnsRenamed({"startTime": "_written"})
    rows = (
        prepare_measurements(respelled.withColumn("startTime", F.col("_date").cast("string")), id_batch=RECOVERY_BATCH)
        .withColumn("start_time", F.col("_written"))
        .drop("_written", "_date")
    )
    if "joined" not in steps:
        rejected.where(F.col("_date").isNull()).drop("_date").write.mode("overwrite").parquet(f"{root}/_quarantine")
        dates = rows.select("date").distinct()
        stored = _read_back(spark, target, rows).where(~_is_recovered()).join(dates, "date", "left_semi")
        rows.unionByName(stored).write.mode("overwrite").parquet(aside)
        mark_done(spark, f"{root}/_recovery", "joined")
    if "placed" not in steps:
        write_prepared(spark.read.schema(rows.schema).parquet(aside), output_path, overwrite="dynamic")
        mark_done(spark, f"{root}/_recovery", "placed")
    return target


def recover_rejected_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that reading other date spellings adds to the prepared dataset."""
    m = read_measurements(spark, tables_dir)
    out = scratch_path(spark, "recover_rejected_measurements")
    run_typed(spark, m, out, keep_key=True)
    prepared = prepare_measurements(m)
    return _read_back(spark, recover_start_times(spark, m, out), prepared).where(_is_recovered()).select(prepared.columns)


RECOVER_REJECTED_MEASUREMENTS_SQL = f"""WITH r AS (
  SELECT *, {sql_trim('startTime')} AS t FROM measurements WHERE ({DATE_AS_WRITTEN}) IS NULL),
p AS (SELECT *, regexp_extract(t, '^([0-9]{{4}})(-[0-9]{{1,2}}-|/[0-9]{{1,2}}/)([0-9]{{1,2}})([T ]|$)', ['y', 'm', 'd', 'e']) AS g FROM r),
d AS (SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{{13}}') THEN CAST(make_timestamp(CAST(t AS BIGINT) * 1000) AS DATE)
  WHEN g.y <> '' THEN TRY_CAST(g.y || replace(g.m, '/', '-') || g.d AS DATE) END AS date FROM p)
SELECT measurement_id, startTime AS start_time, {LABEL} AS exercise_type, CAST(year(date) AS INTEGER) AS year,
  athlete_id, device, distance_m, duration_s, heart_rate, tags, notes, source_file, ingest_ts, date,
  CAST(0 AS BIGINT) AS attr0, TRUE AS attr1
FROM d WHERE year(date) >= 2019"""


def upsert_by_arrival_month(spark: SparkSession, measurements: DataFrame, root: str, key: str = "measurement_id") -> None:
    """Merge arrival months, in order, into a curated table keyed by ``key``.

    Each month's latest row per key replaces the current row when it arrived later. Only the months in which the
    replaced keys came first are rewritten. A restarted run continues after the
    last month merged, so none is applied twice. Later runs merge what arrived since.
    """
    checkpoint_root(spark)
    for step, month, arrived in _new_arrivals(measurements, finished_steps(spark, root)):
        merge_step(latest_version(arrived, key), root, key, "ingest_ts", step, period=int(month.replace("-", "")))


def upsert_latest_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated one-row-per-id table after merging every arrival month."""
    m = read_measurements(spark, tables_dir)
    root = scratch_path(spark, "upsert_latest_measurements")
    upsert_by_arrival_month(spark, m, root)
    return read_keyed_table(spark, root, m.schema)


def row_map_attribute_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project's row function over every row through the Arrow row map, key withheld."""
    m = read_measurements(spark, tables_dir)
    added = [StructField("attr0", LongType()), StructField("attr1", BooleanType())]
    schema = output_schema(m, added, key="measurement_id", keep_key=False)
    return map_rows(m, add_attributes_row, schema, key="measurement_id", keep_key=False)


def row_map_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user row function computing pace per 500 m, key kept. Only the four needed
    columns are sent to Python."""
    m = read_measurements(spark, tables_dir).select("measurement_id", "ingest_ts", "distance_m", "duration_s")
    schema = "measurement_id bigint, ingest_ts timestamp, pace_500m_s double"
    return map_rows(m, pace_per_500m_row, schema, key="measurement_id", keep_key=True)


ROW_MAP_PACE_SQL = """SELECT measurement_id, ingest_ts,
  CASE WHEN distance_m > 0 AND duration_s > 0 THEN duration_s * 500 / distance_m END AS pace_500m_s
FROM measurements"""
