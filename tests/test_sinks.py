"""Partitioned writes: layout, overwrite modes, pruning and recovery from a failed write."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ergflow.job import run_typed
from ergflow.operators.preparation import prepare_measurements
from ergflow.operators.sessions import latest_version
from ergflow.plans import measurement_jobs
from ergflow.plans.measurement_jobs import _stop_mid_write
from ergflow.sources import keyed_table
from ergflow.sources.keyed_table import merge_step, read_keyed_table
from ergflow.sources.partitioned import partition_layout, read_partitioned, write_partitioned
from ergflow.sources.tables import read_measurements


@pytest.fixture()
def prepared(spark, data_root):
    return prepare_measurements(read_measurements(spark, os.path.join(data_root, "sf0.001")), keep_key=False)


def test_one_file_per_date_directory(spark, prepared, workdir):
    write_partitioned(prepared, workdir)
    layout = partition_layout(spark.read.parquet(workdir)).collect()
    assert layout and all(r.files == 1 for r in layout)
    assert sum(r.rows for r in layout) == prepared.count()
    years = {d for d in os.listdir(workdir) if d.startswith("year=")}
    assert years and all(int(d.split("=")[1]) >= 2019 for d in years)


def test_static_overwrite_replaces_everything(spark, prepared, workdir):
    write_partitioned(prepared, workdir)
    write_partitioned(prepared.where("year = 2020"), workdir, overwrite="static")
    assert {r.year for r in spark.read.parquet(workdir).select("year").distinct().collect()} == {2020}


def test_dynamic_overwrite_keeps_untouched_dates(spark, prepared, workdir):
    write_partitioned(prepared, workdir)
    before = {(r.date, r.n) for r in spark.read.parquet(workdir).groupBy("date").agg(F.count("*").alias("n")).collect()}
    second = prepared.where("year = 2020 AND exercise_type = 'METER'")
    touched = {r.date for r in second.select("date").distinct().collect()}
    write_partitioned(second, workdir, overwrite="dynamic")
    after = {(r.date, r.n) for r in spark.read.parquet(workdir).groupBy("date").agg(F.count("*").alias("n")).collect()}
    assert {x for x in after if x[0] not in touched} == {x for x in before if x[0] not in touched}
    assert {d for d, _ in after} == {d for d, _ in before}


def test_read_back_prunes_partitions(spark, prepared, workdir):
    write_partitioned(prepared, workdir)
    df = read_partitioned(spark, workdir).where((F.col("year") == 2020) & (F.col("date") < F.lit("2020-04-01")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "isnotnull(year" in plan


def test_failed_write_leaves_nothing_then_rerun_is_clean(spark, data_root, workdir):
    import datetime as dt

    m = read_measurements(spark, os.path.join(data_root, "sf0.001"))
    prepared = prepare_measurements(m, keep_key=False)
    target = os.path.join(workdir, "measurements_data")
    with pytest.raises(Exception, match="write stopped"):
        write_partitioned(prepared, target, before_write=_stop_mid_write(dt.date(2020, 7, 1)))
    run_typed(spark, m, workdir)
    back = spark.read.parquet(target)
    assert back.count() == prepared.count()
    cols = [c for c in back.columns if c != "exercise_id"]
    assert back.select(*cols).exceptAll(prepared.select(*cols)).count() == 0


def test_job_plan_has_one_exchange(spark, prepared):
    from ergflow.sources.partitioned import cluster_by_keys

    plan = cluster_by_keys(prepared)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_rebalance_layout_keeps_every_row(spark, prepared, workdir):
    write_partitioned(prepared, workdir, rebalance=True)
    back = spark.read.parquet(workdir)
    cols = [c for c in prepared.columns if c != "exercise_id"]
    assert back.count() == prepared.count()
    assert back.select(*cols).exceptAll(prepared.select(*cols)).count() == 0


def test_merge_replaces_only_newer_rows(spark, workdir):
    current = spark.createDataFrame([(1, 10, "a"), (2, 10, "b"), (3, 10, "c")], "k long, t long, v string")
    incoming = spark.createDataFrame([(1, 20, "new"), (2, 5, "older"), (4, 1, "d")], "k long, t long, v string")
    assert read_keyed_table(spark, workdir, current.schema).count() == 0
    merge_step(current, workdir, "k", "t", 0)
    merge_step(incoming, workdir, "k", "t", 1)
    got = {r.k: r.v for r in read_keyed_table(spark, workdir, current.schema).collect()}
    assert got == {1: "new", 2: "b", 3: "c", 4: "d"}


def test_merge_rewrites_only_touched_buckets(spark, workdir):
    merge_step(spark.range(1000).selectExpr("id AS k", "1 AS t"), workdir, "k", "t", 0)
    files = {name: set(os.listdir(f"{workdir}/rows/{name}")) for name in os.listdir(f"{workdir}/rows") if "=" in name}
    merge_step(spark.range(1).selectExpr("id AS k", "2 AS t"), workdir, "k", "t", 1)
    changed = [name for name, old in files.items() if set(os.listdir(f"{workdir}/rows/{name}")) != old]
    assert len(files) == 16 and len(changed) == 1
    assert read_keyed_table(spark, workdir, "k long, t int").count() == 1000


def _four_months(spark, data_root):
    m = read_measurements(spark, os.path.join(data_root, "sf0.001"))
    return m.where("ingest_ts >= '2020-03-01' AND ingest_ts < '2020-07-01'")


def _stop_call(monkeypatch, name, number):
    """Let the given call of a step of the monthly loads fail once, after its work is done."""
    real, calls = getattr(measurement_jobs, name), []

    def stopped(*args, **kwargs):
        calls.append(name)
        real(*args, **kwargs)
        if len(calls) == number:
            raise RuntimeError("stopped")

    monkeypatch.setattr(measurement_jobs, name, stopped)


@pytest.mark.parametrize(("step", "number"), [("write_prepared", 2), ("mark_done", 3)])
def test_refresh_resumes_after_a_stop(spark, data_root, workdir, monkeypatch, step, number):
    m = _four_months(spark, data_root)
    _stop_call(monkeypatch, step, number)
    with pytest.raises(RuntimeError, match="stopped"):
        measurement_jobs.refresh_by_arrival_month(spark, m, workdir)
    got = spark.read.parquet(measurement_jobs.refresh_by_arrival_month(spark, m, workdir))
    want = prepare_measurements(m, keep_key=False)
    cols = [c for c in want.columns if c != "exercise_id"]
    assert got.count() == want.count() == got.select("exercise_id").distinct().count() > 0
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_upsert_resumes_after_a_stop(spark, data_root, workdir, monkeypatch):
    m = _four_months(spark, data_root)
    _stop_call(monkeypatch, "merge_step", 2)
    with pytest.raises(RuntimeError, match="stopped"):
        measurement_jobs.upsert_by_arrival_month(spark, m, workdir)
    measurement_jobs.upsert_by_arrival_month(spark, m, workdir)
    got, want = read_keyed_table(spark, workdir, m.schema), latest_version(m)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_a_later_load_adds_the_rest_of_a_month(spark, data_root, workdir):
    m = _four_months(spark, data_root)
    part = m.where("ingest_ts < '2020-05-11'")
    for load in (part, m):
        target = measurement_jobs.refresh_by_arrival_month(spark, load, f"{workdir}/dates")
        measurement_jobs.upsert_by_arrival_month(spark, load, f"{workdir}/keys")
        want = prepare_measurements(load, keep_key=False)
        got = spark.read.parquet(target)
        assert got.count() == want.count() == got.select("exercise_id").distinct().count() > 0
        assert want.drop("exercise_id").exceptAll(got.select(want.columns).drop("exercise_id")).isEmpty()
        rows = read_keyed_table(spark, f"{workdir}/keys", m.schema)
        assert rows.count() == latest_version(load).count() and latest_version(load).exceptAll(rows).isEmpty()


def test_merge_finishes_a_replacement_that_was_stopped(spark, workdir, monkeypatch):
    merge_step(spark.range(100).selectExpr("id AS k", "1 AS t"), workdir, "k", "t", 0)

    def stop(rows, path, *args, **options):
        shutil.rmtree(f"{path}/key_bucket=3")  # removed, and the new files not yet there
        raise KeyboardInterrupt

    monkeypatch.setattr(keyed_table, "write_partitioned", stop)
    later = spark.range(50, 150).selectExpr("id AS k", "2 AS t")
    with pytest.raises(KeyboardInterrupt):
        merge_step(later, workdir, "k", "t", 1)
    monkeypatch.undo()
    merge_step(later, workdir, "k", "t", 1)
    got = {r.k: r.t for r in read_keyed_table(spark, workdir, "k long, t int").collect()}
    assert got == {k: 1 if k < 50 else 2 for k in range(150)}


def test_monthly_merges_keep_the_files_of_other_months(spark, workdir):
    def arrivals(month, keys):
        return spark.createDataFrame([(k, month) for k in keys], "measurement_id long, day string").selectExpr(
            "measurement_id", "CAST(day AS timestamp) AS ingest_ts")

    def files():
        return {os.path.join(top, f) for top, _, names in os.walk(f"{workdir}/rows") for f in names if f.endswith(".parquet")}

    rows = arrivals("2020-01-05", range(50)).union(arrivals("2020-02-05", range(50, 100)))
    measurement_jobs.upsert_by_arrival_month(spark, rows, workdir)
    before = files()
    rows = rows.union(arrivals("2020-03-05", [60, *range(100, 150)]))  # one correction, of a key that came in February
    measurement_jobs.upsert_by_arrival_month(spark, rows, workdir)
    assert {f.split("/")[-2] for f in before & files()} == {"key_bucket=202001"}
    got = {r.measurement_id: r.ingest_ts.month for r in read_keyed_table(spark, workdir, rows.schema).collect()}
    assert got == {k: 3 if k == 60 else k // 50 + 1 for k in range(150)}
    assert spark.read.parquet(f"{workdir}/_merged").count() == 100  # only what the last merge wrote


def test_monthly_loads_write_their_rows_once_and_mend_a_stopped_replacement(spark, data_root, workdir, monkeypatch):
    m, write, calls = _four_months(spark, data_root), measurement_jobs.write_prepared, []

    def stop(rows, path, **options):
        calls.append(path)
        if len(calls) == 3:
            touched = {str(r.date) for r in rows.select("date").distinct().collect()}
            stored = [d for d in os.listdir(f"{path}/measurements_data/year=2020") if d.removeprefix("date=") in touched]
            shutil.rmtree(f"{path}/measurements_data/year=2020/{stored[0]}")  # removed, and the new files not yet there
            raise KeyboardInterrupt
        write(rows, path, **options)

    monkeypatch.setattr(measurement_jobs, "write_prepared", stop)
    with pytest.raises(KeyboardInterrupt):
        measurement_jobs.refresh_by_arrival_month(spark, m, workdir)
    monkeypatch.undo()
    got = spark.read.parquet(measurement_jobs.refresh_by_arrival_month(spark, m, workdir))
    want = prepare_measurements(m, keep_key=False)
    assert got.count() == want.count() == got.select("exercise_id").distinct().count() > 0
    assert want.drop("exercise_id").exceptAll(got.select(want.columns).drop("exercise_id")).isEmpty()
    folders = {os.path.relpath(top, workdir).split("/")[0] for top, _, names in os.walk(workdir) if any(f.endswith(".parquet") for f in names)}
    assert folders == {"measurements_data"}
