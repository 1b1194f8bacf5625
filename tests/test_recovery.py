"""Recovery of rejected start times: the spellings read, and stops and reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ergflow.functions.calendar import recovered_date
from ergflow.job import run_typed
from ergflow.plans import measurement_jobs
from ergflow.sources.tables import read_measurements

# Start times made up for the test, with the date each one names.
SPELLINGS = {
    "2019-3-7T10:00:00": dt.date(2019, 3, 7), "2020/02/29 08:00:00": dt.date(2020, 2, 29), " 2021-01-05": dt.date(2021, 1, 5),
    " 2021/1/5 ": dt.date(2021, 1, 5), "1583107200000": dt.date(2020, 3, 2), "-1583107200000": None,
    "2021/02/29": None, "2021-1/5": None, "2021-1-5x": None, "2021-1-123": None, "158310720000": None,
    "15831072000000": None, "N/A": None, "": None, None: None, "٢021-01-05": None,
}


def test_recovered_date(spark):
    rows = spark.createDataFrame([(t,) for t in SPELLINGS], "t string")
    assert {r.t: r.d for r in rows.select("t", recovered_date("t").alias("d")).collect()} == SPELLINGS


def test_stop_and_rerun_add_no_row_twice(spark, data_root, workdir, monkeypatch):
    m = read_measurements(spark, os.path.join(data_root, "odd"))
    target = run_typed(spark, m, workdir, keep_key=True)
    before = spark.read.parquet(target).count()
    place = measurement_jobs.write_prepared

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(measurement_jobs, "write_prepared", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        measurement_jobs.recover_start_times(spark, m, workdir)
    monkeypatch.setattr(measurement_jobs, "write_prepared", place)
    added = m.where("try_to_date(substr(startTime, 1, 10), 'yyyy-MM-dd') IS NULL").where(F.year(recovered_date("startTime")) >= 2019)
    for _ in range(2):
        measurement_jobs.recover_start_times(spark, m, workdir)
        stored = spark.read.parquet(target)
        assert stored.count() == before + added.count() > before
        assert stored.select("exercise_id").distinct().count() == stored.count()
