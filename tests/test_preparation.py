"""The preparation on hand-made edge cases, and the shape of its plan."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ergflow.operators.preparation import prepare_measurements
from ergflow.sources.tables import read_measurements

# Made-up landing records covering offsets, bad dates, label variants, a repeated
# key and a reported year that disagrees with the date. The last line is cut short.
EDGE_LINES = [
    '{"measurement_id":1,"startTime":"2019-01-01T00:30:00+02:00","exercise_type":"METER_ENDURANCE"}',
    '{"measurement_id":2,"startTime":"2018-12-31T23:30:00-05:00","exercise_type":"METER"}',
    '{"measurement_id":3,"startTime":"2020-02-29","exercise_type":"A_METER_ENDURANCE_METER_ENDURANCE"}',
    '{"measurement_id":4,"startTime":"2019-02-29T08:00:00","exercise_type":"METER"}',
    '{"measurement_id":5,"startTime":"2019-1-5","exercise_type":"METER"}',
    '{"measurement_id":6,"exercise_type":"METER"}',
    '{"measurement_id":7,"startTime":"2021-06-01T10:00:00Z","exercise_type":"meter_endurance"}',
    '{"measurement_id":7,"startTime":"2021-06-01T11:00:00Z"}',
    '{"measurement_id":9,"startTime":"2021-06-02T09:00:00Z","exercise_type":"METER","year":2001}',
    '{"measurement_id":10,"startTime":"2017-06-02T09:00:00Z","exercise_type":"METER","year":2022}',
    '{"measurement_id":11,"startTime":',
]


def _edge_folder(workdir):
    with open(os.path.join(workdir, "edge.json"), "w") as fh:
        fh.write("\n".join(EDGE_LINES) + "\n")
    return workdir


def test_column_order_and_types(spark, sf001):
    df = prepare_measurements(read_measurements(spark, sf001))
    assert df.columns == [
        "measurement_id", "start_time", "exercise_type", "year", "athlete_id", "device", "distance_m",
        "duration_s", "heart_rate", "tags", "notes", "source_file", "ingest_ts", "exercise_id", "date",
        "attr0", "attr1",
    ]
    types = dict(df.dtypes)
    assert types["year"] == "int" and types["date"] == "date" and types["attr0"] == "bigint"


def test_plan_is_one_narrow_stage_without_python(spark, sf001):
    df = prepare_measurements(read_measurements(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_year_filter_counts(spark, sf001):
    m = read_measurements(spark, sf001)
    dated = m.select(F.when(F.col("startTime").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                            F.try_to_date(F.substring("startTime", 1, 10), "yyyy-MM-dd")).alias("d"))
    expected = dated.where(F.year("d") >= 2019).count()
    assert prepare_measurements(m).count() == expected


def test_row_ids_unique_under_any_partitioning(spark, sf001):
    m = read_measurements(spark, sf001)
    for n in (1, 3, 17, 64):
        ids = prepare_measurements(m.repartition(n)).select("exercise_id")
        assert ids.distinct().count() == ids.count()
        assert ids.where("exercise_id < 0").count() == 0
