"""The Arrow row map keeps every value and type exact."""

import datetime as dt

from pyspark.sql.types import BooleanType, LongType, StructField

import pytest
from pyspark.sql import functions as F

from ergflow.operators.rowwise import add_attributes_row, map_rows, output_schema, pace_per_500m_row
from ergflow.operators.transforms import add_attributes

SCHEMA = ("measurement_id bigint, big bigint, score double, label string, day date, tags array<string>, "
          "device struct<id:bigint,model:string>, hr array<int>, attr0 bigint")
BIG = 2**53 + 1


def _rows(n):
    base = [
        (1, BIG, 1.5, "a", dt.date(2020, 1, 1), ["x", None], (BIG, "m"), [1, None, 3], 99),
        (2, None, None, None, None, None, None, None, None),
        (3, -BIG, float("inf"), "é😀", dt.date(1999, 12, 31), [], (None, None), [], 5),
    ]
    return [base[i % 3][:1] + (i,) + base[i % 3][2:] if i >= 3 else base[i] for i in range(n)]


def _added():
    return [StructField("attr0", LongType()), StructField("attr1", BooleanType())]


def test_exact_values_and_types(spark):
    df = spark.createDataFrame(_rows(3), SCHEMA).repartition(1)
    out = map_rows(df, add_attributes_row, output_schema(df, _added(), "measurement_id"))
    assert "measurement_id" not in out.columns
    got = sorted(out.collect(), key=lambda r: repr(r.big))
    expect = sorted(add_attributes(df).drop("measurement_id").collect(), key=lambda r: repr(r.big))
    assert [r.asDict(recursive=True) for r in got] == [r.asDict(recursive=True) for r in expect]
    assert any(r.big == BIG for r in got) and any(r.big is None for r in got)
    assert all(r.attr0 == 0 and r.attr1 is True for r in got)


def test_row_counts_around_batch_sizes(spark):
    for n in (0, 1, 1000, 1001):
        df = spark.createDataFrame(_rows(n), SCHEMA)
        out = map_rows(df, add_attributes_row, output_schema(df, _added(), "measurement_id"))
        assert out.count() == n


def test_key_kept_and_user_function(spark):
    df = spark.createDataFrame(
        [(1, 2000.0, 400.0), (2, None, 10.0), (3, 0.0, 10.0), (4, 500.0, -1.0)],
        "measurement_id bigint, distance_m double, duration_s double",
    )
    out = map_rows(df, pace_per_500m_row, "measurement_id bigint, pace_500m_s double", keep_key=True)
    assert dict(out.collect()) == {1: 100.0, 2: None, 3: None, 4: None}


def test_native_equals_row_function(spark, sf001):
    from ergflow.sources.tables import read_measurements

    m = read_measurements(spark, sf001)
    mapped = map_rows(m, add_attributes_row, output_schema(m, _added(), "measurement_id"))
    native = add_attributes(m).drop("measurement_id")
    cols = mapped.columns
    assert mapped.select(*cols).exceptAll(native.select(*cols)).count() == 0
    assert native.select(*cols).exceptAll(mapped.select(*cols)).count() == 0


def test_map_without_schema_is_refused(spark):
    with pytest.raises(TypeError):
        map_rows(spark.createDataFrame(_rows(3), SCHEMA), add_attributes_row)


def test_field_of_late_rows_is_kept(spark):
    def late_note(row):
        return {"n": row["n"], **({"note": "late"} if row["n"] >= 2000 else {})}

    df = spark.range(5000).select(F.col("id").alias("measurement_id"), F.col("id").alias("n"))
    assert map_rows(df, late_note, "n bigint, note string").where("note = 'late'").count() == 3000


def test_pace_with_key(spark):
    schema = "measurement_id bigint, distance_m double, duration_s double"
    df = spark.createDataFrame([(1, 2000.0, 400.0), (2, None, 10.0)], schema)
    out = map_rows(df, pace_per_500m_row, f"{schema}, pace_500m_s double", keep_key=True)
    assert {r.measurement_id: r.pace_500m_s for r in out.collect()} == {1: 100.0, 2: None}
