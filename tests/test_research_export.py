"""The research export: what it holds, what it hides, and that codes depend on the secret."""

import os
from collections import Counter

import duckdb
import pytest

from ergflow.plans.research_export import PSEUDONYMISED_RESEARCH_EXPORT_SQL, athlete_codes, pseudonymised_research_export


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_export_holds_the_expected_rows_under_codes(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW measurements AS SELECT * FROM '{tables}/measurements.parquet'")
    want = con.execute(PSEUDONYMISED_RESEARCH_EXPORT_SQL).fetchall()
    out = pseudonymised_research_export(spark, tables, secret="made up for this test")
    assert out.columns == ["athlete_code", "month", "label", "distance_m", "duration_s", "heart_rate"]
    got = [tuple(r) for r in out.collect()]
    codes = {r.athlete_id: r.athlete_code for r in
             athlete_codes(spark.read.parquet(f"{tables}/measurements.parquet"), "made up for this test").collect()}
    assert Counter(map(repr, got)) == Counter(repr((codes[r[0]], *r[1:])) for r in want)


def test_codes_differ_between_athletes_and_secrets(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (None,)], "athlete_id bigint")
    one, again, other = ({r.athlete_id: r.athlete_code for r in athlete_codes(rows, s).collect()} for s in ("a", "a", "b"))
    assert one == again and len(set(one.values())) == 3 and None not in one.values()
    assert not set(one.values()) & set(other.values())
