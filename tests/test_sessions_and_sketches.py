"""Bursts across day boundaries, streaks, approximate reports and sampling."""

import datetime as dt
import math
import os
import random

import duckdb
import pytest

from ergflow.operators.sessions import bursts, longest_streaks
from ergflow.plans import raw_audits
from ergflow.plans.sql_common import CLEAN_SESSIONS_CTE, DATE_AS_WRITTEN

UTC = dt.timezone.utc


def _brute_bursts(rows, gap):
    out = {}
    for a in {r[0] for r in rows}:
        ts = sorted(r[1] for r in rows if r[0] == a)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out[(a, start)] = (prev, n)
                start, n = t, 0
            n += 1
            prev = t
        out[(a, start)] = (prev, n)
    return out


def test_bursts_span_midnight_and_equal_instants(spark):
    # Made-up session starts: chains across midnight, equal instants, exact 2-hour gaps.
    rng = random.Random(3)
    base = dt.datetime(2020, 3, 24, 20, 0, tzinfo=UTC)
    rows = []
    for athlete in range(4):
        t = base
        for _ in range(60):
            t = t + dt.timedelta(minutes=rng.choice([0, 30, 90, 120, 121, 600]))
            rows.append((athlete, t))
    df = spark.createDataFrame(rows, "athlete_id long, instant timestamp")
    got = {(r.athlete_id, r.burst_start.replace(tzinfo=UTC) if r.burst_start.tzinfo is None else r.burst_start):
           (r.burst_end, r.sessions) for r in bursts(df, 7200).collect()}
    got = {(k[0], k[1].astimezone(UTC)): (v[0].astimezone(UTC) if v[0].tzinfo else v[0].replace(tzinfo=UTC), v[1])
           for k, v in got.items()}
    assert got == _brute_bursts(rows, 7200)


def test_streaks(spark):
    days = [(1, dt.date(2020, 1, d)) for d in (1, 2, 3, 5, 6, 7, 9)] + [(2, dt.date(2020, 2, 1))]
    out = {r.athlete_id: (r.active_days, r.longest_streak_days, r.streak_start)
           for r in longest_streaks(spark.createDataFrame(days, "athlete_id long, date date")).collect()}
    assert out == {1: (7, 3, dt.date(2020, 1, 1)), 2: (1, 1, dt.date(2020, 2, 1))}


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _duck(tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW measurements AS SELECT * FROM '{tables}/measurements.parquet'")
    return con


def test_approx_distinct_within_five_percent(spark, tables):
    exact = dict(_duck(tables).execute(f"""SELECT d, count(DISTINCT athlete_id) FROM (
        SELECT {DATE_AS_WRITTEN} AS d, athlete_id FROM measurements) WHERE year(d) >= 2019 GROUP BY d""").fetchall())
    got = {r.date: r.approx_athletes for r in raw_audits.approx_daily_distinct_athletes(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_error(spark, tables):
    values = {}
    for label, v in _duck(tables).execute(
            f"WITH {CLEAN_SESSIONS_CTE} SELECT label, duration_s FROM clean WHERE duration_s > 0").fetchall():
        values.setdefault(label, []).append(v)
    for r in raw_audits.approx_duration_quantiles(spark, tables).collect():
        vs = values[r.label]
        assert r.sessions == len(vs)
        ordered = sorted(vs)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in vs
            # With tied values a rank error of 0.01 can be out of reach; the exact
            # nearest-rank value bounds what any answer can achieve.
            exact = ordered[max(0, math.ceil(q * len(vs)) - 1)]
            best = abs(sum(v <= exact for v in vs) / len(vs) - q)
            assert abs(sum(v <= est for v in vs) / len(vs) - q) <= max(0.01, best) + 1e-9


def test_frequent_athletes(spark, tables):
    counts = dict(_duck(tables).execute("SELECT athlete_id, count(*) FROM measurements GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.athlete_id: r.est_rows for r in raw_audits.approx_frequent_athletes(spark, tables).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[a] >= 0.005 * n and abs(c - counts[a]) <= 0.005 * n for a, c in got.items())


def test_bernoulli_sample(spark, tables):
    m = spark.read.parquet(os.path.join(tables, "measurements.parquet"))
    n = m.count()
    a = raw_audits.bernoulli_sample_measurements(spark, tables, seed=5)
    k = a.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.01 * 0.99 * n) + 1
    assert a.exceptAll(m).count() == 0
    assert a.exceptAll(raw_audits.bernoulli_sample_measurements(spark, tables, seed=5)).count() == 0

