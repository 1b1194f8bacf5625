import datetime as dt
import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from ergflow.operators.active_athletes import add_to_summaries, athletes_in_periods
from ergflow.operators.form_breaks import best_cuts, form_breaks
from ergflow.plans import machine_history

DAY = dt.date(2020, 1, 1)


def expected_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW measurements AS SELECT * FROM '{folder}/measurements.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_firmware_matches_sql(spark, data_root, table):
    found = machine_history.session_firmware_in_force(spark, f"{data_root}/{table}").collect()
    expected = expected_rows(f"{data_root}/{table}", machine_history.SESSION_FIRMWARE_IN_FORCE_SQL)
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert any(r.firmware and r.known_on < r.date for r in found)


def exact_counts(rows, days):
    return {
        day: tuple(len({a for d, a in rows if 0 <= (day - d).days < n}) for n in days) for day in {d for d, _ in rows}
    }


def test_periods_are_counted_from_the_summaries(spark, workdir):
    rng = random.Random(4)
    days = [1, 7, 28, 365]
    # Athletes come and go, and some days have no rows.
    rows = [(DAY + dt.timedelta(days=d), rng.randrange(d, d + 400)) for d in range(0, 500) if d % 9 and not 100 < d < 150 for _ in range(rng.randint(1, 12))]
    late = [(DAY + dt.timedelta(days=3), 10_000 + k) for k in range(50)]
    table = lambda part: spark.createDataFrame(part, "date date, athlete_id bigint")
    path = f"{workdir}/summaries"
    add_to_summaries(spark, table(rows), path)
    before = {r.date: r.athletes for r in spark.read.parquet(path).collect()}
    for _ in range(2):  # a repeated step changes nothing
        add_to_summaries(spark, table(late), path)
    after = {r.date: r.athletes for r in spark.read.parquet(path).collect()}
    assert {d for d in after if after[d] != before.get(d)} == {late[0][0]}
    expected = exact_counts(rows + late, days)
    found = {r.date: tuple(r)[1:] for r in athletes_in_periods(spark.read.parquet(path), days).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(x - y) <= 0.05 * y for d in expected for x, y in zip(found[d], expected[d]))


def test_rolling_athletes_are_close_to_exact_counts(spark, sf001):
    found = {r.date: tuple(r)[1:] for r in machine_history.rolling_active_athletes(spark, sf001).collect()}
    rows = expected_rows(sf001, f"SELECT DISTINCT {machine_history.DATE_AS_WRITTEN} AS d, athlete_id FROM measurements WHERE year(d) >= 2019")
    expected = exact_counts(rows, [7, 28, 365])
    assert found.keys() == expected.keys()
    assert all(abs(x - y) <= 0.05 * y for d in expected for x, y in zip(found[d], expected[d]))


def squared_deviations(values):
    return float(((values - values.mean()) ** 2).sum())


def test_cuts_are_the_best_of_all_cuts():
    rng = np.random.default_rng(6)
    for n in (0, 2, 3, 5, 6, 9, 12):
        values = rng.normal(size=n) + (np.arange(n) > n // 2)
        options = [cuts for k in range(4) for cuts in combinations(range(1, n), k) if min(np.diff([0, *cuts, n])) >= 3] if n >= 3 else [()]
        cost = lambda cuts: sum(squared_deviations(values[a:b]) for a, b in zip([0, *cuts], [*cuts, n])) + 0.5 * len(cuts) if n else 0
        assert best_cuts(values, 3, 0.5) == list(min(options, key=cost))


def test_planted_breaks_are_found(spark):
    """Made-up athletes: one gets a tenth faster on day 50, one keeps their form, one rows too rarely."""
    rng = random.Random(1)
    rows = []
    for athlete, days in ((1, 120), (2, 120), (3, 19)):
        for k in range(days):
            for distance, time in ((2000.0, 450), (500.0, 100)):
                faster = 0.9 if athlete == 1 and k >= 50 else 1
                rows.append((athlete, DAY + dt.timedelta(days=k), distance, time * faster * rng.uniform(0.99, 1.01)))
    rows += [(2, None, 2000.0, 1.0), (2, DAY, None, 5.0), (2, DAY, 500.0, 0.0), (None, DAY, 500.0, 90.0)]
    found = form_breaks(spark.createDataFrame(rows, "athlete_id bigint, date date, distance_m double, duration_s double")).collect()
    assert [(r.athlete_id, r.break_date) for r in found] == [(1, DAY + dt.timedelta(days=50))]
    assert abs(found[0].time_ratio - 0.9) < 0.005
