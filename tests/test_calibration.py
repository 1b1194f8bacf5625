"""Machine effects against a direct least-squares solution."""

import math
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from ergflow.plans.session_reports import machine_calibration_factors
from ergflow.plans.sql_common import CLEAN_SESSIONS_CTE

SESSIONS_SQL = f"""WITH {CLEAN_SESSIONS_CTE}
SELECT athlete_id, distance_m, device.id, ln(duration_s) FROM clean
WHERE exercise_type IN ('METER', 'METER_ENDURANCE') AND distance_m > 0 AND distance_m <= 100000
  AND duration_s > 0 AND duration_s <= 86400 AND device.id IS NOT NULL"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_factors_match_least_squares(spark, data_root, sf):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW measurements AS SELECT * FROM '{data_root}/{sf}/measurements.parquet'")
    rows = con.execute(SESSIONS_SQL).fetchall()
    users = defaultdict(set)
    for athlete, distance, machine, _ in rows:
        users[athlete, distance].add(machine)
    group = {m: m for found in users.values() for m in found}
    changed = True
    while changed:
        changed = False
        for found in users.values():
            low = min(group[m] for m in found)
            for m in found:
                changed |= group[m] != low
                group[m] = low
    want = {}
    for low in set(group.values()):
        mine = [r for r in rows if group[r[2]] == low]
        machines, abilities = sorted({r[2] for r in mine}), list({r[:2] for r in mine})
        place = {m: k for k, m in enumerate(machines)} | {a: len(machines) + k for k, a in enumerate(abilities)}
        counts = np.bincount([place[r[2]] for r in mine], minlength=len(machines))
        effects = np.zeros(len(machines))
        if len(machines) > 1:
            model = np.zeros((len(mine), len(place)))
            for k, r in enumerate(mine):
                model[k, place[r[2]]] = model[k, place[r[:2]]] = 1
            effects = np.linalg.lstsq(model.T @ model, model.T @ np.array([r[3] for r in mine]), rcond=1e-10)[0][: len(machines)]
        effects -= (effects * counts).sum() / counts.sum()
        want |= {m: (low, int(n), math.exp(e)) for m, n, e in zip(machines, counts, effects, strict=True)}
    got = {r.device_id: (r.group_id, r.sessions, r.time_factor) for r in machine_calibration_factors(spark, os.path.join(data_root, sf)).collect()}
    assert got.keys() == want.keys()
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert max(abs(got[k][2] / want[k][2] - 1) for k in want) < 1e-3
