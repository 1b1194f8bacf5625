"""The command-line job: a clean run exits 0 and writes the dataset; a failure exits non-zero."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Made-up landing records: one kept, one before 2019, one malformed line.
LINES = [
    '{"measurement_id":1,"startTime":"2020-05-01T07:00:00+02:00","exercise_type":"METER_ENDURANCE"}',
    '{"measurement_id":2,"startTime":"2018-05-01T07:00:00Z","exercise_type":"METER"}',
    '{"measurement_id":3,"start',
]


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    return subprocess.run([sys.executable, "-m", "ergflow.job", *args], env=env, capture_output=True, text=True,
                          timeout=600)


def test_cli_success_and_failure(spark, workdir):
    src = os.path.join(workdir, "landing")
    os.makedirs(src)
    with open(os.path.join(src, "batch-1.json"), "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    out = os.path.join(workdir, "out")
    ok = _run(src, out)
    assert ok.returncode == 0, ok.stderr[-2000:]
    rows = spark.read.parquet(os.path.join(out, "measurements_data")).collect()
    assert [(r.measurement_id, r.exercise_type, r.year, str(r.date)) for r in rows] == [(1, "METER", 2020, "2020-05-01")]
    assert os.listdir(os.path.join(out, "measurements_data", "year=2020", "date=2020-05-01"))

    bad = _run(os.path.join(workdir, "no-such-folder"), os.path.join(workdir, "out2"))
    assert bad.returncode != 0
    assert "Job failed" in bad.stderr


def test_cli_typed_parquet_input(spark, data_root, workdir):
    src = os.path.join(data_root, "sf0.001", "measurements.parquet")
    out = os.path.join(workdir, "typed")
    res = _run(src, out, "--input-format", "parquet")
    assert res.returncode == 0, res.stderr[-2000:]
    back = spark.read.parquet(os.path.join(out, "measurements_data"))
    assert "measurement_id" not in back.columns
    from ergflow.operators.preparation import prepare_measurements
    from ergflow.sources.tables import read_measurements

    assert back.count() == prepare_measurements(read_measurements(spark, os.path.join(data_root, "sf0.001"))).count()
