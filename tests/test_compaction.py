import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ergflow.sources import compaction
from ergflow.sources.compaction import compact_dates, read_streamed_dates
from ergflow.streaming.sinks import partitioned_appender

DAYS = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2021, 5, 5)]
# Per micro-batch the days it has rows for; the last day gets a single file.
BATCHES = [[0], [0, 1], [2, 2, 2], [0, 0, 1]]


@pytest.fixture()
def dataset(spark, workdir):
    path, expected = f"{workdir}/data", []
    write = partitioned_appender(path, lambda batch, _: batch)
    for batch, days in enumerate(BATCHES):
        rows = [(10 * batch + k, None if k == 1 else f"é {batch}", DAYS[day].year, DAYS[day]) for k, day in enumerate(days)]
        expected += rows
        write(spark.createDataFrame(rows, "exercise_id bigint, notes string, year int, date date"), batch)
    return path, sorted(expected)


def stored(spark, path):
    return sorted(tuple(r) for r in read_streamed_dates(spark, path).select("exercise_id", "notes", "year", "date").collect())


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/year=*/**/*.parquet", recursive=True)}


def test_one_file_per_date_and_the_same_rows(spark, dataset):
    path, expected = dataset
    single = {f: t for f, t in files(path).items() if "date=2021" in f}
    report = {r.date: (r.year, r.rows, r.files_before, r.files_after) for r in compact_dates(spark, path).collect()}
    assert report == {DAYS[0]: (2020, 4, 3, 1), DAYS[1]: (2020, 2, 2, 1), DAYS[2]: (2021, 3, 1, 1)}
    assert stored(spark, path) == expected
    after = files(path)
    assert len(after) == 3 and single.items() <= after.items()
    assert {r.files_before for r in compact_dates(spark, path).collect()} == {1}
    assert files(path) == after  # nothing was written again


def test_later_batches_are_merged_by_the_next_run(spark, dataset):
    path, expected = dataset
    compact_dates(spark, path)
    late = (99, "late", 2020, DAYS[0])
    partitioned_appender(path, lambda batch, _: batch)(spark.createDataFrame([late], "exercise_id bigint, notes string, year int, date date"), 4)
    assert stored(spark, path) == sorted([*expected, late])
    compact_dates(spark, path)
    assert stored(spark, path) == sorted([*expected, late]) and len(files(path)) == 3


@pytest.mark.parametrize("stopped_at", ["setting aside", "placing", "marking"])
def test_a_stop_loses_and_repeats_nothing(spark, dataset, monkeypatch, stopped_at):
    path, expected = dataset
    write, mark = compaction.write_partitioned, compaction.mark_done

    def stop_writing(rows, target, **options):
        if (stopped_at == "placing") == (target == path) and stopped_at != "marking":
            if target == path:  # the replacement had removed a date and not yet put the new one there
                shutil.rmtree(f"{path}/year=2020/date=2020-01-01")
            raise KeyboardInterrupt
        write(rows, target, **options)

    def stop_marking(spark, folder, step):
        if stopped_at == "marking" and step.startswith("placed"):
            raise KeyboardInterrupt
        mark(spark, folder, step)

    monkeypatch.setattr(compaction, "write_partitioned", stop_writing)
    monkeypatch.setattr(compaction, "mark_done", stop_marking)
    with pytest.raises(KeyboardInterrupt):
        compact_dates(spark, path)
    monkeypatch.undo()
    assert compact_dates(spark, path).where(F.col("files_after") != 1).isEmpty()
    assert stored(spark, path) == expected and len(files(path)) == 3
