"""Streams over arriving files: restart from the checkpoint, idempotent replays."""

import os

from pyspark.sql import functions as F

from ergflow.operators.preparation import prepare_measurements
from ergflow.sources.keyed_table import read_keyed_table
from ergflow.sources.tables import read_measurements
from ergflow.streaming.sinks import (
    first_arrival_appender, keyed_merger, partitioned_appender, read_stream_output, with_stream_row_id,
)


def _arrive(m, folder, years):
    for y in years:
        m.where(F.year("ingest_ts") == y).coalesce(1).sortWithinPartitions("ingest_ts").write.mode("append").parquet(folder)


def _years(m):
    return sorted(r[0] for r in m.select(F.year("ingest_ts")).distinct().collect())


def test_replayed_batch_is_not_duplicated(spark, data_root, workdir):
    m = read_measurements(spark, os.path.join(data_root, "sf0.001"))
    write = partitioned_appender(workdir, lambda df, b: prepare_measurements(df))
    write(m, 0)
    write(m, 0)
    assert read_stream_output(spark, workdir).count() == prepare_measurements(m).count()


def test_micro_batches_take_tasks_by_cores(spark, workdir):
    rows = spark.range(600).selectExpr("id", "2020 AS year", "date_add(date'2020-01-01', CAST(id % 20 AS int)) AS date")
    out, sc, before = os.path.join(workdir, "new"), spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    write = partitioned_appender(out, lambda df, b: df)
    spark.conf.set("spark.sql.shuffle.partitions", "90")
    sc.setJobGroup("appends", "appends")
    try:
        for batch_id in (0, 0, 1, 1):  # each is repeated once, as after a stop
            write(rows, batch_id)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", before)
    counts = read_stream_output(spark, out).groupBy("id").count()
    assert counts.count() == 600 and counts.where("count != 2").isEmpty()
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("appends") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= 2 * sc.defaultParallelism


def test_keyed_merge_replay(spark, workdir):
    merge = keyed_merger(workdir, "k", "t")
    b0 = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k long, t long, v string")
    b1 = spark.createDataFrame([(1, 3, "c"), (2, 0, "old"), (3, 2, "d")], "k long, t long, v string")
    merge(b0, 0)
    merge(b1, 1)
    merge(b1, 1)
    got = {r.k: r.v for r in read_keyed_table(spark, workdir, "k long, t long, v string").collect()}
    assert got == {1: "c", 2: "b", 3: "d"}


def test_first_arrivals_replay_and_null_keys(spark, workdir):
    write = first_arrival_appender(workdir, "k", "t")
    b0 = spark.createDataFrame([(1, 5), (1, 3), (None, 4)], "k long, t long")
    b1 = spark.createDataFrame([(1, 1), (2, 9), (2, 9), (None, 2)], "k long, t long")
    for batch, number in ((b0, 0), (b1, 1), (b1, 1)):
        write(batch, number)
    got = sorted(((r.k or 0), r.t) for r in read_stream_output(spark, workdir, b0.schema).collect())
    assert got == [(0, 4), (1, 3), (2, 9)]


def test_row_ids_keep_all_partitions_and_differ_between_batches(spark):
    rows = spark.range(0, 5000, numPartitions=200)
    first, second = (with_stream_row_id(rows, batch) for batch in (0, 4_000_000))
    assert first.rdd.getNumPartitions() == 200
    ids = [r.exercise_id for r in first.union(second).collect()]
    assert len(set(ids)) == 10_000 and min(ids) >= 0
