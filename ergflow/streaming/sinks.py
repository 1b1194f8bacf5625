"""Exactly-once micro-batch sinks built on ``foreachBatch``.

Spark replays a micro-batch after a failure with the same batch id and the same
input. Every sink here keys its output on that id, so a replay rewrites exactly
what the first attempt wrote instead of adding to it:

* :func:`partitioned_appender` writes batch ``b`` into ``…/year=/date=/stream_batch=b``
  with dynamic partition overwrite;
* :func:`first_arrival_appender` does the same for rows whose key no earlier batch wrote;
* :func:`keyed_merger` merges batch ``b`` into a keyed table as its step ``b``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.operators.sessions import first_version
from ergflow.sources.keyed_table import merge_step
from ergflow.sources.partitioned import cluster_by_keys

BATCH_COLUMN = "stream_batch"
# Row ids in streams: 22 bits of batch number, 14 of partition, 27 of row within the partition.
BATCH_BITS, PARTITION_BITS, ROW_BITS = 22, 14, 27


def with_stream_row_id(df: DataFrame, batch_id: int, column: str = "exercise_id") -> DataFrame:
    """A row id unique across all micro-batches of one stream.

    Fails, rather than repeat an id, beyond 4 million batches, 16 thousand partitions in a
    batch or 134 million rows in a partition.
    """
    if batch_id >= 1 << BATCH_BITS:
        raise ValueError(f"row ids are used up after {1 << BATCH_BITS} batches")
    partition, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    fits = (partition < 1 << PARTITION_BITS) & (row < 1 << ROW_BITS)
    packed = F.lit(batch_id << PARTITION_BITS + ROW_BITS) + F.shiftleft(partition, ROW_BITS) + row
    return (
        df.withColumn("_place", F.monotonically_increasing_id())
        .withColumn(column, F.when(fits, packed).otherwise(F.raise_error(F.lit("too many rows or partitions for row ids"))))
        .drop("_place")
    )


def partitioned_appender(
    output_path: str,
    transform: Callable[[DataFrame, int], DataFrame],
    keys: Sequence[str] = ("year", "date"),
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending ``transform(batch, batch_id)`` to a dataset
    partitioned by ``keys`` and then by batch id, idempotently.

    The first batch creates the dataset directly. Every other one, and a first one that finds the folder there,
    replaces its own partitions: Spark moves these one by one from a staging folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        # Each task makes folders of its own, so a micro-batch gets two tasks a core, not one per shuffle partition.
        tasks = 2 * batch.sparkSession.sparkContext.defaultParallelism
        writer = cluster_by_keys(out, keys, tasks=tasks).write.partitionBy(*keys, BATCH_COLUMN)
        if batch_id == 0:
            try:
                return writer.mode("errorifexists").parquet(output_path)
            except AnalysisException as error:
                if error.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(output_path)

    return write


def read_stream_output(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a dataset written by :func:`partitioned_appender`, without the batch column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).drop(BATCH_COLUMN)


def first_arrival_appender(output_path: str, key: str, order: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending the first row of each ``key`` not written before.

    Batch ``b`` reads the keys (only that column) of the batches before it, so that a replay
    finds what the first attempt found.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = first_version(batch, key, order)
        try:
            written = batch.sparkSession.read.schema(batch.schema.add(BATCH_COLUMN, "long")).parquet(output_path)
        except AnalysisException:  # nothing written yet
            pass
        else:
            seen = written.where(F.col(BATCH_COLUMN) < batch_id).select(F.col(key).alias("_seen"))
            new = new.join(seen, F.col(key).eqNullSafe(F.col("_seen")), "left_anti")
        (
            new.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(output_path)
        )

    return write


def keyed_merger(
    root: str, key: str, order: str, prepare: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping a table with one row per ``key``: the row
    with the greatest ``order`` value wins. ``prepare`` may reduce each batch first.

    Each batch is one step of the table, so a replay repeats the same merge.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_step(prepare(batch) if prepare is not None else batch, root, key, order, batch_id)

    return merge
