"""Parquet datasets with one row per key, partitioned by a hash of the key or by the period in which the key came first.

New rows are merged with those of the partitions that their keys fall into, and written aside. Then they replace these
partitions by Spark's dynamic partition overwrite; the others keep their files. A marker after either part lets a
stopped merge go on from there. The next merge writes over the rows set aside by the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ergflow.operators.sessions import latest_version
from ergflow.sources.partitioned import write_partitioned
from ergflow.sources.progress import completed, mark_done, read_existing

BUCKET, BUCKETS = "key_bucket", 16


def read_keyed_table(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """The rows of the table; none before the first merge."""
    rows = read_existing(spark, [f"{root}/rows"], schema=schema)
    return spark.createDataFrame([], schema) if rows is None else rows.drop(BUCKET)


def _place(spark: SparkSession, root: str, step: str) -> None:
    write_partitioned(spark.read.parquet(f"{root}/_merged"), f"{root}/rows", [BUCKET], overwrite="dynamic", rebalance=True)
    mark_done(spark, f"{root}/_placed", step)


def finished_steps(spark: SparkSession, root: str) -> set[str]:
    """Names of the merges done so far, after finishing one that was stopped halfway."""
    placed = completed(spark, f"{root}/_placed")
    for step in completed(spark, f"{root}/_ready") - placed:
        _place(spark, root, step)
        placed.add(step)
    return placed


def merge_step(incoming: DataFrame, root: str, key: str, order: str, step: int | str, period: int | None = None) -> None:
    """Merge rows into the table: of each ``key``, the row with the greatest ``order`` value stays.

    A ``step`` that was merged before is left out. With a ``period`` (a number from 16 on), keys not yet in the table go
    to the partition of that number and stay there: a large step then rewrites only the periods whose keys it
    replaces, not nearly the whole table. Large partitions are written by several tasks.
    """
    spark, step = incoming.sparkSession, str(step)
    if step in finished_steps(spark, root):
        return
    if period is not None and period < BUCKETS:
        raise ValueError(f"period must be {BUCKETS} or more")
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)) if period is None else F.lit(period)
    rows = incoming.withColumn(BUCKET, bucket.cast("int"))
    stored = read_existing(spark, [f"{root}/rows"], schema=rows.schema)
    if stored is not None:
        homes = stored.select(F.col(key).alias("_key"), F.col(BUCKET).alias("_home"))
        placed = rows.join(homes, F.col(key).eqNullSafe(F.col("_key")), "left")
        incoming = placed.withColumn(BUCKET, F.coalesce("_home", BUCKET)).drop("_key", "_home").persist()
        touched = [row[BUCKET] for row in incoming.select(BUCKET).distinct().collect()]
        rows = stored.where(F.col(BUCKET).isin(touched)).unionByName(incoming)
    latest_version(rows, key, order).write.mode("overwrite").parquet(f"{root}/_merged")
    incoming.unpersist()
    mark_done(spark, f"{root}/_ready", step)
    _place(spark, root, step)
