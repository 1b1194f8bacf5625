"""Hive-style partitioned Parquet datasets: the job's output format."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_KEYS: tuple[str, ...] = ("year", "date")
DATASET_NAME = "measurements_data"


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, files_per_partition: int = 1, rebalance: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Bring rows with equal partition keys into one task before a partitioned write.

    With ``files_per_partition = 1`` every output directory gets exactly one file:
    one hash exchange on the keys. A hot key then lands in a single task. Two ways
    out, both trading the one-file rule for bounded tasks:

    * ``rebalance=True``: a rebalance on the keys; adaptive execution splits skewed
      keys into tasks of the advisory partition size and merges small ones, so only
      hot dates get several files;
    * ``files_per_partition > 1``: every key spread over that many tasks and files
      with a deterministic salt.

    ``tasks`` is by default the number of shuffle partitions, or of cores if there are more.
    """
    if rebalance:
        return df.hint("rebalance", *keys)
    # An explicit task count: adaptive execution would otherwise merge the small
    # shuffle partitions into a few tasks, each writing hundreds of directories.
    tasks = tasks or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                         df.sparkSession.sparkContext.defaultParallelism)
    if files_per_partition <= 1:
        return df.repartition(tasks, *keys)
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition))
    return df.repartition(tasks, *keys, salt)


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    overwrite: str = "static",
    files_per_partition: int = 1,
    mode: str = "overwrite",
    before_write: Callable[[DataFrame], DataFrame] | None = None,
    rebalance: bool = False,
) -> None:
    """Write ``df`` as Parquet partitioned by ``keys`` (directories ``k1=v1/k2=v2``).

    ``overwrite`` is ``static`` (the default: the whole dataset is replaced, so
    partitions missing from ``df`` disappear) or ``dynamic`` (only partitions that
    ``df`` holds are replaced). The mode is set on this write only, never on the
    session. Output files appear only at job commit; a failed job leaves nothing
    readable behind but hidden ``_temporary`` folders, which readers skip.
    ``before_write`` may transform the clustered rows inside the writing stage.
    """
    if overwrite not in ("static", "dynamic"):
        raise ValueError("overwrite must be 'static' or 'dynamic'")
    clustered = cluster_by_keys(df, keys, files_per_partition, rebalance)
    if before_write is not None:
        clustered = before_write(clustered)
    (
        clustered.write.mode(mode)
        .option("partitionOverwriteMode", overwrite)
        .partitionBy(*keys)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a partitioned dataset back; partition values come from the directory names.

    Filters on partition columns prune whole directories before any file is opened.
    An empty dataset (only ``_SUCCESS``) needs ``schema`` to be read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def partition_layout(dataset: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Rows and data files per partition directory of a read-back dataset."""
    return dataset.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )
