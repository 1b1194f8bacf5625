"""Markers of finished steps, so that a job stopped at any point goes on from there."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def completed(spark: SparkSession, marker_dir: str) -> set[str]:
    """Names of the steps marked as done below ``marker_dir``."""
    markers = read_existing(spark, [marker_dir], "json", schema="step string")
    return {row.step for row in markers.collect()} if markers else set()


def mark_done(spark: SparkSession, marker_dir: str, step: str) -> None:
    spark.range(1, numPartitions=1).select(F.lit(step).alias("step")).write.mode("append").json(marker_dir)


def read_existing(spark: SparkSession, paths: list[str], file_format: str = "parquet", schema=None, **options) -> DataFrame | None:
    """The files at those ``paths`` (patterns allowed) that exist, each read on its own, or None."""
    found = None
    for path in paths:
        reader = spark.read.options(**options)
        try:
            part = (reader.schema(schema) if schema else reader).format(file_format).load(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    return found
