"""From raw documents to packed training sequences.

Each stage works on what its predecessor kept, written as Parquet in between under the cluster's
shared ``spark.checkpoint.dir``, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.llm import decontamination, near_duplicates, packing, personal_data, quality
from ergflow.session import scratch_path
from ergflow.sources.tables import read_table


def drop_unfit(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out junk and abusive texts, and with them null, empty and blank ones."""
    flagged = quality.flagged_words(docs, read_table(spark, tables_dir, "labels"))
    return quality.rate_quality(docs, flagged, keep=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates.

    Rows are numbered first, so ids may be missing or repeated. Null, empty and blank texts all stay.
    """
    path = scratch_path(spark, "numbered-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("not kept").select(
        F.col("doc_id").alias("_row")
    ).write.parquet(f"{path}/repeats")
    # Read back, the repeats have a known size, by which Spark chooses how to join them.
    return rows.join(spark.read.parquet(f"{path}/repeats"), "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out rows that repeat benchmark passages; null and empty texts stay."""
    return decontamination.drop_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; null and empty texts stay as they are."""
    masked = personal_data.find_personal_data(docs, mask=True)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents, null texts as empty ones, into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_unfit),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns where each piece of the remaining documents goes."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
