"""Similarity join of documents on their word n-grams, by sparse matrix products.

1. The sizes of two sets bound in how many n-grams they can differ and still be alike. All n-grams are dealt by their hash
   into one part more than that, so alike sets agree on at least one whole part. A part holds about
   ten n-grams of a set (for 90 percent), so unlike sets hardly ever agree on one, however common their n-grams are.
2. Documents with equal sets count as one. Those that agree on a part form a group, and are compared by blocked
   products of the full sets. In a group too large for one block, all meet one of them first, and
   then what is still unconnected meets all others.

The result is exact but for two n-grams having the same 64-bit hash. Sets without an n-gram in some part
agree on it too: about one in a thousand parts, whose groups grow with the number of documents of one size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.llm.hashing import U64, WordHasher, mix, set_key, text_pieces
from ergflow.llm.set_products import BLOCK_SETS, class_sets, product_links, remaining_members, smallest_ids
from ergflow.operators.graph import connected_components
from ergflow.session import checkpoint_root
from ergflow.sources.tables import read_table


def part_keys(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Per set of hashes the keys of its parts; sets that share ``percent`` of their union have a key in common.

    Sizes go in steps so wide that alike sets are at most one step apart. Each set is dealt for its own step, and for the
    next if that holds sizes alike to its own. So two alike sets always share the step of the larger one.
    """
    reach = math.log(100 / percent) + 0.0001
    width = 2 * reach
    sizes = np.array(list(map(len, sets)), np.int64)
    hashes = mix(np.concatenate(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    logs, found = np.log(np.maximum(sizes, 1)), []
    for ahead in (0, 1):
        step = np.floor(logs / width) + ahead
        due = (sizes > 0) & (logs + ahead * reach >= step * width - 1e-9)
        dealt = due[owner]
        largest = np.exp((step + 1) * width).astype(np.int64) + 1
        parts = np.where(due, 2 * largest * (100 - percent) // (100 + percent) + 1, 0)
        ends = np.cumsum(parts)
        number = np.arange(parts.sum()) - np.repeat(ends - parts, parts)
        sums = np.zeros(len(number), U64)
        place = (ends - parts)[owner[dealt]] + (hashes[dealt] % parts[owner[dealt]].astype(U64)).astype(np.int64)
        np.add.at(sums, place, mix(hashes[dealt]))
        label = np.repeat(step.astype(U64), parts) << U64(32) | number.astype(U64)
        found.append(np.split(mix(sums + mix(label)).view(np.int64), ends[:-1]))
    return [np.concatenate(pair) for pair in zip(*found, strict=True)]


def summaries(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document its number of n-grams, a key of its set, and the keys of its parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column(1)):
                sets = hasher.shingles(data, offsets, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(map(len, sets), pa.int64()),
                     pa.array(map(set_key, sets), pa.binary()), pa.array(part_keys(sets, percent), pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "parts"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, set_key binary, parts array<bigint>")


def ngram_join(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Documents linked by sharing at least ``percent`` of their ``width``-word n-grams.

    ``docs`` holds ``(doc_id, text)``; other columns are ignored. One row per document: ``doc_id``, ``n_shingles`` (its distinct
    n-grams; a text of fewer words is one n-gram) and ``component_id``, the smallest id reachable over links, itself included.
    Null, empty and blank texts have no n-grams and are linked with nothing. Rows that repeat an id are
    kept as rows. A row without an id is returned with a null component.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    drawn = summaries(docs, width, percent).checkpoint()
    classes = (
        drawn.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parts").alias("parts"))
        .withColumn("class_id", F.monotonically_increasing_id())
        .checkpoint()  # fixes the numbers
    )
    entries = classes.select(F.explode("parts").alias("part"), "class_id")
    agreed = entries.groupBy("part").agg(F.min("class_id").alias("group"), F.count(F.lit(1)).alias("members")).where("members > 1")
    members = entries.join(agreed, "part").select("group", "class_id").distinct()
    members = members.join(classes.select("class_id", "n_shingles"), "class_id").checkpoint()
    # Groups that fit in a block are compared throughout. In larger ones all meet the centre first.
    large = members.groupBy("group").count().where(F.col("count") > BLOCK_SETS).drop("count")
    members = members.join(large.withColumn("large", F.lit(True)), "group", "left").withColumn(
        "picked", F.col("large").isNull() | (F.col("class_id") == F.col("group"))
    ).checkpoint()
    involved = classes.join(members.select("class_id").distinct(), "class_id", "left_semi").select("class_id", "set_key", "doc_id")
    sets = class_sets(docs, involved, width).checkpoint()
    components = connected_components(product_links(members, sets, percent), "a", "b")
    rest = remaining_members(members.where("large").withColumnRenamed("group", "bucket"), components).checkpoint()
    components = connected_components(product_links(rest, sets, percent).union(components), "a", "b")
    return (
        drawn.select("doc_id", "n_shingles", "set_key")
        .join(smallest_ids(classes, components), "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document among texts that share nine tenths of their three-word n-grams."""
    return ngram_join(read_table(spark, tables_dir, "documents"))
