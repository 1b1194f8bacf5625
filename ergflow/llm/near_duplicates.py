"""Near-duplicate documents by one-permutation hashing.

1. One pass over the texts takes each document's set of five-word shingles and keeps the
   smallest hash in each of 128 bins (one permutation instead of 128). Empty bins copy from
   bins that every document tries in the same order (optimal densification).
2. Documents with equal sets form a class; classes, not documents, go on. Groups of four bins
   form 32 bands, and classes that agree on a band share a bucket.
3. A bucket of n classes gives at most 2n candidate pairs, not n**2: a star around the member
   whose buckets are fullest (the text that the others were copied from shares most with
   them) and one around the member whose buckets are emptiest.
4. Every candidate is confirmed on the full shingle sets, and confirmed links are followed to connected
   components.
5. Two edits of a text can be alike while neither is alike enough to a centre. So the members of a bucket
   outside its largest component are compared with all its members, in blocks of bounded size.

Two classes with a likeness of 0.75 miss all 32 shared buckets about once in 200,000 pairs.
No bucket, group or candidate list is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.llm.hashing import U64, WordHasher, mix, set_key, text_pieces
from ergflow.llm.set_products import class_sets, product_links, remaining_members, smallest_ids
from ergflow.operators.graph import connected_components
from ergflow.session import checkpoint_root
from ergflow.sources.tables import read_table

BINS, BANDS = 128, 32
SKETCH_DDL = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"


def densify(values: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first filled bin of its own fixed random order.

    ``values`` and ``filled`` have one row per document and one column per bin. The order
    depends on the bin and the attempt only, so documents that agree on a bin agree on its copies.
    """
    values, bins = values.copy(), values.shape[1]
    rows, columns = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        source = (mix(columns.astype(U64) * U64(1 << 32) + U64(attempt)) % U64(bins)).astype(np.int64)
        found = filled[rows, source]
        values[rows[found], columns[found]] = values[rows[found], source[found]]
        rows, columns = rows[~found], columns[~found]
    return values


def bands_of(shingles: list[np.ndarray]) -> np.ndarray:
    """32 band hashes per document from its sorted distinct shingle hashes."""
    values, filled = np.zeros((len(shingles), BINS), U64), np.zeros((len(shingles), BINS), bool)
    for row, hashes in enumerate(shingles):
        if len(hashes):
            bins = (hashes >> U64(64 - BINS.bit_length() + 1)).astype(np.int64)
            first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])  # sorted: the first is the smallest
            values[row, bins[first]] = hashes[first]
            filled[row, bins[first]] = True
    groups = mix(densify(values, filled)).reshape(len(shingles), BANDS, BINS // BANDS)
    factors = mix(np.arange(1, groups.shape[2] + 1, dtype=U64)) | U64(1)
    return mix((groups * factors).sum(axis=2, dtype=U64) + np.arange(BANDS, dtype=U64)).view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document its number of shingles, a key of its shingle set and its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column(1)):
                sets = hasher.shingles(data, offsets, width)
                bands = bands_of(sets)
                keys = [set_key(s) for s in sets]
                lists = pa.ListArray.from_arrays(
                    np.arange(0, (len(sets) + 1) * BANDS, BANDS, dtype=np.int32), bands.reshape(-1)
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(list(map(len, sets)), pa.int64()),
                     pa.array(keys, pa.binary()), lists],
                    ["doc_id", "n_shingles", "set_key", "bands"],
                )

    return docs.mapInArrow(run, SKETCH_DDL)


def shared_buckets(classes: DataFrame) -> DataFrame:
    """``(band, class_id, n_shingles, members)`` for the buckets with several classes."""
    rows = classes.select("class_id", "n_shingles", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return rows.join(sizes, "band")


def candidate_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Stars ``(group, class_id, n_shingles, picked)``: classes that share a bucket with a centre, and the centre, picked.

    Pairs whose set sizes alone rule out the likeness are left out.
    """
    fullness = shared.groupBy("class_id").agg(F.sum("members").alias("fullness"))
    ranked = shared.join(fullness, "class_id").select(
        "band", F.struct("fullness", "class_id", "n_shingles").alias("member")
    )
    centres = ranked.groupBy("band").agg(F.max("member").alias("hub"), F.min("member").alias("tail"))
    rays = (
        shared.join(centres, "band")
        .select("class_id", "n_shingles", F.explode(F.array("hub", "tail")).alias("centre"))
        .where("class_id != centre.class_id")
        .where(
            F.least("n_shingles", "centre.n_shingles") * 100 >= F.greatest("n_shingles", "centre.n_shingles") * percent
        )
    )
    ray = F.struct("class_id", "n_shingles", F.lit(False).alias("picked"))
    middle = F.struct("centre.class_id", "centre.n_shingles", F.lit(True).alias("picked"))
    return rays.select(F.col("centre.class_id").alias("group"), F.explode(F.array(ray, middle)).alias("member")).distinct().select("group", "member.*")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of near-duplicate texts over ``docs(doc_id, text)``; other columns are ignored.

    One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (true for that smallest id).
    Null, empty and blank texts have no shingles and are linked with nothing. Rows that repeat
    an id are kept as rows. A row without an id is returned with a null component and kept.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    drawn = sketches(docs, width).checkpoint()
    classes = (
        drawn.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
        .withColumn("class_id", F.monotonically_increasing_id())
        .checkpoint()  # fixes the numbers
    )
    shared = shared_buckets(classes).checkpoint()
    stars = candidate_pairs(shared, percent).checkpoint()
    involved = classes.join(shared.select("class_id").distinct(), "class_id", "left_semi").select("class_id", "set_key", "doc_id")
    sets = class_sets(docs, involved, width).checkpoint()
    components = connected_components(product_links(stars, sets, percent), "a", "b")
    rest = remaining_members(shared.withColumnRenamed("band", "bucket"), components).checkpoint()
    components = connected_components(product_links(rest, sets, percent).union(components), "a", "b")
    groups = smallest_ids(classes, components)
    return (
        drawn.select("doc_id", "n_shingles", "set_key")
        .join(groups, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, to keep one text of each group for training."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
