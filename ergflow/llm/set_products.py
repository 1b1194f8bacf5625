"""Links between sets of shingles, found by blocked sparse matrix products.

Take the sets of a group as the rows of a matrix with one column per shingle: its product with its
transpose holds the size of every intersection. The product is worked out in blocks of bounded size,
each in one task, and only a spanning forest of the alike pairs leaves the task. So a group of n sets gives at
most n links a block, however many of its pairs are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergflow.llm.hashing import WordHasher, set_key, text_pieces
from ergflow.session import scratch_path

BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 20
CELLS = 1 << 22  # of a dense part of a block


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set of distinct hashes."""
    out = np.zeros((len(left), len(right)), np.float32)
    shingles, column = np.unique(np.concatenate(left), return_inverse=True)
    others = np.concatenate(right)
    place = np.minimum(np.searchsorted(shingles, others), len(shingles) - 1)
    common = shingles[place] == others
    used = np.zeros(len(shingles), bool)
    used[place[common]] = True
    number = np.cumsum(used) - 1  # only columns that both sides fill take part
    x_row, x_col = np.repeat(np.arange(len(left)), list(map(len, left)))[used[column]], number[column[used[column]]]
    y_row, y_col = np.repeat(np.arange(len(right)), list(map(len, right)))[common], number[place[common]]
    x_order, y_order = np.argsort(x_col, kind="stable"), np.argsort(y_col, kind="stable")
    x_row, x_col, y_row, y_col = x_row[x_order], x_col[x_order], y_row[y_order], y_col[y_order]
    step = max(1, CELLS // (len(left) + len(right)))
    for start in range(0, int(used.sum()), step):
        parts = []
        for rows, cols, n in ((x_row, x_col, len(left)), (y_row, y_col, len(right))):
            a, b = np.searchsorted(cols, [start, start + step])
            part = np.zeros((n, min(step, int(used.sum()) - start)), np.float32)
            part[rows[a:b], cols[a:b] - start] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T
    return out.astype(np.int64)


def forest(left_ids: np.ndarray, right_ids: np.ndarray, alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(smallest id, id)`` that connect what the matrix of alike pairs connects."""
    left, right, top = left_ids, right_ids, np.iinfo(np.int64).max
    while True:
        low_right = np.minimum(right, np.where(alike, left[:, None], top).min(axis=0))
        low_left = np.minimum(left, np.where(alike, low_right[None, :], top).min(axis=1))
        if np.array_equal(low_left, left) and np.array_equal(low_right, right):
            break
        left, right = low_left, low_right
    lows, ids = np.r_[left, right], np.r_[left_ids, right_ids]
    return lows[lows != ids], ids[lows != ids]


def class_sets(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """``(class_id, hashes)``: the sorted distinct shingle hashes of each class, eight bytes each.

    ``classes`` holds ``(class_id, set_key, doc_id)``, the id being that of one of its ``docs(doc_id, text)``. It is written
    first: the size of the files tells Spark whether the texts can stay where they are.
    """
    path = scratch_path(docs.sparkSession, "classes")
    classes.write.parquet(path)
    classes = docs.sparkSession.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, data, offsets in text_pieces(batch.column(0)):
                sets = hasher.shingles(data, offsets, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_key, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_key", "hashes"]
                )

    texts = docs.join(classes.select("doc_id").distinct(), "doc_id", "left_semi").select("text")
    # An id may repeat with other texts, or with the same one.
    return texts.mapInArrow(run, "set_key binary, hashes binary").join(classes, "set_key").select("class_id", "hashes").dropDuplicates(["class_id"])


def product_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect alike sets of the same group.

    ``members`` holds ``(group, class_id, n_shingles, picked)`` without repeats: every member meets the picked
    ones. ``sets`` holds ``(class_id, hashes)``. Alike are sets whose intersection is at least ``percent`` of their
    union. Members go to blocks by their hash, and each pair of blocks is a task of its own.
    """
    need = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
    every = members.groupBy("group").agg(F.ceil(need).cast("int").alias("columns"))
    picked = members.where("picked").groupBy("group").agg(F.ceil(need).cast("int").alias("rows"))
    own_row, own_column = (F.pmod(F.xxhash64("class_id"), n).cast("int") for n in ("rows", "columns"))

    def place(row: Column, column: Column, in_row: Column, in_column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"), in_row.alias("in_row"), in_column.alias("in_column"))

    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: place(r, own_column, F.col("picked") & (r == own_row), F.lit(True)))
    along = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.col("picked") & (c != own_column)),
        lambda c: place(own_row, c, F.lit(True), F.lit(False)),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, 3):
            ids, sets = rows["class_id"].to_numpy(), [np.frombuffer(h, np.uint64) for h in rows["hashes"].to_pylist()]
            x, y = (np.flatnonzero(rows[side].to_numpy()) for side in ("in_row", "in_column"))
            if not len(x) or not len(y):
                continue
            size = np.array(list(map(len, sets)))
            common = overlaps([sets[i] for i in x], [sets[i] for i in y])
            alike = 100 * common >= percent * (size[x][:, None] + size[y][None, :] - common)
            a, b = forest(ids[x], ids[y], alike)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    block = ["group", "row", "column"]
    return (
        members.join(every, "group")
        .join(picked, "group")
        .select("group", "class_id", F.explode(F.concat(down, along)).alias("place"))
        .select("group", "place.*", "class_id")
        .join(sets, "class_id")
        .select(*block, "class_id", "in_row", "in_column", "hashes")
        .repartition(*block)
        .sortWithinPartitions(*block)
        .mapInArrow(run, "a bigint, b bigint")
        .distinct()
    )


def _runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """The rows of each run that is equal in the first columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(n_keys)], axis=1)
        starts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            key = tuple(keys[a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held.clear()
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def remaining_members(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """What is left to compare in ``buckets(bucket, class_id, n_shingles)``, as ``(group, class_id, n_shingles, picked)``.

    ``components`` holds ``(node, component)``; a class without a row there is a component of its own. Within a bucket's largest
    component nothing is left to find. So the members outside it are picked, to meet all members. Buckets with the
    same largest component are worked out as one group.
    """
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    sized = components.join(sizes, "component").withColumnRenamed("node", "class_id")
    rows = buckets.join(sized, "class_id", "left").select(
        "bucket", "class_id", "n_shingles",
        F.coalesce("component", "class_id").alias("component"), F.coalesce("size", F.lit(1)).alias("size"),
    )
    mixed = (
        rows.groupBy("bucket")
        .agg(F.max(F.struct("size", "component")).alias("largest"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
        .select("bucket", F.col("largest.component").alias("group"))
    )
    return rows.join(mixed, "bucket").select("group", "class_id", "n_shingles", (F.col("component") != F.col("group")).alias("picked")).distinct()


def smallest_ids(classes: DataFrame, components: DataFrame) -> DataFrame:
    """``(set_key, component_id)``: per class the smallest document id of its component."""
    labels = classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        "set_key", "doc_id", F.coalesce("component", "class_id").alias("component")
    )
    return labels.join(labels.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component").select("set_key", "component_id")
