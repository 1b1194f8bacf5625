from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ergflow.llm.merkle import folded_root, manifest, proof_digest, row_digest

DDL = "id bigint, source string, text string, place string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The top over the nodes and each node's siblings on the way there, as (before, after)."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place - place % 3
            steps[k].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
        at = [place // 3 for place in at]
        nodes = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], steps


def plain_manifest(rows):
    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    source = lambda r: (r[1] is not None, (r[1] or "").encode())
    ordered = sorted(rows, key=lambda r: (source(r), r[0] is not None, r[0] or 0, leaf(r)))
    trees = [(list(map(leaf, part))) for _, part in groupby(ordered, key=source)]
    tops = [plain_tree(leaves) for leaves in trees]
    root, above = plain_tree([top for top, _ in tops])
    return sorted(
        (leaf, top, root, digest(*(b + a for b, a in own + over)))
        for leaves, (top, steps), over in zip(trees, tops, above, strict=True) for leaf, own in zip(leaves, steps, strict=True)
    )


def found(spark, rows, n_parts=3):
    table = spark.createDataFrame(rows, DDL).repartition(n_parts)
    return manifest(table.withColumn("leaf", row_digest(F.col("id"), F.col("source"), F.col("text"))), "source", "id")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "é": 4, "b": 1}, {"a": 40, None: 10, "": 2, "Z": 1, "z": 9}])
def test_equals_plain_trees(spark, sizes):
    rows = [(k * 7 % 41, source, None if k % 5 == 0 else f"text {k} ü\n", "x") for source, n in sizes.items() for k in range(n)]
    result = found(spark, rows).withColumn("proof", proof_digest()).withColumn("folded", folded_root(F.col("leaf"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in result) == plain_manifest(rows)
    assert all(r.folded == r.root and r.place == "x" for r in result)


def test_changed_row_does_not_lead_to_the_root(spark):
    rows = [(k, "a", "text", "") for k in range(5)]
    result = found(spark, rows).withColumn("folded", folded_root(F.when(F.col("id") == 3, F.sha2("text", 256)).otherwise(F.col("leaf"))))
    assert {r.id for r in result.collect() if r.folded != r.root} == {3}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a", "x", ""), (1, "a", "x", ""), (1, "a", "y", ""), (None, "a", "x", ""), (None, None, None, "")]
    expected = plain_manifest(rows)
    for n_parts in (1, 4):
        result = found(spark, rows, n_parts).withColumn("proof", proof_digest()).collect()
        assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in result) == expected
    assert found(spark, []).count() == 0
