import os
import sys
from collections import Counter

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

import corpus_pipeline

DDL = "doc_id bigint, text string, lang string"
X, Y, Z = (" ".join(f"{letter}{k}" for k in range(60)) for letter in "xyz")


def test_one_row_of_each_group_stays_whatever_the_ids(spark, workdir):
    near_y = Y.replace("y59", "other")
    rows = [(1, X, "a"), (1, X, "a"), (1, Y, "a"), (2, near_y, "b"), (None, Z, None), (None, Z, None), (3, None, None), (3, None, None), (4, "", None), (5, " ", None)]
    docs = spark.createDataFrame(rows, DDL)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, workdir)
    assert kept.columns == docs.columns
    texts = Counter(r.text for r in kept.collect())
    assert texts.pop(Y, 0) + texts.pop(near_y, 0) == 1
    assert texts == {X: 1, Z: 1, None: 2, "": 1, " ": 1}


def test_only_rows_with_benchmark_passages_go(spark, workdir):
    spark.createDataFrame([(7, " ".join(Z.split()[5:20])), (8, "three word item")], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    rows = [(1, X, "a"), (1, Z, "a"), (None, f"{Y} Three, word ITEM", None), (2, None, None), (3, "", None)]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, DDL), workdir)
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[3], rows[4]])


def test_whole_pipeline_packs_what_it_keeps(spark, data_root):
    folder = f"{data_root}/odd"
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert pieces and {r.doc_id for r in pieces} <= ids
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096
