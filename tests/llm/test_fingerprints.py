from pyspark.sql import functions as F

from ergflow.llm.order_minhash import fingerprint, likeness, with_next

A = " ".join(f"w{k * k % 997}" for k in range(400))
PAIRS = {
    "equal": (A, A), "moved": (A, " ".join(A.split()[200:] + A.split()[:200])), "reversed": (A, " ".join(reversed(A.split()))),
    "edited": (A, A.replace("w1 ", "x ").replace("w4 ", "y ")), "other": (A, " ".join(f"v{k}" for k in range(400))),
    "blank": ("", "  "), "one word": ("a", "a"), "unspaced": ("我們今天去公園散步", "我們今天去公園散步吧"), "repeated": ("a b " * 50, "a b " * 100),
}


def test_likeness_follows_order_and_edits(spark):
    rows = spark.createDataFrame([(k, *v) for k, v in PAIRS.items()], "name string, a string, b string")
    got = {r.name: r.near for r in rows.select("name", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()}
    assert got["equal"] == got["blank"] == got["one word"] == 1
    assert got["other"] == 0 and got["reversed"] < 0.1
    assert got["edited"] > 0.8 and 0.5 < got["unspaced"] < 1 and 0 < got["repeated"] < 1
    assert got["moved"] < got["edited"]  # the same word pairs nearly all over, but in another order


def test_next_row_wraps_around(spark):
    for ids in ([], [7], [5, -3, 9, 100, 2], list(range(0, 300, 7))):
        rows = with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string"), ["text"]).collect()
        order = sorted(ids)
        assert {r.doc_id: r.next_text for r in rows} == {i: str(order[(k + 1) % len(order)]) for k, i in enumerate(order)}
        assert len(rows) == len(ids)
