import re

from ergflow.llm.decontamination import find_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}
ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog while seven grey cats look on."),
    (2, "two words"), (3, ""), (4, None), (5, "élan vital, ÉLAN"), (None, "nobody owns this one"), (6, "a a a a a a a a a a a a"),
]
TEXTS = [
    "so THE quick, brown fox jumps over the lazy dog while seven grey cats look on and on", "quick brown fox jumps over the lazy dog while",
    "two words two words", "two-words!", "words two", "élan vital élan", "élan vital Élan", "a " * 30, "x nobody owns this one y", "", None, "9" * 3000,
]


def expected(text):
    words, hit, items = WORD.findall((text or "").translate(LOWER)), set(), set()
    for item, passage in ITEMS:
        pattern = WORD.findall((passage or "").translate(LOWER))
        size = min(10, len(pattern))
        windows = {tuple(pattern[k : k + size]) for k in range(len(pattern) - size + 1)} if size else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit |= {*range(k, k + size)}
                items |= {str(item)} - {"None"}
    return len(words), hit, sorted(items)


def test_matches_window_by_window_search(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id int, text string, hits int")
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    for block_bytes in (1 << 20, 200):  # one block, and several
        found = find_benchmark_passages(docs, benchmark, block_bytes=block_bytes).collect()
        got = {r.doc_id: (r.n_words, {w for a, b in r.hits for w in range(a, b)}, list(r["items"])) for r in found}
        assert got == {k: expected(t) for k, t in enumerate(TEXTS)}


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([], "item_id bigint, text string")
    assert find_benchmark_passages(docs, benchmark).count() == 0
    assert find_benchmark_passages(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), benchmark).first().n_words == 1
