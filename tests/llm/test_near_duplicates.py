import random

from ergflow.llm import near_duplicates as near_duplicates_module
from ergflow.llm.near_duplicates import near_duplicates

DDL = "doc_id bigint, text string, members string"


def made_up_texts(n=60, seed=3):
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = []
    for k in range(n):
        if k % 3 and texts:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.randint(20, 300))
        texts.append(" ".join(words))
    return texts


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected_components(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while moved := [(a, b) for a, b in links if label[a] != label[b]]:
        for a, b in moved:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_groups_match_comparison_of_all_pairs(spark):
    odd = [None, "", " \n\t", "one two", "ONE two", "two one", "A b c d e", "a B c\td  e", "a b c d f"]
    rows = list(enumerate(made_up_texts() + odd))
    found = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in rows], DDL)).collect()
    assert {r.doc_id: r.component_id for r in found} == expected_components(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], DDL)).count() == 0
    found = near_duplicates(spark.createDataFrame([(None, "a b c", ""), (2, "a b c", ""), (2, "a b c", "")], DDL)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (2, 2, True), (2, 2, True)]


def test_members_of_a_bucket_are_compared_without_a_centre(spark, monkeypatch):
    first_search = near_duplicates_module.candidate_pairs
    monkeypatch.setattr(near_duplicates_module, "candidate_pairs", lambda *a: first_search(*a).limit(0))
    rows = list(enumerate(made_up_texts()))
    found = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in rows], DDL)).collect()
    assert {r.doc_id: r.component_id for r in found} == expected_components(rows)


def test_large_group_of_edits_matches_comparison_of_all_pairs(spark):
    """Made-up edits of one text, many too far from any centre, fill several blocks."""
    rng = random.Random(8)
    base, texts = [f"w{k}" for k in range(160)], []
    for _ in range(700):
        words = list(base)
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(30)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    expected = expected_components(rows)
    assert 10 < len(set(expected.values())) < 600
    found = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in rows], DDL)).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
