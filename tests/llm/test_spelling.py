import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from ergflow.llm import spelling
from ergflow.llm.spelling import near_pairs, spelling_variants, words


def one_edit_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


@given(st.sets(st.text("abé", max_size=6), max_size=40))
def test_scan_finds_the_pairs_of_a_plain_comparison(vocabulary):
    vocabulary = sorted(vocabulary)
    expected = [(i, j) for i, a in enumerate(vocabulary) for j, b in enumerate(vocabulary) if i < j and one_edit_apart(a, b)]
    assert sorted(near_pairs(vocabulary)) == expected


def expected_variants(occurrences):
    n = {w: k for w, k in Counter(occurrences).items() if w and len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit_apart(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_words(seed=2):
    """Stems, their misspellings, and misspellings of those."""
    rng = random.Random(seed)
    out = []
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randint(5, 9)))
        for k in (30, 30, 12, 5, 3, 2):
            out += [word] * k
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "b", word[at] + "c"]) + word[at + 1 :]
    return out


def test_variants_match_plain_comparison(spark, monkeypatch):
    rows = [*made_up_words(), None, "", "abc", "abc", "abc"]
    expected = expected_variants(rows)
    assert any(root not in (w, form) for w, form, root, *_ in expected)
    table = spark.createDataFrame([(w, 1) for w in rows], "word string, n int")
    assert {tuple(r) for r in spelling_variants(table).collect()} == expected
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)  # groups are split and still complete
    assert sorted(map(str, map(tuple, spelling_variants(table).collect()))) == sorted(map(str, expected))


def test_words_of_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "Ärger, ÄRGER! don't x2y"), (2, None), (3, "")], "doc_id bigint, text string")
    assert [r.word for r in words(docs).collect()] == ["Ärger", "Ärger", "don", "t", "x", "y"]
    assert spelling_variants(words(docs.limit(0))).count() == 0
