import random

import numpy as np
import pytest

from ergflow.llm.ngram_join import ngram_join, part_keys
from ergflow.llm.set_products import overlaps

DDL = "doc_id bigint, text string, parts string"


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def expected_components(rows, width, percent):
    """Smallest id reachable, by comparing all pairs."""
    sets = [(i, shingles(t, width)) for i, t in rows]
    label = {i: i for i, _ in sets}
    links = [
        (a, b) for k, (a, x) in enumerate(sets) for b, y in sets[:k] if x and y and 100 * len(x & y) >= percent * len(x | y)
    ]
    while moved := [(a, b) for a, b in links if label[a] != label[b]]:
        for a, b in moved:
            label[a] = label[b] = min(label[a], label[b])
    return label


def edits_of_one_text(n, most, seed=5):
    """Made-up copies with up to ``most`` replaced words, so that many are only alike to some others."""
    rng = random.Random(seed)
    base = [f"w{k}" for k in range(150)]
    out = []
    for k in range(n):
        words = list(base)
        for _ in range(rng.randint(0, most)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(40)}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 75)])
def test_links_match_comparison_of_all_pairs(spark, width, percent):
    passage = " ".join(f"p{k}" for k in range(60))  # repeated by texts that are otherwise unlike
    rng = random.Random(1)
    others = [f"{passage} " + " ".join(rng.choices("abcdefghijklmnop", k=90)) for _ in range(40)]
    odd = [None, "", " \n\t", "one two", "ONE two", "two one", "A b c", "a B\tc", "É b c", "é b c"]
    rows = list(enumerate(edits_of_one_text(700, 9) + others + odd))
    found = ngram_join(spark.createDataFrame([(i, t, "x") for i, t in rows], DDL), width, percent).collect()
    expected = expected_components(rows, width, percent)
    assert len(set(expected.values())) > 60  # some edits stay apart
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t, width)) for i, t in rows}


def test_repeated_ids_missing_ids_and_empty_table(spark):
    assert ngram_join(spark.createDataFrame([], DDL)).count() == 0
    rows = [(None, "a b c", ""), (2, "a b c", ""), (2, "a b c", ""), (2, "d e f", ""), (1, "d e f", ""), (3, None, "")]
    found = ngram_join(spark.createDataFrame(rows, DDL)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (2, 1), (2, 2), (2, 2), (3, 3)]


def test_overlaps_of_sets():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 5000, n).astype(np.uint64)) for n in (1, 3, 4000, 900, 20)]
    assert overlaps(sets[:2], sets).tolist() == [[len(np.intersect1d(x, y)) for y in sets] for x in sets[:2]]
    assert overlaps(sets, sets).tolist() == [[len(np.intersect1d(x, y)) for y in sets] for x in sets]


@pytest.mark.parametrize("percent", [75, 90, 100])
def test_alike_sets_agree_on_a_part(percent):
    rng = np.random.default_rng(2)
    for size in [1, 2, 9, 10, 11, 19, 20, 57, 300, 2000] * 5:
        union = rng.integers(0, 1 << 62, size).astype(np.uint64)
        differing = size * (100 - percent) // 100  # the most that is allowed, on either side or on both
        cut = rng.integers(0, differing + 1)
        keys = part_keys([np.sort(union[cut:]), np.zeros(0, np.uint64), np.sort(np.r_[union[:cut], union[differing:]])], percent)
        assert np.intersect1d(keys[0], keys[2]).size and not keys[1].size
