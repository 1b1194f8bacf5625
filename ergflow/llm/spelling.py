"""Spelling variants: words one edit apart, and the most frequent form that each leads to.

Words one edit apart agree in their first half or in their last half. So each word is dealt to one group
by either half, and each group's sorted words are scanned by dynamic programming (``near_pairs``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergflow.session import checkpoint_root

RUNS = "[A-Za-zÀ-ÿ]+"
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK_WORDS = 5000
FAR = 9  # any number of edits above one


def words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters in ``docs(doc_id, text)``, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(RUNS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", A_TO_Z, A_TO_Z.lower()))


def near_pairs(vocabulary: list[str]) -> Iterator[tuple[int, int]]:
    """Positions ``(i, j)``, i < j, of the words one edit apart in a sorted list without repeats.

    For each word the later ones are scanned in order. Row d of the edit matrix compares the first d letters of the
    scanned word with the first d - 1, d and d + 1 of the given one; cells further off exceed one edit anyway. A scanned
    word reuses the rows of the prefix it shares with its predecessor. Once a row exceeds one edit throughout, so do all
    words with that prefix, and the scan continues behind them.
    """
    n = len(vocabulary)
    shared = [0] * n  # letters that a word has in common with its predecessor
    for j in range(1, n):
        a, b = vocabulary[j - 1], vocabulary[j]
        shared[j] = next((d for d, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    behind = [n] * n  # the next word that shares fewer letters with its predecessor
    for j in reversed(range(n - 1)):
        k = j + 1
        while k < n and shared[k] >= shared[j]:
            k = behind[k]
        behind[j] = k
    for i, word in enumerate(vocabulary):
        size = len(word)
        rows = [(1 if d else FAR, 0, 1 if d < size else FAR) for d in range(size + 1)] + [(FAR, FAR, FAR)] * 2
        j = i + 1
        while j < n:
            other, depth = vocabulary[j], shared[j]
            low, same, high = rows[depth]
            while depth < len(other) and (low < 2 or same < 2 or high < 2):
                letter = other[depth]
                depth += 1
                low = min(low + (word[depth - 2] != letter), same + 1) if 1 < depth < size + 2 else same + 1 if depth == 1 else FAR
                same = min(same + (word[depth - 1] != letter), high + 1, low + 1) if depth <= size else FAR
                high = min(high + (word[depth] != letter), same + 1) if depth < size else FAR
                rows[depth] = (low, same, high)
            j += 1
            if low > 1 and same > 1 and high > 1:
                while j < n and shared[j] >= depth:
                    j = behind[j]
            elif -1 <= len(other) - size <= 1 and (high, same, low)[len(other) - size + 1] == 1:
                yield i, j - 1


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs ``(word, n, near, near_n)`` of words one edit apart, in both directions, for ``vocabulary(word, n)``.

    A pair whose shorter word has m letters agrees in the first m // 2 letters or in the last m - m // 2. Groups of more
    than ``BLOCK_WORDS`` words are split into blocks, and every two blocks are scanned together.
    """
    size, short = F.length("word"), F.col("short")
    half = F.floor(short / 2).cast("int")
    dealt = (
        vocabulary.withColumn("short", F.explode(F.array(size - 1, size)))
        .where("short > 0")
        .withColumn("end", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("part", F.when(F.col("end"), F.substring(F.reverse("word"), F.lit(1), short - half)).otherwise(F.substring("word", F.lit(1), half)))
    )
    group = ["short", "end", "part"]
    blocks = dealt.groupBy(*group).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    dealt = (
        dealt.join(blocks.select(*group, F.ceil(F.col("members") / BLOCK_WORDS).cast("int").alias("blocks")), group)
        .withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*group, F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "word", "n")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (short, end, _, first, second), members in groupby(rows, key=itemgetter(0, 1, 2, 3, 4)):
            known = {word[::-1] if end else word: (own, word, n) for *_, own, word, n in members}
            in_order = sorted(known)
            found = []
            for i, j in near_pairs(in_order):
                (own, x, x_n), (other, y, y_n) = known[in_order[i]], known[in_order[j]]
                apart = {own, other} == {first, second}  # pairs within a block are found where it meets itself
                if apart and min(len(x), len(y)) == short and not (end and x[: short // 2] == y[: short // 2]):
                    found += [(x, x_n, y, y_n), (y, y_n, x, x_n)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["word", "n", "near", "near_n"])

    key = [*group, "first", "second"]
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "word string, n bigint, near string, near_n bigint")


def spelling_variants(occurrences: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Spelling variants among the words of ``occurrences(word)``, one row per use of a word.

    Takes the words of at least ``min_length`` letters that occur ``min_count`` times or more; nulls are ignored. One row per word:
    ``word``; ``form``, the most frequent word one edit apart if it occurs at least twice as often, else null (of
    equally frequent ones the first in code-point order); ``root``, where following forms ends; ``n``, its occurrences; ``n_near``, the
    words one edit apart; and ``form_n``, the occurrences of its form.
    """
    checkpoint_root(occurrences.sparkSession)
    counted = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = counted.where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    often = -F.col("best.rank") >= 2 * F.col("n")
    forms = vocabulary.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    # Every round doubles the steps taken. Counts double at each step, so there are few.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
