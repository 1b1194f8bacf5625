"""Language identification with bitmask n-gram filters.

A bit-sliced Bloom filter holds the typical n-grams of all languages at once: each slot is one
integer with a bit per language, so combining an n-gram's slots with AND answers "which
languages have it?" for all languages in one step. A text's n-grams are looked up, the answers
are counted per language, and the count that chance alone would give at each language's filter
density is taken off. The highest corrected count decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.llm.hashing import U64, mix, text_pieces
from ergflow.session import checkpoint_root
from ergflow.sources.tables import read_table

GRAM = 4  # bytes of lower-case UTF-8
SLOT_BITS, HASHES = 20, 2
SAMPLE_PER_LANGUAGE = 2_000
TYPICAL_SHARE = 0.05  # an n-gram is typical of a language if this share of its texts has it
UNKNOWN = "und"
# ASCII bytes other than lower-case letters separate words.
LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def _grams(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, number of rows, n-grams as integers, row of each)`` for pieces of the texts."""
    column = pa.array([f" {(t or '').lower()} " for t in texts], pa.large_string())
    for first, data, offsets in text_pieces(column):
        data = LETTERS[data].astype(np.uint32)
        n = max(len(data) - GRAM + 1, 0)
        grams = sum((data[j : n + j] << (8 * j) for j in range(GRAM)), np.zeros(n, np.uint32))
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        blank = (data[:-1] == 32) & (data[1:] == 32)  # two separators in a row say nothing
        keep = (row[:n] == row[GRAM - 1 : n + GRAM - 1]) & ~(blank[:n] | blank[1 : n + 1] | blank[2 : n + 2])
        yield first, len(offsets) - 1, grams[keep], row[:n][keep]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = mix(grams.astype(U64) + U64(1))
    return [(mixed >> U64(k * SLOT_BITS)) & U64((1 << SLOT_BITS) - 1) for k in range(HASHES)]


class LanguageFilters:
    """The filters: one 64-bit word per slot for each 64 languages."""

    def __init__(self, typical: dict[str, np.ndarray]) -> None:
        self.languages = sorted(typical)
        self.words = np.zeros((-(-len(typical) // 64), 1 << SLOT_BITS), U64)
        self.chance = np.zeros(len(typical))
        for k, language in enumerate(self.languages):
            taken = np.zeros(1 << SLOT_BITS, bool)
            for slots in _slots(typical[language]):
                taken[slots] = True
            self.words[k // 64] |= taken.astype(U64) << U64(k % 64)
            self.chance[k] = taken.mean() ** HASHES

    def counts(self, grams: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
        """Per text and language, the n-grams it has of that language, less those expected by chance."""
        slots, total = _slots(grams), np.bincount(rows, minlength=n_rows)
        out = np.zeros((n_rows, len(self.languages)))
        for w, words in enumerate(self.words):
            members = words[slots[0]]
            for other in slots[1:]:
                members &= words[other]
            for k in range(64 * w, min(64 * w + 64, len(self.languages))):
                found = np.bincount(rows[(members >> U64(k % 64)) & U64(1) != 0], minlength=n_rows)
                out[:, k] = np.maximum(found - self.chance[k] * total, 0) / (1 - self.chance[k])
        return out


def learn_filters(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Filters from ``labelled(doc_id, text, lang)``, of which about ``per_language`` texts per language are read.

    Only n-grams that a fixed share of a language's texts have reach the driver, so their number is bounded.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters({})
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for first, _, grams, rows in _grams(batch.column(1).to_pylist()):
                pairs = np.unique(rows.astype(U64) << U64(32) | grams.astype(U64))
                owner = languages[first + (pairs >> U64(32)).astype(np.int64)]
                for language in set(owner):
                    found, texts = np.unique(pairs[owner == language] & U64(0xFFFFFFFF), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(found)), pa.array(found.astype(np.int64)), pa.array(texts.astype(np.int64))],
                        ["lang", "gram", "texts"],
                    )

    drawn = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    least = F.element_at(F.create_map(*[F.lit(x) for k, n in drawn.items() for x in (k, n * TYPICAL_SHARE)] or [F.lit(""), F.lit(0.0)]), F.col("lang"))
    typical = (
        sample.mapInArrow(run, "lang string, gram bigint, texts bigint")
        .groupBy("lang", "gram").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least)
        .groupBy("lang").agg(F.collect_list("gram").alias("grams"))
    )
    return LanguageFilters({r["lang"]: np.array(r["grams"], np.uint32) for r in typical.collect()})


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for ``docs(doc_id, text)``; other columns are ignored.

    ``score`` is the winner's share of all corrected counts. A null text or one without a letter
    is ``und`` with score 0, and so is every text if no language was learned. Ties go to the
    language that comes first in the alphabet.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vars(filters))  # 8 MB for each 64 languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageFilters({})
        vars(known).update(shipped.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, scores = [], []
            for first, n, grams, rows in _grams(texts):
                counts = known.counts(grams, rows, n)
                for text, count in zip(texts[first : first + n], counts, strict=True):
                    found = bool(known.languages and text and any(map(str.isalpha, text)))
                    names.append(known.languages[int(count.argmax())] if found else UNKNOWN)
                    scores.append(float(count.max() / max(count.sum(), 1e-9)) if found else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest measure accuracy."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify(docs, learn_filters(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
