"""Text quality from weak labels.

Simple labellers vote on each document: too many symbols, shouting, repetition, little variety,
flagged words and so on. Each is wrong at times and many abstain. Expectation-maximisation over
the counts of all vote patterns estimates how accurate each labeller is, without true labels,
and gives every pattern a probability of being unfit. These probabilities train a linear scorer
over hashed words and measures, which then rates every document, including those on which the
labellers disagree or abstain.

Only vote pattern counts (at most 3 to the number of labellers, whatever the corpus) and bounded
training samples reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.session import checkpoint_root
from ergflow.sources.tables import read_table

FEATURES = 1 << 18
SAMPLE_DOCUMENTS = 6_000
WORD_WEIGHT = 0.5
ABSTAIN, GOOD, BAD = "0", "1", "2"
SYMBOLS = b"#$%&*|<>{}[]\\^~=_@"
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
EDGES = b".,;:!?\"'()#$%&*|"

# labeller: (measure, bad above, good up to); None: never votes so.
LABELLERS = {
    "symbols": ("symbols", 0.3, 0.05),
    "doubled_marks": ("doubled", 0.1, None),
    "bare_symbols": ("bare", 0.1, None),
    "shouting": ("upper", 0.5, 0.2),
    "repeated_words": ("repeated", 0.2, None),
    "little_variety": ("sameness", 0.6, 0.3),
    "repeated_lines": ("lines", 0.5, None),
    "flagged_words": ("flagged", 1, None),
    "different_flagged_words": ("flagged_kinds", 1, None),
}


def measures(text: bytes, flagged: frozenset[bytes]) -> tuple[dict[str, float], set[bytes]]:
    """Measures of a text, mostly shares of its words, and its distinct words in lower case."""
    words = text.lower().split()
    n, distinct = max(len(words), 1), {word.strip(EDGES) for word in set(words)}

    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    upper, lines, hits = count(UPPER), text.split(b"\n"), distinct & flagged
    return {
        "symbols": count(SYMBOLS) / n,
        "doubled": sum(text.count(mark) for mark in (b"!!", b"##", b"$$", b"%%", b"&&", b"**", b"||")) / n,
        "bare": (words.count(b"|") + words.count(b"*") + words.count(b"-")) / n,
        "upper": upper / max(upper + count(LOWER), 1),
        "repeated": sum(map(eq, words, words[1:])) / n,
        "sameness": max(0.0, 1 - len(distinct) / (4 * n**0.5)) if n >= 20 else 0.0,
        "lines": 1 - len(set(lines)) / len(lines) if len(lines) > 3 else 0.0,
        "flagged": sum(word.strip(EDGES) in hits for word in words) if hits else 0,
        "flagged_kinds": len(hits),
    }, distinct


def votes(found: dict[str, float]) -> str:
    return "".join(
        BAD if found[m] > bad else GOOD if good is not None and found[m] <= good else ABSTAIN for m, bad, good in LABELLERS.values()
    )


def features(found: dict[str, float], words: set[bytes]) -> np.ndarray:
    """Hashed features: first each measure in steps of a factor of two, then each distinct word."""
    steps = [f"\0{name} {max(-7, int(np.log2(value))) if value else 'none'}".encode() for name, value in found.items()]
    return np.array([zlib.crc32(x) % FEATURES for x in [*steps, *words]])


def feature_weights(n: int) -> np.ndarray:
    """Measures count fully; the words share a weight, so that long texts are not judged by their length."""
    steps = len(LABELLERS)
    return np.r_[np.ones(steps), np.full(n - steps, WORD_WEIGHT / max(n - steps, 1) ** 0.5)]


def _sampled(docs: DataFrame, n: int, limit: int) -> DataFrame:
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < limit / max(n, 1) * (1 << 20))


def flagged_words(docs: DataFrame, labels: DataFrame, limit: int = 20_000) -> frozenset[bytes]:
    """Words that abusive texts share and others do not, from about ``limit`` texts of ``labels(doc_id, toxic)``."""
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("long").alias("_toxic")).dropDuplicates(["doc_id"])
    n, abusive = known.agg(F.count(F.lit(1)), F.sum("_toxic")).first()
    sample = _sampled(docs, n, limit).join(_sampled(known, n, limit), "doc_id").select("text", "_toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0).cast(pa.large_binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = sorted({word.strip(EDGES) for word in (text or b"").lower().split()} - {b""})
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([toxic] * len(words), pa.int64())], ["word", "toxic"])

    least = max(4, 0.01 * (abusive or 0) * min(1, limit / max(n, 1)))
    counted = sample.mapInArrow(run, "word binary, toxic bigint").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    return frozenset(bytes(r["word"]) for r in counted.where((F.col("bad") >= least) & (F.col("bad") >= 0.8 * F.col("n"))).select("word").collect())


def labeller_model(patterns: dict[str, int], rounds: int = 200) -> tuple[dict[str, float], np.ndarray]:
    """Expectation-maximisation: per vote pattern the probability of being unfit, and the labellers' rates.

    ``rates[y, v, j]`` is how often labeller j gives vote v (0 abstains, 1 good, 2 bad) on fit
    (y = 0) and unfit (y = 1) texts. The start takes any "bad" vote as a sign of an unfit text.
    """
    table = np.array([[int(c) for c in p] for p in patterns]).reshape(len(patterns), len(LABELLERS) if not patterns else -1)
    weight = np.array(list(patterns.values()), float)
    given = np.stack([table == v for v in range(3)]).astype(float)  # vote, pattern, labeller
    unfit, rates = np.where(given[2].any(axis=1), 0.9, 0.1), np.zeros((2, 3, table.shape[1]))
    for _ in range(rounds):
        both = np.stack([1 - unfit, unfit]) * weight
        share = (both.sum(axis=1) + 1) / (weight.sum() + 2)
        rates = np.einsum("yp,vpj->yvj", both, given) + 0.1
        rates /= rates.sum(axis=1, keepdims=True)
        score = np.log(share)[:, None] + np.einsum("yvj,vpj->yp", np.log(rates), given)
        unfit = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
    return dict(zip(patterns, unfit.tolist(), strict=True)), rates


def train_scorer(rows: list[np.ndarray], targets: np.ndarray, rounds: int = 100, rate: float = 0.3, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer over hashed features; the last one is the constant."""
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    if not rows:
        return weights
    sizes = np.array([len(r) + 1 for r in rows])
    index = np.concatenate([np.r_[r, FEATURES] for r in rows]).astype(np.int64)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    values = np.concatenate([np.r_[feature_weights(len(r)), 1.0] for r in rows])
    for _ in range(rounds):
        scores = np.add.reduceat(weights[index] * values, starts)
        error = (1 / (1 + np.exp(-np.clip(scores, -50, 50))) - targets) / len(rows)
        step = np.bincount(index, np.repeat(error, sizes) * values, FEATURES + 1) + decay * weights
        squares += step**2
        weights -= rate * step / np.sqrt(squares)
    return weights


def rate_quality(docs: DataFrame, flagged: frozenset[bytes] = frozenset(), keep: bool = False) -> DataFrame:
    """Quality of ``docs(doc_id, text)``; other columns are ignored.

    One row per input row: ``doc_id``, ``votes`` (one digit per labeller: 0 abstains, 1 good, 2 bad),
    ``unfit`` (probability from the scorer) and ``kept`` (``unfit`` below one half). With ``keep``, the
    kept input rows are returned instead, with all their columns. Null, empty and blank texts hold
    nothing to learn from: they have ``unfit`` 1 and are not kept.
    """
    checkpoint_root(docs.sparkSession)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(2).to_pylist() if batch.num_columns == 3 else [False] * batch.num_rows
            given, rows = [], []
            for text, chosen in zip(batch.column(1).cast(pa.large_binary()), marks, strict=True):
                found, words = measures(text.as_py() or b"", flagged)
                given.append(votes(found))
                rows.append(features(found, words) if chosen else None)
            yield pa.RecordBatch.from_arrays([pa.array(given, pa.string()), pa.array(rows, pa.list_(pa.int64()))], ["votes", "features"])

    ids = docs.select("doc_id", "text").where(F.trim("text") != "")
    n = ids.count()
    chosen = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < SAMPLE_DOCUMENTS / max(n, 1) * (1 << 20), F.lit(False))
    voted = ids.withColumn("chosen", chosen).mapInArrow(vote, "votes string, features array<bigint>").checkpoint()
    chances, _ = labeller_model({r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()})
    sample = voted.where("features is not null").toArrow()
    rows = [r.values.to_numpy() for r in sample.column("features").combine_chunks()] if len(sample) else []
    weights = train_scorer(rows, np.array([chances[v] for v in sample.column("votes").to_pylist()]))
    shipped = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(text: bytes | None) -> tuple[str, float]:
        found, words = measures(text or b"", flagged)
        if not text or not text.strip():
            return votes(found), 1.0
        index = features(found, words)
        total = shipped.value[index] @ feature_weights(len(index)) + shipped.value[FEATURES]
        return votes(found), float(1 / (1 + np.exp(-np.clip(total, -50, 50))))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [score(t.as_py()) for t in batch.column(1).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v for v, _ in scored], pa.string()), pa.array([u for _, u in scored], pa.float64())], ["doc_id", "votes", "unfit"])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.large_binary())
            yield batch.filter(pa.array([score(t.as_py())[1] < 0.5 for t in texts], pa.bool_()))

    if keep:
        return docs.mapInArrow(select, docs.schema)
    rated = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id bigint, votes string, unfit double")
    return rated.withColumn("kept", F.col("unfit") < 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, to leave junk and abuse out of training data."""
    docs = read_table(spark, tables_dir, "documents")
    return rate_quality(docs, flagged_words(docs, read_table(spark, tables_dir, "labels")))
