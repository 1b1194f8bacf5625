"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

Patterns are all windows of ten consecutive words of the benchmark texts. For patterns of one
length a shift table says, for the two words at the current position, how far the search can
jump without missing a pattern: nine words for two words that no pattern has. Where the shift
is zero, the two words select a bucket of patterns that end with them, and a direct comparison
confirms the occurrence.

The benchmark's windows are split into blocks of bounded size. The documents are searched once
per block, so a benchmark of any size needs no more memory; usually there is one block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.session import checkpoint_root
from ergflow.sources.tables import read_table

WINDOW = 10
BLOCK_BYTES = 64 << 20
# Words are runs of digits, lower-case ASCII letters and any non-ASCII characters.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


class ShiftTable:
    """Wu-Manber tables for patterns of ``length`` words each."""

    def __init__(self, length: int, patterns: dict[bytes, set[str]]) -> None:
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, set[str]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            words = pattern.split(b" ")
            for end in range(self.block, length + 1):
                key = b" ".join(words[end - self.block : end])
                self.shifts[key] = min(self.shifts.get(key, self.jump), length - end)
            self.buckets[key][pattern] = items

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """``(first word, items)`` of every occurrence."""
        end, block, jump, shifts = self.length, self.block, self.jump, self.shifts
        while end <= len(words):
            key = b" ".join(words[end - block : end])
            if shift := shifts.get(key, jump):
                end += shift
                continue
            if items := self.buckets[key].get(b" ".join(words[end - self.length : end])):
                yield end - self.length, items
            end += 1


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Distinct ``(length, words, item_id)``; a text of fewer words than ``width`` is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist(), strict=True):
                words = words_of(text)
                size = min(width, len(words))
                rows |= {(size, b" ".join(words[k : k + size]), item) for k in range(len(words) - size + 1) if size}
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.string()), strict=True)],
                ["length", "words", "item_id"],
            )

    return benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(run, "length int, words binary, item_id string").distinct()


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _shipped(spark: SparkSession, windows: DataFrame) -> Broadcast:
    """The windows of a block, by length, for the tasks to make their search tables from."""
    patterns: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for row in windows.toLocalIterator():
        patterns[row["length"]][bytes(row["words"])].add(row["item_id"])
    return spark.sparkContext.broadcast({k: dict(v) for k, v in patterns.items()})


def _search(docs: DataFrame, windows: DataFrame, last: bool) -> DataFrame:
    """Add the occurrences of one block of windows to ``hits`` and ``items``; the last search drops the text."""
    shipped = _shipped(docs.sparkSession, windows)
    names = ["doc_id", *["text"] * (not last), "n_words", "hits", "items"]
    spans = pa.list_(pa.list_(pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [ShiftTable(length, found) for length, found in shipped.value.items()]
        for batch in batches:
            counts, all_hits, all_items = [], [], []
            texts = batch.column(1).cast(pa.large_binary())
            for text, hits, items in zip(texts, batch.column(3), batch.column(4), strict=True):
                words = words_of(text.as_py())
                found, named = hits.as_py(), {*items.as_py()}
                for table in tables:
                    for start, ids in table.search(words):
                        found.append((start, start + table.length))
                        named |= ids
                counts.append(len(words))
                all_hits.append(merged(found))
                all_items.append(sorted(named - {None}))
            new = [pa.array(counts, pa.int64()), pa.array(all_hits, spans), pa.array(all_items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: 1 + (not last)], *new], names)

    text = "" if last else "text string, "
    return docs.mapInArrow(run, f"doc_id bigint, {text}n_words bigint, hits array<array<bigint>>, items array<string>")


def _window_blocks(benchmark: DataFrame, width: int, block_bytes: int) -> list[DataFrame]:
    """The windows of the benchmark texts in blocks of about ``block_bytes``; at least one block."""
    windows = benchmark_windows(benchmark, width).checkpoint()
    size = windows.agg(F.sum(F.length("words") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    return [windows.where(F.pmod(F.xxhash64("words", "item_id"), F.lit(blocks)) == k) for k in range(blocks)]


def drop_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` repeats no passage of ``benchmark(item_id, text)``, with all their columns.

    Every row is judged on its own, whatever its id. Null and empty texts repeat nothing and stay.
    """
    checkpoint_root(docs.sparkSession)
    at = docs.columns.index("text")
    for windows in _window_blocks(benchmark, width, block_bytes):
        shipped = _shipped(docs.sparkSession, windows)

        def clean(batches: Iterator[pa.RecordBatch], shipped: Broadcast = shipped) -> Iterator[pa.RecordBatch]:
            tables = [ShiftTable(length, found) for length, found in shipped.value.items()]
            for batch in batches:
                texts = (words_of(t.as_py()) for t in batch.column(at).cast(pa.large_binary()))
                yield batch.filter(pa.array([not any(next(table.search(words), None) for table in tables) for words in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages in ``docs(doc_id, text)`` from ``benchmark(item_id, text)``; other columns are ignored.

    One row per document: ``doc_id``, ``n_words``, ``hits`` (merged word ranges, end exclusive) and
    ``items`` (sorted ids of the items found, as text). Null and empty texts have no words and hit
    nothing. Items without an id mark words but are not listed; repeated item ids count as one item.
    """
    checkpoint_root(docs.sparkSession)
    blocks = _window_blocks(benchmark, width, block_bytes)
    found = docs.select(
        F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<array<bigint>>)").alias("hits"), F.expr("cast(array() as array<string>)").alias("items"),
    )
    for k, block in enumerate(blocks):
        found = _search(found, block, k == len(blocks) - 1)
        if k < len(blocks) - 1:
            found = found.checkpoint()
    return found


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark texts, to keep test questions out of training data."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
