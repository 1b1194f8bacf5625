"""Packing tokenised documents into training sequences by large-item matching.

A plan needs only how many pieces there are of each length (at most one count per length up
to the capacity), so it costs the same for a thousand documents or a billion:

1. Pieces above a third of the capacity fit at most twice per sequence. From the longest down,
   each takes the longest partner that still fits, which is the best possible such matching.
2. Shorter pieces, longest first, go where they leave the smallest gap.

The plan says, for the n-th piece of each length, its sequence and offset. Spark numbers the
pieces of each length across tasks and every task looks its pieces up in the plan. No length,
however common, is gathered in one task.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ergflow.session import checkpoint_root
from ergflow.sources.tables import read_table

CAPACITY, END_ID = 4096, 1
PIECES_DDL = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
)
REMEMBERED_WORDS = 1_000_000
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class _Remembered(dict):
    """Results of ``work`` by argument, each worked out when first asked for."""

    def __init__(self, work: Callable[[bytes], bytes]) -> None:
        self.work = work

    def __missing__(self, word: bytes) -> bytes:
        found = self[word] = self.work(word)
        return found


class WordTokenizer:
    """Token ids of texts, word by word: the vocabulary never joins text across white space.

    Each distinct word is tokenised once and remembered. Words of letters only go straight to
    the BPE model, as normalising and splitting leave them whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known = _Remembered(self._word)
        # The byte alphabet of byte-level BPE: printable bytes stand for themselves, the rest follow from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (256 + n for n in range(256))
        self.alphabet = {b: b if b in printable else next(others) for b in range(256)}

    def _encode(self, text: bytes) -> bytes:
        encoded = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False)
        return np.array(encoded.ids, "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        """Ids of a new word. Letters and the marks after them are split anyway, so each part is looked up."""
        core = word.rstrip(MARKS)
        text = core.decode("utf-8", "replace")
        if not text.isalpha() or not (text.isascii() or max(text) < "ɐ" and "İ" not in text):
            return self._encode(word)
        if len(core) < len(word):
            return self.known[core] + self.known[word[len(core) :]]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).lower().encode().decode("latin-1").translate(self.alphabet)
        ids = [token.id for token in self.model.tokenize(text)]
        return pack_ids("<%dI" % len(ids), *ids)

    def ids(self, text: bytes) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if b"<|" in text:  # may hold a special token, which is case-sensitive
            return self._encode(text)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, text.lower().split()))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Tokenised documents, cut only where longer than ``capacity``; ``nth`` numbers a task's pieces of a length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, end = WordTokenizer(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        names = [field.split()[0] for field in PIECES_DDL.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                ids = tokenizer.ids(text.as_py() or b"") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.mapInArrow(run, PIECES_DDL)


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows ``(length, nth, sequence, per sequence, offset)``.

    A row places the pieces of its length from ``nth`` on: ``per sequence`` of them side by side
    from ``offset`` in ``sequence``, the next ones in the sequence after it, and so on.
    """
    left, taken, rows = dict(counts), defaultdict(int), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs (first sequence, how many)
    frees: list[int] = []
    n_sequences = 0

    def place(length: int, first: int, sequences: int, each: int, free: int) -> None:
        rows.append((length, taken[length], first, each, capacity - free))
        taken[length] += sequences * each
        left[length] -= sequences * each

    def keep(free: int, first: int, sequences: int) -> None:
        if free and sequences:
            if not gaps[free]:
                insort(frees, free)
            gaps[free].append((first, sequences))

    large = sorted(x for x in counts if 3 * x > capacity)
    for length in reversed(large):
        while left[length]:
            k = bisect_left(large, min(length, capacity - length) + 1) - 1
            while k >= 0 and left[large[k]] < 1 + (large[k] == length):
                k -= 1
            if k < 0:
                n = left[length]
                place(length, n_sequences, n, 1, capacity)
                keep(capacity - length, n_sequences, n)
            elif (partner := large[k]) == length:
                n = left[length] // 2
                place(length, n_sequences, n, 2, capacity)
                keep(capacity - 2 * length, n_sequences, n)
            else:
                n = min(left[length], left[partner])
                place(length, n_sequences, n, 1, capacity)
                place(partner, n_sequences, n, 1, capacity - length)
                keep(capacity - length - partner, n_sequences, n)
            n_sequences += n
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(frees, length)
            if k < len(frees):
                free = frees[k]
                first, sequences = gaps[free].pop()
                if not gaps[free]:
                    del frees[k]
            else:
                free, first = capacity, n_sequences
                sequences = -(-left[length] // (capacity // length))
                n_sequences += sequences
            each = free // length
            full = min(sequences, left[length] // each)
            if full:
                place(length, first, full, each, free)
                keep(free - each * length, first, full)
            if full < sequences and (rest := min(left[length], each)):
                place(length, first + full, 1, rest, free)
                keep(free - rest * length, first + full, 1)
                full += 1
            keep(free, first + full, sequences - full)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens; other columns are ignored.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``. Every document ends with the end id 1, so a null or empty text is one token long.
    Repeated rows are packed as often as they occur; null ids stay null.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = token_pieces(docs, tokenizer_path, capacity).checkpoint()  # fixes which task numbered what
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = packing_plan(counts, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, each, offset = plan.T
        keys = length << 44 | first
        for batch in batches:
            mine, nth = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in ("length", "index"))
            row = np.searchsorted(keys, mine << 44 | nth, "right") - 1
            turn, place = np.divmod(nth - first[row], each[row])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[row] + turn), pa.array(offset[row] + place * mine)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    return (
        pieces.join(starts, ["length", "task"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("earlier")).alias("index"))
        .mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens, with as little padding as possible."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
