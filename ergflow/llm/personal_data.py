"""Personal data in documents: exact patterns plus a linear-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers that are well formed.
The random field labels every word from its shape and its neighbours' shapes (``a.b9@c.org``
has the shape ``a.a9@a.a``), so it also finds written variants that the patterns reject, such as
national phone numbers. It is trained from a small labelled table and decoded by Viterbi in
numpy for thousands of lines at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.llm.hashing import SPACE, WordHasher, text_pieces
from ergflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS_DDL = "array<struct<rank:int,start:bigint,end:bigint,learned:boolean>>"

# Made-up sentences; [kind text] marks personal data. Reserved example domains, numbers and networks only.
LABELLED_SENTENCES = (
    "Please write to [email ann.lee@example.com] before Friday.",
    "Kontakt: [email info@beispiel.example] oder Telefon [phone 030 5550 1234]",
    "Call [phone (555) 010-9999] or [phone 555-010-1234] after noon",
    "Ring [phone +44 (020) 7946 0958] today, or [phone 020 7946 0999].",
    "tel [phone +1 (555) 010-4477] fax [phone +1 (555) 010-4478]",
    "Appelez le [phone 01 99 00 12 34] ou le [phone +33 1 99 00 56 78] avant midi",
    "Llame al [phone 555-0199] para pedir una cita",
    "The server at [ip 192.0.2.17] refused the login from [ip 198.51.100.204] again",
    "address [ip 203.0.113.9] was blocked",
    "Paid with card [card 4111 1111 1111 1111] in June",
    "card number [card 4111111111111111] expired",
    "Karte [card 5500-0000-0000-0004] gesperrt",
    "mail [email j.doe99@mail.example.org] and [email team_7@example.net] about it",
    "On 2021-03-04 we sold 1,250 units at 19.99 each.",
    "Version 2.0 of the License, see section 4.1 and 10.2.3 for terms.",
    "In 1999 about 25,000 people lived there; by 2010 it was 31000.",
    "The train leaves at 10:45 from platform 9 and arrives at 12:05",
    "token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\" was logged",
    "commit 9f86d081884c7d65 fixed issue 1234 in build 20210304",
    "and the rest of it was, as they said, well known to all of us.",
    "See https://www.example.org/page/25 or figure 3 (page 118).",
    "Was it 3-4 or 10-12 days? Nobody knew!",
    "A1 B2 C3 | x | y | z ### $$$ &&& 5% of 40%",
    "GREAT!! OFFER!! NOW!! 50% OFF!!",
)
MARK = re.compile(r"\[(\w+) ([^\]]*)\]")

# One class per byte: letters a or A, digits 9, everything else itself; non-ASCII bytes are letters.
SHAPE = np.array([57 if 48 <= b <= 57 else 65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else b for b in range(256)], np.uint8)


def word_shapes(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher):
    """``(starts, ends, shape number, shapes)`` of a piece's words; runs of letters count as one."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.r_[True, ~inside[:-1]]))
    ends = np.flatnonzero(inside & (edge[1:] | np.r_[~inside[1:], True])) + 1
    classes = SHAPE[data]
    repeat = np.r_[False, (classes[1:] == classes[:-1]) & ((classes[1:] == 97) | (classes[1:] == 65))]
    repeat[starts] = False
    kept = np.r_[0, np.cumsum(~repeat)]
    short = classes[~repeat]
    # Upper and lower case must differ here, so A becomes a byte that the word hash keeps apart.
    hashes, _ = hasher.words(np.where(short == 65, np.uint8(1), short), kept[offsets])
    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    shapes = [short[kept[starts[i]] : kept[ends[i]]].tobytes().decode("latin-1") for i in first]
    return starts, ends, number, shapes


def shape_features(shape: str) -> list[str]:
    """What the random field sees of a word: its shape, the shape without outer marks, and counts."""
    core = shape.strip("()[]{}<>.,;:!?\"'#$%&*|")
    digits = core.count("9")
    return [
        f"core={core[:40]}", f"marks={''.join(sorted(set(core) - set('aA9')))}", f"digits={min(digits, 20)}",
        f"letters={'a' in core.lower()},{digits > 0}", f"open={shape[:1] in '(+'}",
    ]


class RandomField:
    """Linear-chain conditional random field with emissions from the shapes at places -1, 0 and 1."""

    def __init__(self, labels: tuple[str, ...]) -> None:
        self.labels, n = labels, len(labels)
        self.weights: list[dict[str, np.ndarray]] = [{}, {}, {}]
        self.moves = np.zeros((n, n))

    def tables(self, shapes: list[str]) -> list[np.ndarray]:
        """Per place, the score of every shape for every label; a last row stands for no neighbour."""
        none = np.zeros(len(self.labels))
        out = []
        for weights in self.weights:
            rows = [sum((weights.get(f, none) for f in shape_features(s)), none) for s in shapes]
            out.append(np.array([*rows, weights.get("edge", none)]))
        return out

    def train(self, sentences: list[tuple[list[str], list[int]]], rounds: int = 300, rate: float = 0.3, decay: float = 0.003) -> None:
        """Raise the likelihood of the labels by gradient steps of adaptive size."""
        n, squares = len(self.labels), {}
        for _ in range(rounds):
            change: dict = {}
            moves = np.zeros((n, n))
            for shapes, labels in sentences:
                features = [["edge"], *map(shape_features, shapes), ["edge"]]
                size = len(shapes)
                scores = np.zeros((size, n))
                for t in range(size):
                    for place in range(3):
                        for f in features[t + place]:
                            scores[t] += self.weights[place].get(f, 0.0)
                ahead, back = np.zeros((size, n)), np.zeros((size, n))
                ahead[0] = scores[0]
                for t in range(1, size):
                    ahead[t] = scores[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + self.moves, axis=0)
                for t in range(size - 2, -1, -1):
                    back[t] = np.logaddexp.reduce(self.moves + scores[t + 1] + back[t + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                error = np.eye(n)[labels] - np.exp(ahead + back - total)
                for t in range(size):
                    for place in range(3):
                        for f in features[t + place]:
                            change[place, f] = change.get((place, f), 0.0) + error[t]
                for t, (a, b) in enumerate(pairwise(labels)):
                    moves[a, b] += 1
                    moves -= np.exp(ahead[t][:, None] + self.moves + scores[t + 1] + back[t + 1] - total)
            for key, step in [*change.items(), ("moves", moves)]:
                old = self.moves if key == "moves" else self.weights[key[0]].get(key[1], np.zeros(n))
                step = step - decay * old * len(sentences)
                squares[key] = squares.get(key, 1e-6) + step**2
                new = old + rate * step / np.sqrt(squares[key])
                if key == "moves":
                    self.moves = new
                else:
                    self.weights[key[0]][key[1]] = new

    def decode(self, number: np.ndarray, shapes: list[str], bounds: np.ndarray) -> np.ndarray:
        """Best label of every word, by Viterbi over all lines at once; ``bounds`` delimits the lines."""
        before, here, after = self.tables(shapes)
        edge = len(shapes)
        left, right = np.r_[edge, number[:-1]], np.r_[number[1:], edge]
        left[bounds[:-1]], right[bounds[1:] - 1] = edge, edge
        scores = before[left] + here[number] + after[right]
        order = np.argsort(-np.diff(bounds), kind="stable")
        firsts, lengths = bounds[:-1][order], np.diff(bounds)[order]
        came = np.zeros(scores.shape, np.int8)
        best = scores[firsts]
        done = np.zeros(best.shape)
        for t in range(1, int(lengths[0])):
            n = int(np.searchsorted(-lengths, -t, "left"))  # lines with a t-th word
            done[n : len(best)] = best[n:]
            paths = best[:n, :, None] + self.moves
            came[firsts[:n] + t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[firsts[:n] + t]
        done[: len(best)] = best
        labels = np.zeros(len(number), np.int8)
        now = done.argmax(axis=1)
        for t in range(int(lengths[0]) - 1, -1, -1):
            n = int(np.searchsorted(-lengths, -t, "left"))
            labels[firsts[:n] + t] = now[:n]
            now[:n] = came[firsts[:n] + t, now[:n]]
        return labels


def trained_field(sentences: tuple[str, ...] = LABELLED_SENTENCES) -> RandomField:
    """The random field learned from marked sentences."""
    field, hasher, examples = RandomField(("", *KINDS)), WordHasher(), []
    for sentence in sentences:
        plain, spans, at = "", [], 0
        for mark in MARK.finditer(sentence):
            plain += sentence[at : mark.start()]
            spans.append((len(plain), len(plain) + len(mark[2]), KINDS.index(mark[1]) + 1))
            plain, at = plain + mark[2], mark.end()
        data = np.frombuffer((plain + sentence[at:]).encode(), np.uint8)
        starts, ends, number, shapes = word_shapes(data, np.array([0, len(data)]), hasher)
        labels = [next((k for a, b, k in spans if s < b and a < e), 0) for s, e in zip(starts, ends, strict=True)]
        examples.append(([shapes[i] for i in number], labels))
    field.train(examples)
    return field


LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT = re.compile("[0-9@]")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind number, start, end)`` of well-formed personal data, by kind, then start."""
    if not HINT.search(text):
        return []
    out, at, sign = [], 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > at and text[start - 1] in LOCAL:
            start -= 1
        if start < sign and (domain := DOMAIN.match(text, sign + 1)):
            out.append((0, start, at := domain.end()))
        sign = text.find("@", max(at, sign + 1))
    out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    out += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    out += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def learned_spans(data: np.ndarray, offsets: np.ndarray, field: RandomField, hasher: WordHasher) -> dict[int, list[tuple[int, int, int]]]:
    """Per text of a piece, ``(kind number, start, end)`` in code points of what the random field finds."""
    starts, ends, number, shapes = word_shapes(data, offsets, hasher)
    found: dict[int, list[tuple[int, int, int]]] = {}
    if not len(starts):
        return found
    breaks = np.r_[0, np.cumsum(data == 10)][starts]
    doc = np.searchsorted(offsets, starts, "right") - 1
    bounds = np.r_[0, np.flatnonzero((np.diff(breaks) != 0) | (np.diff(doc) != 0)) + 1, len(starts)]
    labels = field.decode(number, shapes, bounds)
    new = np.ones(len(labels), bool)
    new[1:] = labels[1:] != labels[:-1]
    new[bounds[:-1]] = True
    runs = np.r_[np.flatnonzero(new), len(labels)]
    for a, b in pairwise(runs):
        if labels[a]:
            base = offsets[doc[a]]
            raw = data[starts[a] : ends[b - 1]].tobytes()
            core = raw.strip(b"()[]{}<>.,;:!?\"'#$%&*|") if labels[a] != 4 else raw.strip(b"[]{}<>.,;:!?\"'#$%&*|")
            begin = starts[a] + raw.find(core) if core else starts[a]
            start = len(data[base:begin].tobytes().decode("utf-8", "replace"))
            size = len(core.decode("utf-8", "replace"))
            if size and HINT.search(core.decode("utf-8", "replace")):
                found.setdefault(int(doc[a]), []).append((int(labels[a]) - 1, start, start + size))
    return found


def find_personal_data(docs: DataFrame, field: RandomField | None = None, mask: bool = False) -> DataFrame:
    """Personal data in ``docs(doc_id, text)``.

    Returns ``doc_id`` and ``spans``: ``(rank, start, end, learned)`` in code points, by kind and
    start, ``rank`` counting ``email, ip, card, phone`` from 0. Spans of the random field are added
    where they overlap none of the patterns'. With ``mask`` all input columns are returned instead,
    with every span in ``text`` replaced by its kind in brackets. Null and empty texts have no spans
    and stay as they are; repeated rows are treated alike.
    """
    field = field or trained_field()

    def spans_of(column: pa.Array) -> Iterator[tuple[str, list[tuple[int, int, int, bool]]]]:
        hasher = WordHasher()
        for row, data, offsets in text_pieces(column):
            learned = learned_spans(data, offsets, field, hasher)
            for k in range(len(offsets) - 1):
                text = data[offsets[k] : offsets[k + 1]].tobytes().decode("utf-8", "replace")
                base = pattern_spans(text)
                extra = [s for s in learned.get(k, ()) if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
                yield text, sorted([(*s, False) for s in base] + [(*s, True) for s in extra])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rank", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("learned", pa.bool_())]))
        for batch in batches:
            rows = [[dict(zip(("rank", "start", "end", "learned"), s, strict=True)) for s in spans] for _, spans in spans_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = []
            for text, spans in spans_of(batch.column(at)):
                parts, done = [], 0
                for rank, start, end, _ in sorted(spans, key=lambda s: s[1:3]):
                    if end > done:
                        parts += [text[done:start], f"[{KINDS[rank]}]"] if start >= done else []
                        done = end
                texts.append("".join(parts) + text[done:])
            column = pa.array(texts, pa.string(), mask=batch.column(at).is_null().to_numpy(zero_copy_only=False))
            yield batch.set_column(at, batch.schema.field(at).with_type(pa.string()), column)

    if mask:
        return docs.mapInArrow(masked, docs.schema)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id bigint, spans {SPANS_DDL}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")

    def count(rank: int):
        return F.size(F.filter("spans", lambda s: (s["rank"] == rank) & ~s["learned"])).cast("long").alias(f"n_{KINDS[rank]}")

    base = F.filter("spans", lambda s: ~s["learned"])
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
