import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from ergflow.llm.packing import pack, packing_plan

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "Plain words, and 'quotes' it's CAFÉ… x.y <|endoftext|> İstanbul", None, "", "same text", "same text", "中文。 12ab a b été,",
    "long words " * 900, "!? ### &&&", "<|ENDOFTEXT|> Σας",
]


def test_pieces_are_exact_and_gapless(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id bigint, text string, sequence_id string")
    rows = pack(docs, PATH, capacity=256).collect()
    tokenizer, expected = Tokenizer.from_file(PATH), {}
    for doc, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            expected[doc, piece] = start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert pack(docs.limit(0), PATH).count() == 0


def test_plan_places_every_piece_once_and_wastes_little():
    rng = random.Random(5)
    for capacity in (10, 97, 4096):
        counts = {rng.randint(1, capacity): rng.randint(1, 400) for _ in range(60)}
        used, places = {}, set()
        for length, *run in packing_plan(counts, capacity).tolist():
            used.setdefault(length, []).append(run)
        for length, runs in used.items():
            starts = [*(r[0] for r in runs[1:]), counts[length]]
            for (first, sequence, each, offset), stop in zip(runs, starts, strict=True):
                for nth in range(first, stop):
                    turn, place = divmod(nth - first, each)
                    places.add((sequence + turn, offset + place * length, length))
        assert len(places) == sum(counts.values())
        end, sequences = {}, {s for s, _, _ in places}
        for sequence, offset, length in sorted(places):
            assert offset == end.get(sequence, 0)
            end[sequence] = offset + length
        assert max(end.values()) <= capacity
        large = sum(n for x, n in counts.items() if 2 * x > capacity)
        bound = max(large, -(-sum(x * n for x, n in counts.items()) // capacity))
        assert len(sequences) <= 1.15 * bound + 1
