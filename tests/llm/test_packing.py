"""Packed pieces hold every token once, in gapless sequences, along a true Hilbert curve."""

import itertools
import os

import numpy as np
from tokenizers import Tokenizer

from benchlab.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_hilbert_neighbours_touch():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        key = packing.hilbert_key(points, bits)
        assert sorted(key.tolist()) == list(range(len(points)))
        steps = np.abs(np.diff(points[np.argsort(key)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_round_trip(spark):
    # Made-up texts, among them text that looks like a special token.
    texts = {i: f"Word {i} it's\n\n  fine\x1c!? " * (i * 7 % 90) for i in range(60)}
    texts |= {100: None, 101: "", 102: "<|endoftext|> end", 103: "a\x85b 　 c  \n d", 104: "x" * 5000}
    rows = [*texts.items(), (5, texts[5])]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, start int")
    got = packing.pack_documents(spark, docs, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    want = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t in texts.items()}
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length and r.doc_tokens == len(want[r.doc_id])
    for k, pieces in by_doc.items():
        copies = 2 if k == 5 else 1
        ids = [np.frombuffer(r.ids, "<u4").tolist() for r in sorted(pieces, key=lambda r: r.start)]
        if copies == 1:
            assert sum(ids, []) == want[k]
        assert sum(map(len, ids)) == copies * len(want[k])
    assert set(by_doc) == set(want)
    last = max(by_sequence)
    for s, pieces in by_sequence.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 1024 or s == last
    assert sorted(by_sequence) == list(range(last + 1))


def test_empty_table(spark):
    assert packing.pack_documents(spark, spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
