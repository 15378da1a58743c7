"""Word-wise encoding gives the ids of the sentencepiece library for whole texts."""

import os
import random

import pytest
import sentencepiece

from benchlab.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def made_up_text(rng: random.Random) -> str:
    """Invented text with odd white space, markers, rare characters and names of special pieces."""
    parts = ["the", "ing", "Ä", "ß", "12", " ", "  ", "     ", "\n", "\t", "\x00", "\x85", "▁", "▁▁", "'s", "!", "<s>", "</s>", "<unk>", "<0x0A>",
             "日本", "🙂", "a", "aaaa", "th", "on", "x" * 30, "　", "ｱ", "①", "é", "--"]
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))


def test_same_as_library(library, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_CHARS", 3000)
    encoder = pieces.piece_encoder(MODEL)
    assert encoder.splits
    rng = random.Random(3)
    for _ in range(60):
        texts = [made_up_text(rng) for _ in range(40)] + ["", " ", "  ", "▁", "a "]
        ids = encoder.encode(texts)
        assert [[int.from_bytes(x[i:i + 4], "little") for i in range(0, len(x), 4)] for x in ids] == library.encode(texts)
        assert encoder.decode(ids) == library.decode(library.encode(texts))


def test_documents(spark, library, monkeypatch):
    long = "word and " * 60_000 + "x" * 100_000
    rows = [(1, None), (2, ""), (3, "A b"), (3, "A b"), (None, " c"), (4, long)]
    docs = spark.createDataFrame([(i, t, 7, "z") for i, t in rows], "doc_id long, text string, ids int, decoded string")
    got = pieces.encode_documents(docs, MODEL).collect()
    want = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in rows]
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert pieces.encode_documents(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
