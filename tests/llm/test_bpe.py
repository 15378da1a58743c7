"""The prefix encoder gives the ids of the tiktoken library and survives edits."""

import os
import random

import pytest
import tiktoken

from benchlab.llm import bpe

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def encoder(request):
    return bpe.TextEncoder(os.path.join(FOLDER, request.param))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=encoder.vocabulary.ranks, special_tokens={})


def made_up_text(rng: random.Random) -> str:
    """Invented text of syllables, digits, symbols, odd white space and rare characters."""
    parts = ["the", "ing", "er", "Ä", "ß", "é", "12", "7", " ", "  ", "\n", "\x85", "\x1c", "'s", "'ll", "!", "##", "<|endoftext|>",
             "日本", "🙂", "a", "aaaa", "qz", "th", "on", "ou", "x" * 30, "　", "ñ", "--"]
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, 120)))


def test_same_ids_as_library(encoder, library):
    rng = random.Random(4)
    for _ in range(600):
        text = made_up_text(rng)
        ids = encoder.encode(text)
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_pieces_and_all_tokens(encoder, library):
    rng = random.Random(9)
    tokens = list(encoder.vocabulary.ranks)
    for _ in range(3000):
        data = b"".join(rng.choice(tokens) for _ in range(rng.randint(1, 4)))
        assert bpe.PrefixEncoder(encoder.vocabulary, data).ids() == library._core_bpe.encode_single_piece(data) \
            or data in encoder.vocabulary.ranks


def test_appends_and_edits(encoder):
    rng = random.Random(5)
    live = bpe.PrefixEncoder(encoder.vocabulary)
    for _ in range(200):
        new = made_up_text(rng)[:12].encode()
        start = rng.randint(0, len(live.data))
        live.replace(start, rng.randint(start, len(live.data)), new) if rng.random() < 0.6 else live.append(new)
        assert live.ids() == bpe.PrefixEncoder(encoder.vocabulary, bytes(live.data)).ids()


def test_documents(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "A b", 1), (3, "A b", 1)], "doc_id long, text string, ids int")
    rows = bpe.encode_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).collect()
    assert sorted((r.doc_id, len(r.ids), bytes(r.decoded)) for r in rows) == [(1, 0, b""), (2, 0, b""), (3, 8, b"A b"), (3, 8, b"A b")]
