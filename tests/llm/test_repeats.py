"""Repeated strings are removed exactly as a brute-force search would remove them."""

import random

import pytest

from benchlab.llm import repeats


def brute_force(texts: dict, length: int) -> dict:
    seen: dict[bytes, int] = {}
    data = {k: (t or "").encode() for k, t in texts.items()}
    for b in data.values():
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] = seen.get(b[i:i + length], 0) + 1
    out = {}
    for k, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        out[k] = (bytes(x for x, g in zip(b, gone) if not g), len(b), sum(gone), runs)
    return out


def made_up_corpus(seed: int) -> dict:
    """Invented syllable texts with shared passages, copies, periodic runs and odd rows."""
    rng = random.Random(seed)

    def words(n):
        return " ".join("".join(rng.choice(["th", "an", "é", "re", "ou", "in"]) for _ in range(rng.randint(1, 4))) for _ in range(n))

    passages = [words(60) for _ in range(4)]
    texts = {}
    for i in range(90):
        texts[i] = words(rng.randint(0, 80)) + rng.choice(passages + ["", ""]) + words(rng.randint(0, 80))
    texts |= {90: None, 91: "", 92: texts[3], 93: texts[3], 94: "ab " * 400, 95: "x" * 199, 96: "y" * 201,
              97: passages[0][5:150] + passages[1], 98: texts[5][: len(texts[5]) // 2]}
    return texts


@pytest.mark.parametrize("group_rows", [repeats.GROUP_ROWS, 5])
def test_same_as_brute_force(spark, monkeypatch, group_rows):
    # Small groups are dealt out in parts, which must be reconciled without loss.
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    texts = made_up_corpus(group_rows)
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, kept string")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(spark, docs, 200).collect()}
    assert got == brute_force(texts, 200)


def test_repeated_rows_missing_ids_and_carried_columns(spark):
    texts = {1: "a" + "".join(map(str, range(200))), 2: "b" + "".join(map(str, range(500, 700))), 3: "short"}
    rows = [(1, texts[1], 5), (1, texts[1], 5), (2, texts[2], None), (3, texts[3], 6), (3, texts[3], 6), (None, texts[2], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    got = repeats.remove_repeats(spark, docs, 200, carry=["size"]).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode(), r.size or 0) for r in got) == sorted([
        (1, "", 5), (1, "", 5), (2, texts[2], 0), (3, "short", 6), (3, "short", 6), (0, texts[2], 7)])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(spark, docs).count() == 0


def test_text_keeps_whole_characters_only(spark):
    shared = "".join(f"{i}ü" for i in range(70))
    # Both copies of the passage end inside a two-byte character: é and è begin with the same byte.
    texts = {1: "�one " + shared + "é�", 2: "two " + shared + "è", 3: "�"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.kept for r in repeats.remove_repeats(spark, docs, 200, as_text=True).collect()}
    assert got == {1: "�one�", 2: "two", 3: "�"}
