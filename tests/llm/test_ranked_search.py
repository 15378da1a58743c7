"""Ranked search returns the documents and integer scores of a plain full scan."""

import math
import random
import re

from benchlab.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def full_scan(docs: dict, items: dict, k: int) -> dict:
    """Every document scored for every item, straight from the formula."""
    held = {i: t for i, text in docs.items() if (t := terms(text))}
    n_docs, n_terms = len(held), sum(map(len, held.values()))
    df = {}
    for own in held.values():
        for term in set(own):
            df[term] = df.get(term, 0) + 1
    out = {}
    for item, text in items.items():
        scores = []
        for doc, own in held.items():
            m = 10 + 90 * len(own) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * own.count(t) // (1000 * own.count(t) + 8 * m))
                        for t in set(terms(text)) if t in df)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, i + 1): (doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k])}
    return out


def test_same_as_full_scan(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 12)
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 4)
    monkeypatch.setattr(ranked_search, "SLICE_DOCS", 3)
    monkeypatch.setattr(ranked_search, "FIRST_SHARDS", 5)
    rng = random.Random(8)
    # Made-up words, some with characters that small letters of other alphabets would change.
    words = ["the", "The", "a", "ÉTÉ", "été", "x1", "日本", "İ", "fox", "dog's", "end.", "_", "--"] + [f"w{i}" for i in range(40)]
    text = lambda most: rng.choice([" ", "\n", "\x85 "]).join(words[min(int(rng.expovariate(0.12)), len(words) - 1)] for _ in range(rng.randint(0, most)))
    docs = {i: text(30) for i in range(400)} | {1000: None, 1001: "", 1002: "?!", 1003: "fox " * 30_000, 1004: text(30)}
    docs |= {2000 + i: docs[1004] for i in range(60)}  # ties
    items = {i: text(12) for i in range(12)} | {50: None, 51: "", 52: "never-seen", 53: docs[1004]}
    got = ranked_search.rank_documents(
        spark, spark.createDataFrame([(i, t, 1, 2) for i, t in docs.items()], "doc_id long, text string, score int, n int"),
        spark.createDataFrame([(i, t, 1) for i, t in items.items()] * 2, "item_id int, text string, term int"), k=7)
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got.collect()} == full_scan(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert ranked_search.rank_documents(spark, docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(spark, docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_search.rank_documents(spark, docs, items).collect()] == [(1, 1, 1)]
