"""Cross-parsing: phrases match a plain search, and held-out documents are labelled well."""

import random

from pyspark.sql import functions as F

from benchlab.llm import language


def plain_phrases(sample: str, word: str) -> int:
    count = at = 0
    while at < len(word):
        end = at + 1
        while end < len(word) and word[at:end + 1] in sample and word[at:end] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_are_longest_matches():
    rng = random.Random(1)
    for _ in range(200):
        sample = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 60)))
        automaton = language.SuffixAutomaton(sample)
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 15)))
        assert automaton.phrases(word) == plain_phrases(sample, word)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    found = language.predict_languages(spark, docs, ~held_out).join(docs.where(held_out).select("doc_id", "lang"), "doc_id")
    right = found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 !?", None), (4, "the thing there", "en"), (5, "der die das", "de"), (6, "the", None), (7, "² ½ ① Ⅷ ٣", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(spark, docs, F.lit(True)).collect()}
    assert [got[i] for i in (1, 2, 3, 7)] == ["und"] * 4 and got[6] in ("en", "de")
    none = language.predict_languages(spark, docs, F.lit(False)).collect()
    assert {r.lang_pred for r in none} == {"und"} and all(0 <= r.score <= 1 for r in none)
    assert language.predict_languages(spark, docs.limit(0), F.lit(True)).count() == 0


def test_rare_languages_learn_as_much(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_CHARS", 4000)
    # Invented words; one language has a single, very long document.
    rows = [(i, "uno dos tres " * 40, "a") for i in range(30)] + [(100, "ett tva tre fyra " * 20_000, "b")]
    got = language.learn_samples(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert 3500 < len(got["b"]) <= 4002 and len(got["a"]) > 3000


def test_predictions_equal_a_plain_search(spark):
    samples = {"a": " the thing there then ", "b": " der die das denn "}
    parser = language.CrossParser(samples)
    rng = random.Random(2)
    for _ in range(200):
        words = ["".join(rng.choice("thedirnas") for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(1, 8))]
        counts = {k: sum(plain_phrases(s, f" {w} ") for w in words) for k, s in samples.items()}
        lang, score = parser.predict(" 7, ".join(words))
        assert counts[lang] == min(counts.values()) and (score == 0.5) == (counts["a"] == counts["b"])
