"""Language identification by cross-parsing.

A suffix automaton per language holds every substring of some labelled text. A
word is parsed with it into phrases, each the longest match from where the last
one ended. The better a language explains a text, the fewer phrases per letter
it needs. Words are parsed on their own, so a worker parses each word once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from benchlab.llm.common import per_batch

# The bounded sample: documents per language, and characters learned per language.
SAMPLE_DOCS = 256
SAMPLE_CHARS = 60_000
MEMORY_WORDS = 500_000
UNKNOWN = "und"
_LETTER_RUNS = regex.compile(r"\p{L}+")


class SuffixAutomaton:
    """The smallest automaton that accepts every substring of a text."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for char in text:
            new = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and char not in self.next[at]:
                self.next[at][char] = new
                at = link[at]
            if at >= 0:
                target = self.next[at][char]
                if length[at] + 1 == length[target]:
                    link[new] = target
                else:
                    clone = len(self.next)
                    self.next.append(dict(self.next[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    link[new] = link[target] = clone
                    while at >= 0 and self.next[at].get(char) == target:
                        self.next[at][char] = clone
                        at = link[at]
            last = new

    def phrases(self, word: str) -> int:
        """Longest matches that a word falls into; an unknown character is a phrase."""
        count, state, steps = 1, 0, self.next
        for char in word:
            after = steps[state].get(char)
            if after is None:
                count += state > 0
                after = steps[0].get(char)
                if after is None:
                    count, after = count + 1, 0
            state = after
        return count - (state == 0)


class CrossParser:
    """Counts phrases per language for whole texts and names the best language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.automata = [SuffixAutomaton(samples[x]) for x in self.languages]
        self.known: dict[str, int] = {}
        # One integer holds the phrase counts of all languages, LANE bits each, so sums need no arrays.
        self.lane = 48

    def _parse(self, word: str) -> int:
        padded = f" {word} "
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        total = sum(a.phrases(padded) << self.lane * i for i, a in enumerate(self.automata))
        self.known[word] = total
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score); the score is 0.5 for a tie with the runner-up and nears 1 with the lead."""
        words = _LETTER_RUNS.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNKNOWN, 0.0
        known, parse = self.known.get, self._parse
        total = sum([known(w) or parse(w) for w in words])
        mask = (1 << self.lane) - 1
        counts = np.array([total >> self.lane * i & mask for i in range(len(self.languages))], float)
        # Each further phrase per word makes a language less likely by a constant factor.
        weight = np.exp(-8 * (counts - counts.min()) / len(words))
        best = int(counts.argmin())
        return self.languages[best], float(weight[best] / weight.sum())


def learn_samples(spark: SparkSession, docs: DataFrame) -> dict[str, str]:
    """A bounded sample of text per language from labelled documents (doc_id, text, lang).

    For each language, documents are dealt into SAMPLE_DOCS slots by a hash of
    their id and each slot gives its smallest id. They share SAMPLE_CHARS characters
    equally, so a language with few documents learns more from each. What is
    learned, and the memory of every worker, grows with the number of languages.
    """
    labelled = docs.where("lang is not null and text is not null")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_DOCS))
    # At most SAMPLE_DOCS ids per language, so the list of ids is small.
    chosen = (labelled.groupBy("lang", slot.alias("slot")).agg(F.min("doc_id").alias("doc_id"))
              .groupBy("lang").agg(F.collect_list("doc_id").alias("ids"))
              .select("lang", F.explode("ids").alias("doc_id"), F.expr(f"{SAMPLE_CHARS} div size(ids)").cast("int").alias("share")))
    middle = F.greatest(F.lit(1), F.expr("cast(char_length(text) / 2 as int) - share div 2").cast("int"))
    rows = (labelled.join(F.broadcast(chosen), ["lang", "doc_id"])
            .select("lang", "doc_id", F.substring("text", middle, F.col("share")).alias("text"))
            .orderBy("lang", "doc_id").collect())
    samples: dict[str, list[str]] = {}
    for r in rows:
        samples.setdefault(r["lang"], []).append(" ".join(_LETTER_RUNS.findall(r["text"].lower())[1:-1]))
    return {lang: f" {' '.join(texts)} " for lang, texts in samples.items()}


_parsers: dict[int, CrossParser] = {}


def _parser(samples: dict[str, str]) -> CrossParser:
    """The parser of this sample, built once in each Python worker."""
    key = hash(tuple(sorted(samples.items())))
    if key not in _parsers:
        _parsers.clear()
        _parsers[key] = CrossParser(samples)
    return _parsers[key]


def predict_languages(spark: SparkSession, docs: DataFrame, learn_from: Column) -> DataFrame:
    """(doc_id, lang_pred, score) for every document.

    Learns from the rows of ``docs`` where ``learn_from`` holds and text and lang
    are given; predictions see the text only. Null texts and texts without a
    letter are ``und`` with score 0, as is everything if nothing is labelled.
    Repeated rows are predicted each, other columns are ignored, and an empty
    table gives an empty result.
    """
    samples = learn_samples(spark, docs.where(learn_from).select("doc_id", "text", "lang"))
    shared = spark.sparkContext.broadcast(samples)

    def run(batch: pa.RecordBatch) -> dict:
        parser = _parser(shared.value)
        found = [parser.predict(t) for t in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "lang_pred": pa.array([x for x, _ in found], pa.string()),
                "score": pa.array([x for _, x in found], pa.float64())}
    return per_batch(docs.select("doc_id", "text"), run, "doc_id bigint, lang_pred string, score double")
