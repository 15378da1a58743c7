"""Quality rules for documents, with boilerplate found across documents.

A line that many different documents of one host share is boilerplate (menus,
licences, notices). Such lines are removed, and a document of which little is
left is rejected, as is one that fails the rules on its own text. Copies of one
text share lines too: the text of one copy stays whole for deduplication to find.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from benchlab.llm.common import per_batch, saved, utf8

MIN_WORDS = 20
REPEAT_PERCENT = 30
WINDOW_WORDS = 8
# A line is boilerplate when more than MAX_LINE_PERCENT of the different documents
# of its host hold it, and more than MAX_LINE_DOCS, so that small hosts need some too.
MAX_LINE_PERCENT = 1
MAX_LINE_DOCS = 10
# A document is depleted when boilerplate makes up more than this share of its words.
MAX_LOST_PERCENT = 80

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True
_FACTORS = np.random.default_rng(8).integers(0, 2**63, WINDOW_WORDS, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of WINDOW_WORDS words found twice or more."""
    count = len(words) - WINDOW_WORDS + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    hashes ^= hashes >> np.uint64(31)
    windows = np.zeros(count, np.uint64)
    for i, factor in enumerate(_FACTORS):
        windows += (hashes[i:i + count] ^ factor) * factor
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(len(words) + 1, np.int64)
    starts = np.zeros(count, bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    found[:count] += starts
    found[WINDOW_WORDS:] -= starts
    return int((np.cumsum(found) > 0).sum())


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of one text."""
    words = text.split()
    octets = np.frombuffer(text, np.uint8)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    # Continuation bytes belong to the code point before them.
    chars = int(((octets & 0xC0) != 0x80).sum()) - int(_SPACES[octets].sum())
    return len(words), chars, int(_SYMBOLS[octets].sum()), len(lines) - len(set(lines)), repeated_words(words)


def _lines(text: bytes) -> dict[int, int]:
    """Words by hash of each different normalised line (ASCII lower case, single
    spaces), however long; repeats in the text add up."""
    found: dict[int, int] = {}
    for line in text.lower().split(b"\n"):
        words = line.split()
        if words:
            key = xxhash.xxh64_intdigest(b" ".join(words))
            found[key] = found.get(key, 0) + len(words)
    return found


def _measured(docs: DataFrame) -> DataFrame:
    def run(batch: pa.RecordBatch) -> dict:
        texts = utf8(batch.column(1))
        base = list(zip(*[measure(t) for t in texts]))
        lines = [_lines(t) for t in texts]
        return {"doc_id": batch.column(0), "host": batch.column(2),
                **{n: pa.array(v, pa.int64()) for n, v in zip(
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), base)},
                "text_hash": pa.array(np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64).view(np.int64)),
                "lines": pa.array([np.array(list(x), np.uint64).view(np.int64) for x in lines], pa.list_(pa.int64())),
                "line_words": pa.array([list(x.values()) for x in lines], pa.list_(pa.int64()))}
    return per_batch(docs, run, "doc_id bigint, host string, n_words bigint, word_chars bigint, n_symbols bigint, "
                                "n_dup_lines bigint, n_repeat_words bigint, text_hash bigint, lines array<bigint>, "
                                "line_words array<bigint>")


def boilerplate_lines(spark: SparkSession, measured: DataFrame) -> DataFrame:
    """(host, line, n_texts) of the lines that more than MAX_LINE_DOCS different texts
    of a host hold, and more than MAX_LINE_PERCENT of them.

    Exact copies of a text count once. Counts are combined before each shuffle,
    so a line or a host with a third of all documents is no hot spot.
    """
    hosted = measured.where("host is not null")
    sizes = hosted.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("n_host"))
    # Written before the join, so that it can split a host with very many common lines.
    common = saved(spark, hosted.select("host", "text_hash", F.explode("lines").alias("line"))
                   .distinct().groupBy("host", "line").agg(F.count("*").alias("n_texts"))
                   .where(F.col("n_texts") > MAX_LINE_DOCS), "common-lines")
    return (common.join(sizes, "host").where(F.col("n_texts") * 100 > F.col("n_host") * MAX_LINE_PERCENT)
            .select("host", "line", "n_texts"))


def _spared_lines(found: DataFrame) -> DataFrame:
    """(host, text_hash, n_spared, spared): boilerplate lines that one text keeps, and their words.

    A text that is mostly boilerplate may be a copy. Where most texts with a line
    are of this kind, the one with the smallest hash keeps the line; texts that fail
    the rules come last. Copies have most lines in common, so the same text keeps
    nearly all of them.
    """
    copies = (found.where("n_found_words * 2 > n_words").select("host", "base_failed", "text_hash", F.explode("found").alias("x"))
              .select("host", "base_failed", "text_hash", "x.line", "x.words", "x.n_texts").distinct())
    return (copies.groupBy("host", "line", "n_texts")
            .agg(F.count("*").alias("n"), F.min(F.struct("base_failed", "text_hash", "words")).alias("first"))
            .where("n * 2 > n_texts").groupBy("host", F.col("first.text_hash").alias("text_hash"))
            .agg(F.sum("first.words").alias("n_spared"), F.collect_list("line").alias("spared")))


def judge_documents(spark: SparkSession, docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns (doc_id, host, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, boilerplate array of line hashes, n_lost_words, base_failed,
    kept). Words are separated by ASCII white space. ``base_failed``: fewer than
    MIN_WORDS words, or over REPEAT_PERCENT of the words in repeated windows.
    Null texts have no words and fail. Documents without a host have no
    boilerplate. Of a group of copies, one text loses no line that mostly copies
    hold. Repeated rows are judged one by one, alike. Other columns are
    ignored; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * REPEAT_PERCENT)
    measured = saved(spark, _measured(docs.select("doc_id", "text", F.col(host).cast("string").alias("host")))
                     .withColumn("row", F.monotonically_increasing_id()).withColumn("base_failed", failed), "measured")
    common = saved(spark, boilerplate_lines(spark, measured), "boilerplate")
    document = ["row", "host", "text_hash", "n_words", "base_failed"]
    found = saved(spark, measured.select(*document, F.explode(F.arrays_zip("lines", "line_words")).alias("x"))
                  .select(*document, F.col("x.lines").alias("line"), F.col("x.line_words").alias("words"))
                  .join(common, ["host", "line"]).groupBy(*document)
                  .agg(F.sum("words").alias("n_found_words"), F.collect_list(F.struct("line", "words", "n_texts")).alias("found")),
                  "found-lines")
    spared = saved(spark, _spared_lines(found), "spared-lines")
    lost = (found.join(spared, ["host", "text_hash"], "left")
            .select("row", (F.col("n_found_words") - F.coalesce("n_spared", F.lit(0))).alias("n_lost_words"),
                    F.array_except("found.line", F.coalesce("spared", F.array().cast("array<bigint>"))).alias("boilerplate")))
    depleted = F.col("n_lost_words") * 100 > F.col("n_words") * MAX_LOST_PERCENT
    columns = ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "boilerplate"]
    return (measured.join(lost, "row", "left")
            .select(*columns, F.coalesce("n_lost_words", F.lit(0)).alias("n_lost_words"), "base_failed")
            .withColumn("kept", ~F.col("base_failed") & ~depleted))


def clean_documents(spark: SparkSession, docs: DataFrame, host: str = "source") -> DataFrame:
    """The kept documents, all columns, with boilerplate lines removed from their texts.

    Repeated rows stay repeated. Rows without a doc_id can't be told apart and are left out.
    """
    verdicts = (judge_documents(spark, docs, host).where("kept").select(F.col("doc_id").alias("_doc"), "boilerplate")
                .dropDuplicates(["_doc"]))

    def strip(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index("text")
        gone = batch.column(batch.num_columns - 1).to_pylist()
        texts = batch.column(at).to_pylist()
        for i, lines in enumerate(gone):
            if lines:
                lines = {x % 2**64 for x in lines}
                texts[i] = "\n".join(x for x in texts[i].split("\n") if xxhash.xxh64_intdigest(
                    b" ".join(x.encode().lower().split())) not in lines)
        columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns[:-1])]
        return pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    joined = docs.join(verdicts, docs.doc_id == verdicts._doc).drop("_doc")
    return joined.mapInArrow(lambda batches: (strip(b) for b in batches), docs.schema)
