"""Line deduplication with DataFrame functions only.

Each line gets a key. The keys of all lines are range-partitioned by key and
document and sorted by key, document and position, so that a very common key
spreads over several partitions. One pass through each sorted run marks the first
line of a key in every document and adds these marks up; one row per key and
partition is all that is combined across partitions. The outcome is a bitmap per
document that says which lines to drop. Texts are joined with it only when they
are wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from benchlab.llm.common import LOWER, UPPER, saved

# Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
WORD_BITS = 64


def split_lines(text: Column) -> Column:
    """The lines of a text; null or empty is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def line_bitmaps(spark: SparkSession, docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                 keep_first: bool = False) -> DataFrame:
    """Find lines whose key occurs in at least ``min_docs`` documents.

    Returns (doc_id, dropped, n_dropped) for documents that lose lines:
    ``dropped`` maps word w to 64 bits, where bit b stands for line 64 * w + b
    and words without a dropped line are left out. Keys shorter than
    ``min_chars`` code points are never dropped. With ``keep_first`` the key's
    first line, by document and position, stays. Repeated rows count as one
    document and lose the same lines. Rows without a doc_id lose none; other
    columns are ignored; an empty table gives an empty result.
    """
    each = docs.where("doc_id is not null").select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line"))
    key = line_key(F.col("line"))
    # Two independent hashes: 128 bits stand for the key.
    lines = saved(spark, each.where(F.char_length(key) >= min_chars).select(
        "doc_id", "line_no", F.xxhash64(key).alias("k1"), F.xxhash64(F.lit(1), key).alias("k2")), "line-keys")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges end between documents, so neither the window nor the sums shuffle the lines again.
    ranged = lines.repartitionByRange(parts, "k1", "k2", "doc_id")
    in_document = Window.partitionBy("k1", "k2", "doc_id").orderBy("line_no")
    marked = ranged.withColumn("opens", F.row_number().over(in_document) == 1)
    # The counts are written before they are joined back, so that the join can split hot keys.
    common = saved(spark, marked.groupBy("k1", "k2")
                   .agg(F.count_if("opens").alias("n"), F.min(F.struct("doc_id", "line_no")).alias("first"))
                   .where(F.col("n") >= min_docs).select("k1", "k2", "first"), "common-lines")
    found = lines.join(common, ["k1", "k2"])
    if keep_first:
        found = found.where(F.struct("doc_id", "line_no") != F.col("first"))
    words = (found.groupBy("doc_id", F.expr(f"line_no div {WORD_BITS}").cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, line_no % {WORD_BITS})")).alias("bits")).withColumn("n", F.bit_count("bits")))
    return words.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"), F.sum("n").alias("n_dropped"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """All columns of ``docs`` with the dropped lines gone from ``text``, and
    (n_lines, n_dropped) counted before dropping, in place of any columns of these
    names. A null text becomes empty."""
    found = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("dropped").alias("_dropped"), F.col("n_dropped").alias("_n"))
    joined = docs.join(found, docs.doc_id == found._doc, "left")
    lines = split_lines(F.col("text"))
    # One word per 64 lines, so that a line's bit is found at once.
    bits = F.transform(F.sequence(F.lit(0), F.expr(f"cast((size(_lines) - 1) div {WORD_BITS} as int)")),
                       lambda w: F.coalesce(F.element_at("_dropped", w), F.lit(0).cast("bigint")))
    kept = F.expr(f"filter(_lines, (x, i) -> (shiftright(_bits[i div {WORD_BITS}], i % {WORD_BITS}) & 1) = 0)")
    columns = [F.when(F.col("_n").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("text")
               if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return (joined.withColumn("_lines", lines).withColumn("_bits", F.when(F.col("_n").isNotNull(), bits))
            .select(*columns, F.size("_lines").cast("bigint").alias("n_lines"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_dropped")))
