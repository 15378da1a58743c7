"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. All but the last return the columns of ``documents``. The first
leaves out rows without a doc_id, and near dedup keeps one of repeated rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from benchlab.llm import lines, packing, quality, repeats, simhash
from benchlab.llm.common import saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _counted(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return _counted(quality.clean_documents(spark, docs))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts where lines that at least 10 documents hold are left only at their
    first place, so that one of many copies of a text stays whole."""
    return _counted(lines.apply_bitmaps(docs, lines.line_bitmaps(spark, docs, min_docs=10, keep_first=True)))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = simhash.near_duplicate_groups(spark, docs, shingle_words=4, most=4)
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS)


def repeated_string_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without strings of 200 bytes that occur more than once. Characters
    of which only some bytes are left are dropped."""
    kept = repeats.remove_repeats(spark, docs, length=200, carry=["lang", "source"], as_text=True)
    return _counted(kept.withColumnRenamed("kept", "text"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 1024 ids with similar documents side by side."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(spark, docs, tokenizer, end_id=0, length=1024)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("repeated string dedup", repeated_string_dedup),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each one's result for the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
