"""The corpus operators applied to whole tables of a folder.

Each function takes (spark, tables_dir) and returns digests of the operator's
output (counts and checksums) that fit in a report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from benchlab.llm import (bpe, language, lines, packing, pieces, quality, ranked_search, repeats, simhash, token_files,
                          top_vectors)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what remains without strings of 200 bytes that occur more than once."""
    cleaned = repeats.remove_repeats(spark, _documents(spark, tables_dir), length=200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint of 4-word shingles and its group at up to 4 differing bits."""
    groups = simhash.near_duplicate_groups(spark, _documents(spark, tables_dir), shingle_words=4, most=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to token files and report per document what the files hold."""
    folder = token_files.token_folder(spark)
    files = token_files.write_tokens(spark, _documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"), 1, folder)
    return token_files.read_tokens(spark, files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language; a third of the documents is never learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = _documents(spark, tables_dir)
    found = language.predict_languages(spark, docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest inner products of every 50th embedding with all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_vectors.top_products(spark, vectors, F.col("vec_id") % 50 == 0, k=5, scale=256)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's byte-level ids and of the bytes they decode to."""
    encoded = bpe.encode_documents(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(spark, _documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), end_id=0, length=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the quality measures and whether it is kept."""
    return quality.judge_documents(spark, _documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")


def common_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what remains without lines that at least 10 documents hold."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    cleaned = lines.apply_bitmaps(docs, lines.line_bitmaps(spark, docs, min_docs=10, min_chars=1))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's SentencePiece ids and of the text they decode to."""
    encoded = pieces.encode_documents(_documents(spark, tables_dir), _tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best: where its text may have leaked from."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return ranked_search.rank_documents(spark, _documents(spark, tables_dir), items, k=10)
