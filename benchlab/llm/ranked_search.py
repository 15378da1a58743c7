"""Ranked full-text search with a length-stratified index.

A document's score depends on its length only through the normaliser m, and most
lengths give an m that many documents share. The index therefore groups documents
by equal m and keeps the postings of a term in such a stratum by frequency, so
that an impact is computed once for all documents with that frequency. The best
frequencies of a stratum bound the score that any of its documents can reach: a
search visits strata in order of their bounds and skips those that can't reach an
item's k-th best score. All scores are integers, so results are exact.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from benchlab.llm.common import LOWER, UPPER, per_batch, saved, table_partitions, utf8

SHARD_DOCS = 8192
BLOCK_ITEMS = 512
# Documents of one stratum that are scored at once.
SLICE_DOCS = 1024
# One shard in so many is searched first; the scores found there let the others skip strata.
FIRST_SHARDS = 16
# ASCII digits and letters and all bytes of other characters stay; letters become small.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode()))


def term_counts(texts: DataFrame, key: str) -> DataFrame:
    """(key, n, terms, tfs) per row: how many terms the text has, and its distinct
    terms with their frequencies. Null and empty texts have none."""
    def run(batch: pa.RecordBatch) -> dict:
        counts = [Counter(text.translate(_TERM_BYTES).split()) for text in utf8(batch.column(1))]
        return {key: batch.column(0), "n": pa.array([c.total() for c in counts], pa.int64()),
                "terms": pa.array([list(c) for c in counts], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                "tfs": pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))}
    kind = texts.schema[key].dataType.simpleString()
    return per_batch(texts.select(key, "text"), run, f"`{key}` {kind}, n bigint, terms array<string>, tfs array<bigint>")


def build_index(spark: SparkSession, docs: DataFrame, terms: DataFrame) -> tuple[DataFrame, int]:
    """The index of ``docs`` for the distinct ``terms``, and the number of documents with a term.

    One row per (shard, m, term, tf) holds the documents of that shard and
    stratum in which the term occurs tf times. Documents are dealt to shards by
    their ids, so neither a common length nor a common term fills one task.
    """
    counts = saved(spark, term_counts(docs.where("doc_id is not null"), "doc_id").where("n > 0"), "term-counts")
    total = counts.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    shards = table_partitions(counts, SHARD_DOCS)
    m = F.expr(f"10 + (90 * n * {total['docs']}L) div {total['terms'] or 1}L")
    postings = (counts.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"), m.alias("m"), "doc_id",
                              F.explode(F.arrays_zip("terms", "tfs")).alias("p"))
                .select("shard", "m", F.col("p.terms").alias("term"), F.col("p.tfs").alias("tf"), "doc_id"))
    index = postings.join(terms, "term", "left_semi").groupBy("shard", "m", "term", "tf").agg(F.collect_set("doc_id").alias("docs"))
    return saved(spark, index, "ranked-index"), total["docs"]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of runs that begin at ``starts`` and are ``sizes`` long."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def search_shard(index: pa.Table, wanted: pa.Table, k: int) -> pa.Table:
    """The k best documents of a shard for each item.

    ``index`` has (m, term, tf, docs), ``wanted`` (item_id, term, w, least): rows
    of an item share the score that it has reached k times elsewhere, or 0.
    """
    items, item = np.unique(wanted.column("item_id").to_numpy(), return_inverse=True)
    least = np.zeros(len(items), np.int64)
    np.maximum.at(least, item, wanted.column("least").to_numpy())
    names = {term: i for i, term in enumerate(dict.fromkeys(wanted.column("term").to_pylist()))}
    term = np.array([names[t] for t in wanted.column("term").to_pylist()])
    by_term = np.argsort(term, kind="stable")
    item, weight = item[by_term], wanted.column("w").to_numpy()[by_term]
    first = np.searchsorted(term[by_term], np.arange(len(names) + 1))

    code = np.array([names.get(t, -1) for t in index.column("term").to_pylist()])
    index = index.filter(pa.array(code >= 0))
    code, m, tf = code[code >= 0], index.column("m").to_numpy(), index.column("tf").to_numpy()
    impact = 1_000_000_000 * tf // (1000 * tf + 8 * m)
    lists = index.column("docs").combine_chunks()
    begins, docs = lists.offsets.to_numpy()[:-1], lists.values.to_numpy()
    sizes = np.diff(lists.offsets.to_numpy())

    strata, stratum = np.unique(m, return_inverse=True)
    # The highest score that a stratum allows each item: its best impact of every term.
    best = np.zeros((len(strata), len(names)), np.int64)
    np.maximum.at(best, (stratum, code), impact)
    bounds = np.zeros((len(items), len(strata)), np.int64)
    for t in range(len(names)):
        own = slice(first[t], first[t + 1])
        bounds[item[own]] += weight[own, None] * best[None, :, t]
    order = np.argsort(stratum, kind="stable")
    ends = np.searchsorted(stratum[order], np.arange(len(strata) + 1))
    top = np.zeros((len(items), k), np.int64)
    found = []
    for s in np.argsort(-bounds.max(axis=0, initial=0), kind="stable"):
        active = bounds[:, s] >= np.maximum(least, 1)  # an equal score may still win by its smaller id
        if not active.any():
            continue
        rows = order[ends[s]:ends[s + 1]]
        posted = docs[_spread(begins[rows], sizes[rows])]
        members, member = np.unique(posted, return_inverse=True)
        posted_term, posted_impact = np.repeat(code[rows], sizes[rows]), np.repeat(impact[rows], sizes[rows])
        for start in range(0, len(members), SLICE_DOCS):
            part = (member >= start) & (member < start + SLICE_DOCS)
            t, who = posted_term[part], member[part] - start
            holders = first[t + 1] - first[t]
            at = _spread(first[t], holders)
            on = active[item[at]]
            at = at[on]
            scores = np.zeros((len(items), min(SLICE_DOCS, len(members) - start)), np.int64)
            np.add.at(scores, (item[at], np.repeat(who, holders)[on]), weight[at] * np.repeat(posted_impact[part], holders)[on])
            i, d = np.nonzero(scores >= np.maximum(least, 1)[:, None])
            if len(i):
                found.append((i, members[start + d], scores[i, d]))
                hit = np.unique(i)
                top[hit] = np.partition(np.concatenate([top[hit], scores[hit]], axis=1), -k, axis=1)[:, -k:]
                least = np.maximum(least, top.min(axis=1))
    i, d, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((d, -score, i))
    i, d, score = i[order], d[order], score[order]
    keep = np.arange(len(i)) - np.searchsorted(i, i) < k
    return pa.table({"item_id": items[i[keep]], "doc_id": d[keep], "score": score[keep]})


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that score highest for each item.

    ``docs`` has (doc_id, text) and ``items`` (item_id, text), both with integer
    ids. Returns (item_id, rank, doc_id, score) for scores above 0; ties go to the
    smaller doc_id. Rows with a null id take no part. Items of the same id are
    searched as one, with the terms of all. Exact copies of a document's row are one
    result, though each counts towards the mean length. Null and empty texts match
    nothing, other columns are ignored, and empty tables give an empty result.
    """
    queried = (term_counts(items.where("item_id is not null"), "item_id")
               .select(F.col("item_id").cast("bigint").alias("item_id"), F.explode("terms").alias("term")).distinct())
    queried = saved(spark, queried, "item-terms")
    index, n_docs = build_index(spark, docs, queried.select("term").distinct())
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    weights = index.groupBy("term").agg(F.sum(F.size("docs")).alias("df")).select("term", weight.cast("bigint").alias("w"))
    queried = saved(spark, queried.join(weights, "term"), "item-weights")

    shards = index.agg(F.max("shard")).first()[0]
    n_items = queried.select("item_id").distinct().count()
    blocks = max(1, -(-n_items // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    def search(wanted: DataFrame, first: int, last: int) -> DataFrame:
        """Search the shards from ``first`` to ``last``."""
        here = index.where(F.col("shard").between(first, last)).select("*", every_block)
        there = wanted.select("*", block.alias("block"), F.explode(F.sequence(F.lit(first), F.lit(last))).alias("shard"))

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            if not left.num_rows or not right.num_rows:
                left, right = left.slice(0, 0), right.slice(0, 0)
            return search_shard(left, right, k)
        return here.groupBy("shard", "block").cogroup(there.groupBy("shard", "block")).applyInArrow(
            run, "item_id bigint, doc_id bigint, score bigint")

    shards = 0 if shards is None else shards
    head = shards // FIRST_SHARDS
    near = saved(spark, search(queried.withColumn("least", F.lit(0).cast("bigint")), 0, head), "first-scores")
    found = near
    if head < shards:
        place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        reached = (near.withColumn("place", F.row_number().over(place)).where(F.col("place") == k)
                   .select("item_id", F.col("score").alias("least")))
        known = queried.join(reached, "item_id", "left").withColumn("least", F.coalesce("least", F.lit(0).cast("bigint")))
        found = near.union(search(known, head + 1, shards))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
