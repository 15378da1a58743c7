"""Exact search for the vectors with the highest inner products.

Vectors are dealt into shards. Each shard builds a k-d tree: median splits along
the widest dimension, down to small leaves, each with its tight bounding box. The
highest product that a box allows is a bound for all its vectors, so a query
visits the leaves in order of their bounds and stops at the first that can't beat
its k-th best score. A query searches its home shard first and takes the score
found there along to all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from benchlab.llm.common import per_batch, saved, table_partitions

SHARD_ROWS = 8192
QUERY_ROWS = 16384
LEAF_ROWS = 128
LOWEST = np.iinfo(np.int64).min


def tree_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf after median splits along the widest dimension."""
    stack, leaves = [np.arange(len(points))], []
    while stack:
        rows = stack.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        values = points[rows]
        column = values[:, int((values.max(axis=0) - values.min(axis=0)).argmax())]
        order = np.argpartition(column, len(rows) // 2)
        stack += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point is used where it can't round."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of every vector that may be among a query's k best.

    ``least`` is a score that each query has reached k times already, or LOWEST.
    """
    leaves = tree_leaves(points)
    high = np.stack([points[x].max(axis=0) for x in leaves])
    low = np.stack([points[x].min(axis=0) for x in leaves])
    bounds = _products(np.maximum(queries, 0), high) + _products(np.minimum(queries, 0), low)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), LOWEST)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = visits[active, turn]
        going = bounds[active, leaf] >= least[active]  # an equal score may still win by its smaller id
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        order = np.argsort(leaf, kind="stable")
        cuts = np.flatnonzero(np.diff(leaf[order])) + 1
        for rows in np.split(order, cuts):
            who, members = active[rows], leaves[leaf[rows[0]]]
            scores = _products(queries[who], points[members])
            other = query_ids[who][:, None] != ids[members][None, :]
            q, m = np.nonzero(other & (scores >= least[who][:, None]))
            if len(q):
                found.append((who[q], ids[members][m], scores[q, m]))
                joined = np.concatenate([best[who], np.where(other, scores, LOWEST)], axis=1)
                best[who] = np.partition(joined, -k, axis=1)[:, -k:]
                least[who] = np.maximum(least[who], best[who].min(axis=1))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    q, i, s = (np.concatenate(x) for x in zip(*found))
    keep = s >= least[q]
    return q[keep], i[keep], s[keep]


def _integers(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, size, packed): components as floor(scale * x). Vectors that are
    null or empty or hold a null, a non-finite or an unrepresentably large component are left out."""
    def run(batch: pa.RecordBatch) -> dict:
        keep, size, packed = [], [], []
        for i, x in enumerate(batch.column(1)):
            if not x.is_valid or not len(x.values) or x.values.null_count:
                continue
            values = np.floor(x.values.to_numpy(zero_copy_only=False).astype(float) * scale)
            if np.isfinite(values).all() and (np.abs(values) < 2.0**62).all():
                keep.append(i)
                size.append(len(values))
                packed.append(values.astype("<i8").tobytes())
        return {"vec_id": batch.column(0).take(pa.array(keep, pa.int64())), "size": pa.array(size, pa.int32()),
                "packed": pa.array(packed, pa.binary())}
    return per_batch(vectors, run, "vec_id bigint, size int, packed binary")


def top_products(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    ``vectors`` has (vec_id, embedding); ``is_query`` selects the queries by
    vec_id. Returns (query_id, rank, vec_id, score); ties go to the smaller
    vec_id, and a query with fewer candidates has fewer rows. Vectors are
    compared with those of the same size. Rows with a null vec_id take no part;
    other columns are ignored and an empty table gives an empty result.
    """
    points = saved(spark, _integers(vectors.where("vec_id is not null").select("vec_id", "embedding"), scale), "vectors")
    shards, blocks = table_partitions(points, SHARD_ROWS), table_partitions(points.where(is_query), QUERY_ROWS)
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    # Aliases tell the queries' columns from the candidates', which come from the same table.
    queries = points.where(is_query).select(*[F.col(c).alias(c) for c in points.columns]).withColumn("home", home).withColumn(
        "block", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int"))
    candidates = (points.withColumn("shard", home)
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    keys = ["shard", "block", "size"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = np.zeros(0, np.int64)
        q = i = s = empty
        query_ids = right.column("vec_id").to_numpy()
        if left.num_rows and right.num_rows:
            size = left.column("size")[0].as_py()
            matrix = [np.frombuffer(b"".join(t.column("packed").to_pylist()), "<i8").reshape(-1, size) for t in (left, right)]
            least = right.column("least").to_numpy().copy()
            q, i, s = search(matrix[0], left.column("vec_id").to_numpy(), matrix[1], query_ids, least, k)
            order = np.lexsort((i, -s, q))
            q, i, s = q[order], i[order], s[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            q, i, s = q[rank < k], i[rank < k], s[rank < k]
        return pa.table({"query_id": query_ids[q], "vec_id": i, "score": s})

    def against(placed: DataFrame) -> DataFrame:
        return candidates.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(
            run, "query_id bigint, vec_id bigint, score bigint")

    near = saved(spark, against(queries.withColumn("shard", F.col("home")).withColumn("least", F.lit(LOWEST))), "home-scores")
    reached = near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(F.col("n") == k)
    known = queries.join(reached.select(F.col("query_id").alias("vec_id"), "kth"), "vec_id", "left").withColumn(
        "least", F.coalesce("kth", F.lit(LOWEST)))
    far = against(known.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.union(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
