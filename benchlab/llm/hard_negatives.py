"""Hard negatives: rows of another label that score almost as high as a positive.

All anchors are compared with all rows in tiles. A tile's scores are one integer
matrix product, computed by Strassen's recursion: seven products of half the size
instead of eight, with sides padded by zeros to even lengths. Integers make the
extra additions exact, also where an intermediate sum leaves the 64-bit range and
comes back. Every tile returns its best few rows, which merge into the best of all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from benchlab.llm.common import per_batch, saved, table_partitions

TILE_ROWS = 8192
TILE_ANCHORS = 1024
# Matrices with a side of at most this length are multiplied directly.
DIRECT = 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, modulo 2^64."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def _integers(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, size, packed) with components as floor(scale * x), without the rows that take no part."""
    def run(batch: pa.RecordBatch) -> dict:
        keep, size, packed = [], [], []
        for i, x in enumerate(batch.column(2)):
            if len(x.values) and not x.values.null_count:
                values = np.floor(x.values.to_numpy(zero_copy_only=False).astype(float) * scale)
                if (np.abs(values) < 2.0**62).all():  # false for NaN as well
                    keep.append(i)
                    size.append(len(values))
                    packed.append(values.astype("<i8").tobytes())
        at = pa.array(keep, pa.int64())
        return {"vec_id": batch.column(0).take(at), "label": batch.column(1).take(at),
                "size": pa.array(size, pa.int32()), "packed": pa.array(packed, pa.binary())}
    whole = rows.where("vec_id is not null and label is not null and embedding is not null")
    return per_batch(whole.select("vec_id", F.col("label").cast("bigint"), "embedding"), run,
                     "vec_id bigint, label bigint, size int, packed binary")


def _share(score: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``score * percent / 100``, rounded up or down without overflow."""
    whole, rest = np.divmod(score, 100)
    return whole * percent + (-(-rest * percent // 100) if up else rest * percent // 100)


def _tiles(rows: DataFrame, anchors: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """Apply ``pick(scores, rows, anchors)`` to every tile of anchors and rows of the same size.

    ``pick`` gets the rows in order of their ids and returns an Arrow table.
    """
    shards, blocks = table_partitions(rows, TILE_ROWS), table_partitions(anchors, TILE_ANCHORS)
    # Both sides come from one table, so the anchors' columns need names of their own.
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
    left = (rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    right = (anchors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return pick(np.zeros((0, 0), np.int64), a.slice(0, 0), b.slice(0, 0))
        a = a.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        points, queries = (np.frombuffer(b"".join(t.column("packed").to_pylist()), "<i8").reshape(t.num_rows, -1) for t in (a, b))
        return pick(strassen(queries, points.T), a, b)

    keys = ["shard", "block", "size"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def _best(found: DataFrame, keys: list[str], order: str, tie: list[str], most: int) -> DataFrame:
    """Merge the tiles' results: the ``most`` highest rows of each key, with their rank."""
    place = Window.partitionBy(*keys).orderBy(F.desc(order), *tie)
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vectors`` has (vec_id, label, embedding); ``is_anchor`` selects the anchors by
    vec_id. Scores are inner products of floor(``scale`` * x). The positives of an
    anchor are the highest other rows of its label. Its negatives for a positive are
    the highest rows of other labels whose score lies between the two percentages
    ``window`` of the positive's score, so a positive below 0 has none. Ties go to
    the smaller vec_id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Rows with a null id, label or vector, an empty vector, or a
    component that is null, not finite or beyond 64 bits take no part, and vectors are
    compared with those of the same size. Rows that repeat a vec_id are rows of
    their own. Other columns are ignored; an empty table gives an empty result.
    """
    low, high = window
    rows = saved(spark, _integers(vectors, scale).withColumn("row", F.monotonically_increasing_id()), "vectors")
    anchors = rows.where(is_anchor)

    def pick_positives(scores: np.ndarray, a: pa.Table, b: pa.Table) -> pa.Table:
        own, other = b.column("row").to_numpy(), a.column("row").to_numpy()
        right = (b.column("label").to_numpy()[:, None] == a.column("label").to_numpy()) & (own[:, None] != other)
        found = [(i, at[np.argsort(-scores[i, at], kind="stable")[:positives]]) for i in range(len(own)) if len(at := np.flatnonzero(right[i]))]
        i = np.repeat([x for x, _ in found], [len(at) for _, at in found]).astype(np.int64)
        at = np.concatenate([np.zeros(0, np.int64), *(at for _, at in found)])
        return pa.table({"row": own[i], "positive_id": a.column("vec_id").to_numpy()[at], "positive_row": other[at], "positive_score": scores[i, at]})

    first = _best(_tiles(rows, anchors, pick_positives, "row bigint, positive_id bigint, positive_row bigint, positive_score bigint"),
                  ["row"], "positive_score", ["positive_id", "positive_row"], positives)
    pairs = first.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("pairs"))
    paired = saved(spark, anchors.join(pairs, "row").select(
        *rows.columns, F.col("pairs.rank").alias("places"), F.col("pairs.positive_id").alias("ids"),
        F.col("pairs.positive_score").alias("goals")), "anchor-positives")

    def pick_negatives(scores: np.ndarray, a: pa.Table, b: pa.Table) -> pa.Table:
        labels, ids, out = a.column("label").to_numpy(), a.column("vec_id").to_numpy(), []
        for i, (label, goals) in enumerate(zip(b.column("label").to_pylist(), b.column("goals").to_pylist())):
            at = np.flatnonzero(labels != label)
            at = at[np.argsort(-scores[i, at], kind="stable")]
            falling, goal = -scores[i, at], np.array(goals, np.int64)
            starts = np.searchsorted(falling, -_share(goal, high, up=False), "left")
            ends = np.searchsorted(falling, -_share(goal, low, up=True), "right")
            for place, (start, end) in enumerate(zip(starts, ends)):
                out += [(i, place, j) for j in at[start:min(end, start + negatives)]]
        i, place, j = np.array(out, np.int64).reshape(-1, 3).T

        def pick(name: str) -> np.ndarray:
            lists = b.column(name).to_pylist()
            return np.array([lists[x][y] for x, y in zip(i.tolist(), place.tolist())], np.int64)
        return pa.table({"row": b.column("row").to_numpy()[i], "anchor_id": b.column("vec_id").to_numpy()[i], "place": pick("places"),
                         "positive_id": pick("ids"), "positive_score": pick("goals"), "negative_id": ids[j],
                         "negative_row": a.column("row").to_numpy()[j], "negative_score": scores[i, j]})

    found = _tiles(rows, paired, pick_negatives, "row bigint, anchor_id bigint, place bigint, positive_id bigint, positive_score bigint, "
                                                 "negative_id bigint, negative_row bigint, negative_score bigint")
    return _best(found, ["row", "place"], "negative_score", ["negative_id", "negative_row"], negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
