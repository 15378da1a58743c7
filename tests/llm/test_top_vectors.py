"""The k best inner products equal those of a full comparison, ties included."""

import math
import random

from pyspark.sql import functions as F

from benchlab.llm import top_vectors


def test_same_as_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(top_vectors, "SHARD_ROWS", 90)
    monkeypatch.setattr(top_vectors, "QUERY_ROWS", 7)
    rng = random.Random(2)
    rows = {i: [rng.choice([-0.5, 0.0, 0.25, 0.3]) if i % 3 else rng.gauss(0, 1) for _ in range(6)] for i in range(600)}
    rows |= {700: None, 750: [1.0, None, 0.0, 0.0, 0.0, 0.0], 800: [float("nan")] * 6, 850: [float("inf")] * 6, 900: [1e9] * 6, 950: [1.0, 2.0], 1000: []}
    vectors = spark.createDataFrame([(k, v, 1) for k, v in rows.items()], "vec_id long, embedding array<double>, score int")
    got = {}
    for r in top_vectors.top_products(spark, vectors, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = {k: [math.floor(256 * x) for x in v] for k, v in rows.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = {}
    for q in whole:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q and len(v) == len(whole[q]))
            if best:
                want[q] = {i + 1: (k, -s) for i, (s, k) in enumerate(best[:5])}
    assert got == want


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_vectors.top_products(spark, vectors, F.col("vec_id") % 50 == 0).count() == 0
