"""Mined negatives equal those of a plain comparison of all rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from benchlab.llm import hard_negatives


def test_products_are_exact(monkeypatch):
    monkeypatch.setattr(hard_negatives, "DIRECT", 2)
    rng = np.random.default_rng(1)
    for rows, inner, columns in [(1, 5, 9), (7, 3, 5), (16, 16, 16), (33, 17, 50), (5, 64, 5)]:
        a, b = rng.integers(-2**28, 2**28, (rows, inner)), rng.integers(-2**28, 2**28, (inner, columns))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_shares_round_towards_the_window():
    scores = [-301, -7, 0, 1, 7, 99, 101, 12345, 2**62]
    for percent in (30, 90):
        assert hard_negatives._share(np.array(scores), percent, up=True).tolist() == [-(-s * percent // 100) for s in scores]
        assert hard_negatives._share(np.array(scores), percent, up=False).tolist() == [s * percent // 100 for s in scores]


def all_compared(rows: list[tuple], every: int, n_pos: int, n_neg: int) -> list[tuple]:
    """(vec_id, label, vector) rows compared one by one."""
    used = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (anchor, label, v) in enumerate(used):
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for b, (i, other, w) in enumerate(used) if b != at and len(v) == len(w))
        for s, positive, _ in [x for x in scored if x[2]][:n_pos]:
            near = [(i, -t) for t, i, same in scored if not same and -30 * s <= -100 * t <= -90 * s][:n_neg]
            out += [(anchor, positive, rank + 1, i, -s, t) for rank, (i, t) in enumerate(near)]
    return sorted(out)


def test_same_as_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "DIRECT", 3)
    rng = random.Random(6)
    # A hot label, many ties, and vectors that point away from each other.
    rows = [(i, rng.choice([0, 0, 0, 1, 2, 3]), [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) if i % 3 else rng.gauss(0, 1) for _ in range(7)]) for i in range(500)]
    nan, inf = float("nan"), float("inf")
    rows += [(500, None, [1.0] * 7), (520, 1, None), (540, 1, [1.0, None] + [0.0] * 5), (560, 1, [nan] * 7), (580, 2, [inf] + [0.0] * 6),
             (600, 1, [1.0, 2.0]), (601, 1, [1.0, 1.0]), (602, 2, [0.5, 0.5]), (620, 1, []), (None, 1, [1.0] * 7), (640, 9, [1.0] * 7), rows[20], rows[20], rows[33]]
    vectors = spark.createDataFrame([(i, label, v, 1) for i, label, v in rows], "vec_id long, label int, embedding array<double>, row int")
    got = hard_negatives.mine_hard_negatives(spark, vectors, F.col("vec_id") % 20 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == all_compared(rows, 20, 3, 4)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(spark, vectors, F.col("vec_id") % 20 == 0).count() == 0
