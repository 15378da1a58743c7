"""Invariants of the fitted models on the small capture."""

import math

import numpy as np
import pytest

from benchlab.operators import models as mx
from benchlab.plans.modeling import encode_seed, logistic_weights, prepare


def _minimiser(x, y, reg=0.01, l1_ratio=0.5, rounds=60000):
    """Elastic-net logistic regression on standardised columns by accelerated proximal gradient steps."""
    std = x.std(axis=0, ddof=1)
    z = np.divide(x, std, out=np.zeros_like(x), where=std > 0)
    mean = z.mean(axis=0)
    z = z - mean
    step = 1 / (np.linalg.eigvalsh(z.T @ z / len(z))[-1] / 4 + reg * (1 - l1_ratio) + 0.25)
    w, b = np.zeros(z.shape[1]), 0.0
    v, c, t = w, b, 1.0
    for _ in range(rounds):
        gap = 1 / (1 + np.exp(-(z @ v + c))) - y
        new = v - step * (z.T @ gap / len(z) + reg * (1 - l1_ratio) * v)
        new = np.sign(new) * np.maximum(np.abs(new) - step * reg * l1_ratio, 0)
        new_b = c - step * gap.mean()
        if (new - w) @ (v - new) + (new_b - b) * (c - new_b) > 0:
            t = 1.0  # start the momentum afresh when it points uphill
        after = (1 + math.sqrt(1 + 4 * t * t)) / 2
        v, c = new + (t - 1) / after * (new - w), new_b + (t - 1) / after * (new_b - b)
        moved = max(np.abs(new - w).max(), abs(new_b - b))
        w, b, t = new, new_b, after
        if moved < 1e-10:
            break
    weights = np.divide(w, std, out=np.zeros_like(w), where=std > 0)
    return weights, b - mean @ w


def test_weights_are_the_minimisers(spark, small):
    run = encode_seed(prepare(spark, small), 296)
    rows = run.train.select("features", "label").collect()
    x, y = np.array([r["features"].toArray() for r in rows]), np.array([r["label"] for r in rows], float)
    want, _ = _minimiser(x, y)
    got = {r["slot"]: r["weight"] for r in logistic_weights(spark, small).collect()}
    for slot, weight in enumerate(want):
        assert abs(got[slot] - weight) <= max(0.001, 0.01 * abs(weight)), slot


def test_logistic_and_tree_invariants(spark, small):
    p = prepare(spark, small)
    run = encode_seed(p, 296)
    lr = mx.timed_fit(mx.logistic(), run.train).model
    w = lr.coefficients.toArray()
    for r in mx.score(lr, run.test, ["features"]).limit(50).collect():
        margin = float(r["features"].dot(w)) + lr.intercept
        assert r["raw"] == pytest.approx(margin, abs=1e-9)
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-9)
        assert r["prediction"] == int(r["probability"] > 0.5)
    tree = mx.timed_fit(mx.tree(), run.train).model
    nodes = mx.tree_nodes(spark, tree)
    assert len(nodes) % 2 == 1 and len(nodes) <= 63
    by_id = {n[0]: n for n in nodes}
    for node_id, depth, slot, threshold, n_pos, n_neg, _ in nodes:
        assert depth <= 5
        if slot is not None:
            left, right = by_id[2 * node_id + 1], by_id[2 * node_id + 2]
            assert (left[4] + right[4], left[5] + right[5]) == (n_pos, n_neg)
    root = by_id[0]
    n = root[4] + root[5]
    leaves = [x for x in nodes if x[2] is None]
    assert sum(max(x[4], x[5]) for x in leaves) >= max(root[4], root[5])
    assert n == run.train.count()
