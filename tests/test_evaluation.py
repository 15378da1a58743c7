"""Classifier metrics on small hand-built rows with known answers, and the
bucketed exact AUC against a brute-force pair count."""

import random

import pytest
from pyspark.sql import functions as F

from benchlab.operators import evaluation as ev
from benchlab.operators.ranking import cumulative_below, rank_within

ROWS = [(1, .9), (1, .6), (1, .4), (0, .6), (0, .55), (0, .3), (0, .2), (0, .1)]


def _scored(spark, rule):
    data = [(i, 1, lab, s, rule(s)) for i, (lab, s) in enumerate(ROWS)]
    return spark.createDataFrame(data, "conn_id long, run_id long, label int, score double, prediction int")


@pytest.mark.parametrize("rule,expected", [
    (lambda s: int(s > 0.5), (0.625, 0.65625, 0.625, 0.630952, 0.633333)),
    (lambda s: 0, (0.625, 0.390625, 0.625, 0.480769, 0.5)),
])
def test_threshold_metrics_known_values(spark, rule, expected):
    df = _scored(spark, rule)
    m = ev.threshold_metrics(ev.confusion_table(df, ["run_id"]), ["run_id"]).first()
    got = (m["accuracy"], m["weighted_precision"], m["weighted_recall"], m["weighted_f1"], m["hard_auc"])
    assert got == pytest.approx(expected, abs=1e-6)


def test_roc_auc_known_value(spark):
    df = _scored(spark, lambda s: int(s > 0.5))
    r = ev.roc_auc(df, ["run_id"]).first()
    assert (r["n_pos"], r["n_neg"]) == (3, 5)
    assert r["roc_auc"] == pytest.approx(0.833333, abs=1e-6)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 1, 1, 0.3, 1), (2, 1, 1, 0.5, 1)],
                               "conn_id long, run_id long, label int, score double, prediction int")
    assert ev.roc_auc(df, ["run_id"]).first()["roc_auc"] is None
    assert ev.threshold_metrics(ev.confusion_table(df, ["run_id"]), ["run_id"]).first()["hard_auc"] is None


def _brute_auc(rows):
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def test_bucketed_auc_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for run in (1, 2):
        for i in range(600):
            lab = rnd.random() < 0.4
            # Few distinct scores on run 1 (many ties), continuous ones on run 2.
            s = float(rnd.randint(0, 9)) if run == 1 else rnd.gauss(1.0 if lab else 0.0, 1.0)
            rows.append((run, i, int(lab), s))
    df = spark.createDataFrame(rows, "run_id long, conn_id long, label int, score double")
    counts = ev.score_class_counts(df, ["run_id"])
    # Force several buckets on these small groups.
    cum = cumulative_below(counts, ["run_id"], "score", ["pos", "neg"], buckets=8, min_group=0)
    got = {r["run_id"]: r["auc"] for r in cum.groupBy("run_id").agg(
        (F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)) / (F.sum("pos") * F.sum("neg"))).alias("auc"))
        .collect()}
    for run in (1, 2):
        assert got[run] == pytest.approx(_brute_auc([(lab, s) for r, _, lab, s in rows if r == run]), abs=1e-12)


def test_rank_within_with_forced_buckets(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.randint(0, 50)) for g in (1, 2) for _ in range(300)]
    df = spark.createDataFrame(rows, "g long, k long")
    counts = df.groupBy("g", "k").count()
    below = cumulative_below(counts, ["g"], "k", ["count"], buckets=4, min_group=0).collect()
    for r in below:
        assert r["count_below"] == sum(1 for g, k in rows if g == r["g"] and k < r["k"])
    ranked = rank_within(spark.createDataFrame([(1, 5), (1, 3), (1, 9)], "g long, k long"), ["g"], "k")
    assert sorted((r["k"], r["rank"]) for r in ranked.collect()) == [(3, 1), (5, 2), (9, 3)]


def test_binned_auc_is_close_to_exact(spark):
    rnd = random.Random(11)
    rows = [(1, i, int(lab), rnd.gauss(1.0 if lab else 0.0, 1.0))
            for i, lab in enumerate(rnd.random() < 0.5 for _ in range(5000))]
    df = spark.createDataFrame(rows, "run_id long, conn_id long, label int, score double")
    approx = ev.binned_roc_auc(df, ["run_id"], bins=100).first()["approx_auc"]
    exact = ev.roc_auc(df, ["run_id"]).first()["roc_auc"]
    assert abs(approx - exact) / exact < 0.005


def test_exact_quantiles_distributed_path_matches_in_memory(spark):
    from benchlab.operators.summaries import exact_quantiles
    rnd = random.Random(5)
    rows = [(g, float(rnd.randint(0, 30))) for g in (1, 2) for _ in range(401)] + [(3, 7.0)]
    df = spark.createDataFrame(rows, "g long, value double")
    probs = [0.25, 0.5, 0.75]
    a = {r["g"]: tuple(r[f"q{i}"] for i in range(3)) for r in exact_quantiles(df, ["g"], probs).collect()}
    b = {r["g"]: tuple(r[f"q{i}"] for i in range(3)) for r in exact_quantiles(df, ["g"], probs, min_group=0).collect()}
    assert a == b and a[3] == (7.0, 7.0, 7.0)


def test_auc_over_runs_of_sorted_scores_matches_brute_force(spark):
    # Long runs of one group, ties across batches, a null group and a second, short group in the same batch.
    rnd = random.Random(13)
    rows = [(g, i, int(lab), round(rnd.gauss(1.0 if lab else 0.0, 1.0), 2))
            for g, n in ((1, 700), (None, 300), (2, 40)) for i, lab in enumerate(rnd.random() < 0.4 for _ in range(n))]
    df = spark.createDataFrame(rows, "run_id long, conn_id long, label int, score double")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = ev.roc_auc(df, ["run_id"])
        got = {r["run_id"]: r["roc_auc"] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    for g in (1, None, 2):
        assert got[g] == pytest.approx(_brute_auc([(lab, s) for r, _, lab, s in rows if r == g]), abs=1e-12)


def test_scored_rows_are_dealt_out_before_repeats_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(ev, "TASK_ROWS", 100)
    rows = spark.range(400).selectExpr("id % 300 % 2 AS run_id", "id % 300 AS conn_id", "CAST(id % 300 AS double) AS score").coalesce(1)
    sizes = ev.distinct_scored(rows).rdd.glom().map(len).collect()
    assert sum(sizes) == 300 and len(sizes) == 4 and max(sizes) < 150


def test_auc_sorts_more_rows_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ev, "TASK_ROWS", 100)
    df = spark.range(2000).selectExpr("id % 2 AS run_id", "CAST(id % 3 = 0 AS int) AS label", "id / 7.0D AS score")
    read = df.repartition(4)
    runs = ev._sorted_runs(ev._score_counts(read, ["run_id"], "score", "label"), ["run_id"])
    # One row per task and run of scores, however few shuffle partitions the session has.
    assert runs.rdd.getNumPartitions() == 20 and runs.count() >= 20


def test_equal_scores_of_several_batches_are_ties(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = [(1, i % 2, float(i % 4 // 2) * (-1.0 if i % 3 else 1.0)) for i in range(40)]
        df = spark.createDataFrame(rows, "run_id bigint, label int, score double").repartition(3)
        got = ev.roc_auc(df, ["run_id"]).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (got["n_pos"], got["n_neg"]) == (20, 20)
    assert got["roc_auc"] == pytest.approx(_brute_auc([(lab, s) for _, lab, s in rows]), abs=1e-12)
