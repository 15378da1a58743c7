"""Jobs without a SQL statement, checked against exact versions, brute force,
round trips and their stated laws on the small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from benchlab.operators.current import current_metric_values
from benchlab.plans import capture, evaluation, experiments, metric_tables, modeling, streams
from benchlab.sources.tables import read_table


def test_approx_auc_within_bound(spark, small):
    approx = {(r["run_id"], r["split"]): r["approx_auc"] for r in evaluation.approx_roc_auc_by_run(spark, small).collect()}
    exact = {(r["run_id"], r["split"]): r["roc_auc"] for r in evaluation.roc_auc_by_run(spark, small).collect()
             if r["roc_auc"] is not None}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.005 * v


def test_approx_cardinality_within_five_percent(spark, small):
    conn = read_table(spark, small, "connections")
    got = {r["column"]: r["approx_distinct"] for r in capture.approx_text_cardinality(spark, small).collect()}
    for c, n in got.items():
        exact = conn.select(F.count_distinct(c)).first()[0]
        assert abs(n - exact) <= 0.05 * exact


def test_approx_quartiles_rank_error(spark, small):
    vals = current_metric_values(read_table(spark, small, "run_metrics"))
    groups = {}
    for r in vals.select("model", "metric", "value").collect():
        groups.setdefault((r["model"], r["metric"]), []).append(r["value"])
    for r in metric_tables.approx_quartiles_by_metric(spark, small).collect():
        xs = sorted(groups[(r["model"], r["metric"])])
        n = len(xs)
        assert r["n"] == n and r["q1"] <= r["median"] <= r["q3"]
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_pca_matches_numpy(spark, small):
    comps = modeling.principal_components(spark, small).collect()
    p = modeling.prepare(spark, small)
    run = modeling.encode_seed(p, 296)
    x = np.array([r["features"].toArray() for r in run.train.select("features").collect()])
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(w)[::-1][:5]
    width = x.shape[1]
    pc = np.zeros((width, 5))
    var = {}
    for r in comps:
        pc[r["slot"], r["component"]] = r["loading"]
        var[r["component"]] = r["variance"]
    assert np.allclose(pc.T @ pc, np.eye(5), atol=1e-8)
    for j, k in enumerate(order):
        assert var[j] == pytest.approx(w[k], rel=1e-6)
        assert min(np.abs(pc[:, j] - v[:, k]).max(), np.abs(pc[:, j] + v[:, k]).max()) < 1e-4 * max(1, np.abs(v[:, k]).max())


def test_main_experiment_laws(spark, small):
    rows = experiments.repeated_holdout_metrics(spark, small).collect()
    assert len(rows) == 220
    m = {(r["seed"], r["model"], r["metric"]): r["value"] for r in rows}
    for (seed, model, metric), v in m.items():
        if metric != "runtime_sec":
            assert 0.0 <= v <= 1.0
        if metric.endswith("_recall"):
            assert v == pytest.approx(m[(seed, model, metric.replace("recall", "accuracy"))], abs=1e-12)
    majority = {}
    for r in capture.split_label_balance(spark, small).where("split = 'test'").collect():
        majority[r["seed"]] = max(majority.get(r["seed"], 0.0), r["share"])
    for seed in range(296, 306):
        for model in ("LR", "DT"):
            assert m[(seed, model, "test_accuracy")] > majority[seed]


def test_single_run_and_variants(spark, small):
    run = {(r["model"], r["metric"]): r["value"] for r in experiments.single_run(spark, small).collect()}
    assert len(run) == 25 and run[("DT", "num_nodes")] % 2 == 1 and run[("DT", "tree_depth")] <= 5
    var = experiments.logistic_variant_metrics(spark, small).collect()
    assert len(var) == 18
    tree = {r["metric"]: r["value"] for r in experiments.tree_holdout_metrics(spark, small).collect()}
    assert set(tree) == {"test_accuracy", "test_roc_auc", "runtime_sec", "tree_depth", "num_nodes"}
    assert tree["num_nodes"] % 2 == 1 and tree["num_nodes"] <= 63


def test_named_coefficients_follow_the_layout(spark, small):
    coefs = modeling.named_coefficients(spark, small, seeds=(296,)).collect()
    layout = None
    p = modeling.prepare(spark, small)
    run = modeling.encode_seed(p, 296)
    layout = {s: (f, lv) for s, f, lv in run.layout(p.spec)}
    for r in coefs:
        if r["slot"] == -1:
            assert r["feature"] == "intercept"
        else:
            assert layout[r["slot"]] == (r["feature"], r["level"])


def test_streamed_scores_equal_batch_scores(spark, small, tmp_path):
    work = str(tmp_path / "scores")
    got = {r["conn_id"]: (r["probability"], r["prediction"]) for r in streams.streamed_scores(spark, small, work).collect()}
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array
    from benchlab.operators.prepare import any_missing, latest_first
    from benchlab.plans.capture import load_roles
    model = PipelineModel.load(spark.read.parquet(f"{work}/model-path").first()["path"])
    roles = load_roles(spark, small)
    first = latest_first(read_table(spark, small, "eval_connections"))
    first = first.where(~any_missing(first, roles.continuous))
    want = {r["conn_id"]: (r["p"], r["y"]) for r in model.transform(first).select(
        "conn_id", vector_to_array("probability")[1].alias("p"), F.col("prediction").cast("int").alias("y")).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k][0] - want[k][0]) < 1e-9 and got[k][1] == want[k][1] for k in want)


def test_random_split_draws_every_row_once_per_seed(spark, small):
    df = capture.random_split_sides(spark, small)
    n = read_table(spark, small, "connections").count()
    per_seed = {r["seed"]: r["c"] for r in df.groupBy("seed").agg(F.count("*").alias("c")).collect()}
    assert len(per_seed) == 10 and set(per_seed.values()) == {n}
    share = df.where("split = 'train'").count() / df.count()
    assert 0.6 < share < 0.8
