"""Model details, calibration, drawn splits and report round trips against plain recomputation."""

import math

import numpy as np
import pytest

from benchlab.operators.current import current_metric_values
from benchlab.plans import capture, experiments, metric_tables, modeling
from benchlab.sources.tables import read_table


def test_projection_multiplies_rows_by_the_components(spark, small):
    loadings = {(r["component"], r["slot"]): r["loading"] for r in modeling.principal_components(spark, small).collect()}
    rows = {}
    for r in modeling.encoded_slots(spark, small).collect():
        rows.setdefault(r["conn_id"], []).append((r["slot"], r["value"]))
    got = modeling.projected_rows(spark, small).collect()
    assert len(got) == 5 * len(rows)
    for r in got:
        parts = [value * loadings[r["component"], slot] for slot, value in rows[r["conn_id"]]]
        assert r["value"] == pytest.approx(sum(parts), abs=1e-9 * max(1, sum(map(abs, parts))))


def test_tree_shape_and_training_summary_agree_with_one_run(spark, small):
    run = {(r["model"], r["metric"]): r["value"] for r in experiments.single_run(spark, small).collect()}
    shape = modeling.tree_shapes(spark, small, seeds=(296,)).first()
    assert (shape["tree_depth"], shape["num_nodes"]) == (run["DT", "tree_depth"], run["DT", "num_nodes"])
    fit = modeling.logistic_training_fit(spark, small, seeds=(296,)).first()
    assert fit["train_accuracy"] == pytest.approx(run["LR", "train_accuracy"], abs=1e-12)
    assert fit["train_roc_auc"] == pytest.approx(run["LR", "train_roc_auc"], abs=0.002)


def test_calibration_bins_cover_the_test_rows(spark, small):
    got = modeling.calibration_bins(spark, small, seeds=(296,)).collect()
    scored = modeling.scored_test_rows(spark, small).collect()
    for model in ("LR", "DT"):
        values = np.array([r["probability"] for r in scored if r["model"] == model])
        bins = np.digitize(values, [b / 10 for b in range(1, 10)])
        mine = {r["bin"]: r for r in got if r["model"] == model}
        assert {b: r["n"] for b, r in mine.items()} == {b: int((bins == b).sum()) for b in set(bins.tolist())}
        for b, r in mine.items():
            assert r["mean_probability"] == pytest.approx(values[bins == b].mean())
            assert r["attack_share"] == r["n_attack"] / r["n"]
    attacks = {m: sum(r["n_attack"] for r in got if r["model"] == m) for m in ("LR", "DT")}
    assert attacks["LR"] == attacks["DT"]


def test_random_split_experiment(spark, small):
    rows = experiments.random_split_metrics(spark, small, n_seeds=2).collect()
    assert len(rows) == 44
    sizes = {(r["seed"], r["n_train"], r["n_test"]) for r in rows}
    complete = modeling.prepare(spark, small).base.where("complete").count()
    assert len(sizes) == 2 and all(a + b == complete and 0.6 < a / complete < 0.8 for _, a, b in sizes)
    for r in rows:
        if r["metric"].endswith("_accuracy"):
            right = r["value"] * r["n_train" if r["metric"].startswith("train") else "n_test"]
            assert right == pytest.approx(round(right), abs=1e-6)


def _values(spark, tables):
    out = {}
    for r in current_metric_values(read_table(spark, tables, "run_metrics")).collect():
        out[r["experiment_id"], r["model"], r["metric"], r["seed"]] = r["value"]
    return out


def test_training_comparison_and_overfit_gaps(spark, small, tmp_path):
    values = _values(spark, small)
    got = metric_tables.training_verdicts(spark, small, str(tmp_path / "out")).collect()
    assert got and all(r["metric"].startswith("train_") for r in got)
    for r in got:
        lr = [v for (e, m, k, _), v in values.items() if (e, m, k) == (r["experiment_id"], "LR", r["metric"])]
        if lr and not any(map(math.isnan, lr)):
            assert r["lr_mean"] == pytest.approx(np.mean(lr))
    for r in metric_tables.overfit_gaps(spark, small).collect():
        group = (r["experiment_id"], r["model"])
        gaps = [v - values[(*group, f"test_{r['measure']}", s)] for (e, m, k, s), v in values.items()
                if (e, m) == group and k == f"train_{r['measure']}" and (*group, f"test_{r['measure']}", s) in values]
        assert r["n"] == len(gaps)
        if not any(map(math.isnan, gaps)):
            assert r["mean_gap"] == pytest.approx(np.mean(gaps), abs=1e-12)


def test_ingestion_counts_every_row_by_reason(spark, small, tmp_path):
    paths = capture.ingest_connections(spark, small, str(tmp_path / "ingest"))
    counts = {(r["status"], r["reason"]): r["n"] for r in spark.read.parquet(paths["counts"]).collect()}
    assert sum(counts.values()) == read_table(spark, small, "connections").count()
    assert ("valid", None) in counts and all(reason for status, reason in counts if status == "quarantined")


def test_profile_of_an_empty_capture(spark):
    from benchlab.operators.profiles import feature_profile
    rows = feature_profile(spark.createDataFrame([], "a double, b long"), ["a", "b"]).collect()
    assert {(r["feature"], r["n_rows"], r["min"]) for r in rows} == {("a", 0, None), ("b", 0, None)}


def test_variant_coefficients_are_named(spark, small):
    rows = experiments.logistic_variant_coefficients(spark, small).collect()
    slots = {v: {r["slot"]: (r["feature"], r["level"]) for r in rows if r["variant"] == v} for v in experiments.VARIANTS}
    assert slots["BASELINE"] == slots["NORMALISED"] and slots["BASELINE"][-1] == ("intercept", None)
    assert set(slots["PCA"]) == set(range(-1, 5)) and slots["PCA"][0] == (None, None)
    named = [slots["BASELINE"][i] for i in range(len(slots["BASELINE"]) - 1)]
    assert len(set(named)) == len(named) and all(feature for feature, _ in named) and ("serror_rate", None) not in named


def test_score_drift_is_the_greatest_gap_between_shares(spark, small):
    from benchlab.operators import models as mx
    from benchlab.operators.prepare import any_missing, current_connections
    got = {r["model"]: r for r in modeling.score_drifts(spark, small, seeds=(296,)).collect()}
    p = modeling.prepare(spark, small)
    run = modeling.encode_seed(p, 296)
    model, scores = mx.tree().fit(run.train), []
    for table in ("connections", "eval_connections"):
        rows = current_connections(read_table(spark, small, table).select("conn_id", "received_at", *p.roles.features))
        rows = run.encoder.transform(rows.where(~any_missing(rows, p.roles.continuous)))
        scores.append(np.sort([r["probability"] for r in mx.score(model, rows, ["conn_id"]).collect()]))
    at = np.concatenate(scores)
    shares = [np.searchsorted(x, at, side="right") / len(x) for x in scores]
    assert (got["DT"]["n_base"], got["DT"]["n_eval"]) == tuple(map(len, scores))
    assert got["DT"]["ks"] == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=1e-12)
    for r in got.values():
        assert abs(r["shift"]) <= r["ks"] <= 1 and r["n_base"] == got["DT"]["n_base"]
