"""The three experiment workflows and the single fit-and-evaluate run.

* Repeated holdout: LR and DT on the same keyed 70/30 split for ten seeds,
  dictionaries fitted once per split, all scored rows evaluated by one
  grouped metrics job; writes the metrics table, LR coefficients with
  feature names, tree shapes and the text report.
* LR variants: train on one capture, test on a later one; LR on raw,
  row-normalised and PCA-projected features sharing one encoding.
* Tree holdout: one tree, trained on one capture and tested on the other.

Caveat: the ten test sets of the repeated holdout overlap, so paired tests
over its seeds overstate significance.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlab.functions.text import label_int
from benchlab.operators import evaluation as ev
from benchlab.operators import features as fx
from benchlab.operators import models as mx
from benchlab.operators import prepare as prep
from benchlab.operators.reports import block_lines, report_lines, write_report
from benchlab.plans.modeling import (Prepared, SeedRun, draw_sides, encode_seed, encoded_splits, fit_partitions, in_parallel,
                                     prepare, spread)
from benchlab.session import ensure_absent, materialize, scratch_path
from benchlab.sources.sidecar import dtype_roles, SYMBOLIC
from benchlab.sources.tables import FEATURES, read_table

RUN_KEYS = ["seed", "model", "split"]
# Seeds that are fitted or scored at once.
PARALLEL_SEEDS = 10
# Metrics settle long before the last digits of the weights do.
TOLERANCE = 1e-6
NAMES = {"accuracy": "accuracy", "roc_auc": "roc_auc", "weighted_precision": "precision",
         "weighted_recall": "recall", "weighted_f1": "f1"}


def metrics_long(scored: DataFrame, keys=RUN_KEYS, score: str = "raw") -> DataFrame:
    """Per (seed, model, split): accuracy, AUC ranked by ``score``, weighted
    precision, recall and F1, as rows (seed, model, metric = '<split>_<name>', value)."""
    th = ev.threshold_metrics(ev.confusion_table(scored, keys), keys)
    auc = ev.roc_auc(scored.withColumnRenamed(score, "__s"), keys, score="__s").select(*keys, "roc_auc")
    wide = th.join(auc, keys, "full")
    long = wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(col).alias("value")) for col, name in NAMES.items()])).alias("m"))
    return long.select("seed", "model", F.concat_ws("_", "split", "m.name").alias("metric"), F.col("m.value"))


def _sparse_text(weights) -> str:
    """'(size,[indices],[values])' of the non-zero weights."""
    return str(SparseVector(len(weights), {i: float(w) for i, w in enumerate(weights) if w != 0.0}))


def _fit_seed(p: Prepared, run: SeedRun):
    """Fit LR and DT on one seed's encoded split, and score both sides with both.

    Returns the path of the written scores, the named LR coefficients and model details.
    """
    seed = int(run.seed)
    with run.cached():
        lr, dt = in_parallel(lambda e: mx.timed_fit(e, run.train), [mx.logistic(tol=TOLERANCE), mx.tree()], 2)
        sides = run.train.withColumn("split", F.lit("train")).unionByName(run.test.withColumn("split", F.lit("test")))
        # Both models score a row while it is at hand.
        by_lr = mx.score(lr.model, sides, ["split", "label", "features"]).select(
            "split", "label", "features", F.struct(F.lit("LR").alias("model"), "raw", "prediction").alias("lr"))
        by_both = mx.score(dt.model, by_lr, ["split", "label", "lr"]).select(
            "split", "label", F.explode(F.array("lr", F.struct(F.lit("DT").alias("model"), "raw", "prediction"))).alias("s"))
        path = scratch_path(p.base.sparkSession, f"scored-{seed}")
        by_both.select(F.lit(seed).cast("bigint").alias("seed"), "s.model", "split", "label", "s.raw", "s.prediction").write.parquet(path)
    weights = run.weights(lr.model)
    coefs = [(seed, -1, "intercept", None, float(lr.model.intercept))]
    coefs += [(seed, slot, feature, level, w) for (slot, feature, level), w in zip(run.layout(p.spec), weights) if w != 0.0]
    details = {"seed": seed, "lr_seconds": lr.fit_seconds, "dt_seconds": dt.fit_seconds,
               "intercept": float(lr.model.intercept), "tree_depth": int(dt.model.depth),
               "num_nodes": int(dt.model.numNodes), "width": len(weights), "coefficients": _sparse_text(weights)}
    return path, coefs, details


def repeated_holdout(spark: SparkSession, tables_dir: str, out_dir: str | None = None, base_seed: int = 296,
                     n_seeds: int = 10, parallel: int = PARALLEL_SEEDS) -> dict:
    """Run the main experiment and write its outputs under ``out_dir``.

    Returns the paths of the metrics table, coefficients, tree shapes and
    report. Cached encodings are released before returning.
    """
    _check_seeds(base_seed, n_seeds)
    return repeated_holdout_on(spark, prepare(spark, tables_dir), out_dir, base_seed, n_seeds, parallel)


def _check_seeds(base_seed: int, n_seeds: int) -> None:
    if not isinstance(base_seed, int) or not isinstance(n_seeds, int) or n_seeds < 1:
        raise ValueError("base_seed must be an int and n_seeds a positive int")


def repeated_holdout_on(spark: SparkSession, p: Prepared, out_dir: str | None = None, base_seed: int = 296,
                        n_seeds: int = 10, parallel: int = PARALLEL_SEEDS) -> dict:
    """The main experiment on an already prepared capture (see ``prepare_capture``)."""
    _check_seeds(base_seed, n_seeds)
    out = (out_dir or scratch_path(spark, "holdout")).rstrip("/")
    ensure_absent(out)
    seeds = [base_seed + i for i in range(n_seeds)]
    with encoded_splits(p, seeds) as runs:
        results = in_parallel(lambda s: _fit_seed(p, runs[s]), seeds, parallel)
    # All seeds are evaluated together: 11 numbers for each seed and model.
    rows = [tuple(r) for r in metrics_long(spark.read.parquet(*[path for path, _, _ in results])).collect()]
    rows += [(d["seed"], m, "runtime_sec", d[f"{m.lower()}_seconds"]) for _, _, d in results for m in ("LR", "DT")]
    spark.createDataFrame(rows, "seed bigint, model string, metric string, value double") \
        .write.mode("errorifexists").parquet(f"{out}/metrics")
    spark.createDataFrame([c for _, cs, _ in results for c in cs],
                          "seed bigint, slot int, feature string, level string, weight double") \
        .write.mode("errorifexists").parquet(f"{out}/coefficients")
    spark.createDataFrame([(d["seed"], d["tree_depth"], d["num_nodes"], d["width"]) for _, _, d in results],
                          "seed bigint, tree_depth int, num_nodes int, width int") \
        .write.mode("errorifexists").parquet(f"{out}/trees")
    written = spark.read.parquet(f"{out}/metrics")
    # Model details follow the metric lines of each block, as in earlier run reports.
    extra = spark.createDataFrame(
        [(0, d["seed"], "LR", 12, f"model_coefficients: {d['coefficients']}") for _, _, d in results]
        + [(0, d["seed"], "LR", 13, f"model_intercept: {d['intercept']}") for _, _, d in results]
        + [(0, d["seed"], "DT", 12, f"tree_depth: {d['tree_depth']}") for _, _, d in results]
        + [(0, d["seed"], "DT", 13, f"num_nodes: {d['num_nodes']}") for _, _, d in results],
        "experiment_id bigint, seed bigint, model string, k int, line string")
    lines = report_lines(written.withColumn("experiment_id", F.lit(0).cast("bigint")), extra=extra)
    write_report(lines.select("line_no", "line"), f"{out}/report")
    return {"metrics": f"{out}/metrics", "coefficients": f"{out}/coefficients", "trees": f"{out}/trees",
            "report": f"{out}/report"}


def repeated_holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main experiment's long metrics table (seed, model, metric, value)."""
    paths = repeated_holdout(spark, tables_dir)
    return spark.read.parquet(paths["metrics"]).select("seed", "model", "metric", "value")


def side_sizes(spark: SparkSession, p: Prepared, seeds) -> DataFrame:
    """(seed, n_train, n_test): the modelled rows on each side of every seed's split."""
    sizes = p.base.where("complete").agg(F.count("*").alias("n"), *[F.count_if(p.in_train(s)).alias(str(s)) for s in seeds]).first()
    return spark.createDataFrame([(int(s), sizes[str(s)], sizes["n"] - sizes[str(s)]) for s in seeds],
                                 "seed bigint, n_train bigint, n_test bigint")


def random_split_metrics(spark: SparkSession, tables_dir: str, base_seed: int = 296, n_seeds: int = 10) -> DataFrame:
    """The main experiment on random 70/30 splits, with the row counts of each seed's two sides."""
    _check_seeds(base_seed, n_seeds)
    seeds = range(base_seed, base_seed + n_seeds)
    p = draw_sides(spark, prepare(spark, tables_dir), seeds)
    paths = repeated_holdout_on(spark, p, None, base_seed, n_seeds)
    return spark.read.parquet(paths["metrics"]).join(side_sizes(spark, p, seeds), "seed").select(
        "seed", "model", "metric", "value", "n_train", "n_test")


def single_run(spark: SparkSession, tables_dir: str, seed: int = 296) -> DataFrame:
    """Fit LR and DT on one seed's split and emit the eleven metrics per model plus
    LR's intercept and the tree's depth and node count, as (model, metric, value)."""
    p = prepare(spark, tables_dir)
    path, _, d = _fit_seed(p, encode_seed(p, seed))
    rows = [(model, metric, value) for _, model, metric, value in metrics_long(spark.read.parquet(path)).collect()]
    extra = [("LR", "runtime_sec", d["lr_seconds"]), ("DT", "runtime_sec", d["dt_seconds"]),
             ("LR", "model_intercept", d["intercept"]), ("DT", "tree_depth", float(d["tree_depth"])),
             ("DT", "num_nodes", float(d["num_nodes"]))]
    return spark.createDataFrame(rows + extra, "model string, metric string, value double")


# ------------------------------------------------------------------ given-split jobs

CAPTURE_KEYS = ("conn_id", "received_at", "sensor", "src_host", "dst_host", "ts")


def given_split_frame(conn: DataFrame, drop: tuple[str, ...] = ("serror_rate",), label: str = "label") -> DataFrame:
    """Current row per conn_id with the given columns dropped and only complete rows
    with a valid label; features are every other non-key column, in order."""
    features = [c for c in conn.columns if c not in CAPTURE_KEYS and c != label]
    cur = prep.current_connections(conn.select("conn_id", "received_at", *features, label))
    kept = [c for c in features if c not in drop]
    clean = prep.drop_incomplete(cur, features, drop, label)
    return clean.select("conn_id", *kept, label_int(label).alias("label")).where(F.col("label").isNotNull())


def given_split_rows(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``given_split_frame`` of one capture table."""
    return given_split_frame(read_table(spark, tables_dir, name).select("conn_id", "received_at", *FEATURES, "label"))


def _given_split_spec(train: DataFrame) -> fx.EncodingSpec:
    kept = [c for c in train.columns if c not in ("conn_id", "label")]
    sym = tuple(c for _, c, k in dtype_roles(train, kept) if k == SYMBOLIC)
    screen = prep.cardinality_screen(train, list(sym) + ["label"])
    encoded = tuple(c for c in sym if c in set(prep.encoded_columns(screen)))
    return fx.EncodingSpec(tuple(kept), sym, encoded)


def encode_given_split(spark: SparkSession, train_capture: DataFrame, test_capture: DataFrame):
    """Clean both captures, learn string-column dictionaries on the training one
    once, and encode both. Returns the slots' (slot, feature, level) and the
    encoded sides, which are cached for the caller."""
    # The two captures are prepared independently, so both jobs run at once.
    train_rows, test_rows = in_parallel(
        lambda pair: materialize(spark, given_split_frame(pair[0]), f"given-{pair[1]}"),
        [(train_capture, "train"), (test_capture, "test")], 2)
    spec = _given_split_spec(train_rows)
    encoder = fx.encoding_pipeline(spec).fit(train_rows)
    keep = ["conn_id", "label", "features"]
    train = encoder.transform(spread(train_rows, fit_partitions(train_rows))).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    test = encoder.transform(spread(test_rows, fit_partitions(test_rows))).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    return fx.slot_layout(spec, fx.dictionaries(encoder, spec)), train, test


def _table_captures(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "connections"), read_table(spark, tables_dir, "eval_connections")


VARIANTS = ["BASELINE", "NORMALISED", "PCA"]


def logistic_variants(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict:
    """The LR-variants experiment on the training and evaluation capture tables."""
    return logistic_variants_on(spark, *_table_captures(spark, tables_dir), out_dir)


def logistic_variants_on(spark: SparkSession, train_capture: DataFrame, test_capture: DataFrame,
                         out_dir: str | None = None) -> dict:
    """LR on raw, row-normalised and PCA-projected features of one shared encoding.

    Writes (variant, metric, value) rows, each variant's coefficients and the
    text report under ``out_dir``.
    """
    out = (out_dir or scratch_path(spark, "variants")).rstrip("/")
    ensure_absent(out)
    layout, train, test = encode_given_split(spark, train_capture, test_capture)
    try:
        transforms = {"BASELINE": None, "NORMALISED": fx.normalizer(output_col="vec"),
                      "PCA": fx.pca(5, output_col="vec")}

        def run(variant: str):
            t = transforms[variant]
            if t is None:
                tr, te, est = train, test, mx.logistic(tol=TOLERANCE)
            else:
                fitted_t = t.fit(train) if hasattr(t, "fit") else t
                tr, te = fitted_t.transform(train), fitted_t.transform(test)
                est = mx.logistic(features="vec", tol=TOLERANCE)
            fitted = mx.timed_fit(est, tr)
            sc = None
            for side, data in (("train", tr), ("test", te)):
                s = mx.score(fitted.model, data, ["conn_id", "label"]).select(
                    F.lit(variant).alias("variant"), F.lit(side).alias("split"), "*")
                sc = s if sc is None else sc.unionByName(s)
            # Written once, so that the metrics' passes don't transform and score the rows again.
            path = scratch_path(spark, f"scored-{variant.lower()}")
            sc.select("variant", "split", "label", "raw", "prediction").write.parquet(path)
            return variant, fitted, path

        runs = in_parallel(run, VARIANTS, 3)
        scored = spark.read.parquet(*[path for _, _, path in runs])
        keys = ["variant", "split"]
        th = ev.threshold_metrics(ev.confusion_table(scored, keys), keys)
        auc = ev.roc_auc(scored, keys, score="raw").select(*keys, "roc_auc")
        m = {(r["variant"], r["split"]): r for r in th.join(auc, keys, "full").collect()}
        rows = []
        for variant, fitted, _ in runs:
            tr, te = m[(variant, "train")], m[(variant, "test")]
            rows += [(variant, "train_acc", tr["accuracy"]), (variant, "test_acc", te["accuracy"]),
                     (variant, "train_roc", tr["roc_auc"]), (variant, "test_roc", te["hard_auc"]),
                     (variant, "runtime", fitted.fit_seconds),
                     (variant, "model_intercept", float(fitted.model.intercept))]
        result = spark.createDataFrame(rows, "variant string, metric string, value double")
        result.write.mode("errorifexists").parquet(f"{out}/metrics")
        named = {slot: (feature, level) for slot, feature, level in layout}
        names = {"BASELINE": named, "NORMALISED": named, "PCA": {}}
        coef_rows = [(variant, slot, *(("intercept", None) if slot == -1 else names[variant].get(slot, (None, None))), w)
                     for variant, fitted, _ in runs for slot, w in mx.coefficient_rows(fitted.model)]
        spark.createDataFrame(coef_rows, "variant string, slot int, feature string, level string, weight double") \
            .write.mode("errorifexists").parquet(f"{out}/coefficients")
        text = []
        for variant, fitted, _ in runs:
            items = [(metric, value) for v, metric, value in rows if v == variant and metric != "model_intercept"]
            items += [("model_coefficients", list(fitted.model.coefficients.toArray())),
                      ("model_intercept", float(fitted.model.intercept))]
            text += block_lines(variant, items)
        _write_small_report(spark, text, f"{out}/report")
    finally:
        train.unpersist()
        test.unpersist()
    return {"metrics": f"{out}/metrics", "coefficients": f"{out}/coefficients", "report": f"{out}/report"}


def _write_small_report(spark: SparkSession, lines: list[str], path: str) -> None:
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")
    write_report(df, path)


def logistic_variant_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(variant, metric, value) of the LR-variants experiment."""
    return spark.read.parquet(logistic_variants(spark, tables_dir)["metrics"])


def logistic_variant_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weight of the LR variants with the feature and category level behind its slot."""
    return spark.read.parquet(logistic_variants(spark, tables_dir)["coefficients"])


def tree_holdout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict:
    """The tree experiment on the training and evaluation capture tables."""
    return tree_holdout_on(spark, *_table_captures(spark, tables_dir), out_dir)


def tree_holdout_on(spark: SparkSession, train_capture: DataFrame, test_capture: DataFrame,
                    out_dir: str | None = None) -> dict:
    """One tree on the training capture, evaluated on the evaluation capture."""
    out = (out_dir or scratch_path(spark, "tree")).rstrip("/")
    ensure_absent(out)
    _, train, test = encode_given_split(spark, train_capture, test_capture)
    try:
        fitted = mx.timed_fit(mx.tree(), train)
        scored = mx.score(fitted.model, test, ["conn_id", "label"]).withColumn("g", F.lit(1))
        th = ev.threshold_metrics(ev.confusion_table(scored, ["g"]), ["g"]).first()
        auc = ev.roc_auc(scored, ["g"], score="raw").first()
        rows = [("test_accuracy", th["accuracy"]), ("test_roc_auc", auc["roc_auc"]),
                ("runtime_sec", fitted.fit_seconds), ("tree_depth", float(fitted.model.depth)),
                ("num_nodes", float(fitted.model.numNodes))]
        spark.createDataFrame(rows, "metric string, value double").write.mode("errorifexists").parquet(
            f"{out}/metrics")
        _write_small_report(spark, block_lines("DECISION TREE RESULTS", rows), f"{out}/report")
    finally:
        train.unpersist()
        test.unpersist()
    return {"metrics": f"{out}/metrics", "report": f"{out}/report"}


def tree_holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(metric, value) of the tree-holdout experiment."""
    return spark.read.parquet(tree_holdout(spark, tables_dir)["metrics"])
