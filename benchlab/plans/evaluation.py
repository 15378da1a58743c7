"""Jobs over the scored rows of fixed runs (the ``predictions`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlab.operators import evaluation as ev
from benchlab.sources.tables import read_table

BY = ["run_id", "split"]


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.distinct_scored(read_table(spark, tables_dir, "predictions"))


def _with_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir).where(F.col("prediction").isNotNull())


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per run, split, true label and predicted class."""
    return ev.confusion_table(_scored(spark, tables_dir), BY).select(
        "run_id", "split", "label", "prediction", F.col("n").cast("bigint"))


def accuracy_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correctly predicted rows per run and split."""
    m = ev.threshold_metrics(ev.confusion_table(_scored(spark, tables_dir), BY), BY)
    return m.select("run_id", "split", "n", "accuracy")


def weighted_precision_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision weighted by true-class share (what reports call precision)."""
    m = ev.threshold_metrics(ev.confusion_table(_scored(spark, tables_dir), BY), BY)
    return m.select("run_id", "split", "weighted_precision")


def weighted_recall_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class recall weighted by true-class share; equals accuracy."""
    m = ev.threshold_metrics(ev.confusion_table(_scored(spark, tables_dir), BY), BY)
    return m.select("run_id", "split", "weighted_recall")


def weighted_f1_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class F1 weighted by true-class share."""
    m = ev.threshold_metrics(ev.confusion_table(_scored(spark, tables_dir), BY), BY)
    return m.select("run_id", "split", "weighted_f1")


def hard_label_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC with the 0/1 prediction as the score: (TPR + TNR) / 2."""
    m = ev.threshold_metrics(ev.confusion_table(_scored(spark, tables_dir), BY), BY)
    return m.select("run_id", "split", "hard_auc")


def roc_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC ranking rows by score, ties counted half."""
    return ev.roc_auc(_scored(spark, tables_dir), BY)


def roc_curve_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points, one per distinct score threshold."""
    return ev.roc_curve_points(_scored(spark, tables_dir), BY)


def approx_roc_auc_by_run(spark: SparkSession, tables_dir: str, bins: int = 1000,
                          exact_below: int = 1000) -> DataFrame:
    """AUC of a ROC curve down-sampled to about ``bins`` points.

    Groups with fewer than ``exact_below`` rows of either class are small,
    so their exact AUC is returned instead.
    """
    scored = _scored(spark, tables_dir)
    binned = ev.binned_roc_auc(scored, BY, bins=bins)
    small = binned.where(F.least("n_pos", "n_neg") < exact_below).select(*BY)
    exact = ev.roc_auc(scored.join(small, BY, "left_semi"), BY).select(*BY, F.col("roc_auc").alias("exact"))
    return (binned.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
            .join(exact, BY, "left")
            .select(*BY, F.coalesce("exact", "approx_auc").alias("approx_auc")))


# 95% point of the chi-squared distribution with one degree of freedom.
MCNEMAR_LIMIT = 3.841459


def model_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where an LR and a DT run of one seed differ on the same rows, with McNemar's test.

    Rows meet by seed, split and conn_id and are counted per pair of runs at once.
    """
    rows = _scored(spark, tables_dir).where("prediction is not null").select(
        "run_id", "seed", "model", "split", "conn_id", (F.col("prediction") == F.col("label")).alias("right"))
    lr = rows.where("model = 'LR'").select("seed", "split", "conn_id", F.col("run_id").alias("lr_run_id"), F.col("right").alias("lr"))
    dt = rows.where("model = 'DT'").select("seed", "split", "conn_id", F.col("run_id").alias("dt_run_id"), F.col("right").alias("dt"))
    counts = lr.join(dt, ["seed", "split", "conn_id"]).groupBy("lr_run_id", "dt_run_id", "split", "seed").agg(
        F.count("*").alias("n"), F.count_if(F.expr("lr and dt")).alias("both_right"),
        F.count_if(F.expr("lr and not dt")).alias("lr_only"), F.count_if(F.expr("dt and not lr")).alias("dt_only"),
        F.count_if(F.expr("not lr and not dt")).alias("both_wrong"))
    gap = (F.col("lr_only") - F.col("dt_only")).cast("double")
    return counts.withColumn("chi2", F.try_divide(gap * gap, F.col("lr_only") + F.col("dt_only"))).withColumn(
        "significant", F.coalesce(F.col("chi2") > MCNEMAR_LIMIT, F.lit(False)))


MODEL_DISAGREEMENTS_SQL = f"""
WITH p AS (SELECT DISTINCT run_id, seed, model, split, conn_id, label, prediction FROM predictions
           WHERE prediction IS NOT NULL),
c AS (SELECT l.run_id AS lr_run_id, d.run_id AS dt_run_id, l.split, l.seed, count(*) AS n,
             count(*) FILTER (l.prediction = l.label AND d.prediction = d.label) AS both_right,
             count(*) FILTER (l.prediction = l.label AND d.prediction <> d.label) AS lr_only,
             count(*) FILTER (l.prediction <> l.label AND d.prediction = d.label) AS dt_only,
             count(*) FILTER (l.prediction <> l.label AND d.prediction <> d.label) AS both_wrong
      FROM p l JOIN p d USING (seed, split, conn_id) WHERE l.model = 'LR' AND d.model = 'DT' GROUP BY ALL),
x AS (SELECT *, (lr_only - dt_only) ** 2 / nullif(lr_only + dt_only, 0)::DOUBLE AS chi2 FROM c)
SELECT *, coalesce(chi2 > {MCNEMAR_LIMIT}, false) AS significant FROM x
"""

EVAL_METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "roc_auc", "hard_auc"]


def evaluate_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All classifier metrics of every run and split, in long metrics-table form."""
    scored = _scored(spark, tables_dir).where(F.col("score").isNotNull() & F.col("prediction").isNotNull())
    keys = ["run_id", "seed", "model", "split"]
    th = ev.threshold_metrics(ev.confusion_table(scored, keys), keys)
    auc = ev.roc_auc(scored, keys).select(*keys, "roc_auc")
    wide = th.join(auc, keys, "full")
    long = wide.select(
        "seed", "model", "split",
        F.explode(F.array(
            F.struct(F.lit("accuracy").alias("name"), F.col("accuracy").alias("value")),
            F.struct(F.lit("precision").alias("name"), F.col("weighted_precision").alias("value")),
            F.struct(F.lit("recall").alias("name"), F.col("weighted_recall").alias("value")),
            F.struct(F.lit("f1").alias("name"), F.col("weighted_f1").alias("value")),
            F.struct(F.lit("roc_auc").alias("name"), F.col("roc_auc").alias("value")),
            F.struct(F.lit("hard_auc").alias("name"), F.col("hard_auc").alias("value")),
        )).alias("m"))
    return long.select("seed", "model", F.concat_ws("_", "split", "m.name").alias("metric"),
                       F.col("m.value").alias("value"))


# ------------------------------------------------------------------ SQL statements

DISTINCT_SCORED_SQL = "SELECT DISTINCT * FROM predictions"

CONFUSION_COUNTS_SQL = f"""
SELECT run_id, split, label, prediction, count(*)::BIGINT AS n
FROM ({DISTINCT_SCORED_SQL}) s WHERE prediction IS NOT NULL
GROUP BY run_id, split, label, prediction
"""

_THRESHOLD_CTE = f"""
WITH s AS (SELECT * FROM ({DISTINCT_SCORED_SQL}) d WHERE prediction IS NOT NULL),
c AS (
  SELECT run_id, split, count(*)::DOUBLE AS n,
         sum(CASE WHEN label = prediction THEN 1 ELSE 0 END)::DOUBLE AS correct,
         sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END)::DOUBLE AS tn,
         sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END)::DOUBLE AS tp,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END)::DOUBLE AS a0,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::DOUBLE AS a1,
         sum(CASE WHEN prediction = 0 THEN 1 ELSE 0 END)::DOUBLE AS p0,
         sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END)::DOUBLE AS p1
  FROM s GROUP BY run_id, split),
r AS (
  SELECT *, coalesce(tn / nullif(p0, 0), 0) AS prec0, coalesce(tp / nullif(p1, 0), 0) AS prec1,
         coalesce(tn / nullif(a0, 0), 0) AS rec0, coalesce(tp / nullif(a1, 0), 0) AS rec1
  FROM c)
"""

ACCURACY_BY_RUN_SQL = _THRESHOLD_CTE + """
SELECT run_id, split, n::BIGINT AS n, correct / n AS accuracy FROM r
"""

WEIGHTED_PRECISION_BY_RUN_SQL = _THRESHOLD_CTE + """
SELECT run_id, split, (a0 / n) * prec0 + (a1 / n) * prec1 AS weighted_precision FROM r
"""

WEIGHTED_RECALL_BY_RUN_SQL = _THRESHOLD_CTE + """
SELECT run_id, split, (a0 / n) * rec0 + (a1 / n) * rec1 AS weighted_recall FROM r
"""

WEIGHTED_F1_BY_RUN_SQL = _THRESHOLD_CTE + """
SELECT run_id, split,
       (a0 / n) * coalesce(2 * prec0 * rec0 / nullif(prec0 + rec0, 0), 0)
     + (a1 / n) * coalesce(2 * prec1 * rec1 / nullif(prec1 + rec1, 0), 0) AS weighted_f1
FROM r
"""

HARD_LABEL_AUC_BY_RUN_SQL = _THRESHOLD_CTE + """
SELECT run_id, split, (tp / nullif(a1, 0) + tn / nullif(a0, 0)) / 2 AS hard_auc FROM r
"""

_SCORE_COUNTS_CTE = f"""
WITH s AS (SELECT * FROM ({DISTINCT_SCORED_SQL}) d WHERE score IS NOT NULL),
k AS (
  SELECT run_id, split, score,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END)::DOUBLE AS neg
  FROM s GROUP BY run_id, split, score),
b AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, split ORDER BY score
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
            coalesce(sum(pos) OVER (PARTITION BY run_id, split ORDER BY score
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
            sum(pos) OVER (PARTITION BY run_id, split) AS P,
            sum(neg) OVER (PARTITION BY run_id, split) AS N
  FROM k)
"""

ROC_AUC_BY_RUN_SQL = _SCORE_COUNTS_CTE + """
SELECT run_id, split, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       sum(pos * (neg_below + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc
FROM b GROUP BY run_id, split
"""

ROC_CURVE_BY_RUN_SQL = _SCORE_COUNTS_CTE + """
SELECT run_id, split, score AS threshold, (P - pos_below) / P AS tpr, (N - neg_below) / N AS fpr
FROM b WHERE P > 0 AND N > 0
"""

EVALUATE_ALL_RUNS_SQL = f"""
WITH s AS (SELECT * FROM ({DISTINCT_SCORED_SQL}) d WHERE score IS NOT NULL AND prediction IS NOT NULL),
c AS (
  SELECT run_id, seed, model, split, count(*)::DOUBLE AS n,
         sum(CASE WHEN label = prediction THEN 1 ELSE 0 END)::DOUBLE AS correct,
         sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END)::DOUBLE AS tn,
         sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END)::DOUBLE AS tp,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END)::DOUBLE AS a0,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::DOUBLE AS a1,
         sum(CASE WHEN prediction = 0 THEN 1 ELSE 0 END)::DOUBLE AS p0,
         sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END)::DOUBLE AS p1
  FROM s GROUP BY run_id, seed, model, split),
r AS (
  SELECT *, coalesce(tn / nullif(p0, 0), 0) AS prec0, coalesce(tp / nullif(p1, 0), 0) AS prec1,
         coalesce(tn / nullif(a0, 0), 0) AS rec0, coalesce(tp / nullif(a1, 0), 0) AS rec1
  FROM c),
k AS (
  SELECT run_id, split, score,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END)::DOUBLE AS neg
  FROM s GROUP BY run_id, split, score),
b AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, split ORDER BY score
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM k),
a AS (
  SELECT run_id, split, sum(pos * (neg_below + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc
  FROM b GROUP BY run_id, split),
w AS (
  SELECT r.seed, r.model, r.split,
         correct / n AS accuracy,
         (a0 / n) * prec0 + (a1 / n) * prec1 AS precision,
         (a0 / n) * rec0 + (a1 / n) * rec1 AS recall,
         (a0 / n) * coalesce(2 * prec0 * rec0 / nullif(prec0 + rec0, 0), 0)
           + (a1 / n) * coalesce(2 * prec1 * rec1 / nullif(prec1 + rec1, 0), 0) AS f1,
         a.roc_auc,
         (tp / nullif(a1, 0) + tn / nullif(a0, 0)) / 2 AS hard_auc
  FROM r JOIN a ON r.run_id = a.run_id AND r.split = a.split)
SELECT seed, model, split || '_' || name AS metric, value FROM (
  SELECT seed, model, split, 'accuracy' AS name, accuracy AS value FROM w UNION ALL
  SELECT seed, model, split, 'precision', precision FROM w UNION ALL
  SELECT seed, model, split, 'recall', recall FROM w UNION ALL
  SELECT seed, model, split, 'f1', f1 FROM w UNION ALL
  SELECT seed, model, split, 'roc_auc', roc_auc FROM w UNION ALL
  SELECT seed, model, split, 'hard_auc', hard_auc FROM w)
"""
