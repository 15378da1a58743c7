"""Jobs over the long metrics table of many experiments (``run_metrics``).

Every job starts from the current value of each (experiment_id, seed, model,
metric): the row recorded last wins and repeated rows collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlab.operators import compare as cmp
from benchlab.operators import summaries as sm
from benchlab.operators.current import METRIC_KEYS, current_metric_values, current_metrics
from benchlab.operators.keyed_table import KeyedTable
from benchlab.session import scratch_path
from benchlab.sources.tables import read_table


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_metrics")


def _test_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_metric_values(_metrics(spark, tables_dir), sm.TEST_METRICS)


def metrics_current(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the recorded metrics into the stored table of current values and return it,
    with the number of distinct recordings per key. ``state_dir`` holds the
    table from call to call; without it the table starts empty."""
    table = KeyedTable(spark, state_dir or scratch_path(spark, "metrics-state"), METRIC_KEYS, "recorded_at", ["value"])
    table.merge(_metrics(spark, tables_dir))
    return table.read().select(*METRIC_KEYS, "value", "recorded_at", "versions")


TRAIN_METRICS = [m.replace("test_", "train_") for m in sm.TEST_METRICS]


def training_verdicts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """LR against DT on the training metrics, per experiment: unrounded means and
    deviations over all seeds, and both paired tests over the seeds they share.

    Also writes the model-by-metric table of means and the radar-chart data of
    the training metrics to ``means`` and ``radar`` under ``out_dir``.
    """
    values = current_metric_values(_metrics(spark, tables_dir), TRAIN_METRICS)
    out = out_dir or scratch_path(spark, "training-comparison")
    sm.metric_mean_pivot(values, TRAIN_METRICS).write.parquet(f"{out}/means")
    sm.radar_profile(values).write.parquet(f"{out}/radar")
    return cmp.compare_models(values, TRAIN_METRICS, places=None).select(
        "experiment_id", "metric", "n", "lr_mean", "lr_std", "dt_mean", "dt_std", "t", "t_p", "w", "w_p", "significant")


def overfit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much better each model does on training rows than on test rows, over
    the seeds that have both values."""
    side, measure = F.split_part("metric", F.lit("_"), F.lit(1)), F.regexp_replace("metric", "^(train|test)_", "")
    values = current_metric_values(_metrics(spark, tables_dir), TRAIN_METRICS + sm.TEST_METRICS)
    pairs = (values.groupBy("experiment_id", "model", measure.alias("measure"), "seed")
             .agg(F.max(F.when(side == "train", F.col("value"))).alias("train"),
                  F.max(F.when(side == "test", F.col("value"))).alias("test"))
             .where("train is not null and test is not null").withColumn("gap", F.col("train") - F.col("test")))
    return pairs.groupBy("experiment_id", "model", "measure").agg(
        F.count("*").alias("n"), F.avg("train").alias("mean_train"), F.avg("test").alias("mean_test"),
        F.avg("gap").alias("mean_gap"), F.max("gap").alias("max_gap"), F.count_if(F.col("gap") > 0).alias("n_overfit"))


def selected_metrics(spark: SparkSession, tables_dir: str, names=tuple(sm.TEST_METRICS),
                     model: str | None = None) -> DataFrame:
    """Current values of the named metrics (nulls kept), optionally of one model."""
    src = _metrics(spark, tables_dir).where(F.col("metric").isin(list(names)))
    if model is not None:
        src = src.where(F.col("model") == model)
    return current_metrics(src).select(*METRIC_KEYS, "value")


def seed_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, min, max, mean and population std over seeds of every run metric."""
    vals = current_metric_values(_metrics(spark, tables_dir))
    return sm.seed_summary(vals).select("experiment_id", "model", "metric", F.col("n").cast("bigint"),
                                        "min", "max", "avg", "std_pop")


def mean_std_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample std per experiment, model and metric, to 4 places."""
    vals = current_metric_values(_metrics(spark, tables_dir))
    return sm.model_mean_std(vals).select("experiment_id", "model", "metric", F.col("n").cast("bigint"),
                                          "mean", "std_samp")


def test_metric_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model x test-metric matrix of means per experiment."""
    return sm.metric_mean_pivot(_test_values(spark, tables_dir)).select(
        "experiment_id", "model", *sm.TEST_METRICS)


def test_metric_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score of each test metric value within its experiment and metric."""
    return sm.metric_zscore(_test_values(spark, tables_dir)).select(
        "experiment_id", "seed", "model", "metric", "value", "z_score")


def zscore_means_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric x model matrix of mean z-scores per experiment."""
    return sm.mean_z_pivot(sm.metric_zscore(_test_values(spark, tables_dir)))


def zscore_means_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean z-score of each model over all test metrics per experiment."""
    return sm.overall_mean_z(sm.metric_zscore(_test_values(spark, tables_dir)))


def box_plot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per experiment, model and metric."""
    return sm.box_stats(current_metric_values(_metrics(spark, tables_dir)))


def approx_quartiles_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each model and metric across all experiments."""
    return sm.approx_quartiles(current_metric_values(_metrics(spark, tables_dir)))


def radar_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean test metrics per model at evenly spaced angles."""
    return sm.radar_profile(_test_values(spark, tables_dir))


def zscore_densities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of z-scores per experiment, metric and model on 100 points."""
    return sm.density_profile(sm.metric_zscore(_test_values(spark, tables_dir))).select(
        "experiment_id", "metric", "model", "point", "x", "density")


def values_in_seed_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current values numbered in ascending seed order per experiment, model and metric."""
    return sm.order_by_seed(current_metric_values(_metrics(spark, tables_dir)))


def seed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LR and DT values of the same experiment, metric and seed."""
    vals = current_metric_values(_metrics(spark, tables_dir))
    return cmp.pair_by_seed(vals).select("experiment_id", "metric", "seed", "lr", "dt", "diff")


def paired_t_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired t-test of DT against LR per experiment and metric."""
    return cmp.paired_t_test(cmp.pair_by_seed(current_metric_values(_metrics(spark, tables_dir))))


def signed_rank_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wilcoxon signed-rank test of DT against LR per experiment and metric."""
    return cmp.wilcoxon_signed_rank(cmp.pair_by_seed(current_metric_values(_metrics(spark, tables_dir))))


def model_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means, stds, both tests and the t-test verdict per experiment and test metric."""
    return cmp.compare_models(_test_values(spark, tables_dir), sm.TEST_METRICS).drop("n")


# ------------------------------------------------------------------ SQL statements

_TEST_LIST = "('test_accuracy', 'test_precision', 'test_recall', 'test_f1', 'test_roc_auc')"

_CURRENT = """
cur AS (
  SELECT experiment_id, seed, model, metric, value, recorded_at FROM run_metrics
  QUALIFY row_number() OVER (PARTITION BY experiment_id, seed, model, metric ORDER BY recorded_at DESC) = 1),
vals AS (SELECT experiment_id, seed, model, metric, value FROM cur WHERE value IS NOT NULL)
"""

_TEST_VALUES = "WITH " + _CURRENT + f""",
tv AS (SELECT * FROM vals WHERE metric IN {_TEST_LIST})
"""

METRICS_CURRENT_SQL = "WITH " + _CURRENT + """,
ver AS (SELECT experiment_id, seed, model, metric, count(DISTINCT recorded_at)::BIGINT AS versions
        FROM run_metrics GROUP BY ALL)
SELECT c.experiment_id, c.seed, c.model, c.metric, c.value, c.recorded_at, v.versions
FROM cur c JOIN ver v USING (experiment_id, seed, model, metric)
"""

SELECTED_METRICS_SQL = "WITH " + _CURRENT + f"""
SELECT experiment_id, seed, model, metric, value FROM cur WHERE metric IN {_TEST_LIST}
"""

SEED_SUMMARIES_SQL = "WITH " + _CURRENT + """
SELECT experiment_id, model, metric, count(*)::BIGINT AS n, min(value) AS min, max(value) AS max,
       avg(value) AS avg, stddev_pop(value) AS std_pop
FROM vals GROUP BY experiment_id, model, metric
"""

MEAN_STD_BY_MODEL_SQL = "WITH " + _CURRENT + """
SELECT experiment_id, model, metric, count(*)::BIGINT AS n, round(avg(value), 4) AS mean,
       round(stddev_samp(value), 4) AS std_samp
FROM vals GROUP BY experiment_id, model, metric
"""

TEST_METRIC_MEANS_SQL = _TEST_VALUES + """
SELECT experiment_id, model,
       avg(value) FILTER (WHERE metric = 'test_accuracy') AS test_accuracy,
       avg(value) FILTER (WHERE metric = 'test_precision') AS test_precision,
       avg(value) FILTER (WHERE metric = 'test_recall') AS test_recall,
       avg(value) FILTER (WHERE metric = 'test_f1') AS test_f1,
       avg(value) FILTER (WHERE metric = 'test_roc_auc') AS test_roc_auc
FROM tv GROUP BY experiment_id, model
"""

_ZSCORES = _TEST_VALUES + """,
st AS (SELECT experiment_id, metric, avg(value) AS mu, stddev_pop(value) AS sd FROM tv GROUP BY ALL),
z AS (SELECT tv.experiment_id, tv.seed, tv.model, tv.metric, tv.value,
             CASE WHEN st.sd > 0 THEN (tv.value - st.mu) / st.sd END AS z_score
      FROM tv JOIN st USING (experiment_id, metric))
"""

TEST_METRIC_ZSCORES_SQL = _ZSCORES + """
SELECT experiment_id, seed, model, metric, value, z_score FROM z
"""

ZSCORE_MEANS_BY_METRIC_SQL = _ZSCORES + """
SELECT experiment_id, metric,
       round(avg(z_score) FILTER (WHERE model = 'LR'), 4) AS lr,
       round(avg(z_score) FILTER (WHERE model = 'DT'), 4) AS dt
FROM z WHERE z_score IS NOT NULL GROUP BY experiment_id, metric
"""

ZSCORE_MEANS_BY_MODEL_SQL = _ZSCORES + """
SELECT experiment_id, model, round(avg(z_score), 4) AS mean_z
FROM z WHERE z_score IS NOT NULL GROUP BY experiment_id, model
"""

BOX_PLOT_STATS_SQL = "WITH " + _CURRENT + """,
q AS (SELECT experiment_id, model, metric, count(*) AS n,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
      FROM vals GROUP BY ALL),
w AS (SELECT q.*, (SELECT min(v.value) FROM vals v WHERE v.experiment_id = q.experiment_id AND v.model = q.model
                    AND v.metric = q.metric AND v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
                  (SELECT max(v.value) FROM vals v WHERE v.experiment_id = q.experiment_id AND v.model = q.model
                    AND v.metric = q.metric AND v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
      FROM q)
SELECT w.experiment_id, w.model, w.metric, w.n::BIGINT AS n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM vals v WHERE v.experiment_id = w.experiment_id AND v.model = w.model
          AND v.metric = w.metric AND (v.value < w.whisker_low OR v.value > w.whisker_high))::BIGINT AS n_outliers
FROM w
"""

RADAR_POINTS_SQL = _TEST_VALUES + """,
present AS (SELECT DISTINCT experiment_id, metric FROM tv),
placed AS (SELECT experiment_id, metric,
                  2 * pi() * (dense_rank() OVER (PARTITION BY experiment_id ORDER BY metric) - 1)
                    / count(*) OVER (PARTITION BY experiment_id) AS angle
           FROM present)
SELECT m.experiment_id, m.model, m.metric,
       list_aggregate(list_transform(string_split(m.metric, '_'),
                      lambda s: upper(s[1]) || lower(s[2:])), 'string_agg', ' ') AS label,
       p.angle, m.mean
FROM (SELECT experiment_id, model, metric, avg(value) AS mean FROM tv GROUP BY ALL) m
JOIN placed p USING (experiment_id, metric)
"""

ZSCORE_DENSITIES_SQL = _ZSCORES + """,
zz AS (SELECT * FROM z WHERE z_score IS NOT NULL),
g AS (SELECT experiment_id, metric, model, count(*) AS n, stddev_samp(z_score) AS s,
             min(z_score) AS lo, max(z_score) AS hi FROM zz GROUP BY ALL),
g2 AS (SELECT *, s * pow(n, -0.2) AS h FROM g WHERE n >= 2 AND s > 0),
grid AS (SELECT g2.*, p.point, (lo - 2 * h) + ((hi + 2 * h) - (lo - 2 * h)) * p.point / 99.0 AS x
         FROM g2, (SELECT unnest(range(0, 100)) AS point) p)
SELECT grid.experiment_id, grid.metric, grid.model, grid.point::INTEGER AS point, grid.x,
       sum(exp(-pow((grid.x - zz.z_score) / grid.h, 2) / 2)) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN zz USING (experiment_id, metric, model)
GROUP BY grid.experiment_id, grid.metric, grid.model, grid.point, grid.x, grid.n, grid.h
"""

VALUES_IN_SEED_ORDER_SQL = "WITH " + _CURRENT + """
SELECT experiment_id, model, metric, seed, value,
       row_number() OVER (PARTITION BY experiment_id, model, metric ORDER BY seed)::INTEGER AS rank
FROM vals
"""

_PAIRS = "WITH " + _CURRENT + """,
pairs AS (
  SELECT experiment_id, metric, seed, max(value) FILTER (WHERE model = 'LR') AS lr,
         max(value) FILTER (WHERE model = 'DT') AS dt
  FROM vals WHERE model IN ('LR', 'DT') GROUP BY experiment_id, metric, seed
  HAVING lr IS NOT NULL AND dt IS NOT NULL)
"""

SEED_PAIRS_SQL = _PAIRS + """
SELECT experiment_id, metric, seed, lr, dt, dt - lr AS diff FROM pairs
"""

# Two-sided Student t p-value for integer degrees of freedom v (Abramowitz and
# Stegun 26.7.3 and 26.7.4), with theta = atan(|t| / sqrt(v)).
_T_P = """
CASE WHEN {t} IS NULL THEN NULL ELSE 1 - (
  CASE WHEN {v} % 2 = 0 THEN
    sin(atan(abs({t}) / sqrt({v}))) * list_sum(list_transform(range(0, ({v} - 2) // 2 + 1),
      lambda k: exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1)) * pow(cos(atan(abs({t}) / sqrt({v}))), 2 * k)))
  WHEN {v} = 1 THEN 2 * atan(abs({t})) / pi()
  ELSE 2 / pi() * (atan(abs({t}) / sqrt({v})) + sin(atan(abs({t}) / sqrt({v}))) * cos(atan(abs({t}) / sqrt({v})))
    * list_sum(list_transform(range(0, ({v} - 3) // 2 + 1),
      lambda k: exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5)) * pow(cos(atan(abs({t}) / sqrt({v}))), 2 * k))))
  END) END
"""

_TTEST = """
tt AS (
  SELECT experiment_id, metric, count(*) AS n, avg(dt - lr) AS mean_diff, stddev_samp(dt - lr) AS sd_diff,
         CASE WHEN count(*) >= 2 AND stddev_samp(dt - lr) > 0
              THEN avg(dt - lr) / (stddev_samp(dt - lr) / sqrt(count(*))) END AS t
  FROM pairs GROUP BY experiment_id, metric),
ttp AS (SELECT *, """ + _T_P.format(t="t", v="(n - 1)") + """ AS p FROM tt)
"""

PAIRED_T_TESTS_SQL = _PAIRS + "," + _TTEST + """
SELECT experiment_id, metric, n::BIGINT AS n, mean_diff, sd_diff, t, p FROM ttp
"""

# Standard normal CDF from the Maclaurin series of erf (accurate for |z| < 6).
_PHI = """
(0.5 + 0.5 * sign({z}) * (2 / sqrt(pi())) * list_sum(list_transform(range(0, 120),
  lambda k: pow(-1, k) * pow(abs({z}) / sqrt(2), 2 * k + 1) / (exp(lgamma(k + 1)) * (2 * k + 1)))))
"""

_WILCOXON = """
wd AS (SELECT experiment_id, metric, round(dt - lr, 12) AS d FROM pairs),
nz AS (SELECT *, abs(d) AS a FROM wd WHERE d <> 0),
rk AS (SELECT *, rank() OVER (PARTITION BY experiment_id, metric ORDER BY a)
                 + (count(*) OVER (PARTITION BY experiment_id, metric, a) - 1) / 2.0 AS r,
              count(*) OVER (PARTITION BY experiment_id, metric, a) AS t
       FROM nz),
ties AS (SELECT experiment_id, metric, sum(t * t - 1) AS tie_term, max(t) AS max_t
         FROM (SELECT DISTINCT experiment_id, metric, a, t FROM rk) GROUP BY ALL),
ws AS (SELECT experiment_id, metric, count(*) AS n, least(sum(r) FILTER (WHERE d > 0),
              sum(r) FILTER (WHERE d < 0)) AS w0,
              coalesce(sum(r) FILTER (WHERE d > 0), 0) AS wp, coalesce(sum(r) FILTER (WHERE d < 0), 0) AS wm
       FROM rk GROUP BY ALL),
wx AS (SELECT ws.experiment_id, ws.metric, ws.n, least(wp, wm) AS w, ties.tie_term, ties.max_t
       FROM ws JOIN ties USING (experiment_id, metric)),
wp AS (SELECT *, CASE WHEN n <= 50 AND max_t = 1 THEN
         least(1.0, 2 * list_sum(list_reduce(range(1, n + 1),
           lambda acc, r: list_transform(acc, lambda x, i: x + CASE WHEN i > r THEN acc[i - r] ELSE 0 END),
           list_concat([1::DOUBLE], list_transform(range(floor(w)::BIGINT), lambda x: 0::DOUBLE)))) / pow(2, n))
       ELSE least(1.0, 2 * """ + _PHI.format(
    z="((w - n * (n + 1) / 4.0) / sqrt(n * (n + 1) * (2 * n + 1) / 24.0 - tie_term / 48.0))") + """) END AS p
       FROM wx),
wil AS (SELECT g.experiment_id, g.metric, coalesce(wp.n, 0) AS n, wp.w, wp.p
        FROM (SELECT DISTINCT experiment_id, metric FROM pairs) g LEFT JOIN wp USING (experiment_id, metric))
"""

SIGNED_RANK_TESTS_SQL = _PAIRS + "," + _WILCOXON + """
SELECT experiment_id, metric, n::BIGINT AS n, w::DOUBLE AS w, p FROM wil
"""

MODEL_VERDICTS_SQL = _PAIRS.replace("FROM vals WHERE model IN", f"FROM vals WHERE metric IN {_TEST_LIST} AND model IN") \
    + "," + _TTEST + "," + _WILCOXON + f""",
ms AS (SELECT experiment_id, metric,
              round(avg(value) FILTER (WHERE model = 'LR'), 4) AS lr_mean,
              round(stddev_samp(value) FILTER (WHERE model = 'LR'), 4) AS lr_std,
              round(avg(value) FILTER (WHERE model = 'DT'), 4) AS dt_mean,
              round(stddev_samp(value) FILTER (WHERE model = 'DT'), 4) AS dt_std
       FROM vals WHERE metric IN {_TEST_LIST} AND model IN ('LR', 'DT') GROUP BY ALL)
SELECT ms.experiment_id, ms.metric, lr_mean, lr_std, dt_mean, dt_std, ttp.t, ttp.p AS t_p,
       wil.w::DOUBLE AS w, wil.p AS w_p, coalesce(ttp.p < 0.05, false) AS significant
FROM ms LEFT JOIN ttp USING (experiment_id, metric) LEFT JOIN wil USING (experiment_id, metric)
"""
