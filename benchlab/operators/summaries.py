"""Summaries of the long metrics table (experiment_id, seed, model, metric, value).

Group statistics are hash aggregates combined map-side. Where a per-row
result needs its group's statistics (z-scores, whiskers, densities), the
statistics are aggregated first and joined back on the group key, which
adaptive execution can split when one group is skewed; no step sorts or
buffers a whole group in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlab.operators.ranking import DEFAULT_MIN_GROUP, cumulative_below, has_large_group, rank_within

RUN_METRICS = ["train_accuracy", "test_accuracy", "train_roc_auc", "test_roc_auc", "train_precision",
               "test_precision", "train_recall", "test_recall", "train_f1", "test_f1", "runtime_sec"]
TEST_METRICS = ["test_accuracy", "test_precision", "test_recall", "test_f1", "test_roc_auc"]
MODELS = ["LR", "DT"]


def seed_summary(values: DataFrame, by: Sequence[str] = ("experiment_id", "model", "metric")) -> DataFrame:
    """n, min, max, mean and population std over seeds, per group."""
    return values.groupBy(*by).agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("avg"), F.stddev_pop("value").alias("std_pop"))


def model_mean_std(values: DataFrame, by: Sequence[str] = ("experiment_id", "model", "metric"),
                   places: int = 4) -> DataFrame:
    """n, mean and sample std (null below two values), rounded as printed."""
    return values.groupBy(*by).agg(
        F.count("value").alias("n"),
        F.round(F.avg("value"), places).alias("mean"),
        F.round(F.stddev_samp("value"), places).alias("std_samp"))


def metric_mean_pivot(values: DataFrame, metrics: Sequence[str] = TEST_METRICS) -> DataFrame:
    """Model x metric matrix of means per experiment; the pivot values are fixed,
    so no extra job is needed to discover them."""
    return values.groupBy("experiment_id", "model").pivot("metric", list(metrics)).agg(F.avg("value"))


def metric_zscore(values: DataFrame, by: Sequence[str] = ("experiment_id", "metric")) -> DataFrame:
    """(value - mean) / population std within each group, both models pooled;
    null when the std is 0."""
    stats = values.groupBy(*by).agg(F.avg("value").alias("__mean"), F.stddev_pop("value").alias("__std"))
    return (values.join(stats, list(by), "inner")
            .withColumn("z_score", F.when(F.col("__std") > 0, (F.col("value") - F.col("__mean")) / F.col("__std")))
            .drop("__mean", "__std"))


def mean_z_pivot(z: DataFrame, places: int = 4) -> DataFrame:
    """Metric x model matrix of mean z-scores."""
    piv = (z.where(F.col("z_score").isNotNull())
           .groupBy("experiment_id", "metric").pivot("model", MODELS).agg(F.avg("z_score")))
    return piv.select("experiment_id", "metric", F.round("LR", places).alias("lr"), F.round("DT", places).alias("dt"))


def overall_mean_z(z: DataFrame, places: int = 4) -> DataFrame:
    return (z.where(F.col("z_score").isNotNull()).groupBy("experiment_id", "model")
            .agg(F.round(F.avg("z_score"), places).alias("mean_z")))


def exact_quantiles(values: DataFrame, by: Sequence[str], probs: Sequence[float], value: str = "value",
                    min_group: int = DEFAULT_MIN_GROUP) -> DataFrame:
    """Quantiles by linear interpolation at 0-based position p (n - 1), per group.

    No group is buffered in memory: each distinct value gets the count of
    smaller values (``cumulative_below``, bucketed for large groups), and the
    two order statistics around each position are found by a join of the
    group's distinct values with its few target positions. Output: by..., n,
    and one column ``q<i>`` per probability.
    """
    by = list(by)
    if not has_large_group(values, by, min_group):
        # Every group provably fits in one task: the in-memory exact percentile applies.
        q = values.groupBy(*by).agg(F.count(value).alias("n"), F.percentile(value, list(probs)).alias("__q"))
        return q.select(*by, "n", *[F.col("__q")[i].alias(f"q{i}") for i in range(len(probs))])
    counts = values.groupBy(*by, value).agg(F.count("*").alias("__c"))
    below = cumulative_below(counts, by, value, ["__c"])
    sizes = counts.groupBy(*by).agg(F.sum("__c").alias("n"))
    targets = sizes.select(*by, "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("n") - 1)).alias("h")) for i, p in enumerate(probs)
    ])).alias("t")).select(*by, "n", "t.i", "t.h")
    targets = targets.select(*by, "n", "i", "h", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.floor("h").alias("k")),
        F.struct(F.lit(1).alias("side"), F.least(F.floor("h") + 1, F.col("n") - 1).alias("k")))).alias("s")
    ).select(*by, "n", "i", "h", "s.side", "s.k")
    hit = targets.join(below, by, "inner").where(
        (F.col("__c_below") <= F.col("k")) & (F.col("k") < F.col("__c_below") + F.col("__c")))
    pivot = hit.groupBy(*by, "n", "i", "h").agg(
        F.max(F.when(F.col("side") == 0, F.col(value))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col(value))).alias("hi"))
    q = pivot.select(*by, "n", "i", (F.col("lo") + (F.col("h") - F.floor("h")) * (F.col("hi") - F.col("lo")))
                     .alias("q"))
    return q.groupBy(*by, "n").pivot("i", list(range(len(probs)))).agg(F.first("q")).select(
        *by, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])


def box_stats(values: DataFrame, by: Sequence[str] = ("experiment_id", "model", "metric")) -> DataFrame:
    """Quartiles by linear interpolation, whiskers at the furthest values within
    1.5 IQR of the box, and the count of values beyond them."""
    by = list(by)
    q = exact_quantiles(values, by, [0.25, 0.5, 0.75]).select(
        *by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    lo = F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    j = values.join(q, by, "inner")
    w = j.groupBy(*by).agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("whisker_high"))
    j2 = values.join(w, by, "inner")
    out = j2.groupBy(*by).agg(F.sum(F.when((F.col("value") < F.col("whisker_low")) |
                                           (F.col("value") > F.col("whisker_high")), 1).otherwise(0))
                              .cast("bigint").alias("n_outliers"))
    return (q.join(w, by).join(out, by)
            .select(*by, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"))


def approx_quartiles(values: DataFrame, by: Sequence[str] = ("model", "metric"), accuracy: int = 10000) -> DataFrame:
    """Quartiles from a bounded quantile sketch; rank error about 1/accuracy."""
    q = values.groupBy(*by).agg(F.count("value").alias("n"),
                                F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("__q"))
    return q.select(*by, F.col("n").cast("bigint"), F.col("__q")[0].alias("q1"),
                    F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))


def radar_profile(values: DataFrame) -> DataFrame:
    """Mean per model and metric, with metric i of n (alphabetical, per
    experiment) placed at 2 pi i / n and a title-case label."""
    present = values.select("experiment_id", "metric").distinct()
    ranked = rank_within(present, ["experiment_id"], "metric", out="__i")
    counts = present.groupBy("experiment_id").agg(F.count("*").alias("__n"))
    placed = ranked.join(counts, "experiment_id").select(
        "experiment_id", "metric",
        (F.lit(2 * math.pi) * (F.col("__i") - 1) / F.col("__n")).alias("angle"))
    means = values.groupBy("experiment_id", "model", "metric").agg(F.avg("value").alias("mean"))
    label = F.initcap(F.regexp_replace("metric", "_", " "))
    return means.join(placed, ["experiment_id", "metric"]).select(
        "experiment_id", "model", "metric", label.alias("label"), "angle", "mean")


def density_profile(z: DataFrame, by: Sequence[str] = ("experiment_id", "metric", "model"),
                    points: int = 100) -> DataFrame:
    """Gaussian kernel density of z-scores on an even grid per group.

    Bandwidth h = s n^(-1/5) (sample std s); the grid runs from min - 2h to
    max + 2h. Each value contributes to every grid point of its group; the
    sums are combined map-side, so a large group costs work, not memory.
    """
    by = list(by)
    zz = z.where(F.col("z_score").isNotNull())
    stats = (zz.groupBy(*by).agg(F.count("z_score").alias("__n"), F.stddev_samp("z_score").alias("__s"),
                                 F.min("z_score").alias("__min"), F.max("z_score").alias("__max"))
             .where((F.col("__n") >= 2) & (F.col("__s") > 0))
             .withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))))
    lo = F.col("__min") - 2 * F.col("__h")
    hi = F.col("__max") + 2 * F.col("__h")
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    j = zz.join(stats, by, "inner").select(*by, "z_score", "__n", "__h", "__min", "__max", grid)
    x = lo + (hi - lo) * F.col("point") / F.lit(points - 1)
    kern = F.exp(-F.pow((x - F.col("z_score")) / F.col("__h"), 2) / 2)
    agg = j.groupBy(*by, "point").agg(F.sum(kern).alias("__k"), F.first(x).alias("x"),
                                      F.first(F.col("__n") * F.col("__h")).alias("__nh"))
    return agg.select(*by, F.col("point").cast("int"), "x",
                      (F.col("__k") / (F.col("__nh") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def order_by_seed(values: DataFrame) -> DataFrame:
    """Ascending seed position within each experiment, model and metric."""
    return rank_within(values, ["experiment_id", "model", "metric"], "seed").select(
        "experiment_id", "model", "metric", "seed", "value", "rank")
