"""Classifier metrics over scored rows, for any number of runs at once.

Every threshold metric comes from one confusion aggregate grouped by the
caller's keys (run, split, model, seed ...). The AUC is exact: rows are
counted per distinct score and ties count half. Scores are sorted in ranges, so
one large run never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlab.operators.ranking import DEFAULT_BUCKETS, assign_buckets, cumulative_below, score_class_counts
from benchlab.session import materialize

# Scored rows that a task sorts to find repeats.
TASK_ROWS = 500_000


def distinct_scored(pred: DataFrame, key: Sequence[str] = ("run_id", "conn_id")) -> DataFrame:
    """Scored rows with exact repeats counted once; a row is identified by ``key``.

    Rows are dealt out by key first: files of scored rows compress well, so a task
    that combined a whole file's rows would hold millions of them.
    """
    return pred.repartition(max(1, -(-pred.count() // TASK_ROWS)), *key).dropDuplicates(list(key))


def confusion_table(scored: DataFrame, by: Sequence[str], label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """Rows per (by, label, prediction); rows without a prediction are left out."""
    return (scored.where(F.col(prediction).isNotNull())
            .groupBy(*by, label, prediction).agg(F.count("*").alias("n")))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def threshold_metrics(confusion: DataFrame, by: Sequence[str], label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Accuracy, class-weighted precision, recall and F1, and the hard-label AUC.

    For class c: w_c is its share of true labels, P_c = TP_c / predicted_c
    (0 if never predicted), R_c = TP_c / actual_c, F_c = 2 P_c R_c / (P_c + R_c)
    (0 when both are 0). The hard-label AUC is (TPR + TNR) / 2, null when a
    class has no rows.
    """
    lab, pre = F.col(label), F.col(prediction)

    def cnt(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    agg = confusion.groupBy(*by).agg(
        F.sum("n").alias("n"),
        cnt(lab == pre).alias("correct"),
        cnt((lab == 0) & (pre == 0)).alias("tn"),
        cnt((lab == 0) & (pre == 1)).alias("fp"),
        cnt((lab == 1) & (pre == 0)).alias("fn"),
        cnt((lab == 1) & (pre == 1)).alias("tp"),
        cnt(lab == 0).alias("actual0"),
        cnt(lab == 1).alias("actual1"),
        cnt(pre == 0).alias("pred0"),
        cnt(pre == 1).alias("pred1"))
    w0 = _ratio(F.col("actual0"), F.col("n"))
    w1 = _ratio(F.col("actual1"), F.col("n"))
    p0, p1 = _ratio(F.col("tn"), F.col("pred0")), _ratio(F.col("tp"), F.col("pred1"))
    r0, r1 = _ratio(F.col("tn"), F.col("actual0")), _ratio(F.col("tp"), F.col("actual1"))

    def f1(p: Column, r: Column) -> Column:
        return F.coalesce(F.try_divide(F.lit(2.0) * p * r, p + r), F.lit(0.0))

    tpr = F.try_divide(F.col("tp").cast("double"), F.col("actual1").cast("double"))
    tnr = F.try_divide(F.col("tn").cast("double"), F.col("actual0").cast("double"))
    return agg.select(
        *by, F.col("n").cast("bigint").alias("n"),
        _ratio(F.col("correct"), F.col("n")).alias("accuracy"),
        (w0 * p0 + w1 * p1).alias("weighted_precision"),
        (w0 * r0 + w1 * r1).alias("weighted_recall"),
        (w0 * f1(p0, r0) + w1 * f1(p1, r1)).alias("weighted_f1"),
        ((tpr + tnr) / F.lit(2.0)).alias("hard_auc"))


def score_ranks(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per (by, score): pos, neg, and pos_below / neg_below over strictly lower scores.

    The per-score counts are written once to the checkpoint folder, so the
    group-size check and the running sums read that (much smaller) table
    instead of scanning the scored rows twice.
    """
    counts = score_class_counts(scored.where(F.col(score).isNotNull()), by, score, label)
    counts = materialize(scored.sparkSession, counts, "score-counts")
    return cumulative_below(counts, by, score, ["pos", "neg"], buckets)


def _ties_summed(rows: pa.Table, keys: Sequence[str]) -> pa.Table:
    """One row for rows that are equal in ``keys``, in the order of their first."""
    found = rows.append_column("at", pa.array(np.arange(rows.num_rows))).group_by(list(keys), use_threads=False).aggregate(
        [("pos", "sum"), ("neg", "sum"), ("at", "min")]).sort_by("at_min")
    return found.select([*keys, "pos_sum", "neg_sum"]).rename_columns([*keys, "pos", "neg"])


def _score_counts(scored: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per (by, score), written once.

    Equal scores are summed within an Arrow batch only, so they may take several rows.
    A model with few distinct scores still leaves few rows, and no task has to hold
    all distinct scores that it meets.
    """
    value = F.col(score).cast("double")
    # Equal scores must have equal bits.
    rows = scored.where(value.isNotNull()).select(
        *by, F.when(F.isnan(value), F.lit(float("nan"))).otherwise(value + F.lit(0.0)).alias("score"),
        *[F.coalesce((F.col(label) == n).cast("bigint"), F.lit(0)).cast("bigint").alias(name) for n, name in ((1, "pos"), (0, "neg"))])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _ties_summed(pa.Table.from_batches([batch]), [*by, "score"]).to_batches()

    return materialize(scored.sparkSession, rows.mapInArrow(summed, rows.schema), "score-counts")


def _sorted_runs(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the counts of scores that follow each other, one row per group and Arrow batch.

    ``won`` counts pairs of a positive and a negative of the same run that are ranked
    right, ties half. ``place`` tells the runs' order. The number of sorted ranges grows
    with the rows, not with the session's shuffle partitions.
    """
    by = list(by)
    placed = (counts.repartitionByRange(max(1, -(-counts.count() // TASK_ROWS)), *by, "score").sortWithinPartitions(*by, "score")
              .select(*by, "score", "pos", "neg"))

    def run_totals(rows: pa.Table) -> pa.Table:
        pos, neg = (rows.column(name).to_numpy() for name in ("pos", "neg"))
        below = np.cumsum(neg) - neg
        rows = rows.append_column("below", pa.array(below)).append_column("won", pa.array(pos * (below + neg / 2)))
        found = rows.group_by(by, use_threads=False).aggregate([("pos", "sum"), ("neg", "sum"), ("below", "min"), ("won", "sum")])
        return found.select([*by, "pos_sum", "neg_sum", "below_min", "won_sum"]).rename_columns([*by, "pos", "neg", "below", "won"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = _ties_summed(rows if last is None else pa.concat_tables([last, rows]), [*by, "score"])
            # The next batch may go on with the last score.
            rows, last = rows.slice(0, rows.num_rows - 1), rows.slice(rows.num_rows - 1)
            yield from run_totals(rows).to_batches()
        if last is not None:
            yield from run_totals(last).to_batches()

    schema = T.StructType([counts.schema[c] for c in by] + [T.StructField(c, T.LongType()) for c in ("pos", "neg", "below")]
                          + [T.StructField("won", T.DoubleType())])
    # ``below`` also holds the negatives of groups that come earlier in the batch.
    return placed.mapInArrow(sums, schema).select(
        *by, F.monotonically_increasing_id().alias("place"), "pos", "neg",
        (F.col("won") - F.col("pos").cast("double") * F.col("below")).alias("won"))


def roc_auc(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact AUC per group: (pairs ranked right + half the tied pairs) / (P N).

    Output: by..., n_pos, n_neg, roc_auc (null when a class is missing). Only the
    totals of runs of scores, thousands of times fewer than rows, meet in a window.
    """
    runs = _sorted_runs(_score_counts(scored, by, score, label), by)
    earlier = Window.partitionBy(*by).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    agg = runs.withColumn("before", F.coalesce(F.sum("neg").over(earlier), F.lit(0))).groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("won") + F.col("pos").cast("double") * F.col("before")).alias("__num"))
    return agg.select(*by, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
                      F.try_divide(F.col("__num"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("roc_auc"))


def roc_curve_points(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One (threshold, tpr, fpr) per distinct score of groups with both classes.

    tpr = positives with score >= threshold / P; fpr likewise for negatives.
    """
    ranks = score_ranks(scored, by, score, label, buckets)
    totals = ranks.groupBy(*by).agg(F.sum("pos").alias("__P"), F.sum("neg").alias("__N")).where(
        (F.col("__P") > 0) & (F.col("__N") > 0))
    j = ranks.join(totals, list(by), "inner")
    return j.select(*by, F.col(score).alias("threshold"),
                    ((F.col("__P") - F.col("pos_below")) / F.col("__P")).alias("tpr"),
                    ((F.col("__N") - F.col("neg_below")) / F.col("__N")).alias("fpr"))


def binned_roc_auc(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
                   bins: int = 1000) -> DataFrame:
    """AUC of a ROC curve down-sampled to about ``bins`` points per group.

    Scores are cut at approximate quantiles; each bin's rows are treated as
    tied, which is the trapezoid between the bin's corner points. Only bin
    totals are windowed; rows are combined per bin before the shuffle.
    """
    rows = scored.where(F.col(score).isNotNull()).select(*by, score, label)
    binned = assign_buckets(rows, by, score, bins, out="__bin", min_group=0)
    totals = score_class_counts(binned, by, "__bin", label)
    ranks = cumulative_below(totals, by, "__bin", ["neg"], buckets=8, min_group=10 ** 9)
    agg = ranks.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("__num"))
    return agg.select(*by, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
                      F.try_divide(F.col("__num"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("approx_auc"))
