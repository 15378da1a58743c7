"""Skew-proof ordered statistics within groups.

Ranks, ROC curves, AUC and signed-rank sums all need, for each distinct key
of a group, the totals of all smaller keys. A plain window ordered over a
whole group sends the group to one task. Instead each group's distinct keys
are cut into buckets at approximate quantiles; bucket totals (a table of
groups x buckets rows) give exact offsets, and the running sums are windows
over single buckets only. The result is exact: the quantiles only decide
where work is split, never what is counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024
# Groups up to this many rows are sorted by one window task; larger ones are bucketed.
DEFAULT_MIN_GROUP = 5_000_000


def _quantile_probs(buckets: int) -> list[float]:
    return [i / buckets for i in range(1, buckets)]


def assign_buckets(df: DataFrame, by: Sequence[str], key: str, buckets: int = DEFAULT_BUCKETS,
                   out: str = "bucket", min_group: int = DEFAULT_MIN_GROUP) -> DataFrame:
    """Add ``out``: how many of the group's approximate key quantiles are <= key.

    Groups with at most ``min_group`` rows stay in bucket 0. Larger groups
    get quantiles from a bounded sketch (percentile_approx), and the index is
    found by binary search over the sorted quantile array, in log2(buckets)
    projection steps inside whole-stage codegen. Equal keys always land in
    the same bucket. Both helper tables hold one row per large group only.
    """
    by = list(by)
    if not by:
        raise ValueError("assign_buckets needs at least one grouping column")
    accuracy = max(10000, buckets * 10)
    split = df
    if min_group > 0:
        large = df.groupBy(*by).agg(F.count("*").alias("__n")).where(F.col("__n") > min_group).select(*by)
        split = df.join(large, by, "left_semi")
    bounds = (split.groupBy(*by)
              .agg(F.percentile_approx(F.col(key).cast("double"), _quantile_probs(buckets), accuracy)
                   .alias("__bounds")))
    steps = max(buckets - 1, 1).bit_length()
    size = F.coalesce(F.size("__bounds"), F.lit(0))
    key_d = F.col(key).cast("double")

    def halve(pos: Column, step: Column) -> Column:
        cand = pos + step
        return F.when((cand <= size) & (F.try_element_at("__bounds", cand) <= key_d), cand).otherwise(pos)

    strides = F.array(*[F.lit(1 << k) for k in reversed(range(steps))])
    search = F.aggregate(strides, F.lit(0), halve)
    joined = df.join(bounds, by, "left").withColumn(
        out, F.when(F.col("__bounds").isNull(), F.lit(0)).otherwise(search))
    return joined.drop("__bounds")


def has_large_group(df: DataFrame, by: Sequence[str], min_group: int) -> bool:
    """Whether any group has more than ``min_group`` rows (one small aggregate job)."""
    return df.groupBy(*by).count().where(F.col("count") > min_group).limit(1).count() > 0


def cumulative_below(df: DataFrame, by: Sequence[str], key: str, sums: Sequence[str],
                     buckets: int = DEFAULT_BUCKETS, min_group: int = DEFAULT_MIN_GROUP) -> DataFrame:
    """For a table with one row per (by, key), add ``<s>_below`` for each column s
    in ``sums``: the sum of s over the group's rows with a strictly smaller key.

    When no group has more than ``min_group`` rows (checked exactly first),
    a plain window per group is used; otherwise large groups are split into
    buckets so that no task sorts more than about min_group rows.
    """
    by = list(by)
    if not has_large_group(df, by, min_group):
        w = Window.partitionBy(*by).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        return df.select("*", *[F.coalesce(F.sum(s).over(w), F.lit(0)).alias(f"{s}_below") for s in sums])
    b = assign_buckets(df, by, key, buckets, min_group=min_group)
    totals = b.groupBy(*by, "bucket").agg(*[F.sum(s).alias(f"__t_{s}") for s in sums])
    wb = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "bucket", *[F.coalesce(F.sum(f"__t_{s}").over(wb), F.lit(0)).alias(f"__o_{s}")
                                             for s in sums])
    wk = Window.partitionBy(*by, "bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    within = b.select("*", *[F.coalesce(F.sum(s).over(wk), F.lit(0)).alias(f"__w_{s}") for s in sums])
    out = within.join(offsets, by + ["bucket"], "inner")
    for s in sums:
        out = out.withColumn(f"{s}_below", F.col(f"__o_{s}") + F.col(f"__w_{s}")).drop(f"__o_{s}", f"__w_{s}")
    return out.drop("bucket")


def score_class_counts(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """One row per (by, score): positives and negatives at that score."""
    return df.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("bigint").alias("neg"))


def rank_within(df: DataFrame, by: Sequence[str], key: str, out: str = "rank",
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """1-based ascending position of each row by ``key`` within its group.

    Rows with equal keys share the lowest position (SQL ``rank``); with unique
    keys this is ``row_number``.
    """
    by = list(by)
    counts = df.groupBy(*by, key).agg(F.count("*").alias("__c"))
    below = cumulative_below(counts, by, key, ["__c"], buckets)
    ranks = below.select(*by, key, (F.col("__c_below") + 1).cast("int").alias(out))
    return df.join(ranks, by + [key], "inner")
