"""Profiles of connection captures: feature ranges, conflicting duplicates,
category drift, arrival lateness, destination skew and attack shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlab.functions.text import norm_category


def feature_profile(current: DataFrame, features: Sequence[str]) -> DataFrame:
    """Null, NaN and negative counts, range, mean and population std per feature.

    Rows are unpivoted and combined per feature before the shuffle; a feature
    without any row has zero counts.
    """
    x = F.col("x")
    ok = F.when(~F.isnan(x), x)
    each = current.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features])).alias("f")).select("f.*")
    stats = each.groupBy("feature").agg(
        F.count("*").alias("n_rows"), F.count_if(x.isNull()).alias("n_null"), F.count_if(F.isnan(x)).alias("n_nan"),
        F.count_if(ok < 0).alias("n_negative"), F.min(ok).alias("min"), F.max(ok).alias("max"), F.avg(ok).alias("mean"),
        F.stddev_pop(ok).alias("std_pop"))
    names = current.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return names.join(stats, "feature", "left").fillna(0, ["n_rows", "n_null", "n_nan", "n_negative"])


def conflicting_duplicates(labelled: DataFrame, features: Sequence[str], label: str = "label_int") -> DataFrame:
    """Identical feature vectors, and those seen with both labels.

    Grouping on all features treats null = null and NaN = NaN; identical
    flood rows collapse in the map-side partial aggregate.
    """
    per_vec = labelled.groupBy(*features).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("a"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("b"))
    conflict = (F.col("a") > 0) & (F.col("b") > 0)
    return per_vec.agg(
        F.sum(F.col("a") + F.col("b")).cast("bigint").alias("n_rows"),
        F.count("*").cast("bigint").alias("n_vectors"),
        F.sum(conflict.cast("int")).cast("bigint").alias("n_conflicting"),
        F.sum(F.when(conflict, F.col("a") + F.col("b")).otherwise(0)).cast("bigint").alias("n_rows_conflicting"),
        F.sum(F.when(conflict, F.least("a", "b")).otherwise(0)).cast("bigint").alias("min_errors"))


def category_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot categorical columns to (column, value) text; numbers become decimal text."""
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.explode(arr).alias("cv")).select("cv.column", "cv.value")


def category_drift(train: DataFrame, evaluation: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) pairs of the evaluation rows that training never saw,
    with their row count and share of the evaluation rows.

    Every row holds exactly one value (null included) per column, so a
    column's value counts add up to the row total; the share needs no
    separate pass.
    """
    ev_counts = category_values(evaluation, columns).groupBy("column", "value").agg(F.count("*").alias("n_eval"))
    totals = ev_counts.groupBy("column").agg(F.sum("n_eval").alias("__total"))
    ev_counts = ev_counts.join(totals, "column")
    seen = category_values(train, columns).distinct()
    cond = (ev_counts["column"] == seen["column"]) & ev_counts["value"].eqNullSafe(seen["value"])
    unseen = ev_counts.join(seen, cond, "left_anti")
    return unseen.select("column", "value", F.col("n_eval").cast("bigint"),
                         (F.col("n_eval") / F.col("__total")).alias("share"))


LAG_BUCKETS = [("negative", None, 0.0), ("<1m", 0.0, 60.0), ("1m-1h", 60.0, 3600.0),
               ("1h-6h", 3600.0, 21600.0), ("6h-24h", 21600.0, 86400.0), (">=24h", 86400.0, None)]


def lag_seconds(later: str, earlier: str) -> F.Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1e6)


def arrival_lateness(conn: DataFrame) -> DataFrame:
    """Deliveries per sensor and lateness bucket, with the largest lag in seconds."""
    lag = lag_seconds("received_at", "ts")
    bucket = F.when(lag < 0, "negative")
    for name, lo, hi in LAG_BUCKETS[1:]:
        bucket = bucket.when(lag < hi, name) if hi is not None else bucket.otherwise(name)
    return (conn.select("sensor", bucket.alias("bucket"), lag.alias("lag"))
            .groupBy("sensor", "bucket").agg(F.count("*").alias("n"), F.max("lag").cast("double").alias("max_lag_s")))


def attack_profile(labelled: DataFrame, capture: str) -> DataFrame:
    return (labelled.select(F.lit(capture).alias("capture"),
                            norm_category("protocol_type").alias("protocol_type"),
                            norm_category("service").alias("service"), "label_int")
            .groupBy("capture", "protocol_type", "service")
            .agg(F.count("*").alias("n"), F.sum("label_int").alias("n_attack")))
