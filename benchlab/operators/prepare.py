"""Cleaning, validation, role screening and keyed splits of connection captures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlab.functions.splits import split_side
from benchlab.functions.text import label_int
from benchlab.operators.current import current_connections
from benchlab.sources.sidecar import Roles

DEFAULT_SEEDS = tuple(range(296, 306))


def is_missing(df: DataFrame, col: str) -> Column:
    """Null, or NaN for floating-point columns."""
    dtype = dict(df.dtypes)[col]
    if dtype in ("double", "float"):
        return F.col(col).isNull() | F.isnan(col)
    return F.col(col).isNull()


def any_missing(df: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | is_missing(df, c)
    return cond


def with_label_int(df: DataFrame, label: str = "label") -> DataFrame:
    return df.withColumn("label_int", label_int(label))


def eligible_connections(conn: DataFrame, label: str = "label") -> DataFrame:
    """Current row per conn_id whose cleaned label is attack or normal."""
    return with_label_int(current_connections(conn), label).where(F.col("label_int").isNotNull())


def latest_first(df: DataFrame, key: str = "conn_id", order: str = "received_at") -> DataFrame:
    """The earliest delivery per key (exact copies collapse)."""
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def keyed_splits(eligible: DataFrame, seeds: Sequence[int] = DEFAULT_SEEDS,
                 key: str = "conn_id", train_share: float = 0.7, keep: Sequence[str] = ()) -> DataFrame:
    """(key, seed, split) for every eligible key and seed, with the columns in ``keep``.

    Seeds are generated per row from a literal array, so no join is needed;
    each row's side is a pure function of (seed, key).
    """
    seeds_arr = F.array(*[F.lit(int(s)).cast("bigint") for s in seeds])
    return (eligible.select(key, *keep, F.explode(seeds_arr).alias("seed"))
            .select(key, "seed", split_side(F.col("seed"), F.col(key), train_share).alias("split"), *keep))


def drop_incomplete(df: DataFrame, feature_cols: Sequence[str], drop: Sequence[str] = ("serror_rate",),
                    label: str = "label") -> DataFrame:
    """Drop the given columns first, then rows with a null or NaN in any remaining feature or the label."""
    kept = [c for c in feature_cols if c not in drop]
    return df.drop(*drop).where(~any_missing(df.drop(*drop), kept + [label]))


def cardinality_screen(df: DataFrame, cols: Sequence[str], label: str = "label") -> DataFrame:
    """Exact distinct counts, null counted as a value, in one aggregate.

    Each count_distinct is planned as an expand + partial aggregate, so only
    the distinct values of each map partition are shuffled.
    """
    aggs = []
    for c in cols:
        aggs.append((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(c))
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return (counted.selectExpr(f"stack({len(cols)}, {stack}) as (column, n_distinct)")
            .select("column", F.col("n_distinct").cast("bigint"),
                    ((F.col("n_distinct") > 1) & (F.col("column") != label)).alias("encode")))


def encoded_columns(screen: DataFrame) -> list[str]:
    """Names of the columns the screen marks for one-hot encoding (a handful of rows)."""
    return [r["column"] for r in screen.where("encode").select("column").collect()]


# ---------------------------------------------------------------- validation


REASONS = ("bad_label", "missing_feature", "bad_value")


def validate_connections(conn: DataFrame, roles: Roles, label: str = "label") -> DataFrame:
    """Per input row: status, first failing reason and the integer label.

    Checks in order: the cleaned label; presence of continuous features;
    non-negative counts and rates within [0, 1]. Null categories are valid.
    """
    types = dict(conn.dtypes)
    longs = [c for c in roles.continuous if types[c] in ("bigint", "int")]
    rates = [c for c in roles.continuous if types[c] in ("double", "float")]
    bad_value = F.lit(False)
    for c in longs:
        bad_value = bad_value | (F.col(c) < 0)
    for c in rates:
        bad_value = bad_value | (F.col(c) < 0) | (F.col(c) > 1)
    li = label_int(label)
    reason = (F.when(li.isNull(), F.lit("bad_label"))
              .when(any_missing(conn, roles.continuous), F.lit("missing_feature"))
              .when(bad_value, F.lit("bad_value")))
    return (conn.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined")))
            .withColumn("label_int", F.when(F.col("reason").isNull(), li).otherwise(F.lit(None).cast(T.IntegerType()))))
