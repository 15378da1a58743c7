"""Current state of re-delivered tables.

Captures and metric tables receive copies and re-deliveries. The current
row of a key is its latest delivery; exact copies collapse. All reductions
are keyed aggregations or top-1 windows, which Spark combines map-side
before the shuffle, so a key with a third of all rows (a flood of copies)
still reaches the reducer as one row per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows tied on (keys, order_col) must be identical copies, so which one is
    kept does not matter. The top-1 filter lets Spark insert a partial
    group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def current_connections(conn: DataFrame) -> DataFrame:
    """Latest-received row per conn_id."""
    return latest_per_key(conn, ["conn_id"], "received_at")


METRIC_KEYS = ["experiment_id", "seed", "model", "metric"]


def current_metrics(run_metrics: DataFrame) -> DataFrame:
    """One row per (experiment_id, seed, model, metric): the value recorded last.

    A null in the latest row stays null. ``versions`` counts distinct
    recorded_at values of the key. A hash aggregate with fixed-width buffers,
    combined map-side.
    """
    return (run_metrics.groupBy(*METRIC_KEYS)
            .agg(F.max_by("value", "recorded_at").alias("value"),
                 F.max("recorded_at").alias("recorded_at"),
                 F.count_distinct("recorded_at").alias("versions")))


def current_metric_values(run_metrics: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Current non-null values, optionally restricted to some metric names.

    The metric filter is applied before the reduction; it is on a key column,
    so it commutes with it and reaches the Parquet scan.
    """
    src = run_metrics if metrics is None else run_metrics.where(F.col("metric").isin(list(metrics)))
    return current_metrics(src).where(F.col("value").isNotNull()).select(*METRIC_KEYS, "value")
