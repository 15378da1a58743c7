"""Column summaries that combine: stored per day and batch, merged on demand.

A summary holds exact counts and two sketches: one of the distinct values and one of
the quantiles. Summaries of separate records merge into the summary of all of them,
so a longer period never needs its records again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchlab.operators.prepare import is_missing

# Distinct counts have a standard error below 1%, quantile ranks stay within about 0.3% of the rows.
DISTINCT_BITS = 14
QUANTILE_SIZE = 1600
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def daily_summaries(rows: DataFrame, day: Column, features: Sequence[str], continuous: Sequence[str]) -> DataFrame:
    """(day, feature, n, n_missing, distinct, quantiles) of every day with rows, in one scan.

    Null and NaN are missing. Only ``continuous`` features have quantiles.
    """
    aggregates = []
    for c in features:
        value = F.when(~is_missing(rows, c), F.col(c))
        quantiles = F.kll_sketch_agg_double(value.cast("double"), QUANTILE_SIZE) if c in continuous else F.lit(None).cast("binary")
        aggregates.append(F.struct(
            F.lit(c).alias("feature"), F.count(value).alias("n"), (F.count("*") - F.count(value)).alias("n_missing"),
            F.hll_sketch_agg(value.cast("string"), F.lit(DISTINCT_BITS)).alias("distinct"), quantiles.alias("quantiles")))
    days = rows.select(day.alias("day"), *features).groupBy("day").agg(F.array(*aggregates).alias("found"))
    return days.select("day", F.explode("found").alias("f")).select("day", "f.*")


def rolling_profile(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per day with rows and feature: counts, distinct values and quartiles over that
    day and the ``days`` - 1 calendar days before it. ``summaries`` may have several
    rows per day and feature."""
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("until")
    spread = summaries.select(reached, "feature", "n", "n_missing", "distinct", "quantiles")
    present = summaries.select(F.col("day").alias("until")).distinct()
    merged = spread.join(present, "until", "left_semi").groupBy("until", "feature").agg(
        F.sum("n").alias("n"), F.sum("n_missing").alias("n_missing"), F.hll_union_agg("distinct").alias("distinct"),
        # A sketch without values has no quantiles and can be left out.
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("quantiles"))).alias("quantiles"),
        F.count(F.when(F.col("n") > 0, F.col("quantiles"))).alias("sketches"))
    known = F.col("sketches") > 0
    return merged.select(
        F.col("until").alias("day"), "feature", "n", "n_missing", F.hll_sketch_estimate("distinct").alias("approx_distinct"),
        *[F.when(known, F.kll_sketch_get_quantile_double("quantiles", F.lit(p))).alias(name) for name, p in QUARTILES.items()])
