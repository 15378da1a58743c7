"""Jobs that watch captures and models over time: rolling feature profiles from stored
summaries, feature drift between captures, and alarm thresholds for deployed scores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlab.operators.current import current_connections
from benchlab.operators.evaluation import distinct_scored
from benchlab.operators.ranking import cumulative_below, score_class_counts
from benchlab.operators.sketches import daily_summaries, rolling_profile
from benchlab.plans import capture
from benchlab.plans.capture import load_roles
from benchlab.session import glob_paths, materialize, scratch_path
from benchlab.sources.sidecar import CONTINUOUS, SYMBOLIC
from benchlab.sources.tables import read_table

# ------------------------------------------------------------------ rolling profile


def summarise_arrivals(spark: SparkSession, tables_dir: str, store: str, batch: str = "all") -> None:
    """Add the daily feature summaries of a delivery of connections to ``store``.

    Only this delivery's records are read. ``batch`` names it: a batch that is
    already stored is not added again, and one that broke off can be repeated.
    """
    if glob_paths(spark, f"{store}/batch={batch}/*/_SUCCESS"):
        return
    roles = load_roles(spark, tables_dir)
    rows = read_table(spark, tables_dir, "connections")
    daily_summaries(rows, F.to_date("received_at"), roles.features, roles.continuous).write.parquet(
        f"{store}/batch={batch}/{uuid.uuid4().hex[:8]}")


def stored_profile(spark: SparkSession, store: str, days: int = 7) -> DataFrame:
    """The rolling profile of all stored summaries."""
    done = glob_paths(spark, f"{store}/batch=*/*/_SUCCESS")
    return rolling_profile(spark.read.parquet(*[p.rsplit("/", 1)[0] for p in done]), days)


def rolling_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values and quartiles of every feature over the seven days up to each arrival date."""
    store = scratch_path(spark, "feature-summaries")
    summarise_arrivals(spark, tables_dir, store)
    return stored_profile(spark, store)


# ------------------------------------------------------------------ drift

def feature_drifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature's distribution moved from the training capture to the later one.

    For a continuous feature the greatest gap between the cumulative shares, for a
    symbolic one half the sum of the differences between the values' shares.
    """
    roles = load_roles(spark, tables_dir)

    def values(table: str, later: int) -> DataFrame:
        rows = current_connections(read_table(spark, tables_dir, table).select("conn_id", "received_at", *roles.features))
        each = [F.struct(F.lit(c).alias("feature"), F.lit(CONTINUOUS if c in roles.continuous else SYMBOLIC).alias("kind"),
                         (F.nanvl(F.col(c).cast("double"), F.lit(None)) if c in roles.continuous else F.lit(None).cast("double")).alias("number"),
                         (F.lit(None) if c in roles.continuous else F.col(c)).cast("string").alias("text")) for c in roles.features]
        return rows.select(F.lit(later).alias("later"), F.explode(F.array(*each)).alias("v")).select("later", "v.*")

    # One row per distinct value is all that the shares and running sums read.
    both = values("connections", 0).unionByName(values("eval_connections", 1))
    counts = materialize(spark, both.groupBy("feature", "kind", "number", "text").agg(
        F.count_if(F.col("later") == 0).alias("base"), F.count_if(F.col("later") == 1).alias("eval")), "value-counts")
    missing = F.col("number").isNull() & F.col("text").isNull()
    sums = [F.sum(c).alias(c) for c in ("base", "eval")] + [F.sum(F.when(missing, F.col(c)).otherwise(0)).alias(f"no_{c}") for c in ("base", "eval")]
    totals = counts.groupBy("feature", "kind").agg(*sums)
    numbers = cumulative_below(counts.where("number is not null").select("feature", "number", "base", "eval"),
                               ["feature"], "number", ["base", "eval"])
    size = totals.select("feature", F.expr("base - no_base").alias("n_base"), F.expr("eval - no_eval").alias("n_eval"),
                         F.col("base").alias("all_base"), F.col("eval").alias("all_eval"))
    gap = F.try_divide(F.expr("base_below + base"), "n_base") - F.try_divide(F.expr("eval_below + eval"), "n_eval")
    shift = F.try_divide("base", "all_base") - F.try_divide("eval", "all_eval")
    moved = (numbers.join(size, "feature").groupBy("feature").agg(F.max(F.abs(gap)).alias("drift"))
             .unionByName(counts.where(F.col("kind") == SYMBOLIC).join(size, "feature").groupBy("feature")
                          .agg((F.sum(F.abs(shift)) / 2).alias("drift"))))
    return totals.join(moved, "feature", "left").select(
        "feature", "kind", F.try_divide("no_base", "base").alias("missing_base"), F.try_divide("no_eval", "eval").alias("missing_eval"), "drift")


# ------------------------------------------------------------------ alarms

BUDGETS = (0.001, 0.01, 0.05)


def alarm_thresholds(spark: SparkSession, tables_dir: str, budgets=BUDGETS) -> DataFrame:
    """Per run and false-alarm budget: the lowest training score that keeps to the budget,
    and the shares of both classes that it flags on either side of the split."""
    scored = distinct_scored(read_table(spark, tables_dir, "predictions")).where("score is not null and not isnan(score)")
    counts = materialize(spark, score_class_counts(scored, ["run_id", "split"]), "alarm-score-counts")
    train = counts.where("split = 'train'").select("run_id", "score", "pos", "neg")
    normal = train.groupBy("run_id").agg(F.sum("neg").alias("normal"))
    flagged = F.try_divide(F.col("normal") - F.col("neg_below"), "normal")
    lowest = (cumulative_below(train, ["run_id"], "score", ["neg"]).join(normal, "run_id").groupBy("run_id")
              .agg(*[F.min(F.when(flagged <= b, F.col("score"))).alias(str(i)) for i, b in enumerate(budgets)]))
    runs = counts.select("run_id").distinct().join(lowest, "run_id", "left")
    cuts = runs.select("run_id", F.explode(F.array(*[
        F.struct(F.lit(float(b)).alias("budget"), F.col(f"`{i}`").alias("threshold")) for i, b in enumerate(budgets)])).alias("c")).select("run_id", "c.*")
    alarm = F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))

    def share(split: str, column: str):
        here = F.when(F.col("split") == split, F.col(column))
        return F.try_divide(F.sum(F.when(alarm, here).when(here.isNotNull(), 0)), F.sum(here))

    return counts.join(cuts, "run_id").groupBy("run_id", "budget").agg(
        F.first("threshold").alias("threshold"), share("train", "neg").alias("false_alarms_train"), share("test", "neg").alias("false_alarms_test"),
        share("train", "pos").alias("detected_train"), share("test", "pos").alias("detected_test"))


# ------------------------------------------------------------------ SQL statements

def _drift_part(c: str) -> str:
    base, later = capture._latest("connections"), capture._latest("eval_connections")
    if c in capture._CONTINUOUS:
        number = f"CASE WHEN NOT {capture._missing(c)} THEN {c}::DOUBLE END"
        return f"""SELECT '{c}' AS feature, 'continuous' AS kind, 1 - count(v) FILTER (WHERE l = 0) / count(*) FILTER (WHERE l = 0) AS missing_base,
  1 - count(v) FILTER (WHERE l = 1) / count(*) FILTER (WHERE l = 1) AS missing_eval, max(gap) AS drift
FROM (SELECT l, v, CASE WHEN v IS NOT NULL THEN abs(
        count(v) FILTER (WHERE l = 0) OVER w / nullif(count(v) FILTER (WHERE l = 0) OVER (), 0)
        - count(v) FILTER (WHERE l = 1) OVER w / nullif(count(v) FILTER (WHERE l = 1) OVER (), 0)) END AS gap
      FROM (SELECT 0 AS l, {number} AS v FROM {base} UNION ALL SELECT 1, {number} FROM {later})
      WINDOW w AS (ORDER BY v NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""
    return f"""SELECT '{c}', 'symbolic', coalesce(sum(b) FILTER (WHERE v IS NULL), 0) / sum(b), coalesce(sum(e) FILTER (WHERE v IS NULL), 0) / sum(e),
  sum(abs(b / nb - e / ne)) / 2
FROM (SELECT v, b, e, sum(b) OVER () AS nb, sum(e) OVER () AS ne FROM (
  SELECT v, count(*) FILTER (WHERE l = 0) AS b, count(*) FILTER (WHERE l = 1) AS e
  FROM (SELECT 0 AS l, {c}::VARCHAR AS v FROM {base} UNION ALL SELECT 1, {c}::VARCHAR FROM {later}) GROUP BY v))"""


FEATURE_DRIFTS_SQL = "\nUNION ALL\n".join(_drift_part(c) for c in capture.FEATURES)

ALARM_THRESHOLDS_SQL = f"""
WITH p AS (SELECT DISTINCT run_id, conn_id, split, label, score FROM predictions WHERE score IS NOT NULL AND NOT isnan(score)),
n AS (SELECT run_id, count(*) AS normal FROM p WHERE split = 'train' AND label = 0 GROUP BY run_id),
s AS (SELECT run_id, score, count(*) FILTER (WHERE label = 0) OVER (PARTITION BY run_id ORDER BY score DESC RANGE UNBOUNDED PRECEDING) AS flagged
      FROM p WHERE split = 'train'),
t AS (SELECT r.run_id, b.budget, min(s.score) AS threshold
      FROM (SELECT DISTINCT run_id FROM p) r CROSS JOIN (SELECT unnest([{', '.join(f'{b}::DOUBLE' for b in BUDGETS)}]) AS budget) b
      LEFT JOIN n ON n.run_id = r.run_id LEFT JOIN s ON s.run_id = r.run_id AND s.flagged / n.normal <= b.budget GROUP BY ALL)
SELECT t.run_id, budget, threshold,
       avg(coalesce(score >= threshold, false)::INT) FILTER (WHERE split = 'train' AND label = 0) AS false_alarms_train,
       avg(coalesce(score >= threshold, false)::INT) FILTER (WHERE split = 'test' AND label = 0) AS false_alarms_test,
       avg(coalesce(score >= threshold, false)::INT) FILTER (WHERE split = 'train' AND label = 1) AS detected_train,
       avg(coalesce(score >= threshold, false)::INT) FILTER (WHERE split = 'test' AND label = 1) AS detected_test
FROM t JOIN p USING (run_id) GROUP BY t.run_id, budget, threshold
"""
