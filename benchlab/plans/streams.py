"""Named streaming jobs over table files: each runs its stream to completion
over the available input (resuming from its checkpoint) and returns the
written output as a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from benchlab.operators import models as mx
from benchlab.plans.capture import load_roles
from benchlab.plans.modeling import FIRST_SEED, encode_seed, prepare
from benchlab.session import path_exists, scratch_path
from benchlab.streaming import jobs
from benchlab.streaming.sources import table_glob
from benchlab.plans.capture import VALIDATED_ROWS_SQL
from benchlab.plans.logs import LOG_METRIC_ROWS_SQL


def windowed_connection_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None, finish: bool = True,
                               max_files: int | None = None) -> DataFrame:
    """Connections per 10-minute window and service from a stream of the capture.

    Call it with ``finish=False`` and the same ``work_dir`` while files still arrive.
    """
    work = work_dir or scratch_path(spark, "window-counts")
    out = jobs.run_window_counts(spark, table_glob(tables_dir, "connections"), work, finish, max_files)
    return spark.read.parquet(out).select("window_start", "service", "n", "n_attack", "n_invalid")


def streamed_validation(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Validation of the capture as a stream: clean and quarantine tables together."""
    work = work_dir or scratch_path(spark, "validate")
    roles = load_roles(spark, tables_dir)
    paths = jobs.run_validation(spark, table_glob(tables_dir, "connections"), roles, work)
    return jobs.read_validation(spark, paths)


def save_scoring_model(spark: SparkSession, tables_dir: str, path: str | None = None,
                       seed: int = FIRST_SEED) -> str:
    """Fit the encoding and LR on the seed's training rows and save them as one pipeline."""
    p = prepare(spark, tables_dir)
    run = encode_seed(p, seed)
    with run.cached():
        lr = mx.timed_fit(mx.logistic(), run.train).model
    path = path or scratch_path(spark, "scoring-model")
    PipelineModel(stages=list(run.encoder.stages) + [lr]).write().save(path)
    return path


def _kept_model(spark: SparkSession, tables_dir: str, work: str) -> str:
    """The scoring model of a work folder, fitted on the first call. Its path is
    noted once it is saved, so a save that broke off is never used."""
    note = f"{work}/model-path"
    if not path_exists(spark, f"{note}/_SUCCESS"):
        path = save_scoring_model(spark, tables_dir, f"{work}/model-{uuid.uuid4().hex[:8]}")
        spark.createDataFrame([(path,)], "path string").write.mode("append").parquet(note)
    return spark.read.parquet(note).first()["path"]


def streamed_scores(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """First-delivery scores of the evaluation capture read as a stream."""
    work = work_dir or scratch_path(spark, "scores")
    model_path = _kept_model(spark, tables_dir, work)
    roles = load_roles(spark, tables_dir)
    out = jobs.run_scoring(spark, table_glob(tables_dir, "eval_connections"), model_path, roles, work, max_files)
    return spark.read.parquet(out).select("conn_id", "probability", "prediction")


def streamed_log_metrics(spark: SparkSession, tables_dir: str, work_dir: str | None = None, finish: bool = True,
                         max_files: int | None = None) -> DataFrame:
    """Metric rows of report lines read as a stream, landed exactly once.

    Call it with ``finish=False`` and the same ``work_dir`` while files still arrive.
    """
    work = work_dir or scratch_path(spark, "log-ingest")
    out = jobs.run_log_ingestion(spark, table_glob(tables_dir, "run_log_lines"), work, finish, max_files)
    return spark.read.parquet(out).select("log_id", "line_no", "seed", "model", "metric", "value")


# ------------------------------------------------------------------ SQL statements

WINDOWED_CONNECTION_COUNTS_SQL = r"""
WITH f AS (
  SELECT * FROM connections
  WHERE epoch_us(received_at) - epoch_us(ts) <= 7200000000
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY received_at) = 1),
c AS (SELECT to_timestamp(floor(epoch_us(ts) / 600000000) * 600) AS window_start,
             coalesce(lower(regexp_replace(service, '^\s+|\s+$', '', 'g')), 'unknown') AS service,
             regexp_replace(lower(regexp_replace(label, '^\s+|\s+$', '', 'g')), '\.$', '') AS lab
      FROM f)
SELECT window_start, service, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE lab = 'attack')::BIGINT AS n_attack,
       count(*) FILTER (WHERE lab IS NULL OR lab NOT IN ('attack', 'normal'))::BIGINT AS n_invalid
FROM c GROUP BY ALL
"""

STREAMED_VALIDATION_SQL = VALIDATED_ROWS_SQL
STREAMED_LOG_METRICS_SQL = LOG_METRIC_ROWS_SQL
