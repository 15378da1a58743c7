"""Streaming jobs. Each ``run_*`` function runs (or resumes) a query over the
data available now and stops; the checkpoint folder holds its progress, so
calling it again after more input arrives, or after a crash, continues
exactly where it left off."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from benchlab.functions.text import clean_label_text, norm_category
from benchlab.operators import logs as lg
from benchlab.operators import prepare as prep
from benchlab.session import glob_paths, make_folder, path_exists
from benchlab.sources.sidecar import Roles
from benchlab.sources.tables import CONNECTION_SCHEMA, DECLARED
from benchlab.streaming.sources import END_OF_INPUT_TS, state_on_disk, stream_table, with_end_marker, write_end_marker

LATE_AFTER = "2 hours"


def _run_to_end(spark: SparkSession, files: list[str], work_dir: str, finish: bool, run: Callable[[], None],
                write_marker: Callable[[], None]) -> None:
    """Run a stream over ``files`` and, with ``finish``, a closing run that reads an end marker.

    The marker is written after all data has been read. A finished stream raises an
    error if it finds new files, whose rows could no longer be counted.
    """
    closed = f"{work_dir}/finished_input"
    if path_exists(spark, f"{closed}/_SUCCESS"):
        new = set(files) - {r["file"] for r in spark.read.parquet(closed).collect()}
        if new:
            raise ValueError(f"the stream in {work_dir} is finished; {len(new)} new input files can't be added")
    else:
        run()
        if not finish:
            return
        spark.createDataFrame([(f,) for f in files], "file string").write.mode("append").parquet(closed)
    if not glob_paths(spark, f"{work_dir}/end_marker/*.parquet"):
        write_marker()
    run()  # also completes a closing run that broke off


# ------------------------------------------------------------------ windowed counts

def window_counts_query(spark: SparkSession, source: str, marker_dir: str, window: str = "10 minutes",
                        late_after: str = LATE_AFTER, max_files: int | None = None) -> DataFrame:
    """Connections per window of ts and service, first delivery per conn_id only.

    Deliveries arriving more than ``late_after`` after ts are ignored. The
    first delivery of a conn_id is found by a keyed streaming aggregate on
    (conn_id, ts) -- all deliveries of a record share ts -- so the choice
    does not depend on batch boundaries; its state is dropped once the
    watermark passes ts. The window counts are a second, chained aggregate
    that emits each window once the watermark closes it.
    """
    conn = with_end_marker(spark, stream_table(spark, source, "connections", max_files), CONNECTION_SCHEMA, marker_dir)
    on_time = (F.unix_micros("received_at") - F.unix_micros("ts")) <= F.lit(7200 * 1_000_000)
    # The marker test references ts, so the optimizer keeps it above the
    # watermark, which must see the marker to advance.
    real = ~(F.col("__end") & (F.col("ts") >= F.lit(END_OF_INPUT_TS)))
    firsts = (conn.withWatermark("ts", late_after)
              .where(real & on_time)
              .groupBy("conn_id", "ts")
              .agg(F.min_by(F.struct("service", "label"), "received_at").alias("first")))
    label = clean_label_text("first.label")
    return (firsts.groupBy(F.window("ts", window).alias("w"), norm_category("first.service").alias("service"))
            .agg(F.count("*").alias("n"),
                 F.sum(F.coalesce(label == "attack", F.lit(False)).cast("int")).cast("bigint").alias("n_attack"),
                 F.sum(F.coalesce(~label.isin("attack", "normal"), F.lit(True)).cast("int")).cast("bigint")
                 .alias("n_invalid"))
            .select(F.col("w.start").alias("window_start"), "service", "n", "n_attack", "n_invalid"))


def run_window_counts(spark: SparkSession, source: str, work_dir: str, finish: bool = True,
                      max_files: int | None = None) -> str:
    """Count the rows that have arrived into ``work_dir/out``, up to ``max_files`` files at a time.

    Windows are written once the watermark has passed them. With ``finish`` the
    input is declared complete: after all data a separate run reads an end
    marker, which closes the remaining windows. Rows that came later could no
    longer be counted, so a finished stream raises an error if it finds new files.
    """
    marker_dir = f"{work_dir}/end_marker"
    make_folder(spark, marker_dir)

    def run() -> None:
        (window_counts_query(spark, source, marker_dir, max_files=max_files).writeStream.outputMode("append")
         .format("parquet").option("checkpointLocation", f"{work_dir}/checkpoint").option("path", f"{work_dir}/out")
         .trigger(availableNow=True).start().awaitTermination())

    files = spark.read.schema(CONNECTION_SCHEMA).parquet(source).inputFiles()
    _run_to_end(spark, files, work_dir, finish, run, lambda: write_end_marker(spark, CONNECTION_SCHEMA, marker_dir))
    return f"{work_dir}/out"


# ------------------------------------------------------------------ validating ingestion

def run_validation(spark: SparkSession, source: str, roles: Roles, work_dir: str,
                   max_files: int | None = None) -> dict:
    """Validate arriving connection rows; append valid rows to ``clean`` and the
    rest, with their reason, to ``quarantine``. Each micro-batch writes its own
    ``batch_id`` partition with overwrite, so a replayed batch replaces its
    earlier partial output instead of duplicating it."""
    clean, quarantine = f"{work_dir}/clean", f"{work_dir}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = prep.validate_connections(batch, roles).select(
            "conn_id", "received_at", "status", "reason", "label_int", F.lit(batch_id).alias("batch_id"))
        checked = checked.persist()
        try:
            (checked.where(F.col("status") == "valid").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(clean))
            (checked.where(F.col("status") == "quarantined").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))
        finally:
            checked.unpersist()

    q = (stream_table(spark, source, "connections", max_files).writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return {"clean": clean, "quarantine": quarantine}


def read_validation(spark: SparkSession, paths: dict) -> DataFrame:
    cols = ["conn_id", "received_at", "status", "reason", "label_int"]
    parts = []
    for key in ("clean", "quarantine"):
        if path_exists(spark, paths[key]):
            parts.append(spark.read.parquet(paths[key]).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ scoring

def run_scoring(spark: SparkSession, source: str, model_path: str, roles: Roles, work_dir: str,
                max_files: int | None = None) -> str:
    """Score the first delivery of every arriving conn_id with a saved pipeline.

    Rows are scored as they arrive. Spark's state store then keeps a few numbers per
    conn_id: its earliest delivery in the batch that brought it first, and the start
    times of its first and latest batch. Where these two differ, the id came
    before and its new delivery is ignored, however long ago that was. A batch looks
    up its own ids only, so its cost doesn't grow with the stream's age.

    First deliveries with a missing continuous feature take their id's place but have
    no score. Scores are written per batch_id with overwrite, so replays change nothing.
    """
    model = PipelineModel.load(model_path)
    out = f"{work_dir}/scores"

    arriving = stream_table(spark, source, "eval_connections", max_files)
    complete = ~prep.any_missing(arriving, roles.continuous)
    # The encoder refuses missing values; the scores of rows filled here are never used.
    types = dict(arriving.dtypes)
    filled = {c: F.when(F.col("complete"), F.col(c)).otherwise(F.lit(0).cast(types[c])) for c in roles.continuous}
    scored = model.transform(arriving.withColumn("complete", complete).withColumns(filled))
    delivery = F.struct(F.current_timestamp().alias("batch"), "received_at", "complete",
                        vector_to_array("probability")[1].alias("probability"), F.col("prediction").cast("int").alias("prediction"))
    firsts = (scored.select("conn_id", delivery.alias("delivery")).groupBy("conn_id")
              .agg(F.min("delivery").alias("first"), F.max("delivery.batch").alias("latest")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.where((F.col("first.batch") == F.col("latest")) & F.col("first.complete"))
         .select("conn_id", "first.probability", "first.prediction", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))

    with state_on_disk(spark):
        query = (firsts.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return out


# ------------------------------------------------------------------ report ingestion

def _in_line_order(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on a report's metric lines with the heading in force, in line order.

    The state holds the next line to come, the current heading, and the lines
    that wait for it. Line 0 marks the end of the input: gaps are then skipped.
    """
    following, seed, model, held = state.get if state.exists else (1, None, None, "[]")
    waiting = {line[0]: line for line in json.loads(held)}
    for batch in batches:
        for line in batch[["line_no", "seed", "model", "metric", "number"]].itertuples(index=False, name=None):
            if line[0] >= following or not line[0]:
                waiting[line[0]] = line
        ended, found = waiting.pop(0, None) is not None, []
        for at in sorted(waiting):
            if at != following and not ended:
                break
            _, new_seed, new_model, metric, number = waiting.pop(at)
            following = at + 1
            if new_model is not None:
                seed, model = new_seed, new_model
            if metric is not None:
                found.append((key[0], at, seed, model, metric, number))
        if found:
            yield pd.DataFrame(found, columns=["log_id", "line_no", "seed", "model", "metric", "number"])
    state.update((int(following), seed, model, json.dumps([(int(n), *rest) for n, *rest in waiting.values()])))


def run_log_ingestion(spark: SparkSession, source: str, work_dir: str, finish: bool = False, max_files: int | None = None) -> str:
    """Parse arriving report lines into metric rows under ``work_dir/metrics``.

    Lines may arrive in any order. Those behind a missing line wait in Spark's
    state store until it comes, since it could be a heading that changes their
    seed and model. Lines that come again are ignored. With ``finish`` the input is
    declared complete: lines that still wait are parsed as if nothing were missing
    before them, and files that come later are refused.
    """
    marker_dir = f"{work_dir}/end_marker"
    make_folder(spark, marker_dir)

    def run() -> None:
        lines = stream_table(spark, source, "run_log_lines", max_files).where("line_no > 0")
        ends = spark.readStream.schema(lines.schema).parquet(marker_dir)
        text = lg.trimmed(lines.unionByName(ends)).withColumn("heading", lg.seed_heading_state())
        metric, number = lg.metric_text("text")
        # Numbers travel as text, which tells a null from a NaN.
        events = text.select("log_id", "line_no", F.col("heading.seed").cast("string").alias("seed"), "heading.model",
                             metric.alias("metric"), number.alias("number"))
        rows = events.groupBy("log_id").applyInPandasWithState(
            _in_line_order, "log_id bigint, line_no int, seed string, model string, metric string, number string",
            "following int, seed string, model string, held string", "append", "NoTimeout")
        rows = rows.select("log_id", "line_no", F.col("seed").cast("bigint").alias("seed"), "model", "metric",
                           lg.parse_double(F.col("number")).alias("value"))
        with state_on_disk(spark):
            query = (rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", f"{work_dir}/checkpoint")
                     .option("path", f"{work_dir}/metrics").trigger(availableNow=True).start())
        query.awaitTermination()

    def write_ends() -> None:
        """One line 0 for every report."""
        ids = spark.read.schema(DECLARED["run_log_lines"]).parquet(source).select("log_id").distinct()
        ids.select("log_id", F.lit(None).cast("string").alias("path"), F.lit(0).alias("line_no"), F.lit("").alias("line")) \
            .write.mode("append").parquet(marker_dir)

    _run_to_end(spark, spark.read.schema(DECLARED["run_log_lines"]).parquet(source).inputFiles(), work_dir, finish, run, write_ends)
    return f"{work_dir}/metrics"
