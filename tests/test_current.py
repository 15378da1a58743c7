"""Current-state reductions: batch order and replays must not matter."""

import tempfile

from pyspark.sql import functions as F

from benchlab.operators import keyed_table
from benchlab.operators.current import current_metrics
from benchlab.plans.capture import connections_current_state
from benchlab.plans.metric_tables import metrics_current
from benchlab.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _batches(spark, small, name, *key):
    """Three tables folders that hold a third of the deliveries each."""
    table = read_table(spark, small, name)
    root = tempfile.mkdtemp(prefix="batches-")
    for i in range(3):
        table.where(F.abs(F.hash(*key)) % 3 == i).write.parquet(f"{root}/{i}/{name}.parquet")
    return [f"{root}/{i}" for i in range(3)]


def test_connections_merge_is_independent_of_batches_and_replays(spark, small):
    once = _rows(connections_current_state(spark, small))
    parts = _batches(spark, small, "connections", "conn_id", "received_at")
    state = tempfile.mkdtemp(prefix="state-")
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        got = connections_current_state(spark, part, state)
    assert _rows(got) == once


def test_metrics_merge_is_independent_of_batches_and_replays(spark, small):
    once = _rows(metrics_current(spark, small))
    parts = _batches(spark, small, "run_metrics", "experiment_id", "seed", "metric", "recorded_at")
    state = tempfile.mkdtemp(prefix="state-")
    for part in [*parts, parts[0]]:
        got = metrics_current(spark, part, state)
    assert _rows(got) == once
    assert once == _rows(current_metrics(read_table(spark, small, "run_metrics")))


def test_small_merges_leave_other_buckets_alone(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_LISTS", 3)
    table = keyed_table.KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), ["k"], "at", ["v"], buckets=8)
    schema = "k long, at long, v string"
    table.merge(spark.createDataFrame([(k, 1, f"a{k}") for k in range(100)], schema))
    want = {k: (1, f"a{k}", 1) for k in range(100)}
    for turn in range(2, 8):
        before = set(table.read().inputFiles())
        table.merge(spark.createDataFrame([(7, turn, f"b{turn}"), (7, turn, f"b{turn}"), (7, 0, "old"), (3, 1, "a3")], schema))
        want[7] = (turn, f"b{turn}", turn + 1)
        # One of eight buckets has something new; a replay writes nothing.
        after = set(table.read().inputFiles())
        assert len(before - after) == len(after - before) == 1
        table.merge(spark.createDataFrame([(7, turn, f"b{turn}")], schema))
        assert set(table.read().inputFiles()) == after
    assert {r.k: (r["at"], r.v, r.versions) for r in table.read().collect()} == want


def test_current_metrics_keep_a_late_null(spark):
    rows = [(1, 5, "LR", "test_f1", 0.5, "2026-01-01 00:00:00"), (1, 5, "LR", "test_f1", None, "2026-01-02 00:00:00"),
            (1, 5, "LR", "test_f1", None, "2026-01-02 00:00:00"), (1, 6, "LR", "test_f1", 0.7, "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "experiment_id long, seed long, model string, metric string, value double, t string")
    df = df.withColumn("recorded_at", F.to_timestamp("t")).drop("t")
    got = sorted((r["seed"], r["value"], r["versions"]) for r in current_metrics(df).collect())
    assert got == [(5, None, 2), (6, 0.7, 1)]
