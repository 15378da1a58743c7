"""Physical-plan properties that keep the jobs cheap on large inputs."""

import contextlib
import io

from benchlab.operators.current import current_connections
from benchlab.plans import capture, evaluation, metric_tables
from benchlab.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_latest_row_per_key_is_reduced_before_the_shuffle(spark, small):
    plan = _plan(current_connections(read_table(spark, small, "connections").select("conn_id", "received_at", "label")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_metric_filter_reaches_the_scan(spark, small):
    plan = _plan(metric_tables.selected_metrics(spark, small))
    assert "PushedFilters: [In(metric" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(capture.connections_current_state(spark, small))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "src_bytes" not in schema and "dst_bytes" in schema


def test_test_split_filter_is_pushed(spark, small):
    plan = _plan(capture.test_errors_by_service(spark, small))
    assert "EqualTo(split,test)" in plan


def test_metrics_aggregate_partially_before_the_shuffle(spark, small):
    plan = _plan(evaluation.confusion_counts(spark, small))
    assert "partial_count" in plan
