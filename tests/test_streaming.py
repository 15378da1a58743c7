"""Streaming jobs over several arriving files: stopping after some files and
restarting must give the batch result, with no row lost or doubled."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from benchlab.operators import prepare as prep
from benchlab.plans.capture import load_roles
from benchlab.sources.tables import read_table
from benchlab.streaming import jobs


def _split_into_files(df, folder, n, order):
    """Write the table as n files in arrival order (file i holds the i-th slice)."""
    rows = df.withColumn("__part", F.ntile(n).over(Window.orderBy(*order)))
    for i in range(1, n + 1):
        rows.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def _key(row):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in row)


def test_lines_behind_a_gap_wait_for_the_end(spark):
    src, work = tempfile.mkdtemp(prefix="gapsrc-"), tempfile.mkdtemp(prefix="gapwork-")
    # Invented reports; line 3 of the first is missing.
    rows = [(1, "a", 1, "SEED 5 - LOGISTIC REGRESSION"), (1, "a", 2, "test_f1: 0.5"), (1, "a", 4, "test_f1: nan"), (2, "b", 1, "test_f1: 1")]
    spark.createDataFrame(rows, "log_id long, path string, line_no int, line string").write.parquet(f"{src}/x")
    read = lambda **options: sorted((r.log_id, r.line_no, r.seed, r.model, str(r.value)) for r in spark.read.parquet(
        jobs.run_log_ingestion(spark, f"{src}/x/*.parquet", work, **options)).collect())
    assert read() == [(1, 2, 5, "LR", "0.5"), (2, 1, None, None, "1.0")]
    assert read(finish=True) == [(1, 2, 5, "LR", "0.5"), (1, 4, 5, "LR", "nan"), (2, 1, None, None, "1.0")]


def test_validation_stream_equals_batch(spark, small):
    src = tempfile.mkdtemp(prefix="valsrc-")
    work = tempfile.mkdtemp(prefix="valwork-")
    conn = read_table(spark, small, "connections")
    _split_into_files(conn, src, 3, ["received_at", "conn_id"])
    roles = load_roles(spark, small)
    jobs.run_validation(spark, f"{src}/part01/*.parquet", roles, work, max_files=1)
    paths = jobs.run_validation(spark, f"{src}/part*/*.parquet", roles, work, max_files=1)
    got = sorted(tuple(r) for r in jobs.read_validation(spark, paths).collect())
    want = sorted(tuple(r) for r in prep.validate_connections(conn, roles)
                  .select("conn_id", "received_at", "status", "reason", "label_int").collect())
    assert got == want


def test_scoring_stream_survives_restart(spark, small):
    from benchlab.plans.streams import save_scoring_model
    src = tempfile.mkdtemp(prefix="scoresrc-")
    work = tempfile.mkdtemp(prefix="scorework-")
    ev = read_table(spark, small, "eval_connections")
    _split_into_files(ev, src, 3, ["received_at", "conn_id"])
    model = save_scoring_model(spark, small, f"{work}/model")
    roles = load_roles(spark, small)
    jobs.run_scoring(spark, f"{src}/part01/*.parquet", model, roles, work, max_files=1)
    out = jobs.run_scoring(spark, f"{src}/part*/*.parquet", model, roles, work, max_files=1)
    got = spark.read.parquet(out)
    assert got.count() == got.select("conn_id").distinct().count()
    first = prep.latest_first(ev)
    want = first.where(~prep.any_missing(first, roles.continuous)).select("conn_id")
    assert sorted(r[0] for r in got.select("conn_id").collect()) == sorted(r[0] for r in want.collect())


def test_window_counts_over_several_files_equal_one_pass(spark, small):
    src = tempfile.mkdtemp(prefix="wcsrc-")
    conn = read_table(spark, small, "connections")
    _split_into_files(conn, src, 3, ["received_at", "conn_id"])
    one = tempfile.mkdtemp(prefix="wcone-")
    many = tempfile.mkdtemp(prefix="wcmany-")
    whole = spark.read.parquet(jobs.run_window_counts(spark, f"{src}/part*/*.parquet", one))
    # Stop after the first file (nothing declared finished), then resume with all files.
    jobs.run_window_counts(spark, f"{src}/part01/*.parquet", many, finish=False)
    parts = spark.read.parquet(jobs.run_window_counts(spark, f"{src}/part*/*.parquet", many))
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in parts.collect())
    assert whole.count() > 0


def _arriving_tables(spark, small, name, parts):
    """Folders that show the first 1, 2, ... files of a table, for functions that take a tables folder."""
    import os
    root = tempfile.mkdtemp(prefix="arriving-")
    _split_into_files(read_table(spark, small, name), f"{root}/files", parts, ["received_at", "conn_id"])
    folders = []
    for n in range(1, parts + 1):
        folder = f"{root}/after{n}"
        os.makedirs(f"{folder}/{name}.parquet")
        for i in range(1, n + 1):
            source = f"{root}/files/part{i:02d}"
            file = next(f for f in os.listdir(source) if f.endswith(".parquet"))
            os.link(f"{source}/{file}", f"{folder}/{name}.parquet/{i:02d}.parquet")
        for other in ("connections", "schema_lines"):
            if other != name:
                os.symlink(f"{small}/{other}.parquet", f"{folder}/{other}.parquet")
        folders.append(folder)
    return folders


def test_window_counts_restart_through_the_job(spark, small):
    import pytest

    from benchlab.plans.streams import windowed_connection_counts
    src = tempfile.mkdtemp(prefix="wjsrc-")
    work = tempfile.mkdtemp(prefix="wjwork-")
    conn = read_table(spark, small, "connections")
    _split_into_files(conn, src, 4, ["received_at", "conn_id"])
    jobs.run_window_counts(spark, f"{src}/part0[12]/*.parquet", work, finish=False, max_files=1)
    jobs.run_window_counts(spark, f"{src}/part0[123]/*.parquet", work, finish=False, max_files=1)
    out = spark.read.parquet(jobs.run_window_counts(spark, f"{src}/part0[123]/*.parquet", work, max_files=1))
    rows = sorted(tuple(r) for r in out.collect())
    first = conn.join(spark.read.parquet(f"{src}/part04").select("conn_id", "received_at"), ["conn_id", "received_at"], "left_anti")
    on_time = first.where("unix_micros(received_at) - unix_micros(ts) <= 7200000000")
    assert sum(r[2] for r in rows) == on_time.select("conn_id").distinct().count()
    # Calling it again changes nothing; new files after the end are refused.
    jobs.run_window_counts(spark, f"{src}/part0[123]/*.parquet", work)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect()) == rows
    with pytest.raises(ValueError, match="finished"):
        jobs.run_window_counts(spark, f"{src}/part*/*.parquet", work)
    whole = windowed_connection_counts(spark, small)
    assert whole.agg(F.sum("n")).first()[0] == conn.where(
        "unix_micros(received_at) - unix_micros(ts) <= 7200000000").select("conn_id").distinct().count()


def test_scores_restart_through_the_job_with_late_redelivery(spark, small):
    import os

    from benchlab.plans.streams import streamed_scores
    before, after = _arriving_tables(spark, small, "eval_connections", 2)
    late = (read_table(spark, before, "eval_connections").limit(20)
            .withColumn("received_at", F.expr("received_at + interval 10 days")))
    extra = tempfile.mkdtemp(prefix="late-") + "/x"
    late.coalesce(1).write.parquet(extra)
    file = next(f for f in os.listdir(extra) if f.endswith(".parquet"))
    os.link(f"{extra}/{file}", f"{after}/eval_connections.parquet/late.parquet")
    work = tempfile.mkdtemp(prefix="scorejob-")
    streamed_scores(spark, before, work, max_files=1)
    got = streamed_scores(spark, after, work, max_files=1)
    assert got.count() == got.select("conn_id").distinct().count()
    assert got.count() > streamed_scores(spark, before).count()
