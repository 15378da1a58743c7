"""CSV and text-file sources: written files read back give the same rows."""

import pytest
from pyspark.sql import functions as F
from benchlab.plans.capture import load_roles
from benchlab.sources import files
from benchlab.sources.sidecar import collect_roles, sidecar_roles
from benchlab.sources.tables import FEATURES, read_table


def test_csv_round_trip(spark, small, tmp_path):
    conn = read_table(spark, small, "connections").select(*FEATURES, "label").where(
        F.col("service").isNotNull() & ~F.col("service").contains(",") & (F.col("service") != "")
        & F.col("label").isNotNull() & (F.col("label") != ""))
    out = str(tmp_path / "capture")
    # The CSV writer trims fields unless told not to; keep them as stored.
    (conn.write.option("header", "false").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    roles = load_roles(spark, small)
    back = files.name_columns(files.designate_label(files.csv_scan(spark, out, schema=conn.schema)), roles)
    assert back.columns == list(FEATURES) + ["label"]
    key = ["duration", "src_bytes", "dst_bytes", "count", "srv_count", "service", "flag", "label"]
    assert back.select(*key).exceptAll(conn.select(*key)).count() == 0
    assert back.count() == conn.count()


def test_csv_separator_and_trim(spark, tmp_path):
    # A made-up two-line capture with ', ' separators and '?' for missing values.
    p = tmp_path / "tiny.csv"
    p.write_text("1, tcp, ?, normal\n2, udp, 0.5, attack\n")
    df = files.csv_scan(spark, str(p), sep=",", trim=True, null_value="?")
    rows = [tuple(r) for r in df.orderBy("_c0").collect()]
    assert rows == [(1, "tcp", None, "normal"), (2, "udp", 0.5, "attack")]


def test_sidecar_file_matches_table(spark, small, tmp_path):
    lines = read_table(spark, small, "schema_lines").orderBy("line_no")
    text = "\n".join(r["line"] for r in lines.collect())
    p = tmp_path / "kinds.schema"
    p.write_text(text)
    from_file = collect_roles(sidecar_roles(files.sidecar_lines(spark, str(p))))
    assert from_file == load_roles(spark, small)


def test_main_experiment_on_csv_and_sidecar_files(spark, small, tmp_path):
    from benchlab.plans.experiments import repeated_holdout_on
    from benchlab.plans.modeling import prepare_capture
    conn = read_table(spark, small, "connections").select(*FEATURES, "label")
    csv = str(tmp_path / "capture")
    (conn.write.option("header", "false").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(csv))
    side = tmp_path / "kinds.schema"
    side.write_text("\n".join(r["line"] for r in read_table(spark, small, "schema_lines").orderBy("line_no").collect()))
    capture, roles = files.capture_from_csv(spark, csv, str(side), schema=conn.schema)
    paths = repeated_holdout_on(spark, prepare_capture(spark, capture, roles), str(tmp_path / "out"), n_seeds=2)
    rows = spark.read.parquet(paths["metrics"]).collect()
    assert len(rows) == 44
    assert spark.read.text(paths["report"]).count() > 44


def test_tree_job_on_csv_train_and_test_files(spark, small, tmp_path):
    from benchlab.plans.experiments import tree_holdout_on
    side = tmp_path / "kinds.schema"
    side.write_text("\n".join(r["line"] for r in read_table(spark, small, "schema_lines").orderBy("line_no").collect()))
    caps = []
    for name in ("connections", "eval_connections"):
        df = read_table(spark, small, name).select(*FEATURES, "label")
        path = str(tmp_path / name)
        (df.write.option("header", "false").option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
        caps.append(files.capture_from_csv(spark, path, str(side), schema=df.schema)[0])
    paths = tree_holdout_on(spark, caps[0], caps[1], str(tmp_path / "tree"))
    got = {r["metric"]: r["value"] for r in spark.read.parquet(paths["metrics"]).collect()}
    assert set(got) == {"test_accuracy", "test_roc_auc", "runtime_sec", "tree_depth", "num_nodes"}
    assert 0.5 < got["test_accuracy"] <= 1.0


def test_typed_capture_keeps_text_and_checks_the_width(spark, tmp_path):
    from benchlab.sources.files import typed_capture
    from benchlab.sources.sidecar import Roles
    roles = Roles(("duration", "service", "serror_rate"), ("service",))
    # Made-up records with quotes, a comma, a line break and white space inside fields.
    (tmp_path / "good.csv").write_text('1," a, ""b""\n",NaN, Normal.\n2,,0.5,?\n')
    rows = [tuple(r) for r in typed_capture(spark, str(tmp_path / "good.csv"), roles).collect()]
    assert rows[0][:2] == (1, ' a, "b"\n') and rows[0][2] != rows[0][2] and rows[0][3] == " Normal."
    assert rows[1] == (2, None, 0.5, "?")
    for line in ("1,a,0.5\n", "1,a,0.5,normal,more\n"):
        (tmp_path / "bad.csv").write_text(line)
        with pytest.raises(Exception, match="(?i)malformed"):
            typed_capture(spark, str(tmp_path / "bad.csv"), roles).collect()


def test_only_files_with_inner_breaks_are_read_whole(spark, tmp_path):
    from benchlab.sources.files import files_with_inner_breaks, typed_capture
    from benchlab.sources.sidecar import Roles
    roles = Roles(("duration", "service"), ("service",))
    folder = tmp_path / "made up"
    folder.mkdir()
    (folder / "plain 1.csv").write_text("".join(f'{i},"a ""{i}"", b",normal\n' for i in range(60_000)))
    (folder / "broken.csv").write_text('70000,"a\nb",attack\n70001,"c",attack\n')
    assert {f.rsplit("/", 1)[1] for f in files_with_inner_breaks(spark, str(folder))} == {"broken.csv"}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        got = typed_capture(spark, str(folder), roles)
        assert got.rdd.getNumPartitions() > 5
        rows = {r.duration: (r.service, r.label) for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {i: (f'a "{i}", b', "normal") for i in range(60_000)} | {70000: ("a\nb", "attack"), 70001: ("c", "attack")}
    assert rows == want
