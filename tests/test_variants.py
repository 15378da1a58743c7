"""The LR variants on a small capture."""

from benchlab.plans import experiments


def test_variant_metrics_are_counted_from_written_scores(spark, tmp_path, monkeypatch):
    # Made-up connections: five sizes and a kind.
    rows = spark.range(60).selectExpr(
        "id AS conn_id", "timestamp_seconds(id) AS received_at", *[f"(id * {k} + {k}) % {k + 4} AS size{k}" for k in range(1, 6)],
        "CAST(id % 3 AS string) AS kind", "IF(id % 2 = 0, 'attack', 'normal') AS label")
    count, files = experiments.ev.confusion_table, []
    monkeypatch.setattr(experiments.ev, "confusion_table",
                        lambda scored, by: files.extend(scored.inputFiles()) or count(scored, by))
    paths = experiments.logistic_variants_on(spark, rows, rows, f"{tmp_path}/out")
    assert {v for v in ("baseline", "normalised", "pca") if any(f"scored-{v}" in f for f in files)} == {"baseline", "normalised", "pca"}
    assert spark.read.parquet(paths["metrics"]).count() == 18
