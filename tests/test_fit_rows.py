"""How the rows of a fit are dealt out and cached."""

import threading

from benchlab import session
from benchlab.functions.splits import split_side
from benchlab.operators.features import EncodingSpec
from benchlab.operators.models import SHARED_PARTITIONS, cached_rows, timed_fit
from benchlab.plans import experiments, modeling


def _prepared(spark, folder, n=400):
    path = f"{folder}/rows"
    spark.range(n).selectExpr("id AS conn_id", "id % 7 AS size", "CAST(id % 2 AS int) AS label", "true AS complete") \
        .coalesce(1).write.parquet(path)
    spec = EncodingSpec(("size",), (), ())
    return modeling.Prepared(None, spec, spark.read.parquet(path))


def test_a_small_file_with_many_rows_is_dealt_out_for_the_fit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(modeling, "FIT_ROWS", 100)
    p = _prepared(spark, tmp_path)
    run = modeling.encode_seed(p, 296)
    assert run.partitions == 4
    sizes = run.train.rdd.glom().map(len).collect()
    assert len(sizes) == 4 and max(sizes) < sum(sizes) / 2
    assert sum(sizes) == p.base.where(split_side(296, "conn_id") == "train").count()


def test_encoded_rows_are_cached_only_during_the_fit(spark, tmp_path):
    run = modeling.encode_seed(_prepared(spark, tmp_path), 296)
    with run.cached():
        assert run.train.storageLevel.useMemory and run.test.storageLevel.useMemory
    assert not run.train.storageLevel.useMemory and not run.test.storageLevel.useMemory


def test_splits_that_fill_the_cluster_are_cached_one_at_a_time(spark):
    sides = [spark.range(i, i + 10) for i in (0, 100, 200, 300)]
    second = threading.Event()

    def other():
        with cached_rows(sides[2], sides[3], 10 ** 6):
            second.set()

    with cached_rows(sides[0], sides[1], 10 ** 6):
        waiting = threading.Thread(target=other)
        waiting.start()
        assert not second.wait(1)
    assert second.wait(60)
    waiting.join()


class _Meeting:
    """An estimator whose fit waits for another one to begin."""

    def __init__(self, parties, patience):
        self.barrier = threading.Barrier(parties, timeout=patience)

    def fit(self, data):
        try:
            self.barrier.wait()
            return "met"
        except threading.BrokenBarrierError:
            return "alone"


def test_two_fits_that_fill_the_cluster_share_it(spark):
    rows = spark.range(100).repartition(spark.sparkContext.defaultParallelism)
    meeting = _Meeting(2, 20)
    found = modeling.in_parallel(lambda _: timed_fit(meeting, rows).model, range(2), 2)
    assert found == ["met", "met"]


def test_a_fit_that_needs_most_of_the_memory_runs_alone(spark):
    rows = spark.range(100).repartition(SHARED_PARTITIONS * spark.sparkContext.defaultParallelism + 1)
    meeting = _Meeting(2, 1)
    found = modeling.in_parallel(lambda _: timed_fit(meeting, rows).model, range(2), 2)
    assert found == ["alone", "alone"]


def test_the_test_side_is_dealt_out_like_the_training_side(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(modeling, "FIT_ROWS", 100)
    run = modeling.encode_seed(_prepared(spark, tmp_path), 296)
    sizes = run.test.rdd.glom().map(len).collect()
    assert len(sizes) == 4 and max(sizes) < sum(sizes) / 2


def test_small_files_with_many_rows_keep_their_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TARGET_PARTITION_ROWS", 100)
    rows = spark.range(400).repartition(4)
    monkeypatch.setattr(session, "scratch_path", lambda _, name: f"{tmp_path}/{name}")
    assert session.materialize(spark, rows, "many").rdd.getNumPartitions() == 4
    monkeypatch.setattr(session, "TARGET_PARTITION_ROWS", 1000)
    assert session.materialize(spark, rows, "few").rdd.getNumPartitions() == 1


def test_principal_directions_are_fitted_on_cached_rows(spark, tmp_path, monkeypatch):
    p, fit, cached = _prepared(spark, tmp_path), modeling._fit_pca, []
    monkeypatch.setattr(modeling, "prepare", lambda *_: p)
    monkeypatch.setattr(modeling, "_fit_pca", lambda p, run, k: cached.append(run.train.storageLevel.useMemory) or fit(p, run, k))
    assert modeling.projected_rows(spark, "", k=1).count() == 400
    assert cached == [True]


def _with_services(spark, folder):
    """Rows with nulls and a service of a single connection, which some splits only have in their test side."""
    path = f"{folder}/services"
    spark.range(200).selectExpr(
        "id AS conn_id", "id % 7 AS size", "CASE WHEN id = 7 THEN 'rare' WHEN id % 11 > 0 THEN concat('s', id % 3) END AS service",
        "CAST(id % 2 AS int) AS label", "id % 50 > 0 AS complete").coalesce(1).write.parquet(path)
    return modeling.Prepared(None, EncodingSpec(("size", "service"), ("service",), ("service",)), spark.read.parquet(path))


def test_rows_encoded_for_all_splits_equal_those_of_each_split(spark, tmp_path):
    p, seeds = _with_services(spark, tmp_path), (1, 2, 3, 4, 5, 6, 7, 8)
    held_out = [s for s in seeds if p.base.where("conn_id = 7").where(~p.in_train(s)).count()]
    assert 0 < len(held_out) < len(seeds)
    with modeling.encoded_splits(p, seeds) as runs:
        for seed in (held_out[0], next(s for s in seeds if s not in held_out)):
            alone, run = modeling.encode_seed(p, seed, "complete"), runs[seed]
            assert run.layout(p.spec) == alone.layout(p.spec)
            for got, expected in ((run.train, alone.train), (run.test, alone.test)):
                assert {r.conn_id: [r.features[i] for i in run.places] for r in got.collect()} == {
                    r.conn_id: r.features.toArray().tolist() for r in expected.collect()}


def test_all_splits_share_one_encoding(spark, tmp_path, monkeypatch):
    p, fitted, pipeline = _with_services(spark, tmp_path), [], modeling.fx.encoding_pipeline
    monkeypatch.setattr(modeling.fx, "encoding_pipeline", lambda spec: fitted.append(spec) or pipeline(spec))
    experiments.repeated_holdout_on(spark, p, f"{tmp_path}/out", 1, 3)
    assert len(fitted) == 1
