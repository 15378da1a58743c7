"""Inputs that must be rejected rather than silently accepted."""

import pytest
from pyspark.sql import functions as F

from benchlab.plans.experiments import repeated_holdout
from benchlab.sources.sidecar import Roles, check_names, collect_roles, sidecar_roles
from benchlab.sources.tables import SchemaMismatch, read_table


def test_unknown_sidecar_kind_is_an_error(spark):
    # A made-up sidecar with one malformed kind.
    lines = spark.createDataFrame([(1, "a: continuous."), (2, "b: weird.")], "line_no int, line string")
    with pytest.raises(Exception, match="unknown column kind"):
        collect_roles(sidecar_roles(lines))


def test_sidecar_names_must_match_the_table(spark):
    df = spark.createDataFrame([(1.0, "x", "normal")], "a double, b string, label string")
    check_names(Roles(("a", "b"), ("b",)), df)
    with pytest.raises(ValueError):
        check_names(Roles(("b", "a"), ("b",)), df)


def test_declared_schema_mismatch_is_refused(spark, small, tmp_path):
    out = str(tmp_path / "tables")
    read_table(spark, small, "run_metrics").withColumn("value", F.col("value").cast("string")) \
        .write.parquet(f"{out}/run_metrics.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, out, "run_metrics", strict=True)


def test_experiment_arguments_are_checked(spark, small):
    with pytest.raises(ValueError):
        repeated_holdout(spark, small, n_seeds=0)
