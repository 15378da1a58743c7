"""Table readers with declared schemas.

Every table is one Parquet dataset named ``<name>.parquet`` under a folder
given by the caller. Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan for every query built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 41 connection features in sidecar order, with their stored types.
FEATURE_TYPES = [
    ("duration", T.LongType()),
    ("protocol_type", T.StringType()),
    ("service", T.StringType()),
    ("flag", T.StringType()),
    ("src_bytes", T.LongType()),
    ("dst_bytes", T.LongType()),
    ("land", T.IntegerType()),
    ("wrong_fragment", T.LongType()),
    ("urgent", T.LongType()),
    ("hot", T.LongType()),
    ("num_failed_logins", T.LongType()),
    ("logged_in", T.IntegerType()),
    ("num_compromised", T.LongType()),
    ("root_shell", T.LongType()),
    ("su_attempted", T.LongType()),
    ("num_root", T.LongType()),
    ("num_file_creations", T.LongType()),
    ("num_shells", T.LongType()),
    ("num_access_files", T.LongType()),
    ("num_outbound_cmds", T.LongType()),
    ("is_host_login", T.IntegerType()),
    ("is_guest_login", T.IntegerType()),
    ("count", T.LongType()),
    ("srv_count", T.LongType()),
    ("serror_rate", T.DoubleType()),
    ("srv_serror_rate", T.DoubleType()),
    ("rerror_rate", T.DoubleType()),
    ("srv_rerror_rate", T.DoubleType()),
    ("same_srv_rate", T.DoubleType()),
    ("diff_srv_rate", T.DoubleType()),
    ("srv_diff_host_rate", T.DoubleType()),
    ("dst_host_count", T.LongType()),
    ("dst_host_srv_count", T.LongType()),
    ("dst_host_same_srv_rate", T.DoubleType()),
    ("dst_host_diff_srv_rate", T.DoubleType()),
    ("dst_host_same_src_port_rate", T.DoubleType()),
    ("dst_host_srv_diff_host_rate", T.DoubleType()),
    ("dst_host_serror_rate", T.DoubleType()),
    ("dst_host_srv_serror_rate", T.DoubleType()),
    ("dst_host_rerror_rate", T.DoubleType()),
    ("dst_host_srv_rerror_rate", T.DoubleType()),
]
FEATURES = [name for name, _ in FEATURE_TYPES]

CAPTURE_COLUMNS = [
    ("conn_id", T.LongType()),
    ("ts", T.TimestampType()),
    ("received_at", T.TimestampType()),
    ("sensor", T.StringType()),
    ("src_host", T.StringType()),
    ("dst_host", T.StringType()),
]

CONNECTION_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in CAPTURE_COLUMNS + FEATURE_TYPES]
    + [T.StructField("label", T.StringType(), True)]
)

RUN_METRICS_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("seed", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("seed", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("conn_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
])

SCHEMA_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DECLARED = {
    "connections": CONNECTION_SCHEMA,
    "eval_connections": CONNECTION_SCHEMA,
    "run_metrics": RUN_METRICS_SCHEMA,
    "run_log_lines": RUN_LOG_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "schema_lines": SCHEMA_LINES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, tables_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table. With ``strict`` the stored schema must equal the declared one.

    The check reads only the Parquet footer; a mismatch raises before any job runs.
    Reading with the declared schema keeps types stable across files and inputs.
    """
    path = table_path(tables_dir, name)
    declared = DECLARED.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if strict:
        stored = spark.read.parquet(path).schema
        if _shape(stored) != _shape(declared):
            raise SchemaMismatch(
                f"{name}: stored schema {_shape(stored)} differs from declared {_shape(declared)}")
    return spark.read.schema(declared).parquet(path)


def read_connections(spark: SparkSession, tables_dir: str, name: str = "connections",
                     strict: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, name, strict=strict)
