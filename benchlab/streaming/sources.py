"""Streaming sources over table files and the end-of-input marker."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlab.sources.tables import DECLARED, table_path

# Event time far beyond any real record, used to close every window of a finite stream.
END_OF_INPUT_TS = dt.datetime(2999, 1, 1)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on the executors' disks,
    instead of in memory. A restarted stream keeps the store it began with."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def table_glob(tables_dir: str, name: str) -> str:
    """A file-stream path for one table file: stream sources need a directory or glob."""
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DECLARED[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def with_end_marker(spark: SparkSession, stream: DataFrame, schema: T.StructType, marker_dir: str) -> DataFrame:
    """Union a stream with a marker stream read from ``marker_dir``.

    Rows of the marker stream carry ``__end = true``; the main rows false.
    Writing one marker row (see ``write_end_marker``) after the last input
    advances the watermark past every open window, so a finite stream emits
    all of its windows; callers drop marker rows after the watermark.
    """
    marker = spark.readStream.schema(schema).parquet(marker_dir).withColumn("__end", F.lit(True))
    return stream.withColumn("__end", F.lit(False)).unionByName(marker)


def write_end_marker(spark: SparkSession, schema: T.StructType, marker_dir: str, ts_col: str = "ts") -> None:
    row = {f.name: None for f in schema.fields}
    row[ts_col] = END_OF_INPUT_TS
    for f in schema.fields:
        if f.name in ("received_at",) and isinstance(f.dataType, T.TimestampType):
            row[f.name] = END_OF_INPUT_TS
    spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema).write.mode("append").parquet(
        marker_dir)
