"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from benchlab.session import scratch_path

# A-Z and a-z, for lower-casing ASCII letters only.
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def saved(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The written table cuts the lineage: when an executor is lost, later stages
    read the files again instead of repeating the work behind them.
    """
    path = scratch_path(spark, name)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path) if partition_by is None else spark.read.parquet(path)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as the empty text."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def per_batch(df: DataFrame, make: Callable[[pa.RecordBatch], dict], schema: str, rows: int = 1 << 30) -> DataFrame:
    """Apply ``make`` to each Arrow batch of ``df``, at most ``rows`` rows at a time; it returns columns by name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_pydict(make(batch.slice(at, rows)))
    return df.mapInArrow(run, schema)


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Start offsets of the runs of equal keys in sorted arrays, with the length appended."""
    n = len(keys[0])
    if n == 0:
        return np.zeros(1, dtype=np.int64)
    change = np.zeros(n - 1, dtype=bool)
    for key in keys:
        change |= key[1:] != key[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [n]]).astype(np.int64)


def table_partitions(df: DataFrame, rows_each: int) -> int:
    """How many partitions hold about ``rows_each`` rows of a written table."""
    return max(1, -(-df.count() // rows_each))


def running_offsets(spark: SparkSession, df: DataFrame, order: list[str], size: str, start: str,
                    partitions: int) -> DataFrame:
    """Add ``start``: the sum of ``size`` over all rows that sort before a row.

    Rows are range-partitioned and written in order. Each partition then adds
    up its own rows, and one total per partition is all that is put in
    sequence, so no task sees the whole table. ``order`` must decide the order
    of any two rows.
    """
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index(size)).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = before + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - sizes)], names=[*batch.schema.names, start])
            before = int(ends[-1]) if len(ends) else before

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    local = saved(spark, ranged.mapInArrow(add_up, f"{fields}, `{start}` bigint")
                  .withColumn("_part", F.spark_partition_id()), "running-offsets")
    totals = {r["_part"]: r["n"] for r in local.groupBy("_part").agg(F.sum(size).alias("n")).collect()}
    # One number per partition, never per row, passes through the driver.
    before, offsets = 0, []
    for part in sorted(totals):
        offsets.append((part, before))
        before += totals[part]
    shift = spark.createDataFrame(offsets, "_part int, _before bigint")
    return (local.join(F.broadcast(shift), "_part")
            .withColumn(start, F.col(start) + F.col("_before")).drop("_part", "_before"))
