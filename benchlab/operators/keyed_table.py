"""A stored table with one current row per key, merged batch by batch."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlab.session import glob_paths

BUCKET = "__bucket"
# A bucket's lists of known deliveries are joined into one when there are more than this.
MOST_LISTS = 16


class KeyedTable:
    """The latest delivery of each key, and how many different deliveries it had.

    Keys are dealt to a fixed number of buckets. A merge reads and rewrites only the
    buckets for which its batch has something new; all others keep their files. It
    then writes a list of where each bucket now lies. The merge counts once that list
    is complete, so one that breaks off leaves the table as it was and can be repeated.

    A delivery is known by its key and ``order`` column; deliveries that are equal in
    both are copies. Batch boundaries, their sequence and replays therefore do not
    change the table. One writer at a time. ``buckets`` holds for a new table; an
    existing one keeps its own number.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: str, values: Sequence[str], buckets: int = 16):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.order, self.values, self.buckets = list(keys), order, list(values), buckets
        self._empty: DataFrame | None = None

    def _state(self) -> tuple[int, dict[int, dict]]:
        """The last complete merge's number, and its row per bucket: current, deliveries, buckets."""
        done = sorted(glob_paths(self.spark, f"{self.path}/version-*/buckets/_SUCCESS"))
        if not done:
            return -1, {}
        found = self.spark.read.parquet(done[-1].rsplit("/", 1)[0]).collect()
        return int(done[-1].rsplit("/version-", 1)[1][:9]), {r["bucket"]: r.asDict() for r in found}

    def _write(self, rows: DataFrame, path: str) -> dict[int, str]:
        """Write rows by bucket, large buckets from several tasks; returns each bucket's folder."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
        return {int(p.rsplit("=", 1)[1]): p for p in glob_paths(self.spark, f"{path}/{BUCKET}=*")}

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch that has the key, order and value columns."""
        identity = [*self.keys, self.order]
        self._empty = batch.select(*identity, *self.values, F.lit(0).cast("bigint").alias("versions")).limit(0)
        number, state = self._state()
        if state:
            self.buckets = next(iter(state.values()))["buckets"]
        new = f"{self.path}/version-{number + 1:09d}-{uuid.uuid4().hex[:8]}"
        rows = batch.select(*identity, *self.values).dropDuplicates(identity)
        if state:
            bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
            touched = [r[0] for r in batch.select(bucket).distinct().collect()]
            lists = [p for b in touched if b in state for p in state[b]["deliveries"]]
            if lists:
                rows = rows.join(self.spark.read.parquet(*lists).select(*identity), identity, "left_anti")
        added = self._write(rows, f"{new}/deliveries")
        if not added and state:
            return  # nothing that the table doesn't know
        payload = F.struct(self.order, *self.values)
        merged = self.spark.read.schema(rows.schema).parquet(f"{new}/deliveries").select(
            *self.keys, payload.alias("latest"), F.lit(1).cast("bigint").alias("versions"))
        before = [state[b]["current"] for b in added if b in state]
        if before:
            merged = merged.unionByName(self.spark.read.parquet(*before).select(*self.keys, payload.alias("latest"), "versions"))
        current = self._write(
            merged.groupBy(*self.keys)
            .agg(F.max_by("latest", f"latest.{self.order}").alias("latest"), F.sum("versions").alias("versions"))
            .select(*self.keys, "latest.*", "versions"), f"{new}/current")
        known = {b: [*(state[b]["deliveries"] if b in state else []), p] for b, p in added.items()}
        long = {b: lists for b, lists in known.items() if len(lists) > MOST_LISTS}
        if long:
            joined = self.spark.read.parquet(*[p for lists in long.values() for p in lists]).select(*identity)
            known |= {b: [p] for b, p in self._write(joined, f"{new}/known").items()}
        state |= {b: {"bucket": b, "current": current[b], "deliveries": known[b], "buckets": self.buckets} for b in added}
        columns = ["bucket", "current", "deliveries", "buckets"]
        self.spark.createDataFrame([tuple(r[c] for c in columns) for r in state.values()],
                                   "bucket int, current string, deliveries array<string>, buckets int").coalesce(1).write.parquet(f"{new}/buckets")

    def read(self) -> DataFrame:
        """(keys, order, values, versions) as of the last complete merge."""
        _, state = self._state()
        if not state:
            if self._empty is None:
                raise ValueError(f"{self.path} holds no table yet")
            return self._empty
        return self.spark.read.parquet(*[r["current"] for r in state.values()])
