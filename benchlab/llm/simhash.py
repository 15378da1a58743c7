"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked
documents form groups. Links are found exactly, without comparing all pairs:

1. Equal fingerprints collapse into one.
2. Fingerprints are sharded by Hamming balls: the bits are cut into more bands
   than may differ, so two linked fingerprints agree on some bands and meet in
   the shard of those bands' bits.
3. Each shard builds a vantage-point tree. It splits its members at the median
   distance from a vantage point; by the triangle inequality, only members
   near the boundary can be linked across it.
4. A shard returns a spanning forest of its links rather than all of them,
   and the forests are joined into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from benchlab.llm.common import group_bounds, per_batch, saved, utf8
from benchlab.llm.components import connected_components

BITS = 64
# Fingerprints per task of a shard; larger shards are compared block against block.
SHARD_ROWS = 4096
LEAF = 128
# Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text: ASCII letters in lower case, white-space separated
    words, XXH64 of each run of ``shingle_words`` words. A bit is set if it is
    set in over half the hashes. A shorter text is one shingle; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, len(words) - width + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at:at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) with the fingerprint as a signed long; null texts count as empty."""
    def hashed(batch: pa.RecordBatch) -> dict:
        values = [fingerprint(text, shingle_words) for text in utf8(batch.column(1))]
        return {"doc_id": batch.column(0), "fp": pa.array(np.array(values, np.uint64).view(np.int64))}
    return per_batch(docs.select("doc_id", "text"), hashed, "doc_id bigint, fp bigint")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


class _Forest:
    """A spanning forest over the members of one shard."""

    def __init__(self, size: int):
        self.parent = list(range(size))
        self.edges: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def link(self, a: int, b: int) -> None:
        x, y = self.root(a), self.root(b)
        if x != y:
            self.parent[max(x, y)] = min(x, y)
            self.edges.append((a, b))

    def link_all(self, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> None:
        """Join what the matrix ``linked`` (left x right) connects, with as few unions as rows and columns."""
        rows = np.flatnonzero(linked.any(axis=1))
        if not len(rows):
            return
        first = linked[rows].argmax(axis=1)
        for a, b in zip(left[rows].tolist(), right[first].tolist()):
            self.link(a, b)
        # Rows that share a column besides their first one must meet as well.
        rest = linked[rows]
        rest[np.arange(len(rows)), first] = False
        a, b = np.nonzero(rest)
        if len(a):
            roots = np.fromiter((self.root(x) for x in left[rows].tolist()), np.int64, len(rows))
            others = np.fromiter((self.root(x) for x in right.tolist()), np.int64, len(right))
            for x, y in set(zip(roots[a].tolist(), others[b].tolist())):
                if x != y:
                    self.link(x, y)


def _across(fps: np.ndarray, left: np.ndarray, right: np.ndarray, most: int, forest: _Forest) -> None:
    """Link members of two sets, splitting both at the median distance from a vantage point."""
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        if not len(left) or not len(right):
            continue
        if min(len(left), len(right)) <= LEAF:
            for at in range(0, max(len(left), len(right)), 8 * LEAF):
                a, b = (left[at:at + 8 * LEAF], right) if len(left) > len(right) else (left, right[at:at + 8 * LEAF])
                forest.link_all(a, b, _distance(fps[a][:, None], fps[b][None, :]) <= most)
            continue
        vantage = fps[left[len(left) // 2]]
        near, far = _distance(fps[left], vantage).astype(np.int64), _distance(fps[right], vantage).astype(np.int64)
        middle = int(np.median(near))
        parts = [(left[near <= middle], right[far <= middle + most]), (left[near > middle], right[far > middle - most])]
        if any(len(a) == len(left) and len(b) == len(right) for a, b in parts):
            # All lie in one narrow ring, where distances can't tell them apart.
            half = len(left) // 2
            parts = [(left[:half], right), (left[half:], right)]
        stack += parts


def tree_links(fps: np.ndarray, most: int, forest: _Forest, members: np.ndarray | None = None) -> None:
    """Link all fingerprints at up to ``most`` differing bits with a vantage-point tree."""
    stack = [np.arange(len(fps)) if members is None else members]
    while stack:
        members = stack.pop()
        if len(members) <= 2 * LEAF:
            values = fps[members]
            linked = np.triu(_distance(values[:, None], values[None, :]) <= most, 1)
            forest.link_all(members, members, linked)
            continue
        away = _distance(fps[members], fps[members[0]]).astype(np.int64)
        middle = int(np.median(away))
        inner = away <= middle
        if inner.all():
            inner = away < middle
            middle -= 1
        if not inner.any() or inner.all():
            half = len(members) // 2
            stack += [members[:half], members[half:]]
            _across(fps, members[:half], members[half:], most, forest)
            continue
        stack += [members[inner], members[~inner]]
        # |d(x, v) - d(y, v)| <= d(x, y): pairs across the boundary lie within ``most`` of it.
        _across(fps, members[inner & (away > middle - most)], members[~inner & (away <= middle + most)], most, forest)


def shard_masks(most: int, rows: int) -> list[int]:
    """The bits that name a fingerprint's shards in a table of ``rows`` fingerprints.

    Two fingerprints at up to ``most`` differing bits agree on at least n of any
    ``most`` + n bands, and so on all bits of one of the masks. Greater n make more and
    longer masks, which keep the shards small while the table grows.
    """
    agreeing = 1
    while rows >> (BITS * agreeing // (most + agreeing)) > SHARD_ROWS:
        agreeing += 1
    cuts = [BITS * i // (most + agreeing) for i in range(most + agreeing + 1)]
    return [sum((1 << b) - (1 << a) for a, b in bands) for bands in combinations(zip(cuts, cuts[1:]), agreeing)]


def fingerprint_links(spark: SparkSession, fps: DataFrame, most: int, rows: int) -> DataFrame:
    """Spanning edges (a, b) between distinct fingerprints ``fp`` at up to ``most`` differing
    bits. ``rows`` is about how many there are; it decides only how finely they are sharded."""
    masks = np.array(shard_masks(most, rows), np.uint64).view(np.int64).tolist()
    shards = fps.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(mask).cast("bigint")) for mask in masks])).alias("band", "value"))
    sizes = shards.groupBy("band", "value").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("blocks"))
    # A shard of several blocks is dealt out as pairs of blocks, so that no task holds all of it.
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    placed = (shards.join(sizes, ["band", "value"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("band", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp"))
    key = ["band", "value", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done(table: pa.Table) -> pa.RecordBatch:
            columns = [table.column(k).to_numpy() for k in key]
            values = table.column("fp").to_numpy().view(np.uint64)
            bounds = group_bounds(*columns)
            pairs: list[np.ndarray] = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a > 1:
                    forest = _Forest(b - a)
                    tree_links(values[a:b], most, forest)
                    if forest.edges:
                        pairs.append(values[a:b][np.array(forest.edges)])
            found = np.concatenate(pairs).view(np.int64) if pairs else np.zeros((0, 2), np.int64)
            return pa.RecordBatch.from_pydict({"a": found[:, 0], "b": found[:, 1]})

        for batch in batches:
            # The last group may go on in the next batch.
            columns = [batch.column(i).to_numpy() for i in range(4)]
            cut = int(group_bounds(*columns)[-2]) if batch.num_rows else 0
            if held and batch.num_rows:
                before = [held[-1].column(i)[-1].as_py() for i in range(4)]
                if cut or before != [c[0] for c in columns]:
                    yield done(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                    held = []
                held.append(batch.slice(cut))
            elif batch.num_rows:
                if cut:
                    yield done(pa.Table.from_batches([batch.slice(0, cut)]))
                held = [batch.slice(cut)]
        if held:
            yield done(pa.Table.from_batches(held))

    return placed.repartition(*key).sortWithinPartitions(*key).mapInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, most: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked at up to ``most`` differing bits.

    Returns (doc_id, fp, component_id) for every document; component_id is the
    smallest doc_id of the group. Null and empty texts share the fingerprint 0
    and are linked like any other. Repeated rows stay repeated; rows without a
    doc_id are grouped but never name a group. Only doc_id and text are read, so
    further columns are ignored; an empty table gives an empty result.
    """
    marked = saved(spark, fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    components = connected_components(spark, fingerprint_links(spark, distinct.select("fp"), most, marked.count()))
    groups = distinct.join(components, distinct.fp == components.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    named = groups.join(groups.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return marked.join(named.select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
