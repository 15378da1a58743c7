"""Remove long byte strings that occur more than once in a corpus.

Two equal strings of ``length`` bytes contain the same anchor: the position
whose next ``GRAM`` bytes hash lowest. Documents are therefore cut into short
overlapping pieces, one per anchor, each holding exactly the strings that the
anchor stands for. Equal strings can only lie in pieces with the same anchor
hash, and at the same distance from the anchor. That aligns all pieces that
have to be compared as columns, and the collection's Burrows-Wheeler order is
built column by column: from the last column to the first, each round inserts
one symbol per piece, re-sorts the pieces by it (keeping the previous order
among equals) and updates the common prefix lengths between neighbours. Where a
neighbour shares ``length`` bytes from a column on, the string starting there
is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from benchlab.llm.common import group_bounds, per_batch, saved, utf8

GRAM = 32
# Bytes of a text that are searched for anchors at once.
BLOCK = 1 << 18
# Pieces with one anchor hash that are sorted together; larger groups are dealt
# out in parts, which are then reconciled.
GROUP_ROWS = 1000
# Columns that share one core string when parts are reconciled.
CORE_COLUMNS = 16

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_FACTORS = [np.uint64(x | 1) for x in _RANDOM.integers(0, 2**63, 5).tolist()]
_POSITION = np.uint64(BLOCK * 4 - 1)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of a text: first byte, end, anchor position and anchor hash.

    Every string of ``length`` bytes lies in exactly one piece, and its anchor
    depends on its own bytes only.
    """
    parts = []
    for at in range(0, max(0, len(text) - length + 1), BLOCK):
        block = text[at:at + BLOCK + length - 1]
        hashes = _BYTE[np.frombuffer(block, np.uint8)]
        step = 1
        for factor in _FACTORS:
            hashes = hashes[:-step] * factor + hashes[step:]
            hashes ^= hashes >> np.uint64(29)
            step *= 2
        lowest = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        window, step = length - GRAM + 1, 1
        while step * 2 <= window:
            lowest = np.minimum(lowest[:-step], lowest[step:])
            step *= 2
        if window > step:
            lowest = np.minimum(lowest[:step - window], lowest[window - step:])
        place = (lowest & _POSITION).astype(np.int64)
        bounds = group_bounds(place)
        first = bounds[:-1]
        parts.append((first + at, bounds[1:] + length - 1 + at, place[first] + at, hashes[place[first]].view(np.int64)))
    if not parts:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*parts))


def pieces(docs: DataFrame, length: int) -> DataFrame:
    """One row per piece: (doc_id, at, size, lead, anchor, content); ``lead`` is
    the anchor's distance from the piece's start, ``content`` hashes its bytes."""
    def cut(batch: pa.RecordBatch) -> dict:
        found = [(text, *anchors(text, length)) for text in utf8(batch.column(1))]
        counts = np.array([len(x[1]) for x in found])
        digest = xxhash.xxh64_intdigest
        content = np.fromiter((digest(text[a:b]) for text, at, end, _, _ in found
                               for a, b in zip(at.tolist(), end.tolist())), np.uint64, int(counts.sum()))
        at, end, place, anchor = (np.concatenate([x[i] for x in found]) for i in range(1, 5))
        return {"doc_id": batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), counts))), "at": at,
                "size": (end - at).astype(np.int32), "lead": (place - at).astype(np.int32), "anchor": anchor,
                "content": content.view(np.int64)}
    return per_batch(docs.select("doc_id", "text"), cut,
                     "doc_id bigint, at bigint, size int, lead int, anchor bigint, content bigint")


def repeated_starts(group: np.ndarray, lead: np.ndarray, texts: list[bytes], length: int) -> np.ndarray:
    """Which strings of ``length`` bytes occur in another piece of the same group.

    Returns a matrix (piece, column) of booleans; column c stands for the string
    that starts c bytes after the leftmost start of any piece, with all pieces
    aligned at their anchors. ``group`` numbers each piece's group from 0.
    """
    count, before = len(texts), int(lead.max())
    sizes = np.fromiter(map(len, texts), np.int64, count)
    shift = before - lead
    width = int((shift + sizes).max())
    # Symbol 0 stands for "outside the piece".
    table = np.zeros((width, count), np.int32)
    flat = np.frombuffer(b"".join(texts), np.uint8)
    row = np.repeat(np.arange(count), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(shift, sizes)
    table[column, row] = flat.astype(np.int32) + 1
    repeated = np.zeros((count, before + 1), bool)
    order = np.argsort(group, kind="stable")
    shared = np.zeros(count, np.int32)  # common prefix of a piece and the one before it in the order
    for at in range(width - 1, -1, -1):
        symbols = table[at][order]
        key = group[order] * 257 + symbols
        if (key[1:] >= key[:-1]).all():
            moved = None
        else:
            moved = np.argsort(key, kind="stable")
            key = key[moved]
        joined = np.zeros(count, bool)
        joined[1:] = (key[1:] == key[:-1]) & (key[1:] % 257 > 0)
        if moved is None:
            common = shared
        else:
            common = _lowest_between(shared, moved, joined)
            order = order[moved]
        shared = np.where(joined, np.minimum(common + 1, length), 0).astype(np.int32)
        if at <= before:
            found = shared >= length
            found[:-1] |= found[1:]
            repeated[order[found], at] = True
    return repeated


def _lowest_between(shared: np.ndarray, moved: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """For joined neighbours of the new order, the least common prefix on the way between their old places."""
    out = np.zeros(len(shared), np.int32)
    at = np.flatnonzero(joined)
    left, right = moved[at - 1] + 1, moved[at]
    out[at] = shared[right]
    far = right > left
    if far.any():
        at, left, right = at[far], left[far], right[far]
        level = np.frexp(right - left + 1)[1] - 1
        least = shared
        for k in range(int(level.max()) + 1):
            if k:
                least = np.minimum(least[:-(1 << k - 1)], least[1 << k - 1:])
            now = level == k
            out[at[now]] = np.minimum(least[left[now]], least[right[now] + 1 - (1 << k)])
    return out


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, end) of the runs of true values in each row."""
    padded = np.zeros((flags.shape[0], flags.shape[1] + 2), np.int8)
    padded[:, 1:-1] = flags
    change = np.diff(padded, axis=1)
    row, first = np.nonzero(change == 1)
    return row, first, np.nonzero(change == -1)[1]


def _sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that hold whole groups of sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            held.append(batch.slice(at, rows))
            if sum(x.num_rows for x in held) >= rows:
                table = pa.Table.from_batches(held)
                cut = int(group_bounds(*[table.column(k).to_numpy() for k in keys])[-2])
                if cut:
                    yield table.slice(0, cut)
                    held = table.slice(cut).to_batches()
    if held and sum(x.num_rows for x in held):
        yield pa.Table.from_batches(held)


def _compare(strings: DataFrame, length: int) -> DataFrame:
    """Sort the pieces of each (anchor, part) and report what is repeated.

    ``strings`` has (anchor, part, parts, doc_id, at, lead, bytes). Rows with a
    null ``core`` are repeated stretches (doc_id, at, size). In a group of
    several parts, a piece also hands on the strings that no earlier piece of
    its part holds: one row for each core that up to CORE_COLUMNS of them share.
    """
    keys = ["anchor", "part"]

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _sorted_groups(batches, keys, 8 * GROUP_ROWS):
            anchor = table.column("anchor").to_numpy()
            bounds = group_bounds(anchor, table.column("part").to_numpy())
            group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            lead = table.column("lead").to_numpy().astype(np.int64)
            at, texts = table.column("at").to_numpy(), table.column("bytes").to_pylist()
            repeated = repeated_starts(group, lead, texts, length)
            shift = int(lead.max()) - lead
            row, first, end = _runs(repeated)
            none = pa.nulls(len(row), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": table.column("doc_id").combine_chunks().take(pa.array(row)), "at": at[row] + first - shift[row],
                "size": (end - first + length - 1).astype(np.int32), "core": none, "strings": pa.nulls(len(row), pa.list_(pa.int64()))})
            split = np.flatnonzero(table.column("parts").to_numpy() > 1)
            if len(split):
                yield _handed_on(table, split, repeated, anchor, lead, at, texts, length)

    return (strings.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(sort, "doc_id bigint, at bigint, size int, core bigint, strings array<bigint>"))


def _handed_on(table: pa.Table, rows: np.ndarray, repeated: np.ndarray, anchor: np.ndarray, lead: np.ndarray,
               at: np.ndarray, texts: list[bytes], length: int) -> pa.RecordBatch:
    digest, seen = xxhash.xxh64_intdigest, set()
    out: dict[str, list] = {"row": [], "at": [], "core": [], "strings": []}
    part = table.column("part").to_numpy()
    widest = int(lead.max())
    for r in rows.tolist():
        text, offset = texts[r], int(lead[r])
        starts = len(text) - length + 1
        # Blocks of columns start at the same distances from the anchor in every piece.
        for first in range(-(-offset % CORE_COLUMNS), starts, CORE_COLUMNS):
            a, b = max(0, first), min(starts, first + CORE_COLUMNS)
            own = []
            for s in range(a, b):
                value = digest(text[s:s + length], (offset - s) & 0xffff)
                if repeated[r, s + widest - offset]:
                    if (anchor[r], part[r], value) in seen:
                        own.append(None)
                        continue
                    seen.add((anchor[r], part[r], value))
                own.append(np.uint64(value).view(np.int64).item())
            if any(x is not None for x in own):
                core = text[first + CORE_COLUMNS - 1:first + length]
                out["row"].append(r)
                out["at"].append(int(at[r]) + a)
                out["core"].append(np.uint64(digest(core, offset - first)).view(np.int64).item())
                out["strings"].append(own)
    return pa.RecordBatch.from_pydict({
        "doc_id": table.column("doc_id").combine_chunks().take(pa.array(out["row"], pa.int64())),
        "at": pa.array(out["at"], pa.int64()), "size": pa.nulls(len(out["row"]), pa.int32()),
        "core": pa.array(out["core"], pa.int64()), "strings": pa.array(out["strings"], pa.list_(pa.int64()))})


def _between_parts(spark: SparkSession, handed: DataFrame, length: int) -> DataFrame:
    """Strings handed on by more than one part of a group: (doc_id, at, size).

    A part hands on each string once, so a string has as many rows as parts.
    """
    # Written before it is joined back, so that the join can split hot cores.
    cores = saved(spark, handed.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "shared-cores")
    each = (handed.join(cores, "core").select("core", "doc_id", "at", F.posexplode("strings").alias("column", "string"))
            .where("string is not null"))
    return (each.groupBy("core", "string").agg(F.collect_list(F.struct("doc_id", F.expr("at + column").alias("at"))).alias("found"))
            .where("size(found) > 1").select(F.explode("found").alias("found"))
            .select("found.doc_id", "found.at", F.lit(length).alias("size")))


def repeated_stretches(spark: SparkSession, docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, at, size) of stretches whose every string of ``length`` bytes
    occurs more than once in the corpus. Stretches of a document may overlap."""
    found = saved(spark, pieces(docs, length), "pieces")
    # Counts are written before they are joined back, so that the join can split hot anchors.
    often = saved(spark, found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    found = saved(spark, found.join(often, "anchor"), "pieces-shared-anchor")
    # Equal pieces enter the comparison once, with their number.
    kinds = saved(spark, found.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("doc_id", "at", "size", "lead")]), "piece-kinds")
    copied = found.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select("doc_id", "at", "size")
    parts = F.ceil(F.col("kinds") / GROUP_ROWS).cast("int")
    groups = saved(spark, kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
                   .select("anchor", parts.alias("parts")), "anchor-groups")
    wanted = kinds.join(groups, "anchor").withColumn("part", F.pmod("content", F.col("parts")).cast("int"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    strings = texts.join(wanted, "doc_id").select(
        "anchor", "part", "parts", "doc_id", "at", "lead",
        F.substring("text", F.expr("cast(at + 1 as int)"), F.col("size")).alias("bytes"))
    compared = saved(spark, _compare(strings, length), "compared-pieces")
    inside = compared.where("core is null").select("doc_id", "at", "size")
    return copied.union(inside).union(_between_parts(spark, compared.where("core is not null"), length))


def _keep(text: bytes, at: np.ndarray, size: np.ndarray) -> tuple[list[bytes], int, int]:
    """What lies between the stretches, with the number of removed bytes and runs."""
    order = np.argsort(at, kind="stable")
    start, end = at[order], np.maximum.accumulate((at + size)[order])
    new = np.concatenate([[True], start[1:] > end[:-1]])
    start, end = start[new], end[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(end) - 1]])]
    left = [text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)])]
    return left, int((end - start).sum()), len(start)


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 200, carry: Sequence[str] = (),
                   as_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that occurs more than once.

    Texts are compared as UTF-8, within and across documents; overlapping
    occurrences count, and all occurrences go. Returns one row per document:
    (doc_id, kept binary, n_bytes, n_removed, n_spans) and the columns named in
    ``carry``, where n_spans counts the maximal removed runs. With ``as_text``,
    ``kept`` is a string, without characters of which only some bytes are left. Null texts count as
    empty. A repeated row is one more occurrence of its whole text. Rows without
    a doc_id are neither searched nor changed. Other columns are ignored, and an
    empty table gives an empty result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    spans = repeated_stretches(spark, docs.where("doc_id is not null"), length).groupBy("doc_id").agg(
        F.collect_list("at").alias("at"), F.collect_list("size").alias("size"))
    joined = (docs.select("doc_id", F.col("text").cast("binary").alias("text"), *[F.col(c).alias(f"_{c}") for c in carry])
              .join(spans, "doc_id", "left"))
    carried = [docs.schema[c] for c in carry]

    def cut(batch: pa.RecordBatch) -> dict:
        out = []
        at, size = batch.column(2), batch.column(3)
        for i, text in enumerate(utf8(batch.column(1))):
            if at[i].is_valid:
                left, *counts = _keep(text, at[i].values.to_numpy(), size[i].values.to_numpy().astype(np.int64))
            else:
                left, counts = [text], (0, 0)
            out.append(("".join(x.decode("utf-8", "ignore") for x in left) if as_text else b"".join(left), *counts, len(text)))
        kept, removed, runs, total = zip(*out)
        return {"doc_id": batch.column(0), "kept": pa.array(kept, pa.string() if as_text else pa.binary()), "n_bytes": pa.array(total, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()),
                **{c: batch.column(4 + i) for i, c in enumerate(carry)}}

    return per_batch(joined.select("doc_id", "text", "at", "size", *[f"_{c}" for c in carry]), cut,
                     f"doc_id bigint, kept {'string' if as_text else 'binary'}, n_bytes bigint, n_removed bigint, n_spans bigint"
                     + "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in carried))
