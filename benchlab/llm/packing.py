"""Pack documents into sequences of fixed length, similar documents side by side.

A document's token counts are projected to a few dimensions by hashing, and the
position of that point on a Hilbert curve is its sort key: documents that
are near on the curve have similar tokens. Documents are range-sorted by the key
and laid end to end along the curve; every ``length`` tokens start a new
sequence, so only the very last sequence needs padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from benchlab.llm.common import per_batch, running_offsets, saved
from benchlab.llm.tokens import word_memory

DIMENSIONS = 4
LEVEL_BITS = 15
# Documents whose ids a task holds at once.
TASK_DOCS = 1000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def hilbert_key(points: np.ndarray, bits: int = LEVEL_BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer points (n, dimensions) below 2**bits.

    Works from the highest bit down. At each level, a dimension's bit tells
    whether the lower bits of the first dimension are mirrored (bit set) or
    swapped with those of this dimension; the Gray code of the bits left over
    is the position.
    """
    x = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(x)):
            is_set = (x[axis] >> level & 1).astype(bool)
            swap = np.where(is_set, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(is_set, below, swap)
            x[axis] ^= swap
    key, parity = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            parity ^= x[axis] >> level & 1
            key = key << 1 | parity
    return key


def curve_point(ids: np.ndarray) -> np.ndarray:
    """A document's point: each token id hashes to a sign per dimension; the mean signs are scaled to integers."""
    hashes = (ids.astype(np.uint64) + np.uint64(1)) * _FACTOR
    signs = [float((hashes >> np.uint64(63 - 7 * d) & np.uint64(1)).mean()) for d in range(DIMENSIONS)]
    top = (1 << LEVEL_BITS) - 1
    # Means lie close to one half; the middle of the range gets most of the levels.
    return np.clip((np.array(signs) - 0.5) * 2 * top + top / 2, 0, top).astype(np.int64)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 1024) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``length`` tokens.

    Returns one row per piece: (doc_id, start, length, ids, doc_tokens,
    sequence_id, offset). ``ids`` are little-endian unsigned 32-bit integers;
    ``start`` counts the document's tokens before the piece and ``offset`` the
    sequence's. Sequences are full but for the last one. Null texts count as
    empty and yield their end id; repeated rows are packed as often as they
    occur; other columns are ignored and an empty table gives an empty result.
    """
    def encode(batch: pa.RecordBatch) -> dict:
        end = np.array([end_id], "<u4").tobytes()
        ids = [np.frombuffer(x + end, "<u4") for x in word_memory(tokenizer).encode(batch.column(1).to_pylist())]
        small = max(int(x.max()) for x in ids) < 1 << 16
        return {"doc_id": batch.column(0), "key": hilbert_key(np.stack([curve_point(x) for x in ids])),
                "doc_tokens": pa.array([len(x) for x in ids], pa.int64()), "wide": pa.array([not small] * len(ids)),
                "packed": pa.array([x.astype("<u2" if small else "<u4").tobytes() for x in ids], pa.binary())}

    encoded = saved(spark, per_batch(docs.select("doc_id", "text"), encode,
                                     "doc_id bigint, key bigint, doc_tokens bigint, wide boolean, packed binary", TASK_DOCS)
                    .withColumn("row", F.monotonically_increasing_id()), "encoded-documents")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = running_offsets(spark, encoded.select("row", "key", "doc_id", "doc_tokens"), ["key", "doc_id", "row"],
                             "doc_tokens", "position", parts).select("row", "position")

    def cut(batch: pa.RecordBatch) -> dict:
        position = batch.column(0).to_numpy()
        total = batch.column(2).to_numpy()
        pieces = (position + total - 1) // length - position // length + 1
        row = np.repeat(np.arange(len(total)), pieces)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sequence = position[row] // length + nth
        start = np.maximum(sequence * length, position[row]) - position[row]
        end = np.minimum((sequence + 1) * length, (position + total)[row]) - position[row]
        ids = [np.frombuffer(x, "<u4" if w else "<u2").astype("<u4").tobytes()
               for x, w in zip(batch.column(4).to_pylist(), batch.column(3).to_pylist())]
        return {"doc_id": batch.column(1).take(pa.array(row)), "start": start, "length": end - start,
                "ids": pa.array([ids[r][4 * a:4 * b] for r, a, b in zip(row.tolist(), start.tolist(), end.tolist())], pa.binary()),
                "doc_tokens": total[row], "sequence_id": sequence, "offset": position[row] + start - sequence * length}

    return per_batch(encoded.join(places, "row").select("position", "doc_id", "doc_tokens", "wide", "packed"), cut,
                     "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint", TASK_DOCS)
