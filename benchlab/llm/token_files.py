"""Token ids in compact binary files, in document order.

A file holds the documents of one partition. Each id takes the fewest bits that
fit the vocabulary, in blocks that start at whole bytes; numbers are
little-endian:

    header   magic "TOKS", version, bits per id, ids per block, documents, ids, blocks
    index    doc_id and number of ids of each document; byte offset of each block
    blocks   packed ids, lowest bits first

Eight ids always fill a whole number of bytes, so packing and unpacking are a few
shifts over whole arrays, and any document can be read by way of its blocks alone.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from benchlab.llm.common import saved
from benchlab.llm.tokens import word_memory
from benchlab.session import scratch_path

MAGIC = b"TOKS"
HEADER = struct.Struct("<4sHHQQQQ")
BLOCK_IDS = 1 << 16
# Documents read back at once.
READ_DOCS = 1000


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits``-wide fields; the last group of eight is filled with zeros."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        at = lane * bits
        value = lanes[:, lane] << np.uint64(at % 8)
        for byte in range(at // 8, (at + bits - 1) // 8 + 1):
            out[:, byte] |= (value & np.uint64(255)).astype(np.uint8)
            value >>= np.uint64(8)
    return out.tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data, as unsigned 32-bit integers."""
    octets = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.zeros((len(octets), 8), "<u4")
    for lane in range(8):
        at = lane * bits
        value = np.zeros(len(octets), np.uint64)
        for k, byte in enumerate(range(at // 8, (at + bits - 1) // 8 + 1)):
            value |= octets[:, byte].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] = value >> np.uint64(at % 8) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count]


def write_file(path: str, doc_ids: list[int], lengths: list[int], blocks: list[bytes], bits: int, block_ids: int) -> None:
    """Write under a name of its own, then rename: a file is whole or absent, even
    if a task is lost or runs twice."""
    store, name = fs.FileSystem.from_uri(path)
    offsets = np.cumsum([0, *map(len, blocks)])[:-1].astype("<u8")
    trial = f"{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(trial) as out:
        out.write(HEADER.pack(MAGIC, 1, bits, block_ids, len(doc_ids), sum(lengths), len(blocks)))
        for column in (np.array(doc_ids, "<i8"), np.array(lengths, "<u8"), offsets):
            out.write(column.tobytes())
        for block in blocks:
            out.write(block)
    store.move(trial, name)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        magic, version, self.bits, self.block_ids, docs, self.n_ids, blocks = HEADER.unpack(self.file.read(HEADER.size))
        if magic != MAGIC or version != 1:
            raise ValueError(f"not a token file: {path}")
        index = np.frombuffer(self.file.read(8 * (2 * docs + blocks)), "<i8")
        self.doc_ids, self.lengths, self.blocks = index[:docs], index[docs:2 * docs], index[2 * docs:]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.base = HEADER.size + index.nbytes

    def read(self, start: int, count: int) -> np.ndarray:
        """Ids ``start`` to ``start + count`` of the file."""
        if not count:
            return np.zeros(0, "<u4")
        first, last = start // self.block_ids, (start + count - 1) // self.block_ids
        end = self.blocks[last + 1] if last + 1 < len(self.blocks) else None
        self.file.seek(self.base + int(self.blocks[first]))
        data = self.file.read(None if end is None else int(end - self.blocks[first]))
        skip = start - first * self.block_ids
        return unpack_ids(data, self.bits, skip + count)[skip:]

    def document(self, i: int) -> np.ndarray:
        return self.read(int(self.starts[i]), int(self.lengths[i]))


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode all documents, each followed by ``end_id``, into files in ascending doc_id order.

    Returns the list of files: (part, n_docs, n_ids), in order of ``part``. Null
    texts count as empty; rows with a null doc_id are left out; repeated rows are
    written as often as they occur. ``folder`` must be on storage that all
    executors share.
    """
    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.where("doc_id is not null").select("doc_id", "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        memory, end = word_memory(tokenizer), np.array([end_id], "<u4").tobytes()
        bits = bits_for(max(memory.vocabulary, end_id + 1))
        doc_ids, lengths, blocks, rest = [], [], [], np.zeros(0, "<u4")
        for batch in batches:
            ids = [x + end for x in memory.encode(batch.column(1).to_pylist())]
            doc_ids += batch.column(0).to_pylist()
            lengths += [len(x) // 4 for x in ids]
            rest = np.concatenate([rest, np.frombuffer(b"".join(ids), "<u4")])
            whole = len(rest) // BLOCK_IDS * BLOCK_IDS
            blocks += [pack_ids(rest[a:a + BLOCK_IDS], bits) for a in range(0, whole, BLOCK_IDS)]
            rest = rest[whole:]
        if doc_ids:
            part = TaskContext.get().partitionId()
            write_file(file_name(folder, part), doc_ids, lengths,
                       blocks + [pack_ids(rest, bits)] * (len(rest) > 0), bits, BLOCK_IDS)
            yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [len(doc_ids)], "n_ids": [sum(lengths)]})

    return saved(spark, ordered.mapInArrow(write, "part bigint, n_docs bigint, n_ids bigint"), "token-file-list")


def file_name(folder: str, part: int) -> str:
    return f"{folder}/part-{part:06d}.tokens"


def read_tokens(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Read files back: (doc_id, start, n_tokens, ids), where ``start`` counts the
    ids of all documents before and ``ids`` are little-endian unsigned 32-bit integers."""
    listed = sorted((r["part"], r["n_ids"]) for r in files.collect())  # one row per file
    before = np.cumsum([0, *[n for _, n in listed]]).tolist()
    rows = [(part, start) for (part, _), start in zip(listed, before)]
    placed = spark.createDataFrame(rows, "part bigint, start bigint").repartition(max(1, len(rows)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start in zip(*[c.to_pylist() for c in batch.columns]):
                found = TokenFile(file_name(folder, part))
                for at in range(0, len(found.doc_ids), READ_DOCS):
                    lengths = found.lengths[at:at + READ_DOCS]
                    data = found.read(int(found.starts[at]), int(lengths.sum())).tobytes()
                    ends = np.concatenate([[0], np.cumsum(lengths)]) * 4
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": found.doc_ids[at:at + READ_DOCS], "start": found.starts[at:at + READ_DOCS] + start,
                        "n_tokens": lengths, "ids": pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    return placed.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_folder(spark: SparkSession) -> str:
    """A new folder for token files under the shared checkpoint folder."""
    return scratch_path(spark, "token-files")
