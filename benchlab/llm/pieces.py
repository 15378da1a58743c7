"""SentencePiece encoding through a table of distinct marked words.

A SentencePiece model sees a text as words that each begin with white-space
markers. When no piece has a marker behind another character, no piece can reach
from one marked word into the next, so every word has the same ids wherever it
stands. Each Python worker therefore keeps a table of distinct marked words,
segments a word once, and joins the ids back to the texts by word position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import DataFrame

MARK = "▁"
# A run of markers or spaces with the characters that follow it.
MARKED_WORDS = re.compile(f"[ {MARK}]+[^ {MARK}]*")
# Characters of distinct words that a worker remembers before it starts afresh.
TABLE_CHARS = 6_000_000
# Texts are encoded in groups of about this many characters, to bound the memory of their ids.
GROUP_CHARS = 2_000_000


class PieceEncoder:
    """Encodes texts as the sentencepiece library does, without begin or end ids."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, bytes] = {}
        self.chars = 0
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        # Odd white space and characters with other forms show whether the model leaves texts as they are.
        probe = "  ａ①  ﬁ\t é "
        self.splits = (not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces)
                       and self.library.decode(self.library.encode(probe)) == probe
                       and self.library.encode("a")[:1] == self.library.encode("a b a")[-1:])

    def _segment(self, words: list[str]) -> None:
        # The library puts a marker of its own in front, which stands for the word's first one.
        for word, ids in zip(words, self.library.encode([w[1:] for w in words], num_threads=1)):
            self.ids[word] = np.array(ids or [self.library.piece_to_id(MARK)], "<i4").tobytes()
            self.chars += len(word)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if not self.splits:
            return [np.array(ids, "<i4").tobytes() for ids in self.library.encode(texts, num_threads=1)]
        words = [MARKED_WORDS.findall(" " + text) if text else [] for text in texts]
        if self.chars > TABLE_CHARS:
            self.ids.clear()
            self.chars = 0
        self._segment(list(set().union(*words).difference(self.ids)))
        return [b"".join(map(self.ids.__getitem__, found)) for found in words]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.library.decode([np.frombuffer(x, "<i4").tolist() for x in ids]) if ids else []


@lru_cache(maxsize=2)
def piece_encoder(model_path: str) -> PieceEncoder:
    """One encoder per model file in each Python worker."""
    store, name = fs.FileSystem.from_uri(model_path)
    with store.open_input_stream(name) as f:
        return PieceEncoder(f.read())


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of groups of texts that hold about GROUP_CHARS characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= GROUP_CHARS or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, decoded) per row: the ids of the whole text, and the text
    that they decode to.

    A null or empty text has no ids and decodes to the empty text. Repeated rows
    and null ids are kept as they are, an empty table gives an empty result, and
    other columns are ignored. Characters without a piece become byte pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in _groups(texts):
                ids = encoder.encode(texts[start:end])
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(start, end - start),
                    "ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4")),
                    "decoded": pa.array(encoder.decode(ids), pa.string())})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")
