"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has one encoding, and that encoding has one last
token. A token can come last if the prefix before it ends in a token that it may
follow, that is, if byte-pair encoding of the two together gives just these two.
An encoder therefore stores one token per prefix. Appending bytes leaves the
stored tokens as they are, and after an edit only the bytes behind it are redone.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as fs
import regex
from pyspark.sql import DataFrame

from benchlab.llm.common import per_batch

# The published split pattern of the 50k byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Split pieces remembered by a worker before it starts afresh.
MEMORY_PIECES = 700_000


class Vocabulary:
    """Tokens by rank, and which token may follow which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._follows: dict[tuple[int, int], bool] = {}

    def halves(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for tokens that no merge makes."""
        if rank not in self._halves:
            token, found = self.tokens[rank], None
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None and max(left, right) < rank and self._stay_apart(left, right, rank):
                    found = left, right
                    break
            self._halves[rank] = found
        return self._halves[rank]

    def _stay_apart(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge of rank below ``limit`` ever joins the two tokens' bytes.

        Undoes the merges inside both tokens, latest first. Whenever the two
        tokens that touch could merge before the later of them was made, byte-pair
        encoding would have merged them.
        """
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < limit and self.halves(joined) == (left, right):
                return False
            # Of equal ranks, the merge further left comes first, so the right one is undone first.
            a, b = self.halves(left), self.halves(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and left > right):
                limit, left = min(limit, left), a[1]
            else:
                limit, right = min(limit, right + 1), b[0]

    def may_follow(self, left: int, right: int) -> bool:
        key = left, right
        known = self._follows.get(key)
        if known is None:
            known = self._follows[key] = self._stay_apart(left, right, 1 << 62)
        return known


class PrefixEncoder:
    """The encoding of a growing byte string, one stored token per prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = bytearray()
        self.last: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Encode further bytes; nothing stored so far changes."""
        ranks, follows, last = self.vocabulary.ranks, self.vocabulary.may_follow, self.last
        start = len(self.data)
        self.data += more
        data = bytes(self.data[max(0, start - self.vocabulary.longest):])
        shift = len(self.data) - len(data)
        for end in range(start + 1, len(self.data) + 1):
            for begin in range(max(0, end - self.vocabulary.longest), end):
                token = ranks.get(data[begin - shift:end - shift])
                if token is not None and (not begin or last[begin - 1] >= 0 and follows(last[begin - 1], token)):
                    last.append(token)
                    break
            else:
                last.append(-1)  # no encoding: a byte that the vocabulary lacks

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Exchange bytes ``start`` to ``end``; prefixes up to ``start`` keep their tokens."""
        rest = new + bytes(self.data[end:])
        del self.data[start:], self.last[start:]
        self.append(rest)

    def ids(self) -> list[int]:
        """The tokens of the whole string, read off from its end."""
        out, end = [], len(self.data)
        while end:
            token = self.last[end - 1]
            if token < 0:
                raise ValueError("the vocabulary lacks a byte of the text")
            out.append(token)
            end -= len(self.vocabulary.tokens[token])
        return out[::-1]


class TextEncoder:
    """Encodes texts piece by piece and remembers pieces."""

    def __init__(self, ranks_path: str, split: str = SPLIT):
        store, name = fs.FileSystem.from_uri(ranks_path)
        with store.open_input_stream(name) as f:
            pairs = (line.split() for line in f.read().splitlines() if line)
            self.vocabulary = Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})
        self.split = regex.compile(split)
        self.known: dict[str, bytes] = {}

    def _learn(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixEncoder(self.vocabulary, data).ids()
        if len(self.known) > MEMORY_PIECES:
            self.known.clear()
        found = self.known[piece] = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        known, learn = self.known.get, self._learn
        return b"".join([known(p) or learn(p) for p in self.split.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def text_encoder(ranks_path: str) -> TextEncoder:
    """One encoder per ranks file in each Python worker."""
    return TextEncoder(ranks_path)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, decoded) per document: the ids as little-endian unsigned
    32-bit integers, and the bytes that they decode to.

    Strings of special tokens are ordinary text. Null texts count as empty and
    have no ids; other columns are ignored.
    """
    def run(batch: pa.RecordBatch) -> dict:
        encoder = text_encoder(ranks_path)
        ids = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary()),
                "decoded": pa.array([encoder.decode(x) for x in ids], pa.binary())}
    return per_batch(docs.select("doc_id", "text"), run, "doc_id bigint, ids binary, decoded binary")
