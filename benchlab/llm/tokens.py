"""Encoding of whole texts with a tokenizer file, word by word with a memory.

Byte-pair encodings never merge across the tokenizer's own word boundaries, and
a corpus repeats its words. Each Python worker therefore encodes a word once,
many new words per call, and puts texts together from what it remembers.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np

# Unicode white space.
_WS = "\t-\r \x85\xa0  -     　"
# A run of common letters is a word of its own if nothing follows that could belong to it.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+(?![\\w'\x80-\U0010ffff])"
# Words with one space before them, and the white space that stays between them.
SPACED_WORDS = re.compile(f" ?{_LETTERS}| ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
WORDS = re.compile(f"{_LETTERS}|[^ \n\t\r]+")
# Words remembered by a worker. When they are too many, it forgets the later half: common words come early.
MEMORY_WORDS = 900_000
# Texts that are looked through for new words at once.
TEXTS_PER_CALL = 250
WORDS_PER_CALL = 200


class WordMemory:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        if not self._ids("\n") and self._ids("a b") == self._ids("a") + self._ids("b"):
            self.pattern, self.mark, self.glue = WORDS, "|", " | "  # white space only separates words
        elif self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel):
            self.pattern, self.mark, self.glue = SPACED_WORDS, "\n", "\n"
        else:
            self.pattern = None
            return
        self.mark_id, = self._ids(self.mark)

    @property
    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        joined, alone = [], []
        for word in words:
            # The mark must stand for word ends only.
            (alone if self.mark in word or word.isspace() else joined).append(word)
        groups = [joined[i:i + WORDS_PER_CALL] for i in range(0, len(joined), WORDS_PER_CALL)]
        texts = [self.glue.join(group) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = [*np.flatnonzero(ids == self.mark_id).tolist(), len(ids)]
            if len(ends) != len(group):
                alone += group
                continue
            data, at = ids.tobytes(), 0
            for word, end in zip(group, ends):
                self.known[word] = data[4 * at:4 * end]
                at = end + 1
        for word in alone:
            self.known[word] = np.array(self._ids(word), "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        if self.pattern is None:
            found = self.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
            return [np.array(x.ids, "<u4").tobytes() for x in found]
        out = []
        for at in range(0, len(texts), TEXTS_PER_CALL):
            split = [self.pattern.findall(text or "") for text in texts[at:at + TEXTS_PER_CALL]]
            new = set().union(*split).difference(self.known)
            if len(self.known) + len(new) > MEMORY_WORDS:
                self.known = dict(islice(self.known.items(), MEMORY_WORDS // 2))
                new = set().union(*split).difference(self.known)
            self._learn(list(new))
            out += [b"".join(map(self.known.__getitem__, words)) for words in split]
        return out


@lru_cache(maxsize=2)
def word_memory(path: str) -> WordMemory:
    """One memory per tokenizer file in each Python worker."""
    return WordMemory(path)
