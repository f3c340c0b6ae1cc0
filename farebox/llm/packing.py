"""Harmonic packing of tokenized documents into training sequences.

A document is its token ids plus an end id. One that takes between 1/(k+1) and 1/k
of a sequence belongs to class k, whose bins hold exactly k whole documents. Each task
fills its own bins, independently of all others and without a shuffle. The room that a
full bin has left is topped up with pieces of documents set aside for this: first those
longer than a sequence, which have to be cut anyway, then the next one that comes. What
is open when a task ends is laid end to end, in sequences whose lengths are powers of
two. No sequence needs padding.
"""

from __future__ import annotations

import re
import unicodedata
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import utf8

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
# Sequence numbers of one task; task p numbers its sequences from p * 2^33.
TASK_SEQUENCES_BITS = 33

_LETTERS_THEN_MARKS = re.compile(r"([a-z]+)([!-&(-/:-@\[-`{-~]+)")


class WordIds(dict):
    """Token ids of white-space-separated words, remembered up to a bound.

    The tokenizer drops white space and never joins tokens across it, so a text's
    ids are those of its words in order. Lower-case words made of letters go
    straight to the tokenizer's merge model; all others take its full path.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 800_000):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters: dict[str, str] = {}
        self.max_words = max_words

    def _symbols(self, word: str) -> str:
        """The word as the model's byte symbols."""
        for ch in word:
            if ch not in self.letters:
                self.letters[ch] = self.byte_level.pre_tokenize_str(ch)[0][0]
        return "".join(map(self.letters.__getitem__, word))

    def __missing__(self, raw: bytes) -> tuple[int, ...]:
        word = raw.decode("utf-8", "replace")
        if word.isalpha() and max(word) < "İ":
            word = unicodedata.normalize("NFC", word).lower()
            ids = tuple(t.id for t in self.model.tokenize(self._symbols(word)))
        elif parts := _LETTERS_THEN_MARKS.fullmatch(word):
            ids = self[parts[1].encode()] + self[parts[2].encode()]
        else:
            ids = tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) >= self.max_words:
            self.clear()
        self[raw] = ids
        return ids

    def encode(self, text: bytes, end_id: int) -> np.ndarray:
        ids: list[int] = []
        # Marked-up special tokens are matched as written, so such texts keep their case.
        words = text.split() if b"<|" in text else text.lower().split()
        for word in map(self.__getitem__, words):
            ids += word
        ids.append(end_id)
        return np.array(ids, dtype="<u4")


@lru_cache(maxsize=1)
def opened_words(tokenizer_file: str) -> WordIds:
    """The words this worker has met; its later tasks go on with them."""
    return WordIds(tokenizer_file)


class Bins:
    """The open sequences of one task. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, capacity: int, task: int):
        if capacity & (capacity - 1) or capacity < 1:
            raise ValueError("capacity must be a power of two")
        self.capacity = capacity
        self.next_sequence = task << TASK_SEQUENCES_BITS
        self.open: dict[int, list[tuple]] = {}
        # Bins with all their documents, and the room that they have left together.
        self.full: deque[list[tuple]] = deque()
        self.room = 0
        # Documents that may be cut, and how many tokens they have left together.
        self.spare: deque[tuple] = deque()
        self.held = 0

    def _close(self, pieces: list[tuple], length: int) -> Iterator[tuple]:
        """Give out a sequence of ``length`` tokens, topped up from the spare documents."""
        offset = 0
        while offset < length:
            if pieces:
                doc_id, start, ids, doc_tokens = pieces.pop()
            else:
                doc_id, start, ids, doc_tokens = self.spare.popleft()
                if len(ids) > length - offset:
                    cut = length - offset
                    self.spare.appendleft((doc_id, start + cut, ids[cut:], doc_tokens))
                    ids = ids[:cut]
                self.held -= len(ids)
            yield doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_sequence, offset
            offset += len(ids)
        self.next_sequence += 1

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        piece, total = (doc_id, 0, ids, len(ids)), len(ids)
        if total > self.capacity or self.room > self.held:
            self.spare.append(piece)
            self.held += total
        else:
            count = self.capacity // total
            pieces = self.open.setdefault(count, [])
            pieces.append(piece)
            if len(pieces) == count:
                self.full.append(self.open.pop(count))
                self.room += self.capacity - sum(len(p[2]) for p in pieces)
        while self.full and self.room <= self.held:
            pieces = self.full.popleft()
            self.room -= self.capacity - sum(len(p[2]) for p in pieces)
            yield from self._close(pieces, self.capacity)
        # What is left of long documents fills sequences of its own.
        while self.held >= self.room + 2 * self.capacity:
            yield from self._close([], self.capacity)

    def finish(self) -> Iterator[tuple]:
        """Lay what is open end to end, largest documents first; the last sequences have powers of two as lengths."""
        for pieces in [*self.full, *(pieces for _, pieces in sorted(self.open.items()))]:
            self.spare.extend(pieces)
            self.held += sum(len(p[2]) for p in pieces)
        while self.held:
            yield from self._close([], min(self.capacity, 1 << (self.held.bit_length() - 1)))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 2,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset in the sequence, gapless from 0. Documents that fit a sequence stay whole,
    but for those that top up others. A sequence shorter than the capacity has a power of
    two as its length. ``tokenizer_file`` must exist on
    every executor and belong to a tokenizer that drops white space.

    A null or blank text is a document holding only the end id; repeated rows
    are packed as often as they occur; other columns are ignored; an empty table
    gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = opened_words(tokenizer_file)
        bins = Bins(capacity, TaskContext.get().partitionId())
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        rows: list[tuple] = []
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                rows.extend(bins.add(doc_id, words.encode(text.as_py(), end_id)))
                if len(rows) >= rows_per_batch:
                    yield batch(rows)
                    rows = []
        rows.extend(bins.finish())
        if rows:
            yield batch(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).mapInArrow(
        pack, PIECES_SCHEMA
    )
