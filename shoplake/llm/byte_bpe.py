"""Byte-level BPE: texts to token ids and back.

A text is split into words by the vocabulary's pattern.  Each distinct word
starts as an array of single bytes; the adjacent pair whose joined bytes have
the lowest rank is merged, the leftmost first, until no pair has a rank.  The
ranks of the pieces that remain are the ids.  A task encodes a word once and
remembers it.  Decoding joins the ids' byte pieces.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Entries that a task remembers between texts; only bounds its memory.
REMEMBERED = 1_500_000
# Where white space meets white space around a space, words can reach across it.
_WIDE_SPACE = re.compile(r"\s \s| \Z")


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """The ranks in a ``.tiktoken`` file; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))  # borders of the pieces, as a linked list
    waiting = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapify(waiting)
    while waiting:
        _, start, end = heappop(waiting)
        middle = after[start]
        if middle < 0 or middle >= end or after[middle] != end:
            continue  # one of the two pieces has grown or gone
        after[start], after[middle] = end, -1
        if end < size:
            before[end] = start
            if (rank := ranks.get(word[start : after[end]])) is not None:
                heappush(waiting, (rank, start, after[end]))
        if start and (rank := ranks.get(word[before[start] : end])) is not None:
            heappush(waiting, (rank, before[start], end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : after[start]]])
        start = after[start]
    return ids


class Encoder:
    """Encodes texts, remembering the ids of words and of whole stretches between spaces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        found = self.split.findall(text)
        for word in found:
            if word not in self.words:
                self.words[word] = array("i", merge(word.encode(), self.ranks)).tobytes()
        return b"".join(map(self.words.__getitem__, found))

    def ids(self, text: str) -> bytes:
        """The ids of a text as native 32-bit integers."""
        if len(self.words) + len(self.stretches) > REMEMBERED:
            self.words.clear()
            self.stretches.clear()
        if _WIDE_SPACE.search(text):
            return self._whole(text)
        # No word reaches from one side of a space to the other.
        first, *rest = text.split(" ")
        for stretch in set(rest).difference(self.stretches):
            self.stretches[stretch] = self._whole(f" {stretch}")
        return self._whole(first) + b"".join(map(self.stretches.__getitem__, rest))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(id, ids): the token ids of every row's whole text.

    Strings of special tokens are ordinary text.  A null or empty text has no ids.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, pattern)
        for batch in batches:
            found = [encoder.ids(t) if t else b"" for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode_batches, f"id {kind}, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (id, ids) with ``decoded``, the bytes that the ids stand for.  Null ids give null."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: piece for piece, rank in ranks.items()}
        for batch in batches:
            lists = batch.column(1)
            ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
            # One text's ids at a time become Python numbers, which take many times the memory.
            texts = [b"".join(map(pieces.__getitem__, ids[a:b].tolist())) for a, b in zip(ends, ends[1:])]
            decoded = pc.if_else(lists.is_valid(), pa.array(texts, pa.binary()), None)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, decoded], ["id", "ids", "decoded"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(decode_batches, f"id {kind}, ids array<int>, decoded binary")
