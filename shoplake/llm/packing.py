"""Packing tokenised documents into sequences of a fixed size by bulk-synchronous best fit.

Documents and the gaps left in sequences are sorted by size.  Sizes are whole
numbers up to the capacity, so equal ones form at most ``capacity`` classes
however many documents there are.  A sweep takes the document classes from the
longest down.  All documents of a class go at once to the successor among the
gap classes, the smallest that holds them; their ranks within the class decide
which document gets which gap.  The filled gaps shrink, join their new class,
and the sweep repeats until the class is placed, opening new sequences where
no gap is large enough.  Sweeping over class counts gives exactly the result of
best fit decreasing on all documents.

Spark tokenises the documents, counts the classes and ranks the documents
within them; each document then finds its own place from its class and rank.
Only the counts, at most ``capacity`` of them, are ever gathered.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

CAPACITY = 4096
END_ID = 1
WORD_END = "</w>"
# Stretches of text whose ids a task remembers; only bounds its memory.
REMEMBERED = 500_000
_PLAIN = re.compile("[\x21-\x7e\xa1-\xff]*")
# Documents of one size that are ranked together; larger classes are split into so many parts.
RANKED_TOGETHER = 500


class WordTokenizer:
    """Ids of stretches of text without spaces, each encoded once while remembered.

    The vocabulary is a byte-pair encoding with word ends.  ``tokenizers``
    encodes any text; for stretches of Latin-1 characters, which its
    normaliser only lower-cases, ``tiktoken`` applies the same merges to many
    words in one call, at a tenth of the time.  A zero byte marks word ends.
    """

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        self.exact, self.known = Tokenizer.from_str(vocabulary), {}
        self.words = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        byte_of = {shown: byte for byte, shown in enumerate(_shown_bytes())}
        special = {t["content"] for t in content["added_tokens"]}
        ranks, self.ends = {}, np.zeros(1 + max(content["model"]["vocab"].values()), bool)
        for token, rank in content["model"]["vocab"].items():
            if token not in special:
                core = token.removesuffix(WORD_END) or token
                self.ends[rank] = core != token
                ranks[bytes(map(byte_of.__getitem__, core)) + b"\0" * (core != token)] = rank
        self.fast = tiktoken.Encoding("words", pat_str="[^\0]*\0", mergeable_ranks=ranks, special_tokens={})

    def _learn(self, new: list[str]) -> None:
        plain = [s for s in new if _PLAIN.fullmatch(s) and "<|" not in s]
        words = [self.words.findall(s.lower()) for s in plain]
        ids = np.array(self.fast.encode_ordinary("".join(f"{w}\0" for found in words for w in found)), "<u4")
        ends = np.r_[0, np.flatnonzero(self.ends[ids]) + 1] * 4
        data, at = ids.tobytes(), 0
        for stretch, found in zip(plain, words):
            self.known[stretch] = data[ends[at] : ends[at + len(found)]]
            at += len(found)
        for stretch in set(new).difference(plain):
            self.known[stretch] = np.array(self.exact.encode(stretch, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        stretches = text.replace("\n", " ").split(" ")
        new = set(stretches).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(stretches)
        if new:
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, stretches))


def _shown_bytes() -> list[str]:
    """The character by which byte-level vocabularies show each byte: itself if it is printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """(id, piece, start, length, ids_crc32): every document's ids, an end id included, cut after each ``capacity`` ids.

    ``vocabulary`` is the content of a tokenizer file whose words don't span
    spaces.  A null text counts as empty and has the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = WordTokenizer(vocabulary), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                found = tokenizer.ids(text or "") + end
                for piece, at in enumerate(range(0, len(found), 4 * capacity)):
                    part = found[at : at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, crc32(part)))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit_sweeps(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents of each size go.

    One row for each group of documents that a sweep placed alike: size, first
    rank in its class, how many go into each sequence, first sequence, and the
    offset in it.  Rows are ordered by size, longest first, then by rank.
    """
    gaps: list[int] = []  # gap classes that have sequences, ascending
    held: dict[int, list[tuple[int, int]]] = {}  # by gap: runs of sequences (first, number)
    opened, placed = 0, []

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in held:
                insort(gaps, gap)
                held[gap] = []
            held[gap].append((first, number))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            successor = bisect_left(gaps, size)
            if successor < len(gaps):
                gap = gaps[successor]
                first, number = held[gap].pop()
                if not held[gap]:
                    del held[gap], gaps[successor]
            else:
                gap, first, number = capacity, opened, -(-left // (capacity // size))
                opened += number
            each = gap // size
            full, rest = min(number, left // each), 0
            if full < number:
                rest = left - full * each
            placed.append((size, rank, each, first, capacity - gap))
            leave(gap - each * size, first, full)
            if full < number:
                leave(gap - rest * size, first + full, 1)
                leave(gap, first + full + 1, number - full - 1)
            rank += full * each + rest
            left -= full * each + rest
    return np.array(placed, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (id, piece, length, ...) with sequence_id and offset.

    Every piece has 1 to ``capacity`` tokens.  Pieces of one sequence follow
    each other without gaps or overlaps.  Repeated rows are packed each.
    """
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed = best_fit_sweeps(counts, capacity)
    # Rank within a class in two steps, so that a size which very many documents share is no single group.
    parts = 1 + max(counts.values(), default=0) // RANKED_TOGETHER
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_part").count().select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_part").orderBy("id", "piece")) - 1
    ranked = dealt.withColumn("_inside", inside).join(sizes, ["length", "_part"])

    # Positions in the order of all pieces, longest first, find the row of ``placed`` by binary search.
    lengths = np.array(sorted(counts, reverse=True), np.int64)
    starts = np.cumsum([0, *(counts[n] for n in lengths.tolist())])[:-1]
    base = dict(zip(lengths.tolist(), starts.tolist()))
    firsts = np.array([base[size] for size in placed[:, 0].tolist()], np.int64) + placed[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        position = length.map(base).to_numpy(np.int64) + rank.to_numpy()
        row = np.searchsorted(firsts, position, side="right") - 1
        size, _, each, first, offset = placed[row].T
        nth = position - firsts[row]
        return pd.DataFrame({"sequence_id": first + nth // each, "offset": offset + nth % each * size})

    put = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_inside")))
    return put.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def vocabulary_text(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the word-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
