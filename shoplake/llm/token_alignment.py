"""Aligning the tokens of two tokenizers over the same bytes.

Tokenizer A is a byte-level BPE, tokenizer B a piece model with byte fallback.
Both cut the same bytes, so each token list is a sorted list of end offsets.
Two tokens are linked when their byte ranges overlap; offsets where both lists
have an end cut the tokens into groups.

The two lists are merged by merge-path partitioning.  Diagonals at equal
distances cross the path that a merge of both lists takes; binary searches on
all diagonals at once find the crossings.  They part the merge into independent
pieces of equal work, however the tokens are spread over texts.  Each piece
emits its overlaps, and running counts of shared ends stitch the groups that
reach over a border.

Links are counted for the whole corpus: tasks write blocks of documents with a
list of their distinct id pairs; Spark adds up the pairs of all blocks and sends
every block the totals of its own pairs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm import byte_bpe
from shoplake.sources.warehouse import new_run_folder

# Ends of both lists that one piece of a merge takes.
PIECE_ENDS = 1 << 16
# Characters of text that are aligned together; a longer text makes a block of its own.
BLOCK_CHARS = 1_000_000
# Stretches of text whose tokens a task remembers; only bounds its memory.
REMEMBERED = 80_000
# Characters of new stretches that are encoded together.
LEARNED_CHARS = 10_000
# A block takes megabytes.  Parquet looks at sizes only every 100 rows unless told otherwise, and tasks hold what isn't written yet.
SMALL_ROW_GROUPS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
_STRETCHES = re.compile(r"(?<=\S)(?= )")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "groups")


class TokenizerPair:
    """A text's ids in both vocabularies, remembered by the stretches between its spaces."""

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes):
        self.a = tiktoken.Encoding("bytes", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_long = byte_bpe.Encoder(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.a_sizes, self.b_sizes = np.zeros(max(ranks.values()) + 1, np.int64), np.array(list(map(len, self.b_bytes)))
        for piece, rank in ranks.items():
            self.a_sizes[rank] = len(piece)
        # Stretches start with a space; those without further white space are kept without it.
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes] = {}
        self.changed: set[str] = set()

    def _learn(self, stretches: list[str]) -> None:
        """Remember both ids of every stretch, or that B's bytes differ from the text's."""
        spaced = [s if s[0] == " " else f" {s}" for s in stretches]
        whole = "".join(spaced)
        # B puts the space before a text itself, but not before an empty one.
        b_ids = self.b.encode(whole[1:]) or [self.b.piece_to_id("▁")]
        if b"".join(map(self.b_bytes.__getitem__, b_ids)) != whole.encode():
            if len(stretches) == 1:
                self.changed.add(stretches[0])
                self.known_a[stretches[0]] = self.known_b[stretches[0]] = b""
            else:
                middle = len(stretches) // 2
                self._learn(stretches[:middle])
                self._learn(stretches[middle:])
            return
        a_ids = np.frombuffer(self.a_long.ids(whole), np.int32) if len(whole) > 2 * LEARNED_CHARS else np.array(self.a.encode_ordinary(whole), np.int32)
        b_ids = np.array(b_ids, np.int32)
        to = np.cumsum([0, *map(len, spaced)] if whole.isascii() else [0, *(len(s.encode()) for s in spaced)])
        for ids, sizes, known in ((a_ids, self.a_sizes, self.known_a), (b_ids, self.b_sizes, self.known_b)):
            at = 4 * np.searchsorted(np.concatenate([[0], np.cumsum(sizes[ids])]), to)
            data, at = ids.tobytes(), at.tolist()
            known.update(zip(stretches, [data[start:end] for start, end in zip(at, at[1:])]))

    def tokens(self, text: str | None) -> tuple[bytes, bytes] | None:
        """A's and B's ids as 32-bit integers; None if the text has none or its bytes aren't kept."""
        if not text:
            return None
        stretches = text.split(" ")
        new = set(stretches).difference(self.known_a)
        if any(not s or s[0].isspace() for s in new):
            # No token of either vocabulary reaches from a character that isn't white space to a following space.
            stretches = _STRETCHES.split(f" {text}")
            new = set(stretches).difference(self.known_a)
        if len(self.known_a) + len(new) > REMEMBERED:
            for remembered in (self.known_a, self.known_b, self.changed):
                remembered.clear()
            new = set(stretches)
        some, chars = [], 0
        for stretch in new:
            some.append(stretch)
            chars += len(stretch) + 1
            if chars > LEARNED_CHARS or stretch.endswith(" "):  # a space at the end would join the next stretch
                self._learn(some)
                some, chars = [], 0
        if some:
            self._learn(some)
        if self.changed and not self.changed.isdisjoint(stretches):
            return None
        return b"".join(map(self.known_a.__getitem__, stretches)), b"".join(map(self.known_b.__getitem__, stretches))


def merge_pieces(a_ends: np.ndarray, b_ends: np.ndarray, size: int = PIECE_ENDS) -> np.ndarray:
    """Borders (rows of positions in A and in B) that part the merge of two sorted lists into pieces of about ``size`` ends."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), size)
    low, high = np.maximum(0, diagonals - len(b_ends)), np.minimum(diagonals, len(a_ends))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # On the path, an end of A comes before an equal one of B.
        ahead = open_ & (a_ends[np.minimum(middle, len(a_ends) - 1)] <= b_ends[np.clip(diagonals - middle - 1, 0, len(b_ends) - 1)])
        low, high = np.where(ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    borders = np.stack([low, diagonals - low])
    # A border between two equal ends moves behind both.
    parted = (low > 0) & (borders[1] < len(b_ends)) & (a_ends[low - 1] == b_ends[np.minimum(borders[1], len(b_ends) - 1)])
    borders[1] += parted
    return np.concatenate([borders, [[len(a_ends)], [len(b_ends)]]], axis=1)


def align(a_ends: np.ndarray, b_ends: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links (positions in A and in B, in order) and the group of each token of A and of B.

    Both lists are sorted, free of repeats, and have the same last end.
    """
    borders, closed = merge_pieces(a_ends, b_ends, size), 0
    links_a, links_b, group_a, group_b = [], [], [], []
    for (a, b), (a_to, b_to) in zip(borders.T, borders.T[1:]):
        ours, theirs = a_ends[a:a_to], b_ends[b:b_to]
        next_b, next_a = np.searchsorted(theirs, ours), np.searchsorted(ours, theirs)  # the token that ends with or after each token
        shared_a = np.append(theirs, -1)[next_b] == ours
        shared_b = np.zeros(len(theirs), bool)
        shared_b[next_b[shared_a]] = True
        # Each end closes a link with the other list's token there; at a shared end, both close the same one.
        links = np.empty((2, len(ours) + len(theirs)), np.int64)
        at_a, at_b = np.arange(len(ours)) + next_b, np.arange(len(theirs)) + next_a + shared_b
        links[:, at_a] = np.arange(a, a_to), b + next_b
        links[:, at_b] = a + next_a, np.arange(b, b_to)
        once = np.ones(links.shape[1], bool)
        once[at_b[shared_b]] = False
        links_a.append(links[0, once])
        links_b.append(links[1, once])
        group_a.append(closed + np.cumsum(shared_a) - shared_a)
        group_b.append(closed + np.cumsum(shared_b) - shared_b)
        closed += int(shared_a.sum())
    return tuple(np.concatenate(part) for part in (links_a, links_b, group_a, group_b))


def _groups_text(a_ids: np.ndarray, b_ids: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, names: list[str]) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group; ``names`` holds every number with each of the marks behind it."""
    last_a, last_b = np.r_[group_a[1:] != group_a[:-1], True], np.r_[group_b[1:] != group_b[:-1], True]
    before_a, before_b = np.searchsorted(group_b, group_a), np.searchsorted(group_a, group_b, side="right")
    text = np.empty(len(a_ids) + len(b_ids), np.int64)
    text[np.arange(len(a_ids)) + before_a] = 3 * a_ids.astype(np.int64) + last_a
    text[np.arange(len(b_ids)) + before_b] = 3 * b_ids.astype(np.int64) + 2 * last_b
    return "".join(map(names.__getitem__, text.tolist()))[:-1]


def aligned_blocks(docs: DataFrame, ranks: dict[bytes, int], piece_model: bytes, id_col: str, text_col: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per block of documents.

    It lists the documents' ids and measures, the block's distinct id pairs with
    their counts, the most frequent first, and for every link the place of its
    pair in that list.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, part = TokenizerPair(ranks, piece_model), TaskContext.get().partitionId()
        names = [f"{i}{mark}" for i in range(max(len(tokenizers.a_sizes), len(tokenizers.b_sizes))) for mark in ",|;"]
        for number, (ids, found) in enumerate(_filled_blocks(batches, tokenizers, block_chars)):
            measures, links = _measure(found, tokenizers, names)
            pairs, places, counts = np.unique(links, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), "<u4")
            rank[order] = np.arange(len(order))
            # Bytes of one weight side by side: the high ones are nearly all zero and take no room.
            planes = rank[places].view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part << 32 | number]),
                    pa.ListArray.from_arrays([0, len(ids)], ids),
                    *(pa.array([column], pa.list_(pa.string() if name == "groups" else pa.int64())) for name, column in zip(MEASURES, zip(*measures))),
                    pa.array([planes], pa.binary()),
                    pa.array([pairs[order]]),
                    pa.array([counts[order]]),
                ],
                ["block", "ids", *MEASURES, "links", "pairs", "counts"],
            )

    measures = "".join(f"{m} array<{'string' if m == 'groups' else 'bigint'}>, " for m in MEASURES)
    return docs.select(id_col, text_col).mapInArrow(align_batches, f"block long, ids array<{kind}>, {measures}links binary, pairs array<bigint>, counts array<bigint>")


def _filled_blocks(batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair, block_chars: int) -> Iterator[tuple[pa.Array, list]]:
    """Ids and tokens of as many documents as a block takes."""
    ids, found, chars = [], [], 0
    for batch in batches:
        start = 0
        for row, text in enumerate(batch.column(1), 1):
            text = text.as_py()
            found.append(tokenizers.tokens(text))
            chars += 100 + len(text or "")
            if chars > block_chars or row == batch.num_rows:
                ids.append(batch.column(0).slice(start, row - start))
                start = row
            if chars > block_chars:
                yield pa.concat_arrays(ids), found
                ids, found, chars = [], [], 0
    if ids:
        yield pa.concat_arrays(ids), found


def _measure(found: list[tuple[bytes, bytes] | None], tokenizers: TokenizerPair, names: list[str]) -> tuple[list[tuple], np.ndarray]:
    """MEASURES of every text, and the id pairs of all links in order."""
    held = [tokens for tokens in found if tokens]
    measures: list[tuple] = [(0, 0, 0, 0, None)] * len(found)
    if not held:
        return measures, np.zeros(0, np.int64)
    a_ids, b_ids = (np.frombuffer(b"".join(column), np.int32) for column in zip(*held))
    link_a, link_b, group_a, group_b = align(np.cumsum(tokenizers.a_sizes[a_ids]), np.cumsum(tokenizers.b_sizes[b_ids]))
    # A text ends at an end that both lists share, so its links follow each other.
    to_a, to_b = (np.cumsum([0, *(len(tokens[i]) // 4 for tokens in held)]) for i in (0, 1))
    to_link = np.searchsorted(link_a, to_a)
    places = [place for place, tokens in enumerate(found) if tokens]
    for place, a, a_to, b, b_to, link, link_to in zip(places, to_a, to_a[1:], to_b, to_b[1:], to_link, to_link[1:]):
        text = _groups_text(a_ids[a:a_to], b_ids[b:b_to], group_a[a:a_to], group_b[b:b_to], names)
        groups = group_a[a_to - 1] - group_a[a] + 1
        measures[place] = (int(a_to - a), int(b_to - b), int(groups), int(link_to - link), sha256(text.encode()).hexdigest())
    return measures, a_ids[link_a].astype(np.int64) << 32 | b_ids[link_b]


def store_blocks(blocks: DataFrame, path: str) -> DataFrame:
    """The blocks written to a new folder such that tasks write and read only a few at a time."""
    blocks.write.options(**SMALL_ROW_GROUPS).parquet(path)
    return blocks.sparkSession.read.parquet(path)


def align_tokenizers(
    docs: DataFrame, ranks: dict[bytes, int], piece_model: bytes, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum): how the tokens of every text line up.

    A pair of ids counts as often as the corpus links it.  ``count_sum`` adds
    the counts of a text's links; ``n_best`` are the links whose count is the
    highest that their B id has.  ``groups`` is the SHA-256 of the groups' ids.
    A text that is null or empty, or whose bytes a tokenizer doesn't keep, has
    no tokens: zeros, and null groups.  Rows with equal ids are measured each.
    """
    spark, path = docs.sparkSession, new_run_folder(docs.sparkSession, "alignment")
    blocks = store_blocks(aligned_blocks(docs, ranks, piece_model, id_col, text_col, block_chars), path)
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "_p"))
    # A pair has one row a block, so even the most frequent one is no large group.
    total = F.sum("_p.counts").over(Window.partitionBy("_p.pairs"))
    listed = listed.select("block", "place", total.alias("total"), F.col("_p.pairs").bitwiseAND(F.lit(2**32 - 1)).alias("b"))
    # One row for each entry of B's vocabulary at most.
    best = listed.groupBy("b").agg(F.max("total").alias("best"))
    totals = listed.join(F.broadcast(best), "b").select("block", "place", "total", (F.col("total") == F.col("best")).alias("is_best"))

    def add_up(totals: pa.Table, blocks: pa.Table) -> pa.Table:
        counts = np.zeros((2, totals.num_rows), np.int64)
        counts[:, totals["place"].to_numpy()] = totals["total"].to_numpy(), totals["is_best"].to_numpy()
        block = {name: blocks[name].combine_chunks().flatten() for name in ["ids", *MEASURES]}
        planes = np.frombuffer(blocks["links"][0].as_py(), np.uint8).reshape(4, -1)
        links = np.ascontiguousarray(planes.T).view("<u4").ravel()
        to = np.cumsum([0, *block["n_links"].to_pylist()])
        sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(counts[:, links], axis=1)], axis=1)[:, to]
        count_sum, n_best = np.diff(sums, axis=1)
        return pa.table({"id": block.pop("ids"), **block, "n_best": n_best, "count_sum": count_sum})

    kind = docs.schema[id_col].dataType.simpleString()
    measures = "".join(f"{m} {'string' if m == 'groups' else 'long'}, " for m in MEASURES)
    packed = spark.read.parquet(path).select("block", "ids", *MEASURES, "links")
    return totals.groupBy("block").cogroup(packed.groupBy("block")).applyInArrow(add_up, f"id {kind}, {measures}n_best long, count_sum long")


def read_piece_model(path: str | None = None) -> bytes:
    """The content of a piece model's file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()
