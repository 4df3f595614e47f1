"""Phrases whose words keep company, mined with weighted acyclic automata.

Every word occurrence starts one n-gram of up to four words, cut short where its
stretch of text ends.  A task sorts the n-grams of its shard and builds a count
transducer from them one level at a time: states are shared prefixes, arcs carry
words, and final weights carry counts.  The weight below a state is the
frequency of the phrase that leads to it, so one path serves phrases of every
length.

The automata are cut into prefix ranges of about equal size.  One task unites a
range's parts from all shards and sums their weights.  Only phrases on the border
of a range go on in several ranges; their parts are added up afterwards.

The frequencies that are large enough form one small transducer, a table of
phrases.  Composing it with itself looks up the two parts of every phrase and
the phrases inside longer ones.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.sampling import hash_sample

LONGEST = 4
# A to Z lower-cased, tabs as spaces, and every end of a stretch as a full stop.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")
# Words that a task gathers before it builds an automaton; bounds its memory.
SHARD_WORDS = 600_000
# Words of text for each prefix range; bounds the memory of the task that unites it.
RANGE_WORDS = 1_000_000
# Documents whose n-grams place the borders of the ranges; these only balance the tasks.
SAMPLED_DOCUMENTS, SAMPLED_EVERY = 2_000, 40


def _words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, with a full stop behind each stretch."""
    return (text or "").encode().translate(_PLAIN).replace(b".", b" . ").split() + [b"."]


class Automaton:
    """N-grams in the order of their words: sorted words, and rows of word numbers (0: none) with counts."""

    def __init__(self, words: list[bytes], rows: np.ndarray, counts: np.ndarray):
        self.words, self.rows, self.counts = words, rows, counts

    @classmethod
    def of(cls, words: list[bytes], numbers: np.ndarray, counts: np.ndarray) -> "Automaton":
        """From unsorted n-grams; equal ones become one path and their counts are added up.

        ``numbers`` count from 1 in ``words``, which may be in any order.
        """
        order = sorted(range(len(words)), key=words.__getitem__)
        sorted_as = np.zeros(len(words) + 1, np.int32)
        sorted_as[np.array(order, np.int64) + 1] = np.arange(1, len(words) + 1)
        rows = sorted_as[numbers]
        high, low = (rows[:, i].astype(np.int64) << 32 | rows[:, i + 1] for i in (0, 2))
        path = np.lexsort((low, high))
        high, low = high[path], low[path]
        first = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])][: len(path)])
        return cls([words[i] for i in order], rows[path[first]], np.add.reduceat(counts[path], first) if len(first) else counts)

    def states(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The first row below each state that ``length`` words lead to, and the weight below it."""
        prefixes = self.rows[:, :length]
        first = np.flatnonzero(np.r_[True, (prefixes[1:] != prefixes[:-1]).any(axis=1)][: len(prefixes)])
        weights = np.add.reduceat(self.counts, first) if len(first) else self.counts
        held = prefixes[first, -1] > 0
        return first[held], weights[held]

    def place(self, path: tuple[bytes, ...]) -> int:
        """The number of n-grams that come before ``path``."""
        named = lambda row: tuple(self.words[i - 1] for i in self.rows[row] if i)
        return bisect_left(range(len(self.rows)), path, key=named)

    def pack(self, start: int, end: int) -> bytes:
        """The paths of some rows: each level lists its arcs' words and how many rows lie below."""
        rows, parts = self.rows[start:end], []
        used, rows = np.unique(np.r_[0, rows.ravel()], return_inverse=True)
        rows = rows[1:].reshape(-1, LONGEST)
        levels, starts = [], np.zeros(len(rows), bool)
        starts[0] = True
        for level in range(LONGEST):
            starts[1:] |= rows[1:, level] != rows[:-1, level]
            first = np.flatnonzero(starts)
            levels += [rows[first, level], np.diff(np.r_[first, len(rows)])]
        for numbers in (*levels, self.counts[start:end]):
            # Bytes of one weight side by side: the high ones are mostly zero and compress well.
            parts.append(numbers.astype("<u8" if numbers.max() >> 32 else "<u4"))
        heads = np.array([n for p in parts for n in (len(p), p.itemsize)], "<u4")
        body = b"".join(p.view(np.uint8).reshape(len(p), -1).T.tobytes() for p in parts)
        return heads.tobytes() + body + b" ".join(self.words[i - 1] for i in used[1:])

    @classmethod
    def unpack(cls, packed: bytes) -> "Automaton":
        count = 2 * LONGEST + 1
        heads, at, parts = np.frombuffer(packed, "<u4", 2 * count).reshape(-1, 2).tolist(), 8 * count, []
        for length, width in heads:
            planes = np.frombuffer(packed, np.uint8, length * width, at).reshape(width, length)
            parts.append(np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64))
            at += length * width
        rows = np.stack([np.repeat(words.astype(np.int32), below) for words, below in zip(parts[0:-1:2], parts[1:-1:2])], axis=1)
        return cls(packed[at:].split(b" "), rows, parts[-1])

    @classmethod
    def union(cls, parts: list["Automaton"]) -> "Automaton":
        """All paths of several automata, with the sums of their weights."""
        known: dict[bytes, int] = {}
        rows = []
        for part in parts:
            renamed = np.array([0, *(known.setdefault(w, len(known) + 1) for w in part.words)], np.int32)
            rows.append(renamed[part.rows])
        return cls.of(list(known), np.concatenate(rows), np.concatenate([part.counts for part in parts]))


class Shard:
    """The words of one language that a task has gathered, as numbers."""

    def __init__(self):
        self.known: dict[bytes, int] = {b".": 0}
        self.numbers = array("i")

    def add(self, text: str | None) -> int:
        words = _words(text)
        self.numbers.extend([self.known.setdefault(w, len(self.known)) for w in words])
        return len(words)

    def automaton(self) -> Automaton:
        """The n-grams that start at every word, full stops aside."""
        numbers = np.r_[np.array(self.numbers, np.int32), np.zeros(LONGEST, np.int32)]
        rows = np.stack([numbers[i : i + len(self.numbers)] for i in range(LONGEST)], axis=1)
        for i in range(1, LONGEST):
            rows[:, i] *= rows[:, i - 1] > 0  # nothing follows the end of a stretch
        rows = rows[rows[:, 0] > 0]
        return Automaton.of(list(self.known)[1:], rows, np.ones(len(rows), np.int64))


def _range_borders(docs: DataFrame, id_col: str, text_col: str) -> dict[str, list[tuple[bytes, ...]]]:
    """By language: n-grams that part the corpus into ranges of about equal size."""
    words = docs.select(F.sum(F.regexp_count(text_col, F.lit(r"\S+"))).alias("words")).first()[0] or 0
    ranges = words // RANGE_WORDS
    if not ranges:
        return {}

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                words = _words(text)
                starts = range(len(text or "") % SAMPLED_EVERY, len(words), SAMPLED_EVERY)
                rows += [(lang, b" ".join(words[i : i + LONGEST]).partition(b".")[0]) for i in starts]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.binary()))], ["lang", "path"])

    sampled = hash_sample(docs, id_col, SAMPLED_DOCUMENTS).select("lang", text_col).mapInArrow(sample, "lang string, path binary")
    paths = sorted((r["lang"], tuple(bytes(r["path"]).split())) for r in sampled.where("length(path) > 0").collect())
    borders: dict[str, list] = {}
    for lang, path in sorted({paths[len(paths) * i // (ranges + 1)] for i in range(1, ranges + 1)} if paths else ()):
        borders.setdefault(lang, []).append(path)
    return borders


def phrase_counts(docs: DataFrame, least: int, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, words, f): every phrase of up to four words found at least ``least`` times, and the words of each language as an empty phrase.

    Phrases don't reach over punctuation or line breaks; overlapping ones all count.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    borders = _range_borders(docs, "id", "text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, Shard] = defaultdict(Shard)

        def parts() -> Iterator[pa.RecordBatch]:
            for lang in list(shards):
                automaton = shards.pop(lang).automaton()
                cuts = [0, *map(automaton.place, borders.get(lang, ())), len(automaton.rows)]
                for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    if start < end:
                        columns = [pa.array([lang]), pa.array([i], pa.int32()), pa.array([automaton.pack(start, end)], pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "range", "part"])

        gathered = 0
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                gathered += shards[lang].add(text.as_py())
                if gathered > SHARD_WORDS:
                    yield from parts()
                    gathered = 0
        yield from parts()

    def unite(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        whole, found = Automaton.union([Automaton.unpack(p) for p in parts["part"]]), []
        edges = [whole.rows[0], whole.rows[-1]]
        for length in range(1, LONGEST + 1):
            first, weights = whole.states(length)
            # A phrase at the border of the range may go on in the next one.
            on_edge = np.logical_or.reduce([(whole.rows[first, :length] == e[:length]).all(axis=1) for e in edges])
            keep = (weights >= least) | on_edge
            named = [[whole.words[i - 1].decode() for i in row] for row in whole.rows[first[keep], :length].tolist()]
            found.append(pd.DataFrame({"words": named, "f": weights[keep]}))
        found.append(pd.DataFrame({"words": [[]], "f": [whole.counts.sum()]}))
        return pd.concat(found).assign(lang=key[0])

    shards = docs.select("text", "lang").mapInArrow(build, "lang string, range int, part binary")
    counted = shards.groupBy("lang", "range").applyInPandas(unite, "words array<string>, f long, lang string")
    totals = counted.groupBy("lang", "words").agg(F.sum("f").alias("f"))
    return totals.where((F.col("f") >= least) | (F.size("words") == 0))


def collocations(
    docs: DataFrame,
    least: int = 30,
    inside_percent: int = 80,
    keep: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of two to four words that hold together best.

    A phrase found ``a`` times, cut into parts found ``l`` and ``r`` times,
    scores ``2000000 a / (l + r)``, rounded down, at its weakest cut.  Phrases that
    lie inside a longer one in ``inside_percent`` of their occurrences are left
    out.  ``n`` are the language's words.  A null language is ``und``; null and
    empty texts have no words.  Equal scores are ordered by ``a``, then by phrase.
    """
    counts = phrase_counts(docs, least, id_col, text_col, lang_col).checkpoint()
    phrase = lambda words: F.array_join(words, " ")
    known = counts.where(F.size("words") > 0).select("lang", phrase(F.col("words")).alias("part"), F.col("f").alias("part_f"))
    candidates = counts.where(F.size("words") > 1).select("lang", "words", phrase(F.col("words")).alias("phrase"), F.col("f").alias("a"))

    # Both parts of every cut.
    size = F.size("words")
    cut = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    sides = F.array(
        F.struct(F.lit(True).alias("left"), phrase(F.slice("words", F.lit(1), F.col("k"))).alias("part")),
        F.struct(F.lit(False).alias("left"), phrase(F.slice("words", F.col("k") + 1, size)).alias("part")),
    )
    parts = cut.select("lang", "phrase", "a", "k", F.explode(sides).alias("_s")).select("lang", "phrase", "a", "k", "_s.*").join(known, ["lang", "part"])
    side = lambda left: F.max(F.when(F.col("left") == left, F.col("part_f")))
    cuts = parts.groupBy("lang", "phrase", "a", "k").agg(side(True).alias("l"), side(False).alias("r"))
    wide = lambda name: F.col(name).cast("decimal(20,0)")
    cuts = cuts.withColumn("_a", wide("a") * F.lit(2_000_000)).withColumn("_lr", wide("l") + wide("r")).withColumn("score", F.expr("_a div _lr"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_w")).select("lang", "phrase", "a", "_w.l", "_w.r", "_w.score")

    # Phrases of two words or more inside longer ones.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: phrase(F.slice("words", i, n)))))
    longer = candidates.where(size > 2).select("lang", F.col("a").alias("longer"), F.explode(inner).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = weakest.join(longer, ["lang", "phrase"], "left")
    own = own.where(F.coalesce(wide("longer") * 100 < wide("a") * inside_percent, F.lit(True)))

    # A language's best rows are among the best of each of its parts.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = own.withColumn("_part", part).withColumn("_r", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("_r") <= keep)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= keep)
    words = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
