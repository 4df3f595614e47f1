"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles.  Two documents are linked when their fingerprints differ in at
most ``radius`` bits; a group is everything reachable through links.

Finding the links without comparing pairs: the *ball* of a fingerprint holds
its variants, the values reached by flipping some bits.  Two fingerprints at
most ``radius`` apart always share a variant that is ``radius // 2`` flips
from one (near) and ``radius - radius // 2`` from the other (far), and sharing
such a variant proves the link.  So everything that meets in a variant is tied
to the smallest fingerprint whose near ball holds it: a number of ties linear
in the group, never its square.

Rows are shuffled by one half of their variants' bits, with the near flips of
that half applied (66 rows a fingerprint).  The other half's flips are made
after the shuffle, in the task that holds the key, so the roughly thousand
variants of a fingerprint never travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplake.operators.components import connected_components

HASH_SEED = 42
HALF_BITS = 32
# Shingles hashed at a time, and far fingerprints expanded at a time: both only bound a task's memory.
SHINGLES_AT_ONCE = 1 << 16
FAR_AT_ONCE = 1 << 11


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of one UTF-8 text: bit i is set if it is set in over half the shingles' hashes."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else iter([b" ".join(words)])
    hashes = map(partial(xxh64_intdigest, seed=HASH_SEED), shingles)
    total, ones = 0, np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), "<u8")):
        total += len(block)
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """(id, fingerprint): the fingerprint of every row's whole text, as a signed 64-bit integer.

    Words are parted by ASCII white space and A-Z lower-cased.  A text of
    fewer than ``width`` words has one shingle, an empty or null text the
    fingerprint 0.  Other columns are not read.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"", width) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(of_batches, f"id {kind}, fingerprint long")


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the given ties with the smallest node reachable through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _ties(rows: pd.DataFrame, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Proven links among fingerprints that were sent to the same halves of variants.

    ``rows``: value (fingerprint), side (which half is the key), slot (0: the
    half is as it was; i: its bit i - 1 is flipped).
    """
    near, far = radius // 2, radius - radius // 2
    one, value = np.uint64(1), rows["value"].to_numpy().view(np.uint64)
    side, slot = rows["side"].to_numpy(), rows["slot"].to_numpy()
    found_a, found_b = [], []
    for key_side in (0, 1):
        own, other = np.uint64(HALF_BITS * key_side), np.uint64(HALF_BITS * (1 - key_side))
        here = side == key_side
        flipped, plain = value[here & (slot > 0)], value[here & (slot == 0)]
        variants = [flipped ^ (one << (slot[here & (slot > 0)].astype(np.uint64) - one + own)), plain]
        members = [flipped, plain]
        if near:
            bits = one << (np.arange(HALF_BITS, dtype=np.uint64) + other)
            variants.append((plain[:, None] ^ bits).ravel())
            members.append(np.repeat(plain, HALF_BITS))
        variants, members = np.concatenate(variants), np.concatenate(members)
        order = np.lexsort((members, variants))
        variants, members = variants[order], members[order]
        first = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]]) if len(variants) else np.zeros(0, int)
        centre = np.repeat(members[first], np.diff(np.r_[first, len(variants)]))
        found_a.append(centre[centre != members])
        found_b.append(members[centre != members])
        if far > near:
            # Ends an odd distance apart differ in parity, so it is enough that the even ones look far.  Of three
            # differing bits, two lie in the same half; for a single one, this is the half that is not the key.
            variants, lowest = variants[first], members[first]
            masks = np.array([sum(1 << i for i in c) for c in combinations(range(HALF_BITS), far)], np.uint64) << other
            even = plain[np.bitwise_count(plain) % 2 == 0]
            for start in range(0, len(even), FAR_AT_ONCE):
                block = even[start : start + FAR_AT_ONCE]
                reach = (block[:, None] ^ masks).ravel()
                at = np.minimum(np.searchsorted(variants, reach), len(variants) - 1)
                hit = np.flatnonzero(variants[at] == reach)
                found_a.append(lowest[at[hit]])
                found_b.append(block[hit // len(masks)])
    return np.concatenate(found_a), np.concatenate(found_b)


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(a, b): pairs of different fingerprints at most ``radius`` bits apart
    that join everything which all such pairs would join.

    ``prints`` has one column ``fingerprint`` without repeats.
    """
    if radius not in (1, 2, 3):
        raise ValueError("radius must be 1, 2 or 3 bits")
    value = F.col("fingerprint")
    slots = F.sequence(F.lit(0), F.lit(HALF_BITS if radius > 1 else 0))
    sent = prints.select(value.alias("value"), F.explode(F.array(F.lit(0), F.lit(1))).alias("side")).select("value", "side", F.explode(slots).alias("slot"))
    half = F.when(F.col("side") == 0, F.col("value").bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned("value", HALF_BITS))
    flip = F.when(F.col("slot") == 0, F.lit(0).cast("long")).otherwise(F.expr("shiftleft(1L, slot - 1)"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            a, b = _ties(pd.concat(rows), radius)
            nodes, roots = _forest(a, b)
            apart = nodes != roots
            yield pd.DataFrame({"a": nodes[apart].view(np.int64), "b": roots[apart].view(np.int64)})

    dealt = sent.withColumn("key", half.bitwiseXOR(flip)).repartition("side", "key").select("value", "side", "slot")
    return dealt.mapInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """(id, fingerprint, component_id): every row's group, named by its smallest id.

    Rows with equal fingerprints are always in one group; so are all rows
    without words.  Repeated ids are kept.  An empty table gives an empty result.
    """
    prints = fingerprints(docs, id_col, text_col, width).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    linked = connected_components(fingerprint_links(classes.select("fingerprint"), radius), "a", "b")
    named = classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")
