"""SimHash groups, tokens, packing and personal data against plain or library versions.  All texts are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from xxhash import xxh64_intdigest

from shoplake.llm import byte_bpe, packing, pii, simhash

SCHEMA = "doc_id long, text string, id string, fingerprint string, length string"


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    r = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    base = [" ".join(r.choices(words, k=60)) for _ in range(25)]
    near = [re.sub(r"w1\b", "w2", t) for t in base] + [t + " end" for t in base]
    return [None, "", " \t\n", "one", "one two", "One TWO", "a" * 50_000, "long text " * 20_000, base[0], base[0], *base, *near, "é ß 漢字  x"]


def plain_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_simhash_groups_equal_all_pairs(spark, radius):
    texts = odd_texts()
    found = {r["id"]: r for r in simhash.near_duplicate_groups(table(spark, texts), radius=radius).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert [found[i]["component_id"] for i in range(len(texts))] == group


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_join_dense_clusters_like_all_pairs(spark, radius):
    r = random.Random(radius)
    values = {r.getrandbits(64) for _ in range(6)}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 5))) for _ in range(40)}
    values = sorted(values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint long"), radius)

    def parts(pairs):
        root = {v: v for v in values}
        for a, b in pairs:
            low, high = sorted((root[a], root[b]))
            root = {v: low if x == high else x for v, x in root.items()}
        return root

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= radius]
    assert parts((r["a"] % 2**64, r["b"] % 2**64) for r in links.collect()) == parts(near)


def test_byte_tokens_equal_tiktoken_and_decode_to_the_text(spark):
    ranks = byte_bpe.load_ranks()
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(2)
    texts = odd_texts() + ["".join(r.choices(" \n\t\x1c\x85　 ab'sé1²-_.!😀漢\xa0don't", k=r.randint(1, 20))) for _ in range(500)] + ["<|endoftext|>"]
    for row in byte_bpe.decode(byte_bpe.encode(table(spark, texts), ranks), ranks).collect():
        assert row["ids"] == reference.encode_ordinary(texts[row["id"]] or "")
        assert row["decoded"].decode() == (texts[row["id"]] or "")


def test_word_tokens_equal_the_tokenizer_library():
    tokenizer = packing.WordTokenizer(packing.vocabulary_text())
    r = random.Random(3)
    texts = [t or "" for t in odd_texts()] + ["".join(r.choices(" \n\x85　abÀßµª²'sé1İΣς́-_.!😀\xa0\xad\0<|endoftext|>DON'T", k=r.randint(1, 20))) for _ in range(2000)]
    for text in [*texts, "a<|endoftext|>b"]:
        assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == tokenizer.exact.encode(text, add_special_tokens=False).ids


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - length)
    return len(gaps)


def test_packing_is_gapless_and_as_good_as_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 7)  # so that classes are ranked in parts
    r = random.Random(4)
    lengths = [r.choice([1, 1, 5, 40, r.randint(1, 100)]) for _ in range(400)] + [100] * 9
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "id long, piece int, length long")
    rows = packing.pack(pieces, 100).collect()
    assert sorted(r["id"] for r in rows) == list(range(len(lengths)))
    end = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == end.get(row["sequence_id"], 0)
        end[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(end.values()) <= 100
    assert len(end) == best_fit_decreasing(lengths, 100)


def test_pieces_cover_every_document(spark):
    texts = odd_texts()
    rows = packing.token_pieces(table(spark, texts), packing.vocabulary_text(), capacity=64).collect()
    tokenizer = packing.WordTokenizer(packing.vocabulary_text())
    for i, text in enumerate(texts):
        own = sorted((r["piece"], r["start"], r["length"]) for r in rows if r["id"] == i)
        total = len(tokenizer.ids(text or "")) // 4 + 1
        assert own == [(p, s, min(64, total - s)) for p, s in enumerate(range(0, total, 64))]
    assert packing.pack(packing.token_pieces(table(spark, []), packing.vocabulary_text())).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            fine = {
                "email": True,
                "ip": kind == "ip" and max(map(int, m[0].split("."))) < 256,
                "card": 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if fine[kind]:
                yield kind, *m.span()


def test_strict_spans_equal_their_patterns():
    r = random.Random(6)
    for _ in range(20_000):
        text = "".join(r.choices("0123456789012..@@--++ ()abx_é", k=r.randint(5, 40)))
        assert pii.base_spans(text) == list(plain_spans(text))
    assert pii.base_spans("a" * 200_000 + "@b") == []


@pytest.fixture(scope="module")
def scorer(spark):
    return pii.fit_scorer(spark)


def test_boosted_trees_tell_unseen_candidates_apart(scorer):
    right = total = 0
    for kind, line, label in pii.labelled_lines(600, seed=99):
        found = any(s[0] == kind for s in scorer.chosen(line))
        right, total = right + (found == bool(label)), total + 1
    assert right / total > 0.85


def test_redaction_keeps_everything_else(spark, scorer):
    docs = table(spark, [None, "", "write to jo@mail.example.com, or call +1 (212) 555-0100 now", 'token = "a3f9c2e17b04d8a3f9c2e17b04d8aa01"'])
    rows = sorted(pii.redact(docs, scorer=scorer).collect())
    assert [r["text"] for r in rows] == [None, "", "write to [EMAIL], or call [PHONE] now", 'token = "[TOKEN]"']
    assert [r["length"] for r in rows] == ["y"] * 4
    assert pii.mask("abcdef", [("x", 1, 4), ("y", 2, 5)]) == "a[X]f"


def test_phone_numbers_and_tokens_of_any_shape_are_masked(scorer):
    # Made-up numbers and a made-up token.
    for number in ["0171 2345678", "(030) 12345678", "5551234567", "555.123.4567", "0171 23456"]:
        text = f"please call {number} today"
        assert pii.mask(text, scorer.chosen(text)) == "please call [LOCAL_PHONE] today"
    assert ("local_phone", 5, 17) in pii.candidates("2024 0171 2345678")
    text = 'token = "' + "a3F9c2E17b04" * 50 + '"'
    assert pii.mask(text, scorer.chosen(text)) == 'token = "[TOKEN]"'


def test_default_files_come_from_the_tokenizer_folder():
    assert len(byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))) == 50256
