"""Token alignment, phrases and source mixing against plain versions.  All texts are made up."""

from __future__ import annotations

import glob
import itertools
import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplake.llm import byte_bpe, mixing, phrases, queries, token_alignment

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def folder_with(spark, scratch_dir, rows):
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


def odd_texts():
    r = random.Random(3)
    words = ["the", "unbelievable", "naïve", "漢字", "x1y2", "...", "can't", "<|endoftext|>", "<s>", "▁", "🙂", "a\tb", "0x0A"]
    texts = [" ".join(r.choices(words, k=r.randint(1, 60))) for _ in range(40)]
    return [None, "", " ", "  two  spaces ", "\n \n x", "tab\t end\n", "\x00 nul", "é 　 wide", "z" * 3000, "many words " * 4000, *texts, texts[0]]


def plain_alignment(texts):
    """Per text: tokens as (id, start, end) of both tokenizers, or nothing where bytes differ."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    for text in texts:
        if not text:
            yield [], []
            continue
        a_ids, b_ids, sides = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text), []
        a_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a_ids]
        pieces = [b_model.id_to_piece(i) for i in b_ids]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, pieces)]
        for ids, parts in ((a_ids, a_bytes), (b_ids, b_bytes)):
            ends = np.cumsum([0, *map(len, parts)]).tolist()
            sides.append(list(zip(ids, ends, ends[1:])))
        same = b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode()
        yield sides if same else ([], [])


def test_alignment_equals_all_overlapping_pairs(spark, scratch_dir):
    texts = odd_texts()
    folder = folder_with(spark, scratch_dir, [(i, t, None, None, None) for i, t in enumerate(texts)])
    found = {r["doc_id"]: r for r in queries.aligned_tokens(spark, folder).collect()}
    aligned = []
    for a, b in plain_alignment(texts):
        links, j = [], 0
        for token, start, end in a:
            while b[j][2] <= start:
                j += 1
            links += [(token, other[0]) for other in itertools.takewhile(lambda other: other[1] < end, b[j:j + 3000])]
        aligned.append((a, b, links))
    counts = Counter(pair for *_, links in aligned for pair in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(found) == len(texts)
    for i, (a, b, links) in enumerate(aligned):
        shared = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [[[t[0] for t in side if low < t[2] <= high] for side in (a, b)] for low, high in zip([0, *shared], shared)] if len(a) < 3000 else None
        row = found[i]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (len(a), len(b), len(shared), len(links)), texts[i]
        assert row["count_sum"] == sum(counts[p] for p in links)
        assert row["n_best"] == sum(counts[p] == best[p[1]] for p in links)
        if groups is not None:
            text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
            assert row["groups_sha256"] == (sha256(text.encode()).hexdigest() if a else "")


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_merge_alike(size):
    r = random.Random(size)
    for _ in range(50):
        last = r.randint(1, 60)
        a, b = (np.array(sorted({*r.sample(range(1, last + 1), r.randint(1, last)), last})) for _ in range(2))
        links = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(a[i], b[j])]
        link_a, link_b, group_a, group_b = token_alignment.align(a, b, size)
        assert list(zip(link_a.tolist(), link_b.tolist())) == links
        shared = np.intersect1d(a, b)
        assert group_a.tolist() == np.searchsorted(shared, a).tolist() and group_b.tolist() == np.searchsorted(shared, b).tolist()
        sizes = np.diff(token_alignment.merge_pieces(a, b, size)).sum(axis=0)
        assert sizes.max() <= size + 1


def test_blocks_do_not_change_the_alignment(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts())], "doc_id long, text string").repartition(2)
    vocabularies = byte_bpe.load_ranks(), token_alignment.read_piece_model()
    small, large = (sorted(map(str, token_alignment.align_tokenizers(docs, *vocabularies, block_chars=n).collect())) for n in (200, 10**9))
    assert small == large
    assert token_alignment.align_tokenizers(docs.where("doc_id < 0"), *vocabularies).count() == 0
    assert token_alignment.align_tokenizers(docs.where("doc_id < 2"), *vocabularies).count() == 2


def plain_phrases(rows, least, keep):
    found, words = {}, Counter()
    for _, text, lang, *_ in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            piece = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(piece)
            counts.update(tuple(piece[i : i + n]) for n in range(1, 5) for i in range(len(piece) - n + 1))
    for lang, f in found.items():
        scored = []
        for p, a in f.items():
            if len(p) > 1 and a >= least:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                longer = [f[q] for q in f if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
                if 100 * max(longer, default=0) < 80 * a:
                    scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:keep], 1):
            yield lang, rank, p.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("range_words", [10**9, 150])
def test_phrases_equal_plain_counts(spark, range_words, monkeypatch):
    r = random.Random(4)
    words = ["New", "york", "é", "tea", "a\x1cb", "漢字", "x-y", "of", "THE", "\u2028", "'"]
    texts = [" ".join(r.choices(words, weights=range(11, 0, -1), k=40)) + r.choice(["", ".", "?!\n", ",, "]) for _ in range(60)]
    texts += [None, "", " \t ", "...", "w " * 500, "one\x0btwo", "New York tea", "z" * 20_000] + texts[:3]
    rows = [(i, t, r.choice(["en", "fr", None]), None, None) for i, t in enumerate(texts)]
    monkeypatch.setattr(phrases, "SHARD_WORDS", 300)
    monkeypatch.setattr(phrases, "RANGE_WORDS", range_words)
    found = phrases.collocations(spark.createDataFrame(rows, DOCUMENTS).repartition(3), least=5, keep=50)
    assert sorted(map(tuple, found.collect())) == sorted(plain_phrases(rows, 5, 50))
    assert phrases.collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0


def plain_targets(sizes, weights=(1, 2, 3)):
    """Share all words by weight, again and again, until no source gets more than three times its words."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, free, target = sum(sizes.values()), set(order), {}
    while True:
        each = left / max(1, sum(weight[s] for s in free))
        over = {s for s in free if each * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: each * weight[s] for s in free}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over


def test_mix_comes_near_its_targets(spark, scratch_dir):
    r = random.Random(9)
    share = {"b": 900, "a": 60, None: 40, "é": 5, "": 20, "z": 1}
    rows = [(len(share) * i + n, " ".join(["w"] * min(400, int(r.paretovariate(1.1) * 5))), "en", s, 1) for n, (s, k) in enumerate(share.items()) for i in range(k)]
    rows += [(-1, None, None, "a", 0), (-2, " \t\n", None, None, 0), (-3, None, None, "empty", 0), (None, "no id", None, "a", 5), rows[0]]
    folder = folder_with(spark, scratch_dir, rows)
    found = [r.asDict() for r in queries.mixed_documents(spark, folder).collect()]
    assert sorted(map(str, found)) == sorted(map(str, (r.asDict() for r in queries.mixed_documents(spark, folder).collect())))
    source = {row[0]: row[3] for row in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for row in found:
        s = source[row["doc_id"]]
        sizes[s] += row["size"]
        taken[s] += row["taken"]
        target[s] = row["target"]
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert len(found) == len(rows) and target == pytest.approx(plain_targets(sizes))
    for s in sizes:
        assert taken[s] <= target[s] + 1e-6
        longest = max(row["size"] for row in found if source[row["doc_id"]] == s)
        assert target[s] - taken[s] <= (25 if len([x for x in rows if x[3] == s]) > 30 else longest)
    assert mixing.mix(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_large_blocks_are_stored_a_few_together(spark, scratch_dir):
    blocks = spark.range(0, 40, 1, 1).selectExpr("id as block", "cast(array_join(transform(sequence(1, 20000), i -> sha2(string(id * 20000 + i), 256)), '') as binary) as links")
    assert token_alignment.store_blocks(blocks, f"{scratch_dir}/blocks").count() == 40
    (path,) = glob.glob(f"{scratch_dir}/blocks/*.parquet")
    stored = pq.ParquetFile(path).metadata
    assert max(stored.row_group(i).total_byte_size for i in range(stored.num_row_groups)) < 24 << 20
