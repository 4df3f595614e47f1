"""The stages from raw documents to packed sequences, on made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string"


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    r = random.Random(1)
    words = ["".join(r.choices("abcdefghijk", k=5)) for _ in range(400)]
    texts = [" ".join(r.choices(words, k=80)) for _ in range(60)]
    rows = [(i, t + (" you vile grunk" if i < 12 else ""), "en", None, len(t), "x") for i, t in enumerate(texts)]
    rows += [(100, texts[20], None, "s", None, None), (101, texts[21] + " jo@mail.example.com", "en", "s", 1, None), (102, None, None, None, None, None), (103, "", None, None, 0, None)]
    rows += [rows[30], (None, None, None, None, None, None), (None, texts[40], None, None, None, None)]
    spark.createDataFrame([(i, int(i < 12)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, after = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, str(tmp_path))
        assert name == "packing" or made.schema == docs.schema
        docs = after[name] = made.checkpoint()
    ids = {name: [r["doc_id"] for r in df.collect()] for name, df in after.items()}
    assert sorted(i for i in ids["toxicity"] if i is not None) == sorted([*range(12, 60), 30, 100, 101, 102, 103])
    kept = {*range(12, 60), 101, 102} - {21}
    assert sorted(i for i in ids["near_duplicates"] if i not in (None, 21, 101)) == sorted(kept - {101})
    assert ids["near_duplicates"].count(None) == 0  # both have a copy with an id
    assert not after["personal_data"].where("text like '%@%'").count()
    assert sorted(map(str, ids["packing"])) == sorted(map(str, ids["personal_data"]))


def test_rows_are_compared_by_text_whatever_their_id(spark, tmp_path):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, b), (1, b), (2, b), (None, c), (None, c), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, a), (1, b), (None, c)]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
