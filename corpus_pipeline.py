"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, personal
data is masked, and what is left is packed into sequences of 4096 tokens.
Every stage takes ``(spark, docs, folder)``; ``folder`` holds the tables
beside the documents.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import packing, pii, simhash, toxicity
from shoplake.sources.tables import read_table
from shoplake.sources.warehouse import new_run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half; texts without words stay."""
    grammar = toxicity.fit_grammar(docs, read_table(spark, folder, "labels"))
    return toxicity.score_texts(docs, grammar, score_col="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows are told apart by id and text, so unrelated texts that share an id all
    stay.  A document without an id only stays where no copy has one.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    keyed = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc"), digest.alias("digest")))
    groups = simhash.near_duplicate_groups(keyed, "_row", width=3, radius=3)
    first = groups.where("id = component_id").select(F.col("id").alias("_row")).distinct()
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` counted anew."""
    masked = pii.redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.pack(packing.token_pieces(docs, packing.vocabulary_text())).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's result is written below the session's shared checkpoint
    folder and read again, so a lost executor never repeats earlier stages.
    """
    docs, written = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{written}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
