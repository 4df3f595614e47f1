"""The operators applied to the whole tables of a folder.

Each function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet``
and returns one row per document, piece, page, conversation or answer.  Texts,
ids and spans are reported as digests, so that results can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import byte_bpe, chat, graph_search, html_text, mixing, packing, phrases, pii, segment_search, simhash, token_alignment, toxicity, url_filter
from shoplake.sources.tables import read_table

#: Sites that aren't wanted, and exceptions.
URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]
#: A conversation whose texts look like a chat template's own control strings.
TRICKY_CONVERSATION = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]")]


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by strict kind, and the positions of all spans."""
    found = pii.find_spans(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.col("base.kind")
    counts = {f"n_{kind}": (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long") for kind in pii.BASE_KINDS}
    digests = {"base_sha256": _sha256(listed(F.col("base"))), "spans": listed(F.concat("base", "extra"))}
    return found.select(F.col("id").alias("doc_id"), *(c.alias(name) for name, c in {**counts, **digests}.items()))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level token ids, and the text that they decode to."""
    ranks = byte_bpe.load_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest rows of every twentieth embedding, by inner product."""
    base = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = graph_search.nearest_neighbours(base, base.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, cut where it is too long, in sequences of 4096 tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), packing.vocabulary_text())
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as one training text, described by what can be read back from it."""
    rows = read_table(spark, folder, "conversations").select("conv_id", "turn", "role", "text")
    tricky = spark.createDataFrame(TRICKY_CONVERSATION, "conv_id long, turn long, role string, text string")
    written = chat.format_chats(chat.gather_messages(rows.unionByName(tricky)))
    back = written.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"))
    back = back.withColumn("loss", chat.loss_text(F.col("turns")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _sha256(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_text(read_table(spark, folder, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), url_filter.page_links(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over three-word shingles, and its group of near copies."""
    found = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), width=3, radius=3)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out and never learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    grammar = toxicity.fit_grammar(docs, labels.where(~held_out))
    scored = toxicity.score_texts(docs.select("doc_id", "text"), grammar)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def best_matching_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows with the highest inner products for every twentieth embedding, in whole numbers."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), segment_search.scaled_components("embedding", 64).alias("vector"))
    found = segment_search.exact_neighbours(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    taken = (F.col("size") * F.col("repeats")).cast("long")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document."""
    found = token_alignment.align_tokenizers(read_table(spark, folder, "documents"), byte_bpe.load_ranks(), token_alignment.read_piece_model())
    return found.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.coalesce("groups", F.lit("")).alias("groups_sha256")
    )
