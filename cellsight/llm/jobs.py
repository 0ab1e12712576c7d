"""Jobs that prepare training data from a folder of tables.

Each takes ``(spark, root)``; ``root`` holds ``documents``, ``labels``,
``pages``, ``conversations`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.chat import rotate_perspectives
from cellsight.llm.clustering import cluster_vectors
from cellsight.llm.html_text import extract_main_text
from cellsight.llm.mixing import mix_sources, tempered_weights
from cellsight.llm.near_duplicates import group_near_duplicates
from cellsight.llm.packing import pack_documents
from cellsight.llm.quality import score_quality
from cellsight.llm.repeated_bytes import cut_repeated_bytes
from cellsight.llm.repeated_lines import drop_repeated_lines
from cellsight.llm.secrets import judge_strings, labelled_strings, list_strings, train_string_model
from cellsight.llm.shared import store
from cellsight.llm.toxicity import score_toxicity, train_toxicity
from cellsight.llm.vector_search import nearest_neighbours
from cellsight.sources.tables import table_path

#: From this score on, a document is predicted to be toxic.
TOXIC = 0.3
#: Tokenizer file in the folder of public vocabularies, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a stream that mixes the sources, small ones lifted."""
    docs = table(spark, root, "documents")
    return mix_sources(docs, tempered_weights(docs)).select("doc_id", "source", "mix_slot", "mix_block", "mix_offset")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What cutting strings of 400 bytes that occur twice leaves of every document."""
    cut = cut_repeated_bytes(table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation, rendered for each of its speakers as the assistant."""
    return rotate_perspectives(table(spark, root, "conversations"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a quarter held out by id."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_toxicity(docs, table(spark, root, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score_toxicity("text", model).alias("toxicity"))
            .select("doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= TOXIC).cast("int").alias("predicted"),
                    "toxicity.sentences"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier one holds."""
    return drop_repeated_lines(table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document by shared runs of three words, 85 per cent alike or more."""
    return group_near_duplicates(table(spark, root, "documents"), words_in_shingle=3, percent=85)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it is kept; trusted text is what labels call good."""
    scored = score_quality(table(spark, root, "documents"), table(spark, root, "labels").filter("quality = 1"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest vectors of every hundredth one, among all."""
    vectors = table(spark, root, "embeddings")
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score", "reranked")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every vector after ten rounds around eight centroids, with the distances' sums."""
    return cluster_vectors(table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, root, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return piece_places(pack_documents(table(spark, root, "documents"), tokenizer_file(), end_id=END_ID))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of passwords, keys and tokens in every document, by pattern and by a model of random strings."""
    strings = store(list_strings(table(spark, root, "documents").select("doc_id", "text")).drop("text"), "strings")
    found = judge_strings(strings, train_string_model(labelled_strings(strings)))
    by_rule = F.filter("secrets", lambda span: span["kind"] != "random")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_rule), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default that which ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def piece_places(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum for their tokens."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
