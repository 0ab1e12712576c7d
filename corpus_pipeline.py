"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run``
writes each result as Parquet to shared storage and hands it to the next.
All stages but the last return the columns of ``documents``. Stages keep what
they have no reason to drop: null and empty texts, null ids, and columns that
they do not read.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm import jobs
from cellsight.llm.mixing import mix_sources, tempered_weights
from cellsight.llm.near_duplicates import group_near_duplicates
from cellsight.llm.packing import pack_documents
from cellsight.llm.repeated_bytes import cut_repeated_bytes
from cellsight.llm.shared import row_key, store
from cellsight.llm.toxicity import score_toxicity, train_toxicity

#: Bytes from which on a repeated string is cut; passages of 50 words are rarely shorter.
REPEAT_BYTES = 200

#: Documents that are handed to Python at a time. Executors keep the buffers for these.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python a thousand at a time; by default ten thousand go at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones does not find toxic."""
    small_batches(spark)
    model = train_toxicity(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.filter(score_toxicity("text", model)["score"] < jobs.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group that shares 80 per cent of its runs of five words.

    Rows repeated whole become one; documents without an id stay, and so does
    another text under the id of one that goes.
    """
    small_batches(spark)
    others = group_near_duplicates(docs, keyed=True).filter("NOT kept AND doc_id IS NOT NULL").select("k1", "k2")
    own = docs.select(F.struct(*docs.columns).alias("row"), *row_key("doc_id", "text"))
    return own.join(others, ["k1", "k2"], "left_anti").select("row.*").dropDuplicates()


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of ``REPEAT_BYTES`` that occur more than once; a cut character goes whole."""
    small_batches(spark)

    @F.pandas_udf("string")
    def characters(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: bytes(data).decode("utf-8", "ignore"))

    rest = tuple(name for name in docs.columns if name not in ("doc_id", "text", "n_chars"))
    cut = cut_repeated_bytes(docs, length=REPEAT_BYTES, carry=rest).withColumn("text", characters("kept"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents in the order of a fair mix of their sources."""
    mixed = mix_sources(docs, tempered_weights(docs)) if docs.take(1) else docs.selectExpr("*", "0 AS mix_slot", "0 AS mix_offset")
    return mixed.orderBy("mix_slot", "mix_offset", "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences, packed in the order of the mix.

    Files are read back by size, so the order is worked out again from the documents.
    """
    small_batches(spark)
    return jobs.piece_places(pack_documents(mix_by_source(spark, docs, sf_dir), jobs.tokenizer_file(), end_id=jobs.END_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeats),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
