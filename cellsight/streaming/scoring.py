"""Predictions on streams: per-cell buffers of the update feed, and incoming scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.operators import requests as RQ
from cellsight.plans import scoring as SC
from cellsight.schemas import CYCLE_FIELDS
from cellsight.streaming import updates as SU
from cellsight.streaming.sinks import run_available

MIN_HISTORY = 10
STREAM_CONFIDENCE = 0.90


def buffers_to_sequences(buffers: DataFrame) -> DataFrame:
    """One row per cell: its buffer as a cycle history, oldest first."""
    rec = F.struct("cycle_index", *CYCLE_FIELDS)
    return (buffers.groupBy("cell_id")
            .agg(F.array_sort(F.collect_list(rec)).alias("sequence"),
                 F.max("cycle_index").alias("last_cycle_index"),
                 F.count(F.lit(1)).alias("n_cycles")))


def predict_buffers(served: SC.ServedModel, buffers: DataFrame,
                    confidence: float = STREAM_CONFIDENCE) -> DataFrame:
    seqs = (buffers_to_sequences(buffers).where(F.col("n_cycles") >= MIN_HISTORY)
            .withColumn("confidence_level", F.lit(confidence)))
    return SC.score_sequences(served, seqs).select(
        "cell_id", "last_cycle_index", "n_cycles", "rul_cycles", "lower_bound", "upper_bound",
        "confidence_level", "model_version")


def run_buffer_predictions(served: SC.ServedModel, updates: DataFrame, buffers: str, out: str, checkpoint: str):
    """Scores every cell that a batch brings updates of, from its buffer at ``buffers``; written by batch id."""
    merge = SU.merge_buffers(buffers)

    def write(df: DataFrame, batch_id: int) -> None:
        touched = merge(df, batch_id)
        if touched is not None:
            predict_buffers(served, touched).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return run_available(updates.writeStream.foreachBatch(write), checkpoint)


def run_request_scoring(served: SC.ServedModel, requests: DataFrame, out: str, rejects: str,
                        checkpoint: str):
    """Validates and scores requests as they arrive; a request delivered twice is answered once."""
    def write(df, batch_id):
        checked = RQ.parse_requests(df)
        checked.where(~F.col("valid")).drop("sequence") \
            .write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")
        SC.predict_requests(served, checked).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return run_available(requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(write),
                         checkpoint)
