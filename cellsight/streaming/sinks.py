"""Batch-id keyed sinks and their current view."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cellsight.sources.tables import is_missing

#: Parts of a merged table. A batch rewrites the parts that it touches; more parts make each one smaller.
SHARDS = 16


def write_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that overwrites ``<path>/batch_id=<id>``: replays are idempotent."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _newest_shards(like: DataFrame, path: str, shards: list[int], before: int) -> DataFrame | None:
    """Rows (with the columns of ``like``) of the last version of each shard that a batch earlier than ``before`` wrote."""
    schema = StructType([*like.schema, StructField("batch_id", LongType()), StructField("shard", IntegerType())])
    try:
        rows = like.sparkSession.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    versions = (rows.where(F.col("shard").isin(shards) & (F.col("batch_id") < before))
                .groupBy("shard").agg(F.max("batch_id").alias("batch_id")).collect())
    # Literal folder values, so that only those folders are read.
    wanted = F.lit(False)
    for version in versions:
        wanted |= (F.col("shard") == version.shard) & (F.col("batch_id") == version.batch_id)
    return rows.where(wanted).select(like.columns)


def merge_batch(path: str, key: str, columns: list[str], merge: Callable[[DataFrame], DataFrame],
                shards: int = SHARDS) -> Callable[[DataFrame, int], DataFrame | None]:
    """A ``foreachBatch`` writer that merges a batch into a table kept in shards of ``key``.

    ``merge`` turns ``columns`` of old and new rows together into the rows to
    keep; it must not matter whether it sees rows at once or in steps. A batch
    writes the shards that it touches anew, below its own id, so replays are
    idempotent and the stream itself holds nothing between batches. Returns the
    rows now kept for the keys in the batch, or None if it is empty.
    """
    shard = F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")

    def write(df: DataFrame, batch_id: int) -> DataFrame | None:
        touched = [row.shard for row in df.select(shard.alias("shard")).distinct().collect()]
        if not touched:
            return None
        new = df.select(columns)
        stored = _newest_shards(new, path, touched, batch_id)
        merged, own = merge(new if stored is None else new.unionByName(stored)), f"{path}/batch_id={batch_id}"
        (merged.withColumn("shard", shard).repartition("shard")
         .write.mode("overwrite").partitionBy("shard").parquet(own))
        kept = df.sparkSession.read.schema(merged.schema).parquet(own)
        return kept.join(df.select(key).distinct(), key, "left_semi").select(merged.columns)
    return write


def newest_per_key(spark: SparkSession, path: str, key: list[str], schema: str | None = None) -> DataFrame:
    """Rows of the newest batch that wrote each key (the sink's current content)."""
    reader = spark.read
    try:
        rows = reader.parquet(path)
    except AnalysisException as error:
        if schema is None or not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    newest = rows.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [*key, "batch_id"], "left_semi").drop("batch_id", "shard")


def run_available(query_builder, checkpoint: str):
    """Starts a stream that processes everything available now, and waits for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
