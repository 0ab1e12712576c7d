"""Materialising an intermediate table that several branches of a plan read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from cellsight.session import run_folder


def reuse(df: DataFrame) -> DataFrame:
    """``df`` computed once for all its readers.

    With a checkpoint folder configured (``spark.checkpoint.dir``, a shared
    folder of the cluster), the rows are written there and the lineage is
    cut, so a lost executor costs a re-read, not a recomputation of the
    upstream shuffles. Without one, the rows are kept in executor memory and
    disk; lineage stays, so lost blocks are recomputed.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def landed(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint folder and read back.

    For tables whose readers need different columns or rows: each reads only its own.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
