"""Reading the input tables with their explicit schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cellsight import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written at its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table from the folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table read as a stream of files; new files dropped next to it arrive as new rows."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet*")
