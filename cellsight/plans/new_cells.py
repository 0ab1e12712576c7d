"""From delivered workbooks to a prediction, or the reason for none, for every newly tested cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsight.functions.columns import KEY
from cellsight.functions.reuse import landed, reuse
from cellsight.operators import cycles as C
from cellsight.operators.requests import MIN_CYCLES
from cellsight.plans import features as PF
from cellsight.plans import scoring as SC
from cellsight.schemas import CYCLE_FIELDS
from cellsight.sources.samples import clean_samples, with_folder_keys


def latest_history(records: DataFrame, length: int = SC.HISTORY) -> DataFrame:
    """The last ``length`` cycles of each cell as one array, oldest first.

    Each task keeps no more than that many cycles of a cell before they are shuffled.
    """
    latest = Window.partitionBy(*KEY).orderBy(F.col("cycle_index").desc())
    return (records.withColumn("_place", F.row_number().over(latest)).where(F.col("_place") <= length)
            .groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("cycle_index", *CYCLE_FIELDS))).alias("sequence")))


def predict_new_cells(served: SC.ServedModel, files: DataFrame, rows: DataFrame, specs: DataFrame, confidence: float = SC.CONFIDENCE) -> DataFrame:
    """One row per cell among the paths of ``files``, whatever could be read of it.

    ``rows`` are the decoded sample rows. ``status`` is the first that fits of 'no cycles', 'end of life',
    'too short' and 'predicted'; only the last comes with a prediction.
    """
    samples = landed(clean_samples(rows, PF.SAMPLE_INPUTS), "new_samples")
    cycles = reuse(C.extract_cycles(samples, specs))
    delivered = with_folder_keys(files.select("path")).groupBy(*KEY).agg(F.count("*").alias("n_files"))
    read = rows.select(*KEY, "path").distinct().groupBy(*KEY).agg(F.count("*").alias("n_read"))
    last = cycles.groupBy(*KEY).agg(F.count("*").alias("n_cycles"), F.max("cycle_index").alias("last_cycle_index"), F.max_by("soh", "cycle_index").alias("soh"))
    zero = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_read", "n_cycles")]
    status = (F.when(F.col("n_cycles") == 0, "no cycles").when(F.col("soh") < C.EOL_THRESHOLD, "end of life")
              .when(F.col("n_cycles") < MIN_CYCLES, "too short").otherwise("predicted"))
    cells = (delivered.join(read, KEY, "left").join(last, KEY, "left")
             .select(*KEY, "n_files", *zero, "last_cycle_index", "soh").withColumn("status", status))
    asked = (latest_history(PF.request_records(samples, cycles)).join(cells.where(F.col("status") == "predicted").select(*KEY), KEY, "left_semi")
             .withColumn("confidence_level", F.lit(confidence)))
    return cells.join(SC.score_sequences(served, asked).drop("sequence"), KEY, "left").select(
        *cells.columns, "rul_cycles", "lower_bound", "upper_bound", "confidence_level", "model_version")
