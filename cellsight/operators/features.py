"""Trailing health features per cell: rolling statistics, lags, running totals.

Frames count rows (not cycle indices), include the current row, may be
partial at the start of a cell and never cross cells. The fade rate is the
least-squares slope of SOH on the row position, so gaps in the cycle index do
not bend it. Features are computed before any row is dropped, so warm-up rows
still feed the windows of later rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.functions.columns import KEY
from cellsight.functions.reuse import reuse
from cellsight.operators import positional as P
from cellsight.schemas import CYCLE_COLUMNS

ROLLING_WINDOWS = (5, 10, 20)
LAGS = (1, 2, 5)


def feature_names(windows=ROLLING_WINDOWS, lags=LAGS) -> list[str]:
    names = []
    for w in windows:
        names += [f"soh_roll_mean_{w}", f"soh_roll_std_{w}", f"capacity_roll_mean_{w}",
                  f"soh_fade_rate_{w}"]
    for k in lags:
        names += [f"soh_lag_{k}", f"capacity_lag_{k}"]
    return names + ["cumulative_capacity", "cycle_norm"]


def lag_names(lags=LAGS) -> list[str]:
    return [n for k in lags for n in (f"soh_lag_{k}", f"capacity_lag_{k}")]


def add_trailing_features(cycles: DataFrame, windows=ROLLING_WINDOWS, lags=LAGS,
                          block_rows: int = P.BLOCK_ROWS) -> DataFrame:
    """Adds ``pos`` and every rolling, lag, cumulative and ``cycle_norm`` column."""
    halo = max(max(windows) - 1, max(lags))
    cycles = reuse(cycles)
    rows = P.blocked(P.with_positions(cycles, KEY, "cycle_index"), halo, block_rows)
    w = P.block_window(KEY, "cycle_index")
    soh, cap = F.col("soh"), F.col("discharge_capacity")
    cols = {}
    for n in windows:
        frame = w.rowsBetween(-(n - 1), 0)
        cols[f"soh_roll_mean_{n}"] = F.avg(soh).over(frame)
        cols[f"soh_roll_std_{n}"] = F.coalesce(F.stddev_samp(soh).over(frame), F.lit(0.0))
        cols[f"capacity_roll_mean_{n}"] = F.avg(cap).over(frame)
        cols[f"soh_fade_rate_{n}"] = F.coalesce(
            F.regr_slope(soh, F.col(P.POS).cast("double")).over(frame), F.lit(0.0))
    for k in lags:
        cols[f"soh_lag_{k}"] = F.lag(soh, k).over(w)
        cols[f"capacity_lag_{k}"] = F.lag(cap, k).over(w)
    featured = P.running_sum(rows.withColumns(cols), KEY, "cycle_index",
                             "discharge_capacity", "cumulative_capacity")
    span = cycles.groupBy(*KEY).agg(F.min("cycle_index").alias("_lo"),
                                    F.max("cycle_index").alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    return (featured.where(~F.col(P.HALO))
            .join(span, KEY)
            .withColumn("cycle_norm", (F.col("cycle_index") - lo) / ((hi - lo) + F.lit(1e-8)))
            .drop("_lo", "_hi", P.BLOCK, P.HALO))


def feature_matrix(cycles: DataFrame, windows=ROLLING_WINDOWS, lags=LAGS,
                   block_rows: int = P.BLOCK_ROWS) -> DataFrame:
    """Labelled cycles with full lags and all trailing features.

    Censored cells (NULL ``rul`` on every row) are removed before the windows:
    windows never cross cells, so this changes no kept value and saves the
    work. Rows inside the lag warm-up are removed after.
    """
    labelled = cycles.where(F.col("rul").isNotNull())
    featured = add_trailing_features(labelled, windows, lags, block_rows)
    return (featured.dropna(subset=lag_names(lags))
            .select(*CYCLE_COLUMNS, *feature_names(windows, lags)))



def _feature_sql() -> str:
    from cellsight.operators.cycles import CYCLE_CHAIN_CTES, SAMPLES_CTE
    per_window = []
    for w in ROLLING_WINDOWS:
        f = f"OVER (PARTITION BY series, cell_id ORDER BY cycle_index ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
        per_window += [
            f"avg(soh) {f} AS soh_roll_mean_{w}",
            f"CASE WHEN pos = 1 THEN 0.0 ELSE stddev_samp(soh) {f} END AS soh_roll_std_{w}",
            f"avg(discharge_capacity) {f} AS capacity_roll_mean_{w}",
            f"CASE WHEN pos = 1 THEN 0.0 ELSE regr_slope(soh, pos) {f} END AS soh_fade_rate_{w}"]
    lags = []
    for k in LAGS:
        o = "OVER (PARTITION BY series, cell_id ORDER BY cycle_index)"
        lags += [f"lag(soh, {k}) {o} AS soh_lag_{k}", f"lag(discharge_capacity, {k}) {o} AS capacity_lag_{k}"]
    return ("WITH " + ",".join((SAMPLES_CTE,) + CYCLE_CHAIN_CTES) + """,
positioned AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY series, cell_id ORDER BY cycle_index) AS DOUBLE) AS pos
  FROM ingest_fleet WHERE rul IS NOT NULL
), featured AS (
  SELECT series, cell_id, cycle_index, discharge_capacity, voltage_mean, voltage_min, voltage_max,
         temp_mean, temp_max, soh, rul, pos,
         """ + ",\n         ".join(per_window + lags) + """,
         sum(discharge_capacity) OVER (PARTITION BY series, cell_id ORDER BY cycle_index
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_capacity,
         (cycle_index - min(cycle_index) OVER (PARTITION BY series, cell_id))
           / (max(cycle_index) OVER (PARTITION BY series, cell_id)
              - min(cycle_index) OVER (PARTITION BY series, cell_id) + 1e-8) AS cycle_norm
  FROM positioned
), feature_matrix AS (
  SELECT * EXCLUDE (pos) FROM featured WHERE pos > 5
)""")


# Reference SQL (DuckDB): the feature matrix as plain whole-cell windows.
FEATURE_MATRIX_CTE_SQL = _feature_sql()
FEATURE_MATRIX_SQL = FEATURE_MATRIX_CTE_SQL + "\nSELECT * FROM feature_matrix"
