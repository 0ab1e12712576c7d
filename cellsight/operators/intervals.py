"""Prediction intervals from repeated stochastic passes, and their calibration.

Each window's draws are a list column; mean, deviation and quantiles are
computed with array expressions on the row itself, so no shuffle is needed.
Quantiles interpolate linearly between order statistics at position
``q * (n - 1)`` counted from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFIDENCE = 0.90
CALIBRATION_LEVELS = (0.5, 0.8, 0.9, 0.95)


def array_mean(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x) / F.size(a)


def array_std(a: Column) -> Column:
    """Sample deviation (n - 1); NULL for a single value."""
    mean = array_mean(a)
    ss = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.sqrt(F.try_divide(ss, F.size(a) - 1))


def array_quantile(sorted_a: Column, q: Column) -> Column:
    """Linear-interpolation quantile of an ascending array (1-based element access)."""
    h = q * (F.size(sorted_a) - 1)
    lo = F.floor(h).cast("int")
    hi = F.ceil(h).cast("int")
    vlo = F.element_at(sorted_a, lo + 1)
    vhi = F.element_at(sorted_a, hi + 1)
    return vlo + (h - lo) * (vhi - vlo)


def with_interval(draws: DataFrame, c: Column, values: str = "draws") -> DataFrame:
    s = F.array_sort(F.col(values))
    return draws.withColumns({
        "lower_bound": array_quantile(s, (1 - c) / 2),
        "upper_bound": array_quantile(s, (1 + c) / 2)})


def prediction_intervals(draws: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    d = F.col("draws")
    out = with_interval(draws, F.lit(confidence))
    return out.select("window_id", "cell_id", "cycle_index", "rul_true",
                      F.size(d).cast("long").alias("n_draws"),
                      array_mean(d).alias("rul_mean"), array_std(d).alias("rul_std"),
                      "lower_bound", "upper_bound", F.lit(confidence).alias("confidence_level"))


def calibration_score(draws: DataFrame, levels=CALIBRATION_LEVELS) -> DataFrame:
    """Empirical coverage of the draw intervals at each nominal level, per model version."""
    lv = draws.withColumn("confidence_level", F.explode(F.array(*[F.lit(float(x)) for x in levels])))
    iv = with_interval(lv, F.col("confidence_level"))
    inside = (F.col("lower_bound") <= F.col("rul_true")) & (F.col("rul_true") <= F.col("upper_bound"))
    gap = F.col("coverage") - F.col("confidence_level")
    return (iv.groupBy("model_version", "confidence_level")
            .agg(F.count(F.lit(1)).alias("n_windows"), F.avg(inside.cast("double")).alias("coverage"))
            .withColumn("gap", gap)
            .withColumn("verdict", F.when(F.col("gap") < 0, "overconfident")
                        .when(F.col("gap") > 0, "underconfident").otherwise("calibrated")))


# Reference SQL (DuckDB) for the interval queries.
PREDICTION_INTERVALS_SQL = """
SELECT window_id, cell_id, cycle_index, rul_true, CAST(len(draws) AS BIGINT) AS n_draws,
       list_avg(draws) AS rul_mean, list_aggregate(draws, 'stddev_samp') AS rul_std,
       list_aggregate(draws, 'quantile_cont', 0.05) AS lower_bound,
       list_aggregate(draws, 'quantile_cont', 0.95) AS upper_bound, 0.9 AS confidence_level
FROM dropout_draws"""
CALIBRATION_SCORE_SQL = """
WITH l AS (
  SELECT model_version, rul_true, list_sort(draws) AS s, len(draws) AS n, c
  FROM dropout_draws, (VALUES (0.5::DOUBLE), (0.8::DOUBLE), (0.9::DOUBLE), (0.95::DOUBLE)) v(c)
), h AS (
  SELECT *, (1 - c) / 2 * (n - 1) AS hl, (1 + c) / 2 * (n - 1) AS hh FROM l
), i AS (
  SELECT model_version, c, rul_true,
         s[CAST(floor(hl) AS BIGINT) + 1] + (hl - floor(hl)) * (s[CAST(ceil(hl) AS BIGINT) + 1] - s[CAST(floor(hl) AS BIGINT) + 1]) AS lo,
         s[CAST(floor(hh) AS BIGINT) + 1] + (hh - floor(hh)) * (s[CAST(ceil(hh) AS BIGINT) + 1] - s[CAST(floor(hh) AS BIGINT) + 1]) AS hi
  FROM h
), cov AS (
  SELECT model_version, c, CAST(count(*) AS BIGINT) AS n_windows,
         avg(CAST(lo <= rul_true AND rul_true <= hi AS DOUBLE)) AS coverage
  FROM i GROUP BY model_version, c
)
SELECT model_version, c AS confidence_level, n_windows, coverage, coverage - c AS gap,
       CASE WHEN coverage - c < 0 THEN 'overconfident' WHEN coverage - c > 0 THEN 'underconfident'
            ELSE 'calibrated' END AS verdict
FROM cov"""
