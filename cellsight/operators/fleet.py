"""Fleet-level views of the cycle table: latest history, fade curve, EOL and SOH distributions, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsight.functions.columns import KEY
from cellsight.operators import cycles as C
from cellsight.operators import positional as P

HISTORY_LENGTH = 30


def latest_cycles(cycles: DataFrame, n: int = HISTORY_LENGTH) -> DataFrame:
    """The ``n`` highest cycles of each cell, ``position`` 1 (oldest kept) to the count kept.

    ``row_number() <= n`` lets Spark keep only the top ``n`` rows per cell in
    every map task before the shuffle (window group limit), so a long cell
    sends ``n`` rows per task, not its whole history.
    """
    newest_first = Window.partitionBy(*KEY).orderBy(F.col("cycle_index").desc())
    kept = cycles.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= n)
    return (kept.withColumn("_kept", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
            .select(*KEY, "cycle_index", (F.col("_kept") - F.col("_rn") + 1).cast("long").alias("position"),
                    "discharge_capacity", "soh", "temp_mean", "rul"))


def capacity_fade_curve(cycles: DataFrame) -> DataFrame:
    """Per series and cycle index: health statistics across the cells present."""
    return (cycles.groupBy("series", "cycle_index")
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.avg("soh").alias("soh_mean"), F.min("soh").alias("soh_min"),
                 F.max("soh").alias("soh_max"), F.stddev_samp("soh").alias("soh_std"),
                 F.avg("discharge_capacity").alias("capacity_mean")))


def eol_statistics(cycles: DataFrame) -> DataFrame:
    """Per series: cells, cells reaching EOL, and the distribution of their EOL cycle.

    The exact median keeps one counter per distinct EOL cycle value, which is
    bounded by the range of cycle indices, not by the number of cells.
    """
    cells = cycles.groupBy("series", "cell_id").agg(
        F.min(F.when(F.col("rul") == 0, F.col("cycle_index"))).alias("eol"))
    eol = F.col("eol")
    return (cells.groupBy("series")
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.count(eol).alias("n_eol"),
                 F.count_if(eol.isNull()).alias("n_censored"),
                 F.min(eol).alias("eol_min"), F.max(eol).alias("eol_max"),
                 F.avg(eol).alias("eol_mean"),
                 F.percentile(eol.cast("double"), F.lit(0.5)).alias("eol_median")))


def approx_soh_quantiles(cycles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per series: 5th, 50th and 95th SOH percentiles from a mergeable sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("soh", [0.05, 0.5, 0.95], accuracy)
    return (cycles.groupBy("series").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("series", "n", *[F.col("_q")[i].alias(n) for i, n in
                                     enumerate(["p05", "p50", "p95"])]))


def approx_telemetry_percentiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per series and step type: 1st, 50th and 99th voltage and temperature percentiles."""
    qs = [0.01, 0.5, 0.99]
    agg = samples.groupBy("series", "step_index").agg(
        F.count("voltage_v").alias("n_voltage"), F.count("temperature_c").alias("n_temperature"),
        F.percentile_approx("voltage_v", qs, accuracy).alias("_v"),
        F.percentile_approx("temperature_c", qs, accuracy).alias("_t"))
    names = ["p01", "p50", "p99"]
    return agg.select("series", "step_index", "n_voltage", "n_temperature",
                      *[F.col("_v")[i].alias(f"voltage_{n}") for i, n in enumerate(names)],
                      *[F.col("_t")[i].alias(f"temperature_{n}") for i, n in enumerate(names)])


def cycle_index_gaps(cycles: DataFrame) -> DataFrame:
    """Consecutive kept cycles of a cell whose indices differ by more than one."""
    rows = P.blocked(P.with_positions(cycles.select(*KEY, "cycle_index"), KEY, "cycle_index"), 1)
    prev = F.lag("cycle_index").over(P.block_window(KEY, "cycle_index"))
    return (rows.withColumn("after_cycle", prev).where(~F.col(P.HALO))
            .where(F.col("cycle_index") - F.col("after_cycle") > 1)
            .select(*KEY, "after_cycle", F.col("cycle_index").alias("next_cycle"),
                    (F.col("cycle_index") - F.col("after_cycle") - 1).alias("missing")))


def projected_end_of_life(cycles: DataFrame, threshold: float = 0.80) -> DataFrame:
    """Per kept cell: its fade rate and where it ends or is projected to end.

    The fade rate is the least-squares slope of SOH on cycle index over all
    the cell's kept cycles. A cell that reached end of life keeps its EOL
    cycle; a censored cell that is fading is projected from its last cycle
    along that slope to the first cycle strictly below ``threshold`` (as end
    of life itself is strict); a cell that is
    not fading gets no projection. One grouped aggregate, so a long cell is
    combined map-side like any other.
    """
    agg = (cycles.groupBy(*KEY)
           .agg(F.count(F.lit(1)).alias("n_cycles"), F.min("cycle_index").alias("first_cycle"),
                F.max("cycle_index").alias("last_cycle"),
                F.max_by("soh", "cycle_index").alias("last_soh"),
                F.regr_slope("soh", F.col("cycle_index").cast("double")).alias("_slope"),
                F.min(F.when(F.col("rul") == 0, F.col("cycle_index"))).alias("_eol")))
    slope = F.col("_slope")
    # First whole step k with last_soh + k * slope strictly below the threshold.
    ahead = F.floor((F.col("last_soh") - F.lit(threshold)) / -slope) + 1
    projected = (F.when(F.col("_eol").isNotNull(), F.col("_eol"))
                 .when(slope < 0, F.col("last_cycle") + ahead))
    return agg.select(*KEY, "n_cycles", "first_cycle", "last_cycle", "last_soh",
                      (slope * 100).alias("fade_per_100_cycles"),
                      F.col("_eol").isNotNull().alias("reached_eol"),
                      projected.cast("long").alias("projected_eol_cycle"),
                      (projected - F.col("last_cycle")).cast("long").alias("projected_rul"))


def warranty_survival(cells: DataFrame) -> DataFrame:
    """Product-limit survival per series from one row per cell.

    A cell fails at its ``eol_cycle``; one without is withdrawn alive at its
    last cycle and counts as at risk until then, so tests that stopped early
    don't look like failures. Cells are counted by exit cycle before the
    running sums, which see a row per series and cycle.
    """
    exits = (cells.withColumn("cycle_index", F.coalesce("eol_cycle", "last_cycle_index"))
             .groupBy("series", "cycle_index").agg(F.count(F.lit(1)).alias("n"), F.count("eol_cycle").alias("n_failed")))
    later = Window.partitionBy("series").orderBy(F.desc("cycle_index"))
    until = Window.partitionBy("series").orderBy("cycle_index")
    return (exits.withColumn("n_at_risk", F.sum("n").over(later)).where("n_failed > 0")
            .withColumn("survival", F.product(1 - F.col("n_failed") / F.col("n_at_risk")).over(until))
            .select("series", "cycle_index", "n_at_risk", "n_failed", "survival"))


# Reference SQL (DuckDB): survival as the product over the failures so far, each against all cells.
WARRANTY_SURVIVAL_SQL = C.DETECT_EOL_SQL.rsplit("\n", 1)[0] + """
, failures AS (
  SELECT e.series, e.eol_cycle AS cycle_index, count(*) AS n_failed,
         (SELECT count(*) FROM detect_eol a WHERE a.series = e.series
            AND coalesce(a.eol_cycle, a.last_cycle_index) >= e.eol_cycle) AS n_at_risk
  FROM detect_eol e WHERE e.eol_cycle IS NOT NULL GROUP BY e.series, e.eol_cycle)
SELECT f.series, f.cycle_index, f.n_at_risk, f.n_failed,
       (SELECT product(1 - g.n_failed / g.n_at_risk) FROM failures g
         WHERE g.series = f.series AND g.cycle_index <= f.cycle_index) AS survival
FROM failures f"""


def _fleet_sql():
    from cellsight.operators.cycles import CYCLE_CHAIN_CTES, SAMPLES_CTE
    head = "WITH " + ",".join((SAMPLES_CTE,) + CYCLE_CHAIN_CTES)
    latest = head + """
SELECT series, cell_id, cycle_index,
       CAST(count(*) OVER (PARTITION BY series, cell_id) - rn + 1 AS BIGINT) AS position,
       discharge_capacity, soh, temp_mean, rul
FROM (SELECT *, row_number() OVER (PARTITION BY series, cell_id ORDER BY cycle_index DESC) AS rn
      FROM ingest_fleet) t
WHERE rn <= 30"""
    fade = head + """
SELECT series, cycle_index, CAST(count(*) AS BIGINT) AS n_cells, avg(soh) AS soh_mean,
       min(soh) AS soh_min, max(soh) AS soh_max, stddev_samp(soh) AS soh_std,
       avg(discharge_capacity) AS capacity_mean
FROM ingest_fleet GROUP BY series, cycle_index"""
    eol = head + """
SELECT series, CAST(count(*) AS BIGINT) AS n_cells, CAST(count(eol) AS BIGINT) AS n_eol,
       CAST(count(*) - count(eol) AS BIGINT) AS n_censored, min(eol) AS eol_min, max(eol) AS eol_max,
       avg(eol) AS eol_mean, quantile_cont(eol, 0.5) AS eol_median
FROM (SELECT series, cell_id, min(CASE WHEN rul = 0 THEN cycle_index END) AS eol
      FROM ingest_fleet GROUP BY series, cell_id) t
GROUP BY series"""
    gaps = head + """
SELECT series, cell_id, after_cycle, cycle_index AS next_cycle, cycle_index - after_cycle - 1 AS missing
FROM (SELECT *, lag(cycle_index) OVER (PARTITION BY series, cell_id ORDER BY cycle_index) AS after_cycle
      FROM extract_cycles) t
WHERE cycle_index - after_cycle > 1"""
    projection = head + """,
a AS (
  SELECT series, cell_id, CAST(count(*) AS BIGINT) AS n_cycles, min(cycle_index) AS first_cycle,
         max(cycle_index) AS last_cycle, arg_max(soh, cycle_index) AS last_soh,
         regr_slope(soh, CAST(cycle_index AS DOUBLE)) AS slope,
         min(CASE WHEN rul = 0 THEN cycle_index END) AS eol
  FROM ingest_fleet GROUP BY series, cell_id
), p AS (
  SELECT *, CASE WHEN eol IS NOT NULL THEN eol
                 WHEN slope < 0 THEN last_cycle + floor((last_soh - 0.8) / -slope) + 1 END AS proj
  FROM a
)
SELECT series, cell_id, n_cycles, first_cycle, last_cycle, last_soh, slope * 100 AS fade_per_100_cycles,
       eol IS NOT NULL AS reached_eol, CAST(proj AS BIGINT) AS projected_eol_cycle,
       CAST(proj - last_cycle AS BIGINT) AS projected_rul
FROM p"""
    return latest, fade, eol, gaps, projection


# Reference SQL (DuckDB) for the fleet views.
(LATEST_CYCLES_SQL, CAPACITY_FADE_CURVE_SQL, EOL_STATISTICS_SQL, CYCLE_INDEX_GAPS_SQL,
 PROJECTED_END_OF_LIFE_SQL) = _fleet_sql()
