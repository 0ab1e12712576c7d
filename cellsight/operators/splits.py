"""Train/test splits that keep whole cells together, and temporal folds inside cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsight.functions.columns import KEY
from cellsight.operators import positional as P

TEST_CELLS = ("CS2_36", "CS2_37")
TEST_FRACTION = 0.20
SEED = 42
N_FOLDS = 5


def split_named_cells(rows: DataFrame, test_cells=TEST_CELLS, validation_cells=()) -> DataFrame:
    """``split`` is 'test', 'validation' or 'train' by exact cell name."""
    cid = F.col("cell_id")
    test = cid.isin(list(test_cells)) if test_cells else F.lit(False)
    val = cid.isin(list(validation_cells)) if validation_cells else F.lit(False)
    return rows.withColumn("split", F.when(test, "test").when(val, "validation").otherwise("train"))


def cell_bucket(seed: int = SEED) -> Column:
    """0-99 from the MD5 of 'seed|series|cell_id': first 8 hex digits, unsigned, modulo 100."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("series"), F.col("cell_id")))
    return (F.conv(F.substring(h, 1, 8), 16, 10).cast("long") % 100).cast("long")


def split_cell_fraction(rows: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Adds ``bucket`` and ``split``; a cell's split depends only on its own name."""
    return (rows.withColumn("bucket", cell_bucket(seed))
            .withColumn("split", F.when(F.col("bucket") < F.lit(100.0 * fraction), "test")
                        .otherwise("train")))


def hold_out_cells(rows: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(rows to fit on, held-out rows): whole cells, those first in hash order held out.

    Two cells suffice for one on either side; fewer raise a ``ValueError``,
    as errors on rows that a model was fitted on say nothing about new cells.
    """
    place = F.hash(F.lit(seed), *KEY)  # 32 bits, which the percentile keeps exactly
    cells = rows.select(place.alias("place")).distinct()
    last, top, n = cells.agg(F.percentile_approx("place", fraction, 10_000), F.max("place"), F.count("*")).first()
    if n < 2:
        raise ValueError(f"{n} labelled cell(s): holding out whole cells needs two or more")
    last = min(last, top - 1)
    return rows.where(place > last), rows.where(place <= last)


def time_series_folds(rows: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Expanding-window folds per cell: one row per (fold, row) with role 'train' or 'test'.

    With n rows in a cell and t = n div (k + 1), fold i trains on positions up
    to s = n - (k - i) t and tests on the next t positions.
    """
    counts = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    pos = P.with_positions(rows, KEY, "cycle_index").join(counts, KEY)
    t = F.floor(F.col("_n") / (k + 1))
    s = F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_t")
    return (pos.withColumn("_t", t).where(F.col("_t") > 0)
            .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
            .withColumn("fold", F.col("fold").cast("long"))
            .withColumn("role", F.when(F.col(P.POS) <= s, "train")
                        .when(F.col(P.POS) <= s + F.col("_t"), "test"))
            .where(F.col("role").isNotNull())
            .drop("_n", "_t"))


def with_fold_bits(rows: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Adds ``trains`` and ``tests``: bit i tells whether fold i trains on the row, or tests it."""
    folds = time_series_folds(rows.select(*KEY, "cycle_index"), k)
    bit = F.expr("shiftleft(1L, CAST(fold AS INT))")
    bits = folds.groupBy(*KEY, "cycle_index").agg(F.bit_or(F.when(F.col("role") == "train", bit)).alias("trains"),
                                                  F.bit_or(F.when(F.col("role") == "test", bit)).alias("tests"))
    return (rows.join(bits, [*KEY, "cycle_index"], "left")
            .withColumns({name: F.coalesce(F.col(name), F.lit(0)).cast("long") for name in ("trains", "tests")}))


def _splits_sql():
    from cellsight.operators.features import FEATURE_MATRIX_CTE_SQL
    from cellsight.operators.cycles import CYCLE_CHAIN_CTES, SAMPLES_CTE
    named = FEATURE_MATRIX_CTE_SQL + """
SELECT series, cell_id, cycle_index,
       CASE WHEN cell_id IN ('CS2_36', 'CS2_37') THEN 'test' ELSE 'train' END AS split
FROM feature_matrix"""
    fraction = "WITH " + ",".join((SAMPLES_CTE,) + CYCLE_CHAIN_CTES) + """
SELECT series, cell_id, b AS bucket, CASE WHEN b < 20 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT series, cell_id,
             CAST(('0x' || substr(md5('42|' || series || '|' || cell_id), 1, 8))::UBIGINT % 100 AS BIGINT) AS b
      FROM ingest_fleet) t"""
    folds = FEATURE_MATRIX_CTE_SQL + """,
p AS (
  SELECT series, cell_id, cycle_index,
         row_number() OVER (PARTITION BY series, cell_id ORDER BY cycle_index) AS pos,
         count(*) OVER (PARTITION BY series, cell_id) AS n
  FROM feature_matrix
), f AS (
  SELECT p.*, CAST(i AS BIGINT) AS fold, n // 6 AS t, n - (5 - i) * (n // 6) AS s
  FROM p, range(5) r(i)
)
SELECT series, cell_id, cycle_index, fold,
       CASE WHEN pos <= s THEN 'train' ELSE 'test' END AS role
FROM f WHERE t > 0 AND pos <= s + t"""
    return named, fraction, folds


# Reference SQL (DuckDB) for the three splits with default parameters.
SPLIT_NAMED_CELLS_SQL, SPLIT_CELL_FRACTION_SQL, TIME_SERIES_FOLDS_SQL = _splits_sql()
