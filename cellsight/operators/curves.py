"""Incremental-capacity (ICA, dQ/dV) and differential-voltage (DVA, dV/dQ) analysis per cycle.

ICA runs on the charge leg (x = voltage, y = charge capacity), DVA on the
discharge leg (x = discharge capacity, y = voltage); DVA valleys are peaks of
the negated curve. Points of a leg are gathered JVM-side into one sorted
array per cycle (a leg holds a few hundred samples at most), then an
Arrow-batched pandas UDF runs the NumPy kernel of
:mod:`cellsight.functions.curve_kernels` on each curve and returns flat
columns or primitive arrays. A degenerate curve (fewer than 2 distinct x)
gives NULL features; zeros only mean "no peak".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsight.functions import curve_kernels as K
from cellsight.functions.columns import CYCLE_KEY, KEY
from cellsight.functions.reuse import landed

SUMMARY = T.StructType([T.StructField(n, T.DoubleType()) for n in
                        ("peak_height", "peak_x", "peak_width", "area", "second_height")])
PEAK_FIELDS = ("grid_index", "x", "height", "prominence", "width_steps")
PEAK_LISTS = T.StructType([T.StructField("grid_index", T.ArrayType(T.LongType())),
                           *[T.StructField(n, T.ArrayType(T.DoubleType())) for n in PEAK_FIELDS[1:]]])
GRID = "series string, cell_id string, cycle_index bigint, grid array<double>, values array<double>"

LEGS = {
    # curve: (sign of the leg's current, x column, y column)
    "ica": (1, "voltage_v", "charge_capacity_ah"),
    "dva": (-1, "discharge_capacity_ah", "voltage_v"),
}
#: Curves that are worked on at once: few enough for a core's cache, and for little memory where whole curves are returned.
TOGETHER = 256
CURVE_INPUTS = ["current_a", "voltage_v", "charge_capacity_ah", "discharge_capacity_ah"]


def leg_points(samples: DataFrame, curve: str, clustered: bool = True) -> DataFrame:
    """Per cycle: ``xs`` and ``ys`` of the leg, ordered by x then sample order.

    Fresh samples arrive hash-partitioned by cycle (see ``clean_samples``), so
    the grouping runs in the same stage as the dedup with no further
    exchange. Materialised samples (``clustered=False``) have lost that
    layout; they are re-partitioned by cycle into the session's fixed
    partition count, which adaptive coalescing leaves alone, so the
    CPU-heavy curve step keeps its parallelism.
    """
    sign, x, y = LEGS[curve]
    leg = F.col("current_a") > 0 if sign > 0 else F.col("current_a") < 0
    pts = F.array_sort(F.collect_list(F.struct(F.col(x).alias("x"), "path", "sheet_name", "row_number",
                                               F.col(y).alias("y"))))
    rows = samples.where(leg & F.col("voltage_v").isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
    if not clustered:
        parts = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartition(parts, *CYCLE_KEY)
    return (rows
            .groupBy(*CYCLE_KEY).agg(pts.alias("_pts"))
            .select(*CYCLE_KEY, F.transform("_pts", lambda p: p["x"]).alias("xs"),
                    F.transform("_pts", lambda p: p["y"]).alias("ys")))


def _curve(xs, ys, negate: bool):
    """(grid, smoothed derivative, curve searched for peaks), or None when degenerate."""
    r = K.smoothed_derivative(np.asarray(xs, dtype=float), np.asarray(ys, dtype=float))
    if r is None:
        return None
    grid, d = r
    return grid, d, (-d if negate else d)


def _with_peaks(xs: pd.Series, ys: pd.Series, negate: bool) -> Iterator[tuple]:
    """Every curve with its peaks (see :func:`curve_kernels.find_all_peaks`); both None when degenerate."""
    for at in range(0, len(xs), TOGETHER):
        curves = [_curve(x, y, negate) for x, y in zip(xs[at:at + TOGETHER], ys[at:at + TOGETHER])]
        peaks = iter(K.find_all_peaks([c[2] for c in curves if c is not None]))
        yield from ((None, None) if c is None else (c, next(peaks)) for c in curves)


def _summary(curve, peaks, negate: bool):
    if curve is None:
        return (None,) * 5
    grid, d, _ = curve
    area = float(np.trapezoid(np.abs(d), grid) if negate else np.trapezoid(np.clip(d, 0, None), grid))
    index, height, _, width = peaks
    if not index.size:
        return 0.0, 0.0, 0.0, area, 0.0
    top = height.argmax()  # the first of equally high ones
    second = np.delete(height, top).max(initial=0.0)
    return height[top], grid[index[top]], width[top], area, second


def _summary_udf(negate: bool):
    @F.pandas_udf(SUMMARY)
    def summarise(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        rows = [_summary(curve, peaks, negate) for curve, peaks in _with_peaks(xs, ys, negate)]
        return pd.DataFrame(rows, columns=SUMMARY.fieldNames(), dtype="float64")
    return summarise


def _peaks_udf(negate: bool):
    @F.pandas_udf(PEAK_LISTS)
    def list_peaks(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        none = (np.empty(0, np.int64), *[np.empty(0)] * 3)
        rows = []
        for curve, peaks in _with_peaks(xs, ys, negate):
            index, *measures = none if curve is None else peaks
            rows.append((index, np.empty(0) if curve is None else curve[0][index], *measures))
        return pd.DataFrame(rows, columns=list(PEAK_FIELDS))
    return list_peaks


def _grids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Grid and derivative of every curve that has one, a few at a time: they take far more room than their points."""
    for batch in batches:
        for at in range(0, len(batch), TOGETHER):
            part = batch.iloc[at:at + TOGETHER]
            curves = [_curve(x, y, False) for x, y in zip(part["xs"], part["ys"])]
            kept = [c for c in curves if c is not None]
            yield part.loc[[c is not None for c in curves], CYCLE_KEY].assign(grid=[c[0] for c in kept], values=[c[1] for c in kept])


def analyzed(samples: DataFrame, curve: str, clustered: bool = True) -> DataFrame:
    """Per cycle of the leg: struct ``a`` with the dominant peak, the area and the
    second-highest peak height (all NULL for a degenerate curve)."""
    pts = leg_points(samples, curve, clustered)
    return pts.select(*CYCLE_KEY, _summary_udf(curve == "dva")(F.col("xs"), F.col("ys")).alias("a"))


def ica_features(analysis: DataFrame) -> DataFrame:
    a = F.col("a")
    return analysis.select(*CYCLE_KEY, a["peak_height"].alias("ica_peak_height"),
                           a["peak_x"].alias("ica_peak_voltage"), a["peak_width"].alias("ica_peak_width"),
                           a["area"].alias("ica_area"))


def dva_features(analysis: DataFrame) -> DataFrame:
    a = F.col("a")
    return analysis.select(*CYCLE_KEY, a["peak_height"].alias("dva_valley_depth"),
                           a["peak_x"].alias("dva_valley_capacity"), a["area"].alias("dva_area"))


def ranked_peaks(ica: DataFrame, dva: DataFrame) -> DataFrame:
    """Per cycle: the two highest ICA peaks and the main DVA valley (0 if absent, NULL if degenerate)."""
    i = ica.select(*CYCLE_KEY, F.col("a.peak_height").alias("ica_peak1_height"),
                   F.col("a.peak_x").alias("ica_peak1_position"),
                   F.col("a.second_height").alias("ica_peak2_height"))
    d = dva.select(*CYCLE_KEY, F.col("a.peak_height").alias("dva_peak1_height"))
    return i.join(d, CYCLE_KEY, "full_outer")


def curve_peaks(samples: DataFrame) -> DataFrame:
    """Every qualifying ICA peak and DVA valley, ranked by height (then grid index) within its curve."""
    def rows(curve):
        lists = leg_points(samples, curve).select(
            *CYCLE_KEY, _peaks_udf(curve == "dva")(F.col("xs"), F.col("ys")).alias("p"))
        zipped = F.arrays_zip(*[F.col(f"p.{n}").alias(n) for n in PEAK_FIELDS])
        ranked = F.array_sort(F.transform(zipped, lambda e: F.struct(
            (-e["height"]).alias("_neg"), e["grid_index"].alias("_gi"), e.alias("e"))))
        return (lists.select(*CYCLE_KEY, F.lit(curve).alias("curve"),
                             F.posexplode(ranked).alias("_r", "_s"))
                .select(*CYCLE_KEY, "curve", *[F.col(f"_s.e.{n}").alias(n) for n in PEAK_FIELDS],
                        (F.col("_r") + 1).cast("long").alias("rank")))
    return rows("ica").unionByName(rows("dva"))


def curve_grid(samples: DataFrame, curve: str) -> DataFrame:
    """One row per grid point (0..999) of every non-degenerate curve: grid x and smoothed derivative."""
    x_name, v_name = ("voltage", "dqdv") if curve == "ica" else ("capacity", "dvdq")
    return (leg_points(samples, curve).mapInPandas(_grids, GRID)
            .select(*CYCLE_KEY, F.posexplode(F.arrays_zip(F.col("grid").alias("x"), F.col("values").alias("v"))).alias("gi", "z"))
            .select(*CYCLE_KEY, F.col("gi").cast("long").alias("grid_index"),
                    F.col("z.x").alias(x_name), F.col("z.v").alias(v_name)))


#: Voltages that capacity curves of all cycles are compared on.
SHARED_GRID = np.linspace(3.0, 4.2, K.BINS)
SHARED_CURVE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("peak_height", "peak_voltage", "area")])


def _on_shared_grid(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Derivative on the shared grid; outside the leg's own voltages, capacity is that of its first or last point."""
    return K.smooth(np.gradient(np.interp(SHARED_GRID, x, y), SHARED_GRID))


@F.pandas_udf(SHARED_CURVE)
def _shared_curve(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
    """Dominant peak and area of the derivative on the shared grid; NULL for fewer than 2 distinct voltages."""
    rows = []
    for at in range(0, len(xs), TOGETHER):
        curves = [None if x[0] == x[-1] else _on_shared_grid(x, y) for x, y in zip(xs[at:at + TOGETHER], ys[at:at + TOGETHER])]
        found = iter(K.find_all_peaks([d for d in curves if d is not None]))
        for d in curves:
            if d is None:
                rows.append((None, None, None))
                continue
            index, height, *_ = next(found)
            peak = (height.max(), SHARED_GRID[index[height.argmax()]]) if index.size else (None, None)
            rows.append((*peak, np.trapezoid(np.clip(d, 0, None), SHARED_GRID)))
    return pd.DataFrame(rows, columns=SHARED_CURVE.fieldNames(), dtype="float64")


@F.pandas_udf(T.DoubleType())
def _curve_distance(xs: pd.Series, ys: pd.Series, first_xs: pd.Series, first_ys: pd.Series) -> pd.Series:
    """Area between the curves of two legs on the shared grid."""
    return pd.Series([np.trapezoid(np.abs(_on_shared_grid(x, y) - _on_shared_grid(x0, y0)), SHARED_GRID)
                      for x, y, x0, y0 in zip(xs, ys, first_xs, first_ys)], dtype="float64")


def ica_aging(samples: DataFrame, health: DataFrame) -> DataFrame:
    """Each cycle's incremental-capacity curve on one voltage grid, against the cell's first.

    ``samples`` are those of charge legs and ``health`` has ``soh`` per cycle; cycles in both count. A
    cell's baseline is its cycle of lowest index. Peak changes are NULL where either curve has no peak.
    Legs are written once; each row then meets its cell's baseline, a single row per cell, so a
    long cell can be split over tasks. Rows carry the points of their leg, as its curve takes many times their room.
    """
    curves = leg_points(samples, "ica").join(health.select(*CYCLE_KEY, "soh"), CYCLE_KEY)
    curves = landed(curves.select(*CYCLE_KEY, "soh", "xs", "ys", _shared_curve(F.col("xs"), F.col("ys")).alias("c"))
                    .where(F.col("c.area").isNotNull()).select(*CYCLE_KEY, "soh", "xs", "ys", "c.*"), "ica_aging")
    first = curves.groupBy(*KEY).agg(F.min("cycle_index").alias("cycle_index"))
    baseline = curves.join(first, CYCLE_KEY, "left_semi").select(
        *KEY, F.col("peak_height").alias("h0"), F.col("peak_voltage").alias("v0"), F.col("xs").alias("xs0"), F.col("ys").alias("ys0"))
    return curves.join(baseline, KEY).select(
        *CYCLE_KEY, "soh", F.coalesce("peak_height", F.lit(0.0)).alias("peak_height"), F.coalesce("peak_voltage", F.lit(0.0)).alias("peak_voltage"),
        "area", (F.col("peak_height") - F.col("h0")).alias("height_change"), (F.col("peak_voltage") - F.col("v0")).alias("voltage_shift"),
        _curve_distance("xs", "ys", "xs0", "ys0").alias("curve_distance"))
