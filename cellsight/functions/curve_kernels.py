"""NumPy kernels for one electrochemical curve (ICA dQ/dV or DVA dV/dQ).

Used inside Arrow-batched Spark tasks, one call per cycle leg. Steps:

1. order points by x (stable, so equal x keep sample order) and interpolate y
   linearly onto ``bins`` evenly spaced x from min to max, both included;
2. differentiate with central differences inside, one-sided at the ends;
3. smooth with a Savitzky-Golay filter (window 11, cubic); the first and last
   five outputs come from the cubic fitted to the first and last 11 points;
4. find peaks: interior local maxima (a flat top counts once, at its middle
   rounded down) with height >= 0, then prominence and width at half
   prominence (linear interpolation), keeping width >= 1 grid step.
"""

from __future__ import annotations

import numpy as np

BINS = 1000
WINDOW = 11

# Savitzky-Golay weights for window 11, cubic, each divided by 429.
# Rows 0-4 give the first five outputs from the first 11 points (the last
# five outputs use the same rows reversed); the last row is the interior filter.
SAVGOL_EDGE_ROWS = np.array([
    [339, 144, 24, -36, -51, -36, -6, 24, 39, 24, -36],
    [144, 123, 96, 66, 36, 9, -12, -24, -24, -9, 24],
    [24, 96, 123, 116, 86, 44, 1, -32, -44, -24, 39],
    [-36, 66, 116, 125.5, 106, 69, 26, -11.5, -32, -24, 24],
    [-51, 36, 86, 106, 103, 84, 56, 26, 1, -12, -6],
]) / 429.0
SAVGOL_INTERIOR = np.array([-36, 9, 44, 69, 84, 89, 84, 69, 44, 9, -36]) / 429.0


def resample(x: np.ndarray, y: np.ndarray, bins: int = BINS):
    """Grid and linearly interpolated y; None when x has fewer than 2 distinct values."""
    order = np.argsort(x, kind="stable")
    xs, ys = x[order], y[order]
    if xs.size < 2 or xs[0] == xs[-1]:
        return None
    grid = np.linspace(xs[0], xs[-1], bins)
    return grid, np.interp(grid, xs, ys)


def smooth(d: np.ndarray) -> np.ndarray:
    """Savitzky-Golay (11, 3) with polynomial-fit edges; unchanged when too short."""
    n = d.size
    if n <= WINDOW:
        return d
    half = WINDOW // 2
    out = np.empty_like(d)
    out[half:n - half] = np.convolve(d, SAVGOL_INTERIOR[::-1], mode="valid")
    out[:half] = SAVGOL_EDGE_ROWS @ d[:WINDOW]
    out[n - half:] = (SAVGOL_EDGE_ROWS @ d[n - WINDOW:][::-1])[::-1]
    return out


def smoothed_derivative(x: np.ndarray, y: np.ndarray, bins: int = BINS):
    """(grid, smoothed dy/dx on the grid), or None for a degenerate curve."""
    r = resample(x, y, bins)
    if r is None:
        return None
    grid, yi = r
    return grid, smooth(np.gradient(yi, grid))


def local_maxima(v: np.ndarray) -> np.ndarray:
    """Interior maxima; a plateau counts once at its middle (rounded down).

    Runs of equal values are compressed first; a run higher than both
    neighbouring runs is a maximum unless it touches either end.
    """
    n = v.size
    if n < 3:
        return np.zeros(0, dtype=np.int64)
    starts = np.flatnonzero(np.r_[True, v[1:] != v[:-1]])
    ends = np.r_[starts[1:] - 1, n - 1]
    vals = v[starts]
    up = np.r_[False, vals[1:] > vals[:-1]]
    down = np.r_[vals[:-1] > vals[1:], False]
    ok = up & down & (starts > 0) & (ends < n - 1)
    return ((starts[ok] + ends[ok]) // 2).astype(np.int64)


def _first_gap(gap: np.ndarray, step: int, beyond) -> np.ndarray:
    """For every peak, the first gap from ``gap`` on, in direction ``step``, that is not ``beyond``'s to pass."""
    gap, left = gap.copy(), np.arange(gap.size)
    while (left := left[beyond(left, gap[left])]).size:
        gap[left] += step
    return gap


def _crossing(v: np.ndarray, low: np.ndarray, top: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The point nearest ``top`` that is not above ``level``, between a lowest point and a top with nothing else between."""
    toward = np.where(top > low, 1, -1)
    reach = np.where(v[top] <= level, np.abs(top - low), 0)
    beyond = np.abs(top - low)
    while (open_ := np.flatnonzero(beyond - reach > 1)).size:
        middle = (reach[open_] + beyond[open_]) // 2
        fits = v[low[open_] + toward[open_] * middle] <= level[open_]
        reach[open_[fits]], beyond[open_[~fits]] = middle[fits], middle[~fits]
    return low + toward * reach


def find_all_peaks(curves: list[np.ndarray], min_height: float = 0.0, min_width: float = 1.0) -> list[tuple[np.ndarray, ...]]:
    """Qualifying peaks of each curve as arrays: index, height, prominence, and width at half prominence.

    On each side a peak's base is the lowest point before the first strictly higher one (or the edge). The width
    runs between the points nearest the peak that are not above ``height - prominence / 2``, linearly interpolated.

    Curves are laid end to end with endless walls between them, and all peaks are followed at once. Between two
    neighbouring tops lies one gap with one lowest point, so a peak only asks gaps, not points, how far it reaches.
    """
    sizes = np.array([len(curve) for curve in curves], dtype=np.int64)
    wall = np.array([np.inf])
    v = np.concatenate([wall, *[part for curve in curves for part in (curve, wall)]])
    v[np.isnan(v)] = np.inf
    first = np.cumsum(sizes + 1) - sizes
    starts = np.flatnonzero(np.r_[True, v[1:] != v[:-1]])
    ends, values = np.r_[starts[1:], v.size] - 1, v[starts]
    rises, falls = np.r_[True, values[1:] > values[:-1]], np.r_[values[:-1] > values[1:], True]
    is_top = rises & falls
    tops, lows = (starts[is_top] + ends[is_top]) // 2, starts[~rises & ~falls]  # gap i lies between tops i and i + 1
    height, depth = v[tops], v[lows]
    peaks = np.flatnonzero((height >= min_height) & (height < np.inf))
    own = height[peaks]

    def base(gap: np.ndarray, step: int) -> np.ndarray:
        """Lowest point of the gaps up to the first higher top."""
        found, far = depth[gap], step > 0

        def passes(which: np.ndarray, at: np.ndarray) -> np.ndarray:
            found[which] = np.minimum(found[which], depth[at])
            return height[at + far] <= own[which]

        _first_gap(gap, step, passes)
        return found

    prominence = own - np.maximum(base(peaks - 1, -1), base(peaks, 1))
    level = own - prominence * 0.5
    above = lambda which, at: depth[at] > level[which]
    before, after = _first_gap(peaks - 1, -1, above), _first_gap(peaks, 1, above)
    left, right = _crossing(v, lows[before], tops[before + 1], level), _crossing(v, lows[after], tops[after], level)
    with np.errstate(divide="ignore", invalid="ignore"):
        left_step = np.where(v[left] < level, (level - v[left]) / (v[left + 1] - v[left]), 0.0)
        right_step = np.where(v[right] < level, (level - v[right]) / (v[right - 1] - v[right]), 0.0)
    curve = np.searchsorted(first, tops[peaks], side="right") - 1
    offset = first[curve]
    width = (right - offset - right_step) - (left - offset + left_step)
    keep = width >= min_width
    cuts = np.searchsorted(curve[keep], np.arange(1, len(curves)))
    return list(zip(*[np.split(part[keep], cuts) for part in (tops[peaks] - offset, own, prominence, width)]))


def find_peaks(v: np.ndarray, min_height: float = 0.0, min_width: float = 1.0):
    """Qualifying peaks of one curve as a list of (index, height, prominence, width)."""
    return list(zip(*[part.tolist() for part in find_all_peaks([v], min_height, min_width)[0]]))


def dominant(peaks):
    """The highest peak, the first one on ties; None without peaks."""
    best = None
    for pk in peaks:
        if best is None or pk[1] > best[1]:
            best = pk
    return best
