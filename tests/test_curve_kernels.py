"""The curve kernel against the definition of a peak and analytic curves."""

from itertools import groupby

import numpy as np
import pytest

from cellsight.functions import curve_kernels as K


def direct_peaks(v, min_height=0.0):
    """Peaks by their definition: a run of equal values above both neighbours, measured
    against the lowest points of the stretches around it that nothing higher interrupts."""
    runs = [[i for i, _ in group] for _, group in groupby(enumerate(v), key=lambda x: x[1])]
    found = []
    for before, run, after in zip(runs, runs[1:], runs[2:]):
        top = v[run[0]]
        if top < min_height or v[before[-1]] > top or v[after[0]] > top:
            continue
        middle = (run[0] + run[-1]) // 2
        higher = np.flatnonzero(v > top)
        left = v[max(higher[higher < middle], default=-1) + 1:middle + 1]
        right = v[middle:min(higher[higher > middle], default=len(v))]
        prominence = top - max(left.min(), right.min())
        level = top - prominence / 2

        def crossing(side):
            """Distance from the peak to where the curve first falls to ``level``."""
            away = np.flatnonzero(side <= level)[0]
            return away - (level - side[away]) / (side[away - 1] - side[away])

        found.append((middle, top, prominence, crossing(left[::-1]) + crossing(right)))
    return found


@pytest.mark.parametrize("seed", range(40))
def test_peaks_follow_their_definition(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(3, 400))
    v = np.round(rng.normal(size=n).cumsum(), int(rng.integers(0, 3)))  # rounding makes plateaus
    got = K.find_peaks(v, min_width=0.0)
    want = direct_peaks(v)
    assert [g[0] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        assert g == pytest.approx(w, rel=1e-9, abs=1e-9)
    assert K.find_peaks(v) == [g for g in got if g[3] >= 1.0]


def test_many_curves_at_once_keep_apart():
    """Made-up curves of different lengths, one of them without any peak and one with a missing value."""
    rng = np.random.default_rng(5)
    curves = [np.round(rng.normal(size=n).cumsum(), 1) for n in (300, 3, 40, 1000)] + [np.arange(20.0), np.array([0, 2, 0, np.nan, 1, 5, 1])]
    together = K.find_all_peaks(curves, min_width=0.0)
    assert [list(zip(*peaks)) for peaks in together] == [K.find_peaks(v, min_width=0.0) for v in curves]
    assert [index.tolist() for index, *_ in together[4:]] == [[], [1, 5]]


def test_plateau_counts_once_at_middle():
    v = np.array([0, 1, 3, 3, 3, 3, 1, 0, 2, 2, 0], dtype=float)
    assert list(K.local_maxima(v)) == [3, 8]
    assert list(K.local_maxima(np.array([0, 1, 1.0]))) == []


def test_savgol_keeps_cubics():
    x = np.linspace(-2, 3, 50)
    y = 0.5 * x ** 3 - x ** 2 + 2 * x - 1
    assert np.allclose(K.smooth(y), y, atol=1e-9)


def test_linear_curve_areas():
    v = np.linspace(3, 4, 200)
    grid, d = K.smoothed_derivative(v, 2 * v)
    assert np.trapezoid(np.clip(d, 0, None), grid) == pytest.approx(2.0, rel=1e-9)
    grid, d = K.smoothed_derivative(2 * v, v)
    assert np.trapezoid(np.abs(d), grid) == pytest.approx(1.0, rel=1e-9)


def test_single_logistic_peak():
    v = np.linspace(3.2, 4.2, 2001)
    q = 1 / (1 + np.exp(-(v - 3.7) / 0.05))
    grid, d = K.smoothed_derivative(v, q)
    top = K.dominant(K.find_peaks(d))
    assert top[1] == pytest.approx(5.0, rel=0.01)
    assert grid[top[0]] == pytest.approx(3.7, abs=0.002)
    assert top[3] == pytest.approx(176, rel=0.02)
    assert np.trapezoid(np.clip(d, 0, None), grid) == pytest.approx(1.0, rel=0.01)


def test_convex_curve_has_no_peak():
    grid_v = np.linspace(3, 4, 1000)
    grid, d = K.smoothed_derivative(grid_v, grid_v ** 2)
    assert K.find_peaks(d) == []
    assert np.trapezoid(np.clip(d, 0, None), grid) == pytest.approx(7.0, rel=1e-3)


def test_degenerate_curve():
    assert K.smoothed_derivative(np.array([3.7, 3.7, 3.7]), np.array([0.1, 0.2, 0.3])) is None
    assert K.smoothed_derivative(np.array([3.7]), np.array([0.1])) is None
