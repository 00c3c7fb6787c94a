"""The smoothing fit against a brute-force search over both parameters."""

from __future__ import annotations

import numpy as np
import pytest

from spendscope.functions.smoothing import fit_ses


def brute_sse(y, a, level0):
    level, sse = level0, 0.0
    for v in y:
        sse += (v - level) ** 2
        level = a * v + (1 - a) * level
    return sse, level


def brute_best_at(y, a):
    c, w, rr, wr, ww = 0.0, 1.0, 0.0, 0.0, 0.0
    for v in y:
        r = v - c
        rr, wr, ww = rr + r * r, wr + w * r, ww + w * w
        c, w = a * v + (1 - a) * c, (1 - a) * w
    return brute_sse(y, a, wr / ww)[0]


def brute_best(y):
    """Least error over a fine grid of weights, with the exact best initial level for each."""
    best = None
    for a in np.linspace(0, 1, 20001):
        # For a fixed weight the error is quadratic in the initial level; solve it exactly.
        c, w, rr, wr, ww = 0.0, 1.0, 0.0, 0.0, 0.0
        for v in y:
            r = v - c
            rr, wr, ww = rr + r * r, wr + w * r, ww + w * w
            c, w = a * v + (1 - a) * c, (1 - a) * w
        l0 = wr / ww
        sse, final = brute_sse(y, a, l0)
        if best is None or sse < best[0]:
            best = (sse, final)
    return best


@pytest.mark.parametrize(
    "series, expected",
    [([2, 2, 2], 2.0), ([10, 20, 10], 13.333333), ([10, 20, 30, 40], 40.0)],
)
def test_known_series(series, expected):
    _, _, fc = fit_ses([np.array(series, dtype=float)])
    assert fc[0] == pytest.approx(expected, rel=1e-4)


def test_continuous_weight_beats_a_coarse_grid():
    # On a 0.01 grid this series picks a = 0.74 and forecasts 20.6111; the
    # continuous optimum lies between grid points and has a smaller error.
    y = np.array([10, 12, 11, 20, 18, 22, 19, 21], dtype=float)
    alpha, level0, fc = fit_ses([y])
    ours, _ = brute_sse(y, alpha[0], level0[0])
    grid = min(brute_best_at(y, a) for a in np.linspace(0, 1, 101))
    assert ours <= grid
    assert fc[0] == pytest.approx(20.61, abs=0.01)


def test_random_series_reach_least_error():
    rng = np.random.default_rng(7)
    series = []
    for n in [3, 4, 5, 8, 12, 24, 36, 60]:
        for shape in range(3):
            base = rng.normal(100, 30, n)
            if shape == 1:
                base = base + np.arange(n) * 5
            if shape == 2:
                base = np.cumsum(rng.normal(0, 10, n)) + 50
            series.append(base)
    alpha, level0, fc = fit_ses(series)
    for y, a, l0, f in zip(series, alpha, level0, fc):
        ours, final = brute_sse(y, a, l0)
        assert final == pytest.approx(f, rel=1e-9, abs=1e-9)
        least, _ = brute_best(y)
        assert ours <= least * (1 + 1e-6) + 1e-9


def test_a_fit_does_not_depend_on_the_series_beside_it():
    rng = np.random.default_rng(8)
    series = [rng.gamma(1, 100, size=int(n)).round() for n in rng.integers(1, 40, 2500)]
    together = np.array(fit_ses(series))
    for i in range(0, len(series), 100):
        assert together[:, i] == pytest.approx(np.ravel(fit_ses([series[i]])), abs=1e-9)
