"""Simple exponential smoothing fitted by least squares, for many series at once.

Model: level_t = a * y_t + (1 - a) * level_(t-1), predicting y_t by level_(t-1).
Both the weight a in [0, 1] and the initial level are chosen to minimise the
sum of squared one-step errors. For a fixed a every prediction is linear in
the initial level, so one pass over the series gives the best initial level
in closed form; only a is searched: a coarse grid, then golden-section search
around every grid point that is lower than its neighbours. All series of a batch
are fitted together with numpy arrays of shape (series, candidates).
"""

from __future__ import annotations

import numpy as np

_GRID = 51
_GOLDEN_STEPS = 48
_BLOCK = 2048
_INV_PHI = (np.sqrt(5.0) - 1.0) / 2.0


def _evaluate(y: np.ndarray, sizes: np.ndarray, a: np.ndarray):
    """Least error, forecast and initial level for each series and candidate weight.

    y: (B, N) values; sizes: (B,) lengths of the series, longest first, so that each
    step works on the first rows only; a: (B, K) weights. Returns (B, K) arrays.
    """
    c = np.zeros_like(a)
    w = np.ones_like(a)
    rr = np.zeros_like(a)
    wr = np.zeros_like(a)
    ww = np.zeros_like(a)
    keep = 1.0 - a
    for t, m in enumerate(np.searchsorted(-sizes, -np.arange(y.shape[1]))):
        yt = y[:m, t : t + 1]
        r = yt - c[:m]
        rr[:m] += r * r
        wr[:m] += w[:m] * r
        ww[:m] += w[:m] * w[:m]
        c[:m] *= keep[:m]
        c[:m] += a[:m] * yt
        w[:m] *= keep[:m]
    level0 = wr / ww
    sse = np.maximum(rr - wr * level0, 0.0)
    return sse, c + w * level0, level0


def fit_ses(series: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fits every series; returns (weight, initial level, forecast) arrays.

    Series of similar length are fitted together, in blocks small enough for the
    processor's cache.
    """
    order = np.argsort([-len(s) for s in series], kind="stable")
    fits = np.zeros((3, len(series)))
    for start in range(0, len(order), _BLOCK):
        block = order[start : start + _BLOCK]
        fits[:, block] = _fit_block([series[i] for i in block])
    return tuple(fits)


def _fit_block(series: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fits series that are sorted by length, longest first.

    Each series is shifted by its first value before fitting (the model is
    shift-equivariant), which keeps the error sums well conditioned.
    """
    b = len(series)
    sizes = np.array([len(s) for s in series])
    y = np.zeros((b, sizes[0]))
    first = np.array([float(s[0]) for s in series])
    for i, s in enumerate(series):
        y[i, : len(s)] = np.asarray(s, dtype=float) - first[i]

    grid = np.linspace(0.0, 1.0, _GRID)
    sse, _, _ = _evaluate(y, sizes, np.broadcast_to(grid, (b, _GRID)).copy())
    # The error can have several valleys, and the lowest may lie between two poor grid points.
    # Each valley is refined as a row of its own.
    edged = np.pad(sse, ((0, 0), (1, 1)), constant_values=np.inf)
    owner, best = np.nonzero((sse < edged[:, :-2]) & (sse <= edged[:, 2:]))
    y, sizes = y[owner], sizes[owner]
    step = 1.0 / (_GRID - 1)
    lo = np.clip(grid[best] - step, 0.0, 1.0)
    hi = np.clip(grid[best] + step, 0.0, 1.0)

    x1 = hi - _INV_PHI * (hi - lo)
    x2 = lo + _INV_PHI * (hi - lo)
    f1 = _evaluate(y, sizes, x1[:, None])[0][:, 0]
    f2 = _evaluate(y, sizes, x2[:, None])[0][:, 0]
    for _ in range(_GOLDEN_STEPS):
        left = f1 <= f2
        hi = np.where(left, x2, hi)
        lo = np.where(left, lo, x1)
        nx1 = hi - _INV_PHI * (hi - lo)
        nx2 = lo + _INV_PHI * (hi - lo)
        # The kept interior point carries over; only the new one is evaluated.
        probe = np.where(left, nx1, nx2)
        fp = _evaluate(y, sizes, probe[:, None])[0][:, 0]
        new_x1 = np.where(left, nx1, x2)
        new_f1 = np.where(left, fp, f2)
        new_x2 = np.where(left, x1, nx2)
        new_f2 = np.where(left, f1, fp)
        x1, f1, x2, f2 = new_x1, new_f1, new_x2, new_f2

    # Candidates: the grid point, the bracket ends and the refined point; keep the least error.
    cands = np.stack([grid[best], lo, hi, (lo + hi) / 2.0], axis=1)
    sse_c, fc_c, l0_c = _evaluate(y, sizes, cands)
    pick = np.argmin(sse_c, axis=1)
    by_error = np.lexsort((sse_c[np.arange(len(owner)), pick], owner))
    rows = by_error[np.searchsorted(owner[by_error], np.arange(b))]
    pick = pick[rows]
    alpha = cands[rows, pick]
    return alpha, l0_c[rows, pick] + first, fc_c[rows, pick] + first


def fit_batches(batches):
    """mapInPandas body: replaces the column ``series`` of each batch by ``forecast``."""
    for batch in batches:
        series = [list(s) for s in batch["series"]]
        _, _, forecast = fit_ses(series)
        yield batch.drop(columns="series").assign(forecast=forecast)
