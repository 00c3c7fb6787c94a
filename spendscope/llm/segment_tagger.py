"""A semi-Markov conditional random field over whole spans of short token runs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK = 1 << 16


@dataclass(frozen=True)
class Candidates:
    """The spans of one run of ``n`` tokens that may be entities: where they start and stop, and their features."""

    n: int
    starts: np.ndarray
    stops: np.ndarray
    features: np.ndarray


def _scores(run: Candidates, weights: np.ndarray) -> np.ndarray:
    """The score of each candidate as each type, worked out in blocks as a long run has many candidates."""
    blocks = range(0, len(run.starts), _BLOCK)
    return np.concatenate([run.features[n : n + _BLOCK].astype(float) @ weights.T for n in blocks])


def _by_place(places: np.ndarray, n: int) -> list[np.ndarray]:
    """For each place from 0 to ``n``, the candidates that have it in ``places``."""
    order = np.argsort(places, kind="stable")
    return np.split(order, np.searchsorted(places[order], np.arange(1, n + 1)))


def _forward(run: Candidates, scores: np.ndarray, backwards: bool = False) -> np.ndarray:
    """Log-sums over all ways to cut the tokens before each place (after it, if ``backwards``) into spans."""
    total = np.zeros(run.n + 1)
    here, there = (run.starts, run.stops) if backwards else (run.stops, run.starts)
    by_span, at = np.logaddexp.reduce(scores, axis=1), _by_place(here, run.n)
    places = range(run.n - 1, -1, -1) if backwards else range(1, run.n + 1)
    for place in places:
        own = at[place]
        outside = total[place + 1 if backwards else place - 1]
        total[place] = np.logaddexp.reduce(np.r_[outside, total[there[own]] + by_span[own]])
    return total


def fit(runs: list[Candidates], gold: list[list[tuple[int, int]]], n_types: int, turns: int = 12) -> np.ndarray:
    """Weights (type, feature) that make the gold spans likely; ``gold`` lists (candidate, type) of each run.

    Plain gradient steps on the exact likelihood of whole segmentations, with
    adaptive step sizes. A token outside any entity scores 0.
    """
    width = runs[0].features.shape[1] if runs else 0
    weights, squares = np.zeros((n_types, width)), np.full((n_types, width), 1e-6)
    for _ in range(turns):
        for run, spans in zip(runs, gold, strict=True):
            if not len(run.starts):
                continue
            scores = _scores(run, weights)
            before, after = _forward(run, scores), _forward(run, scores, backwards=True)
            expected = np.exp(before[run.starts, None] + scores + after[run.stops, None] - before[-1])
            for span, kind in spans:
                expected[span, kind] -= 1
            step = expected.T @ run.features + 1e-4 * weights
            squares += step**2
            weights -= 0.5 * step / np.sqrt(squares)
    return weights


def promising(run: Candidates, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates that score better than no entity, each with its best type and score."""
    if not len(run.starts):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    scores = _scores(run, weights)
    best = scores.max(1)
    spans = np.flatnonzero(best > 0)
    return spans, scores[spans].argmax(1), best[spans]


def best_segments(starts: np.ndarray, stops: np.ndarray, scores: np.ndarray) -> list[int]:
    """The spans without overlap that have the greatest sum of scores, by dynamic programming over their ends."""
    order = np.lexsort((starts, stops))
    # How many spans, sorted by their ends, are over when each one starts.
    over = np.searchsorted(stops[order], starts[order], "right").tolist()
    best, taken = [0.0], []
    for score, before in zip(scores[order].tolist(), over, strict=True):
        taken.append(best[before] + score > best[-1])
        best.append(max(best[-1], best[before] + score))
    found, left = [], len(order)
    while left:
        if taken[left - 1]:
            found.append(int(order[left - 1]))
        left = over[left - 1] if taken[left - 1] else left - 1
    return found[::-1]


def decode(run: Candidates, weights: np.ndarray) -> list[tuple[int, int]]:
    """The best segmentation: its entities as (candidate, type), chosen jointly."""
    spans, kinds, scores = promising(run, weights)
    return [(int(spans[n]), int(kinds[n])) for n in best_segments(run.starts[spans], run.stops[spans], scores)]
