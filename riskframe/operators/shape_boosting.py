"""Fit additive logistic models of binned shape functions by cyclic boosting.

The logit is an intercept plus one lookup table per feature and per chosen
feature pair.  Features take turns: each turn fits a shallow tree on one
feature's bins to the current residuals and adds a small part of it to that
feature's table, so correlated features share an effect evenly.  The input is
a bounded sample that fits in memory; the fitted tables then score any number
of rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

RIDGE = 1.0


@dataclass
class ShapeModel:
    """Cut points per feature, and per term its features and row-major scores.

    Bin 0 holds missing values; otherwise the bin is 1 plus the number of cuts
    at or below the value.
    """

    names: list[str]
    cuts: list[np.ndarray]
    intercept: float = 0.0
    terms: list[tuple[tuple[int, ...], np.ndarray]] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.where(np.isnan(v), 0, 1 + np.searchsorted(c, v, side="right"))
                                for v, c in zip(x.T, self.cuts)])

    def _cells(self, bins: np.ndarray, features: tuple[int, ...]) -> np.ndarray:
        at = bins[:, features[0]]
        for f in features[1:]:
            at = at * (len(self.cuts[f]) + 2) + bins[:, f]
        return at

    def logit(self, x: np.ndarray) -> np.ndarray:
        """Add up one score per term and row."""
        bins = self.bins(x)
        return self.intercept + sum((scores[self._cells(bins, f)] for f, scores in self.terms), np.zeros(len(x)))


def cut_points(values: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` ascending cuts with about equal row counts between them."""
    seen = np.sort(values[~np.isnan(values)])
    if not len(seen):
        return np.array([])
    distinct = np.unique(seen)
    if len(distinct) <= most + 1:
        return distinct[1:]
    cuts = np.unique(np.quantile(seen, np.linspace(0, 1, most + 2)[1:-1], method="higher"))
    return cuts[cuts > distinct[0]]


def _tree(g: np.ndarray, h: np.ndarray, leaves: int, direction: int) -> np.ndarray:
    """Leaf value per bin of a tree with up to ``leaves`` leaves, plus one for missing values.

    With a ``direction`` the values never fall (1) or never rise (-1) from bin
    to bin.
    """
    def gain(a, b):
        return a * a / (b + RIDGE)

    out = np.zeros(len(g))
    out[0] = 0.0 if direction else g[0] / (h[0] + RIDGE)
    parts = [(1, len(g))]
    while len(parts) < leaves:
        best = (1e-6, None, None)
        for start, end in parts:
            left_g, left_h = np.cumsum(g[start:end])[:-1], np.cumsum(h[start:end])[:-1]
            if not len(left_g):
                continue
            all_g, all_h = g[start:end].sum(), h[start:end].sum()
            gains = gain(left_g, left_h) + gain(all_g - left_g, all_h - left_h) - gain(all_g, all_h)
            if gains.max() > best[0]:
                best = (gains.max(), (start, end), start + 1 + int(gains.argmax()))
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    parts.sort()
    values = [g[a:b].sum() / (h[a:b].sum() + RIDGE) for a, b in parts]
    if direction and any(direction * (b - a) < 0 for a, b in zip(values, values[1:])):
        return np.zeros(len(g))
    for (a, b), v in zip(parts, values):
        out[a:b] = v
    return out


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best split of a pair's grid into four by one cut on each side: its gain and the values."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def corners(c):
        a = c[:-1, :-1]
        return a, c[:-1, -1:] - a, c[-1:, :-1] - a, c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + a

    parts = list(zip(corners(cg), corners(ch)))
    gains = sum(a * a / (b + RIDGE) for a, b in parts)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = [a[i, j] / (b[i, j] + RIDGE) for a, b in parts]
    out = np.empty(g.shape)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gains[i, j]), out


def fit_shapes(x: np.ndarray, y: np.ndarray, names: list[str], weights: np.ndarray | None = None, bins: int = 32,
               pairs: int | list[tuple[int, int]] = 6, leaves: int = 4, rate: float = 0.1, patience: int = 20,
               directions: dict[str, int] | None = None) -> ShapeModel:
    """Fit main effects, then the ``pairs`` strongest pair terms, or the given ones, on what they leave over.

    Every sixth row is held back to stop each of the two steps when its loss
    has not improved for ``patience`` turns.  ``directions`` holds 1 or -1 for
    features whose shape may only rise or fall; such features take part in no
    pair and score missing values neutrally.
    """
    weights = np.ones(len(y)) if weights is None else weights
    directions = directions or {}
    model = ShapeModel(names, [cut_points(v, bins) for v in x.T])
    share = np.clip(np.average(y, weights=weights), 1e-6, 1 - 1e-6)
    model.intercept = float(np.log(share / (1 - share)))
    held = np.arange(len(y)) % 6 == 5
    if len(y) < 60:
        held[:] = False
    fitted = np.where(held, 0.0, weights)
    grid = model.bins(x)
    logit = np.full(len(y), model.intercept)

    def loss() -> float:
        seen = held if held.any() else slice(None)
        return float(np.average(np.logaddexp(0, logit[seen]) - y[seen] * logit[seen], weights=weights[seen]))

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logit))
        return (np.bincount(at, fitted * (y - p), size), np.bincount(at, fitted * p * (1 - p), size))

    def boost(terms: list[tuple[int, ...]], tree) -> None:
        nonlocal logit
        cells = [model._cells(grid, f) for f in terms]
        tables = [np.zeros(int(np.prod([len(model.cuts[i]) + 2 for i in f]))) for f in terms]
        best, kept, waited = loss(), [t.copy() for t in tables], 0
        start = logit.copy()
        while waited < patience:
            for f, at, table in zip(terms, cells, tables):
                step = rate * tree(f, *sums(at, len(table)))
                table += step
                logit = logit + step[at]
            now = loss()
            if now < best - 1e-6:
                best, kept, waited = now, [t.copy() for t in tables], 0
            else:
                waited += 1
        logit = start + sum((t[at] for t, at in zip(kept, cells)), np.zeros(len(y)))
        for f, at, table in zip(terms, cells, kept):
            middle = float(np.average(table[at], weights=weights))
            model.intercept += middle
            model.terms.append((f, table - middle))

    boost([(i,) for i in range(len(names))], lambda f, g, h: _tree(g, h, leaves, directions.get(names[f[0]], 0)))

    def shaped(f, values):
        return values.reshape([len(model.cuts[i]) + 2 for i in f])

    given = pairs if isinstance(pairs, list) else []
    free = [i for i, n in enumerate(names) if n not in directions and len(model.cuts[i])]
    found = []
    for f in combinations(free, 2) if pairs and not given else ():
        size = int(np.prod([len(model.cuts[i]) + 2 for i in f]))
        g, h = sums(model._cells(grid, f), size)
        found.append((_quadrants(shaped(f, g), shaped(f, h))[0], f))
    chosen = given or sorted(f for _, f in sorted(found, reverse=True)[:pairs or 0])
    if chosen:
        boost(chosen, lambda f, g, h: _quadrants(shaped(f, g), shaped(f, h))[1].ravel())
    return model
