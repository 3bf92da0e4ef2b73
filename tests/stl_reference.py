"""STL written out point by point from its published definition, to check the batched one against.

Every local fit is a least-squares problem solved on its own. ``nearest`` is the distance to
the q-th nearest position; with fewer than q positions, the farthest one's distance times q / n.
"""

import numpy as np


def fit_at(x, positions, values, q, weights):
    """The local line through ``values``, read at ``x``; None if every weight is zero.

    Where nearly all weight is on one position, no slope can be told, and the fit is a mean.
    """
    away = np.abs(positions - x)
    n = len(positions)
    nearest = np.sort(away)[q - 1] if q <= n else away.max() * q / n
    w = weights * np.clip(1 - (away / nearest) ** 3, 0, None) ** 3
    if not w.any():
        return None
    mean = np.average(positions, weights=w)
    if np.average((positions - mean) ** 2, weights=w) <= (0.001 * (n - 1)) ** 2:
        return np.average(values, weights=w)
    root = np.sqrt(w)
    line = np.column_stack([root, root * (positions - x)])
    return np.linalg.lstsq(line, root * values, rcond=None)[0][0]


def loess(values, q, weights, beyond=False):
    """Fits at every position, and with ``beyond`` one step before the first and after the last."""
    positions = np.arange(1.0, len(values) + 1)
    fits = [fit_at(x, positions, values, q, weights) for x in positions]
    fits = [v if f is None else f for f, v in zip(fits, values)]
    if beyond:
        ends = [fit_at(x, positions, values, q, weights) for x in (0.0, len(values) + 1.0)]
        fits = [fits[0] if ends[0] is None else ends[0], *fits, fits[-1] if ends[1] is None else ends[1]]
    return np.array(fits)


def average(values, length):
    return np.array([values[i:i + length].mean() for i in range(len(values) - length + 1)])


def stl(y, period=12, seasonal=7, trend=23, low_pass=13, inner=2, outer=15):
    y = np.asarray(y, float)
    n = len(y)
    smooth, weights = np.zeros(n), np.ones(n)
    for turn in range(outer + 1):
        for _ in range(inner):
            cycle = np.empty(n + 2 * period)
            for j in range(period):
                cycle[j::period] = loess((y - smooth)[j::period], seasonal, weights[j::period], beyond=True)
            low = loess(average(average(average(cycle, period), period), 3), low_pass, np.ones(n))
            season = cycle[period:-period] - low
            smooth = loess(y - season, trend, weights)
        left = np.abs(y - season - smooth)
        left[left <= 1e-9 * (y.max() - y.min())] = 0
        limit = 6 * np.median(left)
        share = np.divide(left, limit, out=np.where(left > 0, 1.0, 0.0), where=limit > 0)
        weights = np.clip(1 - share ** 2, 0, None) ** 2
    return smooth, season, y - season - smooth
