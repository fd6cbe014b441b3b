"""NumPy kernels run inside Spark tasks on one bucketed series at a time.

Spark groups raw readings into per-series buckets first; these kernels then
work on one series of a few hundred or thousand points:

* :func:`stl` - seasonal-trend decomposition by loess (Cleveland,
  Cleveland, McRae and Terpenning, 1990).
* :class:`Slices` - quantiles and counts of many slices of one series.
* :func:`scored_points`, :func:`sequential_changes` - successive change points by the
  Mann-Whitney rank statistic, restarting after each detection.

The module is shipped to Python workers by value, so workers need no
installed copy of this package.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np


# ---------------------------------------------------------------- STL


def _next_odd(x: float) -> int:
    n = int(math.ceil(x))
    return n if n % 2 == 1 else n + 1


_neighbourhoods_of: dict[tuple[int, ...], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}  # the last few, by their arguments
_scales: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # for up to 1024 points, about 8 MB at most
BLOCK = 32  # points of a series that are scored at once


def _neighbourhoods(n: int, q: int, start: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The q nearest of the positions 0..n-1 for each position start..stop-1, as indices and as numbers, and their tricube weights.

    For q > n the neighbourhood radius grows by q/n.  They depend on no values,
    so series of one length and all passes over them share them.
    """
    key = (n, q, start, stop)
    if key in _neighbourhoods_of:
        return _neighbourhoods_of[key]
    at = np.arange(start, stop, dtype=float)
    x = np.arange(n, dtype=float)
    if q >= n:
        idx = np.broadcast_to(np.arange(n), (len(at), n))
        radius = np.maximum(np.abs(at - 0.0), np.abs(at - (n - 1.0))) * (q / n if q > n else 1.0)
    else:
        lo = np.clip(np.round(at).astype(int) - (q - 1) // 2, 0, n - q)
        idx = lo[:, None] + np.arange(q)[None, :]
        radius = np.maximum(np.abs(at - x[lo]), np.abs(at - x[lo + q - 1]))
    xs = x[idx]
    u = np.clip(np.abs(xs - at[:, None]) / np.maximum(radius, 1e-12)[:, None], 0.0, 1.0)
    if len(_neighbourhoods_of) >= 8:
        _neighbourhoods_of.clear()
    _neighbourhoods_of[key] = idx, xs, (1.0 - u**3) ** 3
    return _neighbourhoods_of[key]


def _loess(y: np.ndarray, rw: np.ndarray, q: int, start: int, stop: int) -> np.ndarray:
    """Degree-1 loess of each row of ``y`` (at positions 0..n-1) evaluated at positions start..stop-1.

    Uses the q nearest points with tricube weights times robustness weights ``rw``.
    """
    idx, xs, near = _neighbourhoods(y.shape[-1], q, start, stop)
    ys = y.take(idx, axis=-1)
    w = near * rw.take(idx, axis=-1)
    sw = w.sum(axis=-1)
    ok = sw > 0
    sw_safe = np.where(ok, sw, 1.0)
    xm = (w * xs).sum(axis=-1) / sw_safe
    ym = (w * ys).sum(axis=-1) / sw_safe
    from_mean = xs - xm[..., None]
    sxx = (w * from_mean**2).sum(axis=-1)
    sxy = (w * from_mean * (ys - ym[..., None])).sum(axis=-1)
    slope = np.where(sxx > 1e-12 * np.maximum(sw_safe, 1.0), sxy / np.where(sxx > 0, sxx, 1.0), 0.0)
    fit = ym + slope * (np.arange(start, stop, dtype=float) - xm)
    # no weight anywhere near: fall back to the plain local mean
    return fit if ok.all() else np.where(ok, fit, ys.mean(axis=-1))


def _moving_average(x: np.ndarray, k: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[k:] - c[:-k]) / k


def stl(
    y: np.ndarray,
    period: int,
    seasonal: int = 13,
    robust: bool = True,
    inner: int | None = None,
    outer: int | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seasonal, trend and remainder of a regular series with no gaps.

    Spans: seasonal ``seasonal`` (made odd), low-pass the smallest odd
    integer >= period, trend the smallest odd integer >= 1.5 period /
    (1 - 1.5/seasonal).  Robust fits run 1 inner and 10 outer passes with
    bisquare weights scaled by 6 median|remainder|; plain fits 2 inner passes.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    p = int(period)
    if p < 2 or n < 2 * p:
        raise ValueError("series must hold at least two periods")
    ns = _next_odd(max(seasonal, 7))
    nl = _next_odd(p)
    nt = _next_odd(1.5 * p / (1.0 - 1.5 / ns))
    if inner is None:
        inner = 1 if robust else 2
    if outer is None:
        outer = 10 if robust else 0
    rw = np.ones(n)
    trend = np.zeros(n)
    season = np.zeros(n)
    for o in range(outer + 1):
        for _ in range(inner):
            detr = y - trend
            # cycle-subseries smoothing, each extended by one period at both ends
            cyc = np.empty(n + 2 * p)
            for from_, to in ((0, n % p), (n % p, p)):  # those with one value more, then the others
                if from_ < to:
                    m = -(-(n - from_) // p)
                    rows = np.arange(from_, to)[:, None] + p * np.arange(-1, m + 1)
                    cyc[rows + p] = _loess(detr[rows[:, 1:-1]], rw[rows[:, 1:-1]], ns, -1, m + 1)
            # low-pass filter: moving averages p, p, 3, then loess nl
            lp = _moving_average(_moving_average(_moving_average(cyc, p), p), 3)
            low = _loess(lp, np.ones(len(lp)), nl, 0, n)
            season = cyc[p : p + n] - low
            deseason = y - season
            trend = _loess(deseason, rw, nt, 0, n)
        if o < outer:
            r = np.abs(y - season - trend)
            h = 6.0 * np.median(r)
            if h <= 0:
                rw = np.ones(n)
            else:
                u = np.clip(r / h, 0.0, 1.0)
                rw = (1.0 - u**2) ** 2
    return season, trend, y - season - trend


# ------------------------------------------------- slices of a series


class Slices:
    """Quantiles and counts of any slices ``values[start:stop]``, many at once.

    The values are dealt out by the bits of their rank, highest first (a wavelet
    matrix), so a slice costs a few steps for each bit and not one for each value.
    """

    def __init__(self, values: np.ndarray):
        order = np.argsort(values, kind="stable")
        self.sorted = values[order]
        ranks = np.empty(len(values), np.int32)
        ranks[order] = np.arange(len(values), dtype=np.int32)
        self.levels = []  # of each bit: how many ranks before each position lack it
        for bit in reversed(range(len(values).bit_length())):
            lacks = ranks >> bit & 1 == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(lacks, dtype=np.int32)])))
            ranks = np.concatenate([ranks[lacks], ranks[~lacks]])

    def _nth(self, start: np.ndarray, stop: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` others before it in the order of each slice."""
        rank = np.zeros(len(n), np.int64)
        for bit, lacking in self.levels:
            low = lacking[stop] - lacking[start]
            high = n >= low
            rank += high.astype(np.int64) << bit
            n = np.where(high, n - low, n)
            start, stop = (np.where(high, lacking[-1] + at - lacking[at], lacking[at]) for at in (start, stop))
        return self.sorted[rank]

    def quantile(self, start: np.ndarray, stop: np.ndarray, p: float) -> np.ndarray:
        """Linearly interpolated quantile (type 7) of each slice; slices must not be empty."""
        at = (stop - start - 1) * p
        low, high = (self._nth(start, stop, n.astype(np.int64)) for n in (np.floor(at), np.ceil(at)))
        part = at - np.floor(at)
        return np.where((part == 0) | (low == high), low, (1 - part) * low + part * high)

    def count(self, start: np.ndarray, stop: np.ndarray, limit: np.ndarray, side: str) -> np.ndarray:
        """How many values of each slice are below its limit (``left``) or at most the limit (``right``)."""
        rank = np.searchsorted(self.sorted, limit, side)
        found = np.zeros(len(rank), np.int64)
        for bit, lacking in self.levels:
            high = rank >> bit & 1 == 1
            found += np.where(high, lacking[stop] - lacking[start], 0)
            start, stop = (np.where(high, lacking[-1] + at - lacking[at], lacking[at]) for at in (start, stop))
        return found


# ------------------------------------------------- rank change points


def midranks(x: np.ndarray) -> np.ndarray:
    """1-based ranks with ties given their mean rank."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if n == 0:
        return np.empty(0)
    order = np.argsort(x, kind="mergesort")
    xs = x[order]
    first = np.r_[True, xs[1:] != xs[:-1]]
    group = np.cumsum(first) - 1
    starts = np.flatnonzero(first)
    ends = np.r_[starts[1:], n]
    ranks = np.empty(n)
    ranks[order] = ((starts + ends - 1) / 2.0 + 1.0)[group]
    return ranks


def best_split(x: np.ndarray) -> tuple[int, float]:
    """Best single split by the Mann-Whitney score, no tie correction.

    Returns ``(k, z)``: the split after the first k points (2 <= k <= n-2)
    with the largest z, the smallest such k on ties.  Needs n >= 4.
    """
    r = midranks(x)
    n = len(r)
    k = np.arange(2, n - 1, dtype=float)
    z = np.abs(np.cumsum(r)[1 : n - 2] - k * (n + 1) / 2.0) / np.sqrt(k * (n - k) * (n + 1) / 12.0)
    i = int(np.argmax(z))
    return i + 2, float(z[i])


def _block_scales(block: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected rank sum and its spread for the first k of n points, k from 2.

    One row for each n from ``block * BLOCK`` on; the spread is infinite where there is no split.
    """
    if block in _scales:
        return _scales[block]
    n = np.arange(block * BLOCK, (block + 1) * BLOCK, dtype=float)[:, None]
    k = np.arange(2, max(3, (block + 1) * BLOCK - 2), dtype=float)
    valid = k <= n - 2
    scale = k * (n + 1) / 2.0, np.sqrt(np.where(valid, k * (n - k) * (n + 1) / 12.0, np.inf))
    if (block + 1) * BLOCK <= 1024:
        _scales[block] = scale
    return scale


def scored_points(
    x: np.ndarray, threshold: Callable[[int], float], startup: int = 20
) -> Iterator[tuple[int, int, int, float, bool]]:
    """Watch a series point by point, restarting after each change.

    A segment starts at point a.  For t from a + startup - 1 upward the n points
    a..t are scored with :func:`best_split` and ``(t, n, split, statistic, is_change)``
    is yielded (0-based; ``split`` is the last point before the change).  When the
    score exceeds ``threshold(n)`` the segment restarts just after the split and
    scanning resumes at ``max(t + 1, a + startup - 1)``.  Up to ``BLOCK`` points are
    scored at once.
    """
    x = np.asarray(x, dtype=float)
    a, t = 0, max(startup, 4) - 1
    while t < len(x):
        n = t - a + 1
        block = n // BLOCK
        segment = x[a : min(len(x), a + (block + 1) * BLOCK - 1)]
        before, new = np.sort(segment[: n - 1]), segment[n - 1 :, None]
        # twice the rank of each point among those before t; each new point adds 2 to larger ones and 1 to equal ones
        twice = 1.0 + np.searchsorted(before, segment, "left") + np.searchsorted(before, segment, "right")
        sums = np.add(segment > new, segment >= new, dtype=float)
        sums[0] += twice
        sums = sums.cumsum(axis=0).cumsum(axis=1)[:, 1:-2] / 2.0
        expected, spread = (s[n - block * BLOCK :][: len(new), : sums.shape[1]] for s in _block_scales(block))
        z = np.abs(sums - expected) / spread
        splits = z.argmax(axis=1)
        for i, (split, best) in enumerate(zip(splits.tolist(), z[np.arange(len(z)), splits].tolist())):
            changed = best > threshold(n + i)
            yield t + i, n + i, a + split + 1, best, changed
            if changed:
                a, t = a + split + 2, t + i
                t = max(t + 1, a + max(startup, 4) - 1)
                break
        else:
            t += len(new)


def sequential_changes(
    x: np.ndarray, threshold: float = 3.2, startup: int = 20
) -> list[tuple[int, int, float]]:
    """Successive change points ``(split, t, statistic)`` of :func:`scored_points` at one threshold."""
    found = scored_points(x, lambda n: threshold, startup)
    return [(split, t, z) for t, _, split, z, changed in found if changed]


def random_statistics(rng: np.random.Generator, series: int, longest: int, startup: int) -> np.ndarray:
    """The best split's statistic after each point of random series without ties.

    One row per series and one column per length from ``startup`` to ``longest``.
    """
    x = rng.random((series, longest), dtype=np.float32)
    off = np.zeros((series, longest), np.float32)  # S(k) - k(n+1)/2 for the first k of n points
    k = np.arange(1, longest + 1, dtype=np.float32)
    out = np.empty((series, longest - startup + 1), np.float32)
    for n in range(1, longest + 1):
        # a new point lifts the ranks of the larger ones before it; the sum of all ranks is known
        off[:, : n - 1] += np.cumsum(x[:, : n - 1] > x[:, n - 1 : n], axis=1, dtype=np.float32) - k[: n - 1] / 2
        if n >= startup:
            weight = 1 / np.sqrt(k[1 : n - 2] * (n - k[1 : n - 2]) * np.float32((n + 1) / 12))
            out[:, n - startup] = (np.abs(off[:, 1 : n - 2]) * weight).max(axis=1)
    return out
