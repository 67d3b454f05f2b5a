"""Trends, level shifts, spikes and changes of spread along one signal.

A signal comes as a summary per time bucket, so its length follows the time that it
covers and not the number of readings. The summaries are cut into segments of one level
each, by the cut with the least squared error plus a price per segment. What
differs between neighbouring segments is a shift; what stands out from its own is a spike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Limits:
    """``shift`` and ``spike`` are in units of noise, ``trend`` is a correlation, ``variance`` a ratio; segments have ``least`` buckets or more."""

    trend: float = 0.8
    shift: float = 3.0
    spike: float = 6.0
    variance: float = 4.0
    least: int = 6


def noise(x: np.ndarray) -> float:
    """The usual spread of ``x`` around its level, from steps between neighbours, which few shifts or spikes don't change."""
    steps = np.diff(x)
    usual = 1.4826 * np.median(np.abs(steps - np.median(steps))) / np.sqrt(2) if len(steps) else 0.0
    return max(usual, 1e-3 * float(np.ptp(x)))


def segments(x: np.ndarray, price: float, least: int) -> list[int]:
    """Where new segments start, and the length: the cut of ``x`` with the least squared error plus ``price`` a segment."""
    n = len(x)
    s, q = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x**2))
    cost, back = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(min(least, n), n + 1):
        starts = np.arange(0, max(end - least, 0) + 1)
        error = q[end] - q[starts] - (s[end] - s[starts]) ** 2 / (end - starts)
        total = cost[starts] + error + price
        back[end] = int(np.argmin(total))
        cost[end] = total[back[end]]
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(back[cuts[-1]]))
    return cuts[-2::-1]


def shifts(x: np.ndarray, least: int, size: float, unit: float) -> Iterator[tuple[int, int, float, float, float]]:
    """(start, end, level before, level after, score) of each shift by ``size`` units or more.

    Where the signal is noisier than ``unit``, the noise on either side of the shift counts.
    """
    start, before, wide = 0, None, 4 * least
    for end in segments(x, (size * unit) ** 2 * least / 2, least):
        level = float(np.mean(x[start:end]))
        around = max(unit, noise(x[max(0, start - wide) : start]), noise(x[start : start + wide])) if start else unit
        if before is not None and (score := abs(level - before) / around) >= size:
            yield start, end, before, level, score
        start, before = end, level


def find_changes(day: np.ndarray, middle: np.ndarray, low: np.ndarray, high: np.ndarray, spread: np.ndarray, limits: Limits) -> Iterator[tuple]:
    """(type, first bucket, last bucket, score, evidence) of all that stands out in one signal.

    ``day`` is each bucket's time in days; the others are its median, least and greatest value and deviation.
    """
    n, level = len(middle), middle
    if n < 2 or not np.ptp(np.append(low, high)):
        return
    if n >= 3 and np.ptp(middle):
        slope, base = np.polyfit(day - day[0], middle, 1)
        line, r = slope * (day - day[0]) + base, float(np.corrcoef(day, middle)[0, 1])
        # A step correlates with time too. It is a trend only if a line fits better than two levels.
        steps = min((np.var(middle[:i]) * i + np.var(middle[i:]) * (n - i) for i in range(1, n)))
        if abs(r) >= limits.trend and np.sum((middle - line) ** 2) <= steps:
            yield "trend", 0, n - 1, abs(r), f"corr={r:.3f} slope_per_day={slope:.4g}"
            level, low, high = middle - line, low - line, high - line
    unit, levels = noise(level), np.zeros(n)
    if unit:
        for start, end, before, after, score in shifts(level, limits.least, limits.shift, unit):
            yield "baseline_shift", start, end - 1, score, f"before={before:.4g} after={after:.4g}"
    start = 0
    for end in segments(level, (limits.shift * unit) ** 2 * limits.least / 2, limits.least):
        levels[start:end] = np.median(level[start:end])
        start = end
    # A bucket in which the level changes has values of both levels, and neither is a spike.
    near = np.array([np.append(levels[0], levels[:-1]), levels, np.append(levels[1:], levels[-1])])
    for i in range(n):
        usual = max(float(np.median(spread[max(0, i - limits.least) : i + limits.least + 1])), unit)
        peak = max((high[i], low[i]), key=lambda v: np.min(np.abs(v - near[:, i])))
        score = float(np.min(np.abs(peak - near[:, i]))) / usual if usual else 0.0
        if score >= limits.spike:
            yield "spike", i, i, score, f"peak={peak + middle[i] - level[i]:.4g} level={levels[i] + middle[i] - level[i]:.4g}"
    varied = spread > 0
    if varied.sum() >= 2 * limits.least:
        at, logs = np.flatnonzero(varied), 2 * np.log(spread[varied])
        size = np.log(limits.variance)
        for start, end, before, after, _ in shifts(logs, limits.least, 1.0, max(size, limits.shift * noise(logs))):
            yield "variance", int(at[start]), int(at[end - 1]), abs(after - before), f"variance_ratio={np.exp(after - before):.4g}"
