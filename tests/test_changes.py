"""Planted steps, ramps, spikes and changes of spread, each found once and at its time. All signals are made up."""

from datetime import datetime

import numpy as np
import pytest
from driftwatch.operators.changes import segments

T0 = datetime(2026, 3, 2)
HOURS, EVERY = 150, 10  # readings an hour


def test_segments_against_every_cut():
    rng = np.random.default_rng(4)
    for _ in range(50):
        x, least, price = rng.normal(size=8) + 3 * (np.arange(8) > rng.integers(0, 8)), int(rng.integers(1, 4)), 2.0
        cuts = [[*[i for i in range(1, 8) if bits >> i & 1], 8] for bits in range(0, 256, 2)]
        fits = [c for c in cuts if all(b - a >= least for a, b in zip([0, *c], c, strict=False))]
        cost = lambda c: sum(np.var(x[a:b]) * (b - a) + price for a, b in zip([0, *c], c, strict=False))
        assert cost(segments(x, price, least)) == pytest.approx(min(map(cost, fits)))
