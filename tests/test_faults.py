"""Detected events against a made-up fault log, and drift against plain Python."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from driftwatch.operators import reports

T0 = datetime(2026, 3, 5)
AT = lambda hours: None if hours is None else T0 + timedelta(hours=hours)


def test_drift(spark):
    errors = {"a": ([1.0, 3.0], [6.0]), "b": ([1.0, 2.0], [1.0, 1.2]), "c": ([], [5.0]), "d": ([1.0], [9.0]), "e": ([1.0, 2.0], [])}
    rows = [(d, AT(h), e) for d, both in errors.items() for h, part in zip((-1, 0), both, strict=True) for e in part]
    got = {r.compressor_id: r for r in reports.device_drift_report(spark.createDataFrame(rows, "compressor_id string, end_datetime timestamp_ntz, reconstruction_error double"), T0).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    for rank, d in ((1, "a"), (2, "b")):
        train, batch = errors[d]
        assert got[d].drift == pytest.approx((np.mean(batch) - np.mean(train)) / np.std(train)) and got[d].drift_rank == rank
    assert [(got[d].train_windows, got[d].drift, got[d].drift_rank) for d in "cd"] == [(0, None, None), (1, None, None)]
