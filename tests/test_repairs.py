"""Results that must not depend on zones, retries, restarts or the order of arrival."""

import os
import time
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch import jobs
from driftwatch.functions.times import micros_ntz, ntz, ntz_micros
from driftwatch.operators import maintenance
from driftwatch.operators.stats import exact_percentiles
from driftwatch.sources import sinks


@pytest.fixture
def new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_times_do_not_shift_with_the_machine_or_the_session(spark, new_york):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = datetime(2026, 3, 8, 2, 30)  # skipped by the clocks there
        micros = int((at - datetime(1970, 1, 1)).total_seconds() * 1e6)
        row = spark.range(1).select(ntz(at).cast("string"), ntz_micros(ntz(at)), micros_ntz(F.lit(micros)).cast("string")).first()
        assert tuple(row) == ("2026-03-08 02:30:00", micros, "2026-03-08 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_percentiles_with_one_value_in_most_rows(spark):
    values = [0.5] * 900 + [float(i % 37) for i in range(100)]
    frame = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)] + [(2, 4.0), (3, None)], "g int, e double")
    probs = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    got = {r.g: r for r in exact_percentiles(frame, "e", probs, ["g"], accuracy=20).collect()}
    assert set(got) == {0, 1, 2}
    for g in (0, 1):
        assert [got[g][k] for k in probs] == pytest.approx(list(np.quantile(values[g::2], list(probs.values()))))
    assert got[2].p95 == 4.0
    assert exact_percentiles(frame.where("g > 2"), "e", probs).count() == 0


def test_a_remaining_life_beyond_all_dates(spark):
    life = spark.createDataFrame([("a", "c", 1e10), ("b", "c", 10.0)], "asset_id string, component_id string, rul_days double")
    plan = "asset_id string, component_id string, last_service date, oem_cycle_days int, criticality int, horizon_days int"
    plans = spark.createDataFrame([("a", "c", None, None, 3, None), ("b", "c", None, None, 3, None)], plan)
    got = {r.asset_id: r for r in maintenance.maintenance_dates(life, plans, date(2026, 3, 9)).collect()}
    assert got["a"].target_date == date(9999, 12, 31) and not got["a"].due and got["b"].target_date == date(2026, 3, 17)


def test_a_retry_on_another_day_leaves_one_copy(spark, small, tmp_path):
    scored = jobs.score_batch_baseline(spark, small).limit(5)
    path = str(tmp_path / "predictions")
    for day in (5, 6):
        got = sinks.write_predictions(scored, path, "2026-03-05", datetime(2026, 3, day), jobs.FEATURES)
    assert got.count() == spark.read.parquet(path).count() == 5
    assert {(r.batch_id, r.processed_at) for r in got.collect()} == {("2026-03-05", datetime(2026, 3, 6))}
