"""Ordering, windows, run counts and percentiles on rows built by the tests."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.operators import detect, reports, series
from driftwatch.operators.stats import exact_percentiles
from driftwatch.plans import scoring
from driftwatch.spec import SeriesSpec
from helpers import assert_frames_match

T0 = datetime(2026, 3, 1)


def _errors_frame(spark, errors, device="A", threshold=1.0):
    rows = [(device, i, i, float(e), float(threshold)) for i, e in enumerate(errors)]
    df = spark.createDataFrame(rows, "compressor_id string, window_number long, sequence_index long, "
                                     "reconstruction_error double, threshold double")
    return df.withColumn(series.CHUNK, F.lit(0).cast("long"))


def test_consecutive_count_and_triggers(spark):
    errs = [0.5, 2, 2, 1, 2, 3, 5, 4, 0.5]
    df = detect.flag_points(_errors_frame(spark, errs))
    counted = detect.consecutive_count(df)
    causal = detect.trigger_causal(counted, 3).orderBy("window_number").collect()
    assert [r.consecutive_count for r in causal] == [0, 1, 2, 0, 1, 2, 3, 4, 0]
    assert [r.triggered_anomaly for r in causal] == [False] * 6 + [True, True, False]
    whole = detect.trigger_whole_run(counted, 3).orderBy("window_number").collect()
    assert [r.triggered_anomaly for r in whole] == [False] * 4 + [True] * 4 + [False]


def test_runs_continue_across_chunks(spark):
    errs = [2, 2, 0, 2, 2, 2, 2, 2, 0, 2]
    rows = [("A", i, i, float(e), 1.0, i // 3) for i, e in enumerate(errs)]
    df = spark.createDataFrame(rows, "compressor_id string, window_number long, sequence_index long, "
                                     f"reconstruction_error double, threshold double, {series.CHUNK} long")
    out = detect.consecutive_count(detect.flag_points(df)).orderBy("window_number").collect()
    assert [r.consecutive_count for r in out] == [1, 2, 0, 1, 2, 3, 4, 5, 0, 1]


@pytest.mark.parametrize("k", [1, 3, 8])
def test_whole_runs_across_chunks(spark, k):
    """Runs may end, start or pass through chunks shorter than themselves."""
    points = {d: np.random.default_rng(seed).random(90) < 0.8 for d, seed in (("A", 1), ("B", 2))}
    rows = [(d, i, i, 2.0 if x else 0.0, 1.0, i // 4) for d, xs in points.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "compressor_id string, window_number long, sequence_index long, "
                                     f"reconstruction_error double, threshold double, {series.CHUNK} long")
    out = detect.trigger_whole_run(detect.consecutive_count(detect.flag_points(df)), k).collect()
    expected = set()
    for d, xs in points.items():
        ends = [-1, *np.flatnonzero(~xs), len(xs)]
        expected |= {(d, i) for a, b in zip(ends, ends[1:], strict=False) if b - a > k for i in range(a + 1, b)}
    assert len(out) == len(rows) and {(r.compressor_id, r.window_number) for r in out if r.triggered_anomaly} == expected


def test_scoring_leaves_windows_where_they_are(spark):
    """Windows are wide, so run counts and whole-run triggers must not shuffle them again."""
    cfg = scoring.ScoringConfig(spec=SeriesSpec(features=("x",), chunk_rows=20))
    rows = [(T0 + timedelta(minutes=i), d, float(i * 7 % 11)) for d in "ABC" for i in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        windows, s = scoring.indexed_baseline_windows(spark.createDataFrame(rows, "datetime timestamp_ntz, compressor_id string, x double"), cfg)
        where = lambda df: {(r[0], r[1]): r[2] for r in df.select("compressor_id", "window_number", F.spark_partition_id()).collect()}
        before = where(windows)
        assert len(set(before.values())) > 1
        assert where(detect.trigger_whole_run(scoring.score_windows(windows, s, cfg))) == before
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_percentiles_match_numpy(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 10)], "e double")
    row = exact_percentiles(df, "e", {"p95": 0.95, "p50": 0.5}).first()
    assert row.p95 == pytest.approx(9.1)
    assert row.p50 == pytest.approx(3.0)
    rng = np.random.default_rng(7)
    vals = rng.normal(size=25_000)
    big = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(vals)], "e double, g int")
    got = {r.g: r.p for r in exact_percentiles(big, "e", {"p": 0.95}, keys=["g"], accuracy=50).collect()}
    for g in range(3):
        assert got[g] == pytest.approx(np.percentile(vals[g::3], 95), rel=1e-12)


def test_threshold_worked_example(spark):
    rows = [("A", float(e), datetime(2026, 3, 1)) for e in (1, 2, 4, 10)]
    df = spark.createDataFrame(rows, "compressor_id string, reconstruction_error double, end_datetime timestamp_ntz")
    row = detect.threshold_per_device(df, datetime(2026, 3, 5)).first()
    assert row.threshold == pytest.approx(11.23212, abs=1e-5)
    assert row.windows == 4


def test_feature_statistics_worked_example(spark):
    rows = [(float(e),) + (None,) * 10 for e in (1, 2, 4, 10)]
    feats = [f"f{i}" for i in range(11)]
    schema = ", ".join(f"error_{f} double" for f in feats)
    out = reports.feature_statistics(spark.createDataFrame(rows, schema), feats).collect()
    assert len(out) == 1 and out[0].feature_name == "f0"
    assert out[0].std_error == pytest.approx(4.03113, abs=1e-5)


def _readings(spark, counts, gap_every=None):
    rows = []
    rng = np.random.default_rng(3)
    for dev, n in counts.items():
        for i in range(n):
            vals = [None if rng.random() < 0.05 else float(rng.normal()) for _ in range(11)]
            ts = T0 + timedelta(seconds=30 * i)
            rows.append((ts, dev, *vals))
            if i % 7 == 0:
                rows.append((ts, dev, *vals))  # an exact re-send
    names = ", ".join(f"{f} double" for f in scoring.SENSOR_FEATURES)
    return spark.createDataFrame(rows, f"datetime timestamp_ntz, compressor_id string, {names}")


def test_chunked_windows_equal_single_chunk(spark):
    df = _readings(spark, {"A": 12, "B": 9, "C": 10, "D ": 60})
    cfg_small = scoring.ScoringConfig(cutoff=T0 + timedelta(minutes=10), spec=SeriesSpec(chunk_rows=9, bucket_rows=4))
    cfg_big = scoring.ScoringConfig(cutoff=T0 + timedelta(minutes=10))
    a = scoring.score_baseline(df, cfg_small).toPandas()
    b = scoring.score_baseline(df, cfg_big).toPandas()
    assert_frames_match(a, b, ["sequence_index"], rtol=1e-12)
    idx = a.groupby("compressor_id").sequence_index.agg(["min", "max", "count"]).sort_index()
    assert idx.loc["A", "count"] == 3 + 2  # 12 rows plus two re-sends give 14 rows, 5 windows
    assert (a.sort_values("sequence_index").sequence_index.values == np.arange(len(a))).all()


def test_sequence_index_worked_example(spark):
    rows = []
    for dev, n in (("A", 12), ("B", 9), ("C", 10)):
        for i in range(n):
            rows.append((T0 + timedelta(minutes=i), dev) + (float(i),) * 11)
    names = ", ".join(f"{f} double" for f in scoring.SENSOR_FEATURES)
    df = spark.createDataFrame(rows, f"datetime timestamp_ntz, compressor_id string, {names}")
    cfg = scoring.ScoringConfig(cutoff=T0 + timedelta(days=1))
    out = scoring.score_baseline(df, cfg).orderBy("sequence_index").collect()
    assert [(r.compressor_id, r.sequence_index) for r in out] == [("A", 0), ("A", 1), ("A", 2), ("C", 3)]


def test_fill_gaps_example(spark):
    vals = [None, 2.0, None, 5.0]
    rows = [(T0 + timedelta(minutes=i), "A", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "datetime timestamp_ntz, compressor_id string, x double")
    spec = SeriesSpec(features=("x",), chunk_rows=2, bucket_rows=1)
    order = [F.col("datetime")]
    fwd = series.fill_gaps(df, spec, order, "forward").orderBy("datetime").collect()
    both = series.fill_gaps(df, spec, order, "both").orderBy("datetime").collect()
    assert [r.x for r in fwd] == [None, 2.0, 2.0, 5.0]
    assert [r.x for r in both] == [2.0, 2.0, 2.0, 5.0]


def test_unkeyed_windows_count(spark):
    df = _readings(spark, {"A": 8, "B": 7})
    scaled, _ = scoring.scaled_readings(df, scoring.ScoringConfig(cutoff=T0 + timedelta(days=1)), keep_null_ids=True)
    s = series.order_series(scaled, SeriesSpec(chunk_rows=5, bucket_rows=3), [F.col("datetime")], keyed=False)
    w = series.window_rows(s, {})
    n = df.count()
    assert w.count() == n - 9


def test_one_device_is_spread_over_tasks(spark):
    """Readings, windows, run counts and percentiles of a single device are shared out, however large the tables look."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    spec = SeriesSpec(features=("x",), length=3, chunk_rows=20, bucket_rows=20)
    cfg = scoring.ScoringConfig(cutoff=T0 + timedelta(minutes=200), spec=spec)
    rows = [(T0 + timedelta(minutes=i), "A", float(i % 7)) for i in range(400)]
    readings = spark.createDataFrame(rows, "datetime timestamp_ntz, compressor_id string, x double")
    tasks = lambda df: df.select(F.spark_partition_id().alias("task")).distinct().count()
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        s = scoring.ordered_batch(readings, cfg)
        windows = series.add_sequence_index(scoring.baseline_error_windows(s), s)
        scored = scoring.score_windows(windows, s, cfg)
        assert min(tasks(s.rows), tasks(windows), tasks(scored)) > 3
        assert sorted(r.sequence_index for r in scored.collect()) == list(range(398))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_percentiles_leave_a_large_group_where_it_is(spark):
    """The values of a group are never shuffled to one task by their group."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        values = spark.range(1000).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("e"))
        found = exact_percentiles(values, "e", {"p": 0.5}, keys=["g"])
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert {r.g: r.p for r in found.collect()} == {0: 499.0, 1: 500.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_scored_windows_that_are_read_twice_reuse_their_small_tables(spark):
    """Thresholds and run carries are written once, so each reading goes through the windows once; the values stay as they are."""
    start = datetime(2026, 3, 4)
    rows = [(start + timedelta(hours=i), d, 9.0 if 30 <= i < 43 else float(i % 5)) for d in ("a", "b") for i in range(60)]
    rows += [(t + timedelta(days=2), "late", None if x > 3 else x) for t, _, x in rows[:20]] + rows[7:12] + [(start, None, 1.0)]
    cfg = scoring.ScoringConfig(cutoff=datetime(2026, 3, 5), spec=SeriesSpec(features=("x",), length=3, chunk_rows=8, bucket_rows=5))
    for some in (rows, []):
        readings = spark.createDataFrame(some, "datetime timestamp_ntz, compressor_id string, x double")
        once, again = (
            detect.trigger_whole_run(scoring.score_baseline_full(readings, cfg, reread=r), cfg.k, reread=r).select(*scoring.scored_columns(cfg.spec))
            for r in (True, False)
        )
        assert once._jdf.queryExecution().optimizedPlan().toString().count("InMemoryRelation") == 1
        got, expected = (sorted(f.collect(), key=lambda w: w.sequence_index) for f in (once, again))
        assert got == expected and bool(got) == bool(some)
        assert not some or any(w.triggered_anomaly for w in got)
