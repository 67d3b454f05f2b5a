"""Scoring in increments, or as a stream, adds up to one batch run."""

from driftwatch import jobs
from helpers import assert_frames_match


def _batch(spark, small):
    return jobs.score_batch_baseline(spark, small).toPandas()


def test_incremental_equals_batch(spark, small):
    got = jobs.incremental_scoring(spark, small).toPandas()
    assert_frames_match(got, _batch(spark, small), ["sequence_index"], rtol=1e-9)


def test_streaming_equals_batch(spark, small):
    got = jobs.streaming_scoring(spark, small).toPandas()
    assert_frames_match(got, _batch(spark, small), ["sequence_index"], rtol=1e-9)
