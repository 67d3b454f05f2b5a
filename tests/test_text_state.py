"""Text jobs and keyed state on rows built by the tests."""

import json
from datetime import datetime
from driftwatch.operators import state


def test_sessions_last_write_wins(spark):
    t = datetime(2026, 3, 5, 11, 0)
    rows = [
        (1, "s1", "save", '{"a": 1}', None, t),
        (2, "s1", "save", '{"a": 2}', [1.0, 2.0], datetime(2026, 3, 5, 11, 45)),
        (3, "s2", "save", "{}", None, t),
        (4, "s2", "delete", None, None, None),
        (5, "s3", "save", "{bad", None, datetime(2026, 3, 5, 11, 30)),
    ]
    df = spark.createDataFrame(rows, "change_id long, session_id string, op string, context string, "
                                     "vector array<float>, saved_at timestamp_ntz")
    snap = {r.session_id: r for r in state.session_snapshot(df, vector_size=2).collect()}
    assert set(snap) == {"s1", "s3"}
    assert snap["s1"].context == '{"a": 2}' and list(snap["s1"].vector) == [1.0, 2.0]
    assert list(snap["s3"].vector) == [0.0, 0.0]
    exp = {r.session_id: (r.expired, r.context_read) for r in state.session_expiry(df, datetime(2026, 3, 5, 12, 0)).collect()}
    assert exp == {"s1": (False, '{"a": 2}'), "s3": (True, "{}")}


def test_record_writes_positions(spark):
    rows = [(1, "t", "", "c1", "task", [("a", b"x"), ("b", None)]), (2, "t", "", None, "task", [("a", b"y")]),
            (3, "t", "", "c2", "task", [])]
    df = spark.createDataFrame(rows, "write_id long, thread_id string, checkpoint_ns string, checkpoint_id string, "
                                     "task_id string, writes array<struct<channel:string,value:binary>>")
    out = [(r.write_id, r.idx, r.channel) for r in state.record_writes(df).orderBy("write_id", "idx").collect()]
    assert out == [(1, 0, "a"), (1, 1, "b")]
