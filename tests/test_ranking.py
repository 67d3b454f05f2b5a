"""Ranks inside groups computed across slices equal a plain sort per group."""

import random

from pyspark.sql import functions as F

from driftwatch.operators import topk


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot group holds most rows; scores repeat, so ties are broken by id.
        g = "hot" if i % 10 < 7 else f"g{i % 13}"
        score = float(rnd.randint(0, 50)) if i % 17 else None
        rows.append((g, i, score))
    return rows


def test_rank_in_groups_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id long, score double")
    order = [F.col("score").desc_nulls_last(), F.col("id")]
    got = {(r.g, r.id): r.rank for r in topk.rank_in_groups(df, ["g"], order, "rank", slices=5).collect()}
    exp = {}
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0.0), r[1]))
        exp.update({(g, r[1]): i + 1 for i, r in enumerate(mine)})
    assert got == exp


def test_top_k_in_groups_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id long, score double")
    order = [F.col("score").desc_nulls_last(), F.col("id")]
    got = {(r.g, r.rank): r.id for r in topk.top_k_in_groups(df, ["g"], order, 4, "id", salts=8).collect()}
    exp = {}
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0.0), r[1]))[:4]
        exp.update({(g, i + 1): r[1] for i, r in enumerate(mine)})
    assert got == exp
