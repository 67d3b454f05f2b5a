"""One-row results attached to every row."""

from pyspark.sql import functions as F

from driftwatch.functions.rows import with_row


def test_with_row_adds_values_and_nulls_for_an_empty_row(spark):
    df = spark.range(5)
    stats = df.agg(F.avg("id").alias("m"), F.max("id").alias("mx"))
    got = with_row(df, stats).orderBy("id").collect()
    assert [(r.id, r.m, r.mx) for r in got] == [(i, 2.0, 4) for i in range(5)]
    empty = stats.where(F.lit(False))
    got = with_row(df, empty).collect()
    assert len(got) == 5 and all(r.m is None and r.mx is None for r in got)
