"""Exact, linearly interpolated percentiles that do not gather a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which fails for a group of billions of rows. Here a quantile
sketch (bounded memory, partial aggregation) first gives a narrow bracket around each
wanted rank. One more pass counts the equal values inside the brackets, and of all values between
them just their number, the smallest and the largest. Only that short list is put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.rows import with_row


def exact_percentiles(
    df: DataFrame, value: str, probs: Mapping[str, float], keys: Sequence[str] = (), accuracy: int = 10_000
) -> DataFrame:
    """One row per group of ``keys`` with one column per entry of ``probs``, as NumPy's default (linear) percentile.

    Null and NaN values are ignored; a group with no values gets no row. A bracket holds
    about ``8 / accuracy`` of its group. Should a rank lie further outside, the job fails rather than guess.
    """
    keys, number = list(keys), F.col(value).cast("double")
    given = df.where(number.isNotNull() & ~F.isnan(number)).select(*keys, number.alias("_v"))
    margin = 4 / accuracy  # the sketch is off by at most 1 / accuracy of the rows
    at = [F.lit(min(max(p + side, 0.0), 1.0)) for p in probs.values() for side in (-margin, margin)]
    cuts = given.groupBy(*keys).agg(F.percentile_approx("_v", F.array(*at), accuracy).alias("_cuts"), F.count("*").alias("_n"))
    # One row per group; a shuffle by group would put all values of a group into one task.
    cut = given.join(F.broadcast(cuts), keys) if keys else with_row(given, cuts)

    v, ends = F.col("_v"), [(F.get("_cuts", F.lit(2 * i)), F.get("_cuts", F.lit(2 * i + 1))) for i in range(len(probs))]
    zone = reduce(Column.__add__, [(v >= low).cast("int") + (v > high).cast("int") for low, high in ends])
    inside = reduce(Column.__or__, [v.between(low, high) for low, high in ends])
    # Zones don't overlap, so their smallest values put them and the values between in one order.
    listed = cut.groupBy(*keys, zone.alias("_zone"), F.when(inside, v).alias("_held")).agg(
        F.min("_v").alias("_v"), F.max("_v").alias("_top"), F.count("*").alias("_c"), F.first("_n").alias("_n")
    )
    order = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = listed.withColumn("_end", F.sum("_c").over(order)).withColumn("_start", F.col("_end") - F.col("_c"))

    def value_at(rank: Column) -> Column:
        outside = F.raise_error(F.lit("a percentile lies outside its bracket")).cast("double")
        first = F.col("_held").isNotNull() | (F.col("_start") == rank)
        known = F.when(first, F.col("_v")).when(F.col("_end") == rank + 1, F.col("_top")).otherwise(outside)
        return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), known))

    def between(name: str, p: float) -> Column:
        place = F.lit(float(p)) * (F.col("_n") - 1)
        a, b = F.col(f"_a_{name}"), F.col(f"_b_{name}")
        return (a + (place - F.floor(place)) * (b - a)).alias(name)

    values = []
    for name, p in probs.items():
        low = F.floor(F.lit(float(p)) * (F.col("_n") - 1))
        high = F.ceil(F.lit(float(p)) * (F.col("_n") - 1))
        values += [value_at(low).alias(f"_a_{name}"), value_at(high).alias(f"_b_{name}")]
    found = ranked.groupBy(*keys).agg(F.first("_n").alias("_n"), *values)
    return found.where(F.col("_n") > 0).select(*keys, *[between(name, p) for name, p in probs.items()])


def exact_percentile_value(df: DataFrame, value: str, p: float, name: str = "p") -> DataFrame:
    """A one-row frame holding one global percentile (no row for empty input)."""
    return exact_percentiles(df, value, {name: p})
