"""Attaching one-row results (global aggregates) to every row of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Add each column of ``row``, a frame of at most one row, to every row of ``df``.

    The row is one scalar subquery returning a struct: Spark computes it once
    and inlines the value into the projection, so no join is planned and
    nothing is shuffled. An empty ``row`` gives nulls.
    """
    packed = row.select(F.struct(*[F.col(f"`{c}`") for c in row.columns]).alias("_row")).scalar()
    return df.withColumn("_row", packed).withColumns({c: F.col("_row")[c] for c in row.columns}).drop("_row")
