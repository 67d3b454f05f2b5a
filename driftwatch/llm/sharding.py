"""Shards along a Hilbert curve over several metadata columns.

Each column is quantised into a few bits, and rows are ordered by their cell's
place on the Hilbert curve. Neighbours on the curve are neighbours in every
dimension, so a run of it spans a small range of each column, and a reader that
filters on any of them can skip most shards by their minimum and maximum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from driftwatch.llm.common import row_hash, unit_hash, unpack


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows) with ``bits`` bits a coordinate."""
    x = points.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns of the sub-cubes, from the largest
        for i in range(len(x)):
            turned = (x[i] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(turned, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip = np.where(x[-1] & q, flip ^ (q - 1), flip)
        q >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | (row >> bit) & 1
    return place


def quantise(docs: DataFrame, column: str, bits: int) -> Column:
    """The column's quantile from 0 to 2^bits - 1, in the column's order; null counts as lowest.

    Cuts come from counts over all rows, one for each distinct text or rounded
    size, and at most 2^bits - 1 of them reach the driver.
    """
    value = F.col(f"`{column}`")
    if isinstance(docs.schema[column].dataType, NumericType):
        at = [i / (1 << bits) for i in range(1, 1 << bits)]
        cuts = docs.agg(F.percentile_approx(value, at, 1000)).first()[0] or []
    else:
        counts = docs.groupBy(value.alias("v")).count().where(F.col("v").isNotNull())
        order = Window.orderBy("v")
        share = F.floor((F.sum("count").over(order) - 1) * (1 << bits) / F.sum("count").over(Window.partitionBy()))
        cuts = [r[0] for r in counts.select("v", share.alias("q")).where("q > 0").groupBy("q").agg(F.min("v")).select("min(v)").collect()]
    steps = [F.when(value >= F.lit(c), 1).otherwise(0) for c in sorted(set(cuts))]
    return sum(steps, F.lit(0))


def shard_rows(docs: DataFrame, by: Sequence[str], shards: int = 16, bits: int = 4, run: int = 5_000) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot``, the row's place in its shard from 0.

    Shards' row counts differ by one at most. The order is by curve, then by a
    hash of the row. A cell of more than ``run`` rows is cut by that hash, so no
    task sorts a hot value alone. Identical rows take neighbouring slots.
    """
    place = F.lit(0)
    for c in by:
        place = place * (1 << bits) + quantise(docs, c, bits)
    tie = unit_hash(row_hash(docs), seed=3)
    placed = docs.select(F.struct("*").alias("row"), place.cast("int").alias("cell"), tie.alias("tie"))
    grid = np.indices((1 << bits,) * len(by)).reshape(len(by), -1).T
    table = docs.sparkSession.createDataFrame(list(enumerate(hilbert_index(grid, bits).tolist())), "cell int, curve int")
    cells = placed.groupBy("cell").count().join(table, "cell").select("cell", "curve", F.ceil(F.col("count") / run).alias("runs"))
    # A row per cell of the grid at most, so it may be broadcast whatever the number of documents.
    placed = placed.join(F.broadcast(cells), "cell").withColumn("part", F.floor(F.col("tie") * F.col("runs")))
    before = Window.orderBy("curve", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("curve", "part").count().select(
        "curve", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
        F.sum("count").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("curve", "part").orderBy("tie")
    ranked = placed.join(starts, ["curve", "part"]).withColumn("rank", F.col("start") + F.row_number().over(inside) - 1)
    ranked = ranked.withColumn("shard", F.floor(F.col("rank") * shards / F.col("total")).cast("int"))
    slot = F.col("rank") - F.ceil(F.col("shard") * F.col("total") / shards)
    return unpack(ranked, docs.columns, "shard", slot.cast("bigint").alias("slot"))


def one_shard_a_file(placed: DataFrame, total: int, shards: int = 16, rows: int = 1_000_000) -> DataFrame:
    """``placed`` (see ``shard_rows``; ``total`` rows) so that each file written from it holds one shard only, by slot.

    A shard of more than ``rows`` rows is cut into files of consecutive slots. A reader that filters on a column of
    the curve then skips most files by their minimum and maximum.
    """
    files = max(1, math.ceil(total / shards / rows))
    at = F.col("shard") * files + F.least(F.floor(F.col("slot") / rows), F.lit(files - 1))
    return placed.repartitionById(shards * files, at.cast("int")).sortWithinPartitions("shard", "slot")
