"""Near-duplicate vectors by comparing all pairs in reach, block by block.

Unit vectors with a cosine of c or more are within a squared distance of 2 - 2c.
Rotated and split into blocks, two such vectors must be close in at least one
block: within the block's share of the squared distance. Every pair in reach is
compared in all blocks, as matrices in single precision; only pairs that are close
in one get their cosine computed in full.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import Scratch
from driftwatch.llm.components import connected_components
from driftwatch.operators.topk import rank_in_groups
from driftwatch.session import ship_package

BLOCK = 8
PAIRS = 1 << 16


@cache
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads every direction over all blocks."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def close_pairs(a: np.ndarray, b: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of unit rows with a cosine of ``least`` or more; ``same``: each pair of ``a`` once."""
    size, near = a.shape[1], np.zeros((len(a), len(b)), bool)
    turned = [(x @ rotation(size)).astype(np.float32) for x in (a, b)]
    for at in range(0, size, BLOCK):
        p, q = (x[:, at : at + BLOCK] for x in turned)
        apart = (p**2).sum(axis=1)[:, None] + (q**2).sum(axis=1) - 2 * (p @ q.T)
        near |= apart <= 2 * (1 - least) * p.shape[1] / size + 1e-5  # more than single precision loses
    if same:
        near = np.triu(near, 1)
    i, j = np.nonzero(near)
    sure = [np.einsum("ij,ij->i", a[i[k : k + PAIRS]], b[j[k : k + PAIRS]]) >= least for k in range(0, len(i), PAIRS)]
    sure = np.concatenate(sure) if sure else np.zeros(0, bool)
    return i[sure], j[sure]


def roots(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest node in reach of each node over the links (i, j)."""
    found = nodes.copy()
    while True:
        least, before = np.minimum(found[i], found[j]), found.copy()
        np.minimum.at(found, i, least)
        np.minimum.at(found, j, least)
        if (found == before).all():
            return found


def _valid(vector: Column, label: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return label.isNotNull() & vector.isNotNull() & F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _axis(vectors: DataFrame, sample: int) -> list[float]:
    """The direction in which a bounded sample of vectors differs most; it only orders the work."""
    rows = [r[0] for r in vectors.select("vector").limit(sample).collect()]
    rows = np.array([r for r in rows if len(r) == len(rows[0])], dtype=float) if rows else np.ones((1, 1))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return np.linalg.eigh(rows.T @ rows)[1][:, -1].tolist()


def _dot(a: Column, b: Column) -> Column:
    # Products of single precision would overflow, or vanish, for vectors that are fine themselves.
    product = lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0))
    return F.aggregate(F.zip_with(a, b, product), F.lit(0.0), lambda s, x: s + x)


def near_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.93,
    chunk: int = 1_024, sample: int = 2_000,
) -> DataFrame:
    """Per row: ``id``, n_links, component_id and kept.

    Rows link if their labels are equal and their vectors' cosine, in double
    precision, is ``least`` or more. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id in reach, and ``kept`` says
    whether that is the row's own. A null label links with nothing, nor does a
    vector that is null, empty or zero or holds nulls or non-finite numbers.

    Equal vectors are compared as one and counted as many. A label's vectors are
    ordered along the axis in which they differ most and cut into chunks; pairs
    of chunks that are within reach on that axis are joined by a task each. Tasks
    return a row per linked vector, never the pairs themselves.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "vectors")
    rows = vectors.select(F.col(f"`{id}`").alias("id"), F.col(f"`{vector}`").alias("vector"), F.col(f"`{label}`").alias("label"))
    fine = _valid(F.col("vector"), F.col("label"))
    each = rows.where(fine).groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    each = scratch.save(each.withColumn("node", F.monotonically_increasing_id()), "distinct")

    axis = F.array(*[F.lit(x) for x in _axis(each, sample)])
    along = _dot(F.col("vector"), axis) / F.sqrt(_dot(F.col("vector"), F.col("vector")))
    placed = each.withColumn("size", F.size("vector")).withColumn("along", along)
    placed = rank_in_groups(placed, ["label", "size"], [F.col("along"), F.col("node")])
    placed = placed.withColumn("chunk", F.floor((F.col("rank") - 1) / chunk))

    ends = placed.groupBy("label", "size", "chunk").agg(F.min("along").alias("low"), F.max("along").alias("high"))
    later = ends.select("label", "size", F.col("chunk").alias("other"), F.col("low").alias("next"))
    reach = (2 * (1 - least)) ** 0.5 + 1e-9
    pairs = ends.join(later, ["label", "size"]).where((F.col("other") >= F.col("chunk")) & (F.col("next") - F.col("high") <= reach))
    sides = pairs.select(
        "label", "size", F.struct("label", "size", "chunk", "other").alias("pair"),
        F.explode(F.array_distinct(F.array("chunk", "other"))).alias("chunk"),
    )
    work = placed.join(sides, ["label", "size", "chunk"]).select("pair", "chunk", "node", "copies", "vector")

    def join(table: pa.Table) -> pa.Table:
        node, copies, part = (table[c].to_numpy() for c in ("node", "copies", "chunk"))
        units = table["vector"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(node), -1)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        mine, theirs = np.flatnonzero(part == part.min()), np.flatnonzero(part != part.min())
        i, j = close_pairs(units[mine], units[theirs if len(theirs) else mine], least, not len(theirs))
        i, j = mine[i], (theirs if len(theirs) else mine)[j]
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        hit = links > 0
        return pa.table({"node": node[hit], "links": links[hit].astype(np.int64), "root": roots(node, i, j)[hit]})

    found = scratch.save(work.groupBy("pair").applyInArrow(join, "node bigint, links bigint, root bigint"), "found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    hung = connected_components(found.select("node", "root"))
    nodes = each.join(links, "node", "left").join(hung, "node", "left").withColumn("root", F.coalesce("component", "node"))
    least_id = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    known = nodes.join(least_id, "root").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return (
        rows.where(fine).join(known, ["label", "vector"]).select("id", "n_links", "component_id")
        .union(rows.where(~fine).select("id", F.lit(0).cast("bigint"), "id"))
        .select(F.col("id").alias(id), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
