"""Hybrid search: keyword and vector rankings of passages, fused by reciprocal rank.

Searches are a list that fits in memory; passages may be any number. Words are
joined to the searches' words before anything is summed, and the searches' vectors
go to the passages, which are scored in batches. Ranks count every passage that has
the score, but only passages that can still be among the best are put in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.rows import with_row
from driftwatch.operators import topk
from driftwatch.session import materialize, ship_package


def terms(text: Column) -> Column:
    """Lower-cased runs of Unicode letters and digits; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{Nd}]+"), lambda t: F.length(t) > 0)


def keyword_scores(chunks: DataFrame, queries: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """(query_id, chunk_id, score): BM25 for every passage that shares a word with the search."""
    split = chunks.where(F.col("text").isNotNull()).select("chunk_id", terms(F.col("text")).alias("words"))
    corpus = split.agg(F.count("*").alias("all"), F.avg(F.size("words")).alias("mean"))
    asked = queries.select("query_id", F.explode(F.array_distinct(terms(F.col("text")))).alias("word"))
    each = split.select("chunk_id", F.size("words").alias("size"), F.explode("words").alias("word"))
    counts = each.join(asked.select("word").distinct(), "word", "left_semi").groupBy("chunk_id", "size", "word").agg(F.count("*").alias("tf"))
    found = with_row(counts.groupBy("word").agg(F.count("*").alias("n")), corpus)
    rare = found.select("word", "mean", F.log1p((F.col("all") - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("idf"))
    weight = F.col("tf") * (k1 + 1) / (F.col("tf") + k1 * (1 - b) + k1 * b * F.col("size") / F.col("mean"))
    scored = counts.join(rare, "word").select("word", "chunk_id", (F.col("idf") * weight).alias("s"))
    return scored.join(asked, "word").groupBy("query_id", "chunk_id").agg(F.round(F.sum("s"), 12).alias("score"))


def _unit(vector: object) -> np.ndarray | None:
    """The vector at length 1; None if it has no direction."""
    if vector is None:
        return None
    v = np.array(vector, dtype=float)
    length = np.linalg.norm(v)
    return v / length if np.isfinite(length) and length > 0 else None


def vector_scores(chunks: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, chunk_id, score): the cosine of every passage and search whose vectors have one."""
    ship_package(chunks.sparkSession)
    asked = [(r["query_id"], _unit(r["vector"])) for r in queries.select("query_id", "vector").collect()]
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for query, unit in asked:
        if unit is not None:
            by_size.setdefault(len(unit), []).append((query, unit))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [(c, _unit(v)) for c, v in zip(batch["chunk_id"], batch["vector"], strict=True)]
            for size, given in by_size.items():
                same = [(c, u) for c, u in units if u is not None and len(u) == size]
                if same:
                    cosine = np.stack([u for _, u in same]) @ np.stack([u for _, u in given]).T
                    yield pd.DataFrame({
                        "query_id": np.tile([q for q, _ in given], len(same)),
                        "chunk_id": np.repeat([c for c, _ in same], len(given)), "score": cosine.ravel(),
                    })

    found = chunks.select("chunk_id", "vector").mapInPandas(run, "query_id bigint, chunk_id bigint, score double")
    return found.withColumn("score", F.round("score", 12))


def exact_ranks(scores: DataFrame, asked: DataFrame, name: str) -> DataFrame:
    """(query_id, chunk_id, ``name``): where the ``asked`` passages stand among all that have a score.

    Nothing is sorted for it: tasks count how many passages fall between one asked
    passage and the next. ``asked`` (query_id, chunk_id) must be a short list.
    """
    ship_package(scores.sparkSession)
    held: dict[int, list[tuple[float, int]]] = {}
    for r in scores.join(F.broadcast(asked), ["query_id", "chunk_id"]).collect():
        held.setdefault(r["query_id"], []).append((-r["score"], r["chunk_id"]))
    bounds = {query: [np.array(x) for x in zip(*sorted(given), strict=True)] for query, given in held.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, rows in batch.groupby("query_id"):
                if query not in bounds:
                    continue
                (low, ids), score, chunk = bounds[query], -rows["score"].to_numpy(), rows["chunk_id"].to_numpy()
                ahead = np.searchsorted(low, score, "left")  # asked passages before this one
                for at in np.flatnonzero(np.isin(low, score)):
                    ahead += (score == low[at]) & (chunk > ids[at])
                place, n = np.unique(ahead, return_counts=True)
                yield pd.DataFrame({"query_id": query, "place": place, "n": n})

    counts = scores.mapInPandas(run, "query_id bigint, place bigint, n bigint").groupBy("query_id", "place").agg(F.sum("n").alias("n"))
    between = {query: np.zeros(len(b[0]) + 1, np.int64) for query, b in bounds.items()}
    for r in counts.collect():
        between[r["query_id"]][r["place"]] = r["n"]
    rows = [(q, c, int(rank)) for q in sorted(held) for (_, c), rank in zip(sorted(held[q]), np.cumsum(between[q]), strict=False)]
    return scores.sparkSession.createDataFrame(rows, f"query_id bigint, chunk_id bigint, {name} bigint")


def hybrid_search(chunks: DataFrame, queries: DataFrame, k: int = 10, c: int = 60) -> DataFrame:
    """Per search, the ``k`` passages with the highest sum of 1 / (``c`` + rank) over both rankings.

    ``chunks`` has chunk_id, manual, page, text and vector; ``queries`` has
    query_id, text and vector. A passage that only one ranking has is found too,
    with a null for the other. Scores are compared at 12 decimals; ties go to the
    smaller chunk_id. Repeated passages are hits of their own.

    The best ``k`` of one ranking reach 1 / (c + k) each. A passage below place c + 2k in both
    stays under that, so only the first places of either ranking are put in order.
    """
    order = [F.desc("score"), F.col("chunk_id")]
    rankings = {"keyword_rank": materialize(keyword_scores(chunks, queries)), "vector_rank": materialize(vector_scores(chunks, queries))}
    first = [topk.top_k_in_groups(s, ["query_id"], order, c + 2 * k, "chunk_id").select("query_id", "chunk_id") for s in rankings.values()]
    asked = materialize(first[0].union(first[1]).distinct())
    by_word, by_vector = (exact_ranks(scores, asked, name) for name, scores in rankings.items())
    part = lambda rank: F.coalesce(1 / (F.lit(c) + F.col(rank)), F.lit(0.0))
    both = by_word.join(by_vector, ["query_id", "chunk_id"], "full_outer").withColumn(
        "fused_score", F.round(part("keyword_rank") + part("vector_rank"), 12)
    )
    best = topk.top_k_in_groups(both, ["query_id"], [F.desc("fused_score"), F.col("chunk_id")], k, "chunk_id")
    return chunks.select("chunk_id", "manual", "page").join(F.broadcast(best), "chunk_id").select(
        "query_id", "rank", "chunk_id", "manual", "page", "keyword_rank", "vector_rank",
        (part("keyword_rank") + part("vector_rank")).alias("fused_score"),
    )
