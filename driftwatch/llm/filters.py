"""What each quality filter removes, whatever order the filters run in.

A document is known by the set of filters that it fails, so one count per set stands
for all documents. The filters already applied are a state; applying one more is an edge
from that state to a larger one, and an order is a path from no filter to all. What an
edge removes depends on its state alone. Counting the paths into a state and out of it
tells how many orders use an edge, which weighs the edge in a filter's Shapley value;
the steps of a given order are the same edges, read along its path.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import Scratch, map_batches

_WORD = r"[^\x20\x09-\x0D]+"
RESULT = (
    "filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, "
    "toxic_lost bigint, shapley bigint"
)


def text_failures(text: str = "text") -> dict[str, Column]:
    """Filters on a text alone, by letter: true where it fails. A null text is empty.

    A: under 200 words. B: under half of the words are distinct. C: more than 3% of
    the characters are capitals A-Z. D: it holds one of ``#$%&*|``.
    """
    given = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words = F.regexp_extract_all(given, F.lit(_WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(given, "[^A-Z]+", "")) > 3 * F.length(given),
        "D": given.rlike(r"[#$%&*|]"),
    }


def find_failures(docs: DataFrame, part: str = "lang", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, part (text, null as "") and ``fails``, the letters of the filters that it fails.

    To those of ``text_failures`` comes E: a row with a smaller id has the same text.
    Rows with one id are one document, so neither fails E for the other; a null id is not
    compared and passes. Texts are told apart by their SHA-256.
    """
    own = F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in text_failures(text).items()])
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
        own.alias("own"), F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256)).alias("same"),
    )
    rows = Scratch(docs.sparkSession, "filters").save(rows, "failures")
    # Joined on the id too: a text that a third of all rows share is then no common key.
    first = rows.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["same", "doc_id"], "left").select(
        "doc_id", "part", F.concat("own", F.when(copied, "E").otherwise("")).alias("fails")
    )


def path_counts(n: int) -> tuple[np.ndarray, np.ndarray]:
    """How many orders reach each state of ``n`` filters, and in how many ways the rest can follow."""
    reach, leave = np.zeros(1 << n, np.int64), np.zeros(1 << n, np.int64)
    reach[0] = leave[-1] = 1
    for state in range(1 << n):
        for f in range(n):
            if not state >> f & 1:
                reach[state | 1 << f] += reach[state]
    for state in reversed(range(1 << n)):
        for f in range(n):
            if state >> f & 1:
                leave[state ^ 1 << f] += leave[state]
    return reach, leave


def audit_filters(
    failures: DataFrame, names: Sequence[str], orders: Sequence[Sequence[str]] | None = None, weights: Mapping[str, str] | None = None
) -> DataFrame:
    """One row per part, order and step: what the step's filter does there.

    ``failures`` has part and ``fails`` as ``find_failures`` returns them, and the boolean
    columns that ``weights`` names for ``good_lost`` and ``toxic_lost`` (null is false).
    ``names`` are the filters' letters, ``orders`` some of their orders (all, if left out).

    kept and removed count rows after and at the step; redundant are those that fail its
    filter but went earlier; unique_fails fail this filter only. shapley adds up what the
    filter removes over all orders of all filters, whichever ``orders`` are asked for.
    A part has a row for every step, zeros included; an empty table has no parts.
    """
    names, marks = list(names), {"good_lost": None, "toxic_lost": None, **(weights or {})}
    orders = [tuple(o) for o in (orders or permutations(names))]
    counts = failures.groupBy("part", "fails").agg(
        F.count("*").alias("n"), *[F.count_if(F.col(c) if c else F.lit(False)).alias(name) for name, c in marks.items()]
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", *marks)).alias("sets"))

    n = len(names)
    states, bit = np.arange(1 << n), {name: i for i, name in enumerate(names)}
    untouched = (states[:, None] & states[None, :]) == 0  # of a state: the sets that no filter applied so far removes
    reach, leave = path_counts(n)

    def audit(sets: list[dict]) -> Iterator[tuple]:
        held = np.zeros((1 << n, 3), np.int64)
        for s in sets:
            held[sum(1 << bit[c] for c in s["fails"])] += (s["n"], *[s[m] for m in marks])
        kept = untouched @ held  # what is left in each state
        loss = lambda state, f: kept[state] - kept[state | 1 << f]
        shapley = [sum(int(reach[s] * leave[s | 1 << f] * loss(s, f)[0]) for s in states if not s >> f & 1) for f in range(n)]
        for order in orders:
            state = 0
            for step, f in enumerate(map(bit.get, order), 1):
                lost, after = loss(state, f), state | 1 << f
                yield (
                    "".join(order), step, int(kept[after][0]), int(lost[0]), int(loss(0, f)[0] - lost[0]), int(held[1 << f][0]),
                    int(lost[1]), int(lost[2]), shapley[f],
                )
                state = after

    fields = [f.split()[0] for f in RESULT.split(", ")]

    def run(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            for part, sets in zip(b["part"], b["sets"], strict=True):
                rows = list(zip(*audit(sets), strict=True))
                yield {"part": [part] * len(rows[0])} | dict(zip(fields, map(list, rows), strict=True))

    return map_batches(parts, run, f"part string, {RESULT}")


def mark_labelled(rows: DataFrame, labels: DataFrame, doc_id: str = "doc_id", **marks: str) -> DataFrame:
    """``rows`` with a boolean column per keyword: whether a label row of the id has 1 in the column it names."""
    found = labels.groupBy(F.col(f"`{doc_id}`").alias("_id")).agg(*[F.max(F.col(f"`{c}`") == 1).alias(m) for m, c in marks.items()])
    return rows.join(found, rows[doc_id] == found["_id"], "left").drop("_id")
