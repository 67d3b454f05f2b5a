"""A text quality classifier: logistic regression on hashed word n-grams.

Words and runs of punctuation, and pairs of neighbours, are hashed into a fixed
number of weights. The weights are learned with follow-the-regularised-leader
updates, one text at a time; a score is the sparse dot product of a text's counts
with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import blocks, compute, map_batches, merge_counts, unit_hash

_WORDS = re.compile(rb"[A-Za-z0-9_\x80-\xff]+|[^A-Za-z0-9_\x80-\xff\s]+")
BLOCK = 1 << 22


@dataclass(frozen=True)
class Ftrl:
    """Learning rate ``alpha`` over ``beta``, penalties, passes over the sample, and 2 to the ``bits`` weights."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.1
    passes: int = 3
    bits: int = 18


def features(text: str | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text and their values: root counts, scaled to length 1.

    A word that repeats the one before it counts as one common sign, so that
    repetition looks alike whatever the word. Weight 0 is the intercept.
    """
    text, parts, before = (text or "").encode(), [], None
    for at, end in blocks(text, BLOCK):
        given = np.fromiter(map(crc32, _WORDS.findall(text, at, end)), dtype=np.uint64)
        if not len(given):
            continue
        if before:  # the last word of the block before makes a pair with the first one here
            given = np.append(np.uint64(before[0]), given)
        ids = given.copy()
        ids[1:][given[1:] == given[:-1]] = 1
        if before:
            ids[0] = before[1]
        pairs = (ids[:-1] * np.uint64(0x9E3779B97F4A7C15) + ids[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(20)
        slots = np.concatenate([ids[1:] if before else ids, pairs]) % np.uint64((1 << bits) - 1) + np.uint64(1)
        parts.append(np.unique(slots.astype(np.int64), return_counts=True))
        before = given[-1], ids[-1]
    if not parts:
        return np.zeros(1, np.int64), np.ones(1)
    where, counts = merge_counts(parts)
    values = np.sqrt(counts)
    return np.append(0, where), np.append(1.0, values / np.sqrt((values**2).sum()))


def score(weights: np.ndarray, slots: np.ndarray, values: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(weights[slots] @ values, -35, 35))))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], how: Ftrl) -> np.ndarray:
    """Weights after ``how.passes`` over the examples, in their order."""
    z, n = np.zeros(1 << how.bits), np.zeros(1 << how.bits)

    def weight(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= how.l1, 0, -(zi - np.sign(zi) * how.l1) / ((how.beta + np.sqrt(ni)) / how.alpha + how.l2))

    for _ in range(how.passes):
        for slots, values, label in examples:
            zi, ni = z[slots], n[slots]
            w = weight(zi, ni)
            slope = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            z[slots] = zi + slope - (np.sqrt(ni + slope**2) - np.sqrt(ni)) / how.alpha * w
            n[slots] = ni + slope**2
    return weight(z, n)


def train(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", how: Ftrl = Ftrl(),
    examples: int = 12_000,
) -> np.ndarray:
    """Weights learned from about ``examples`` labelled texts.

    The bound lets one task hold and pass over the sample; it is picked by a hash
    of the id, so reruns learn the same. Null labels and ids are ignored; an id
    labelled twice counts once, with its lowest label. Without examples all
    weights are zero and every score is one half.
    """
    known = labels.where(F.col(f"`{label}`").isNotNull()).groupBy(F.col(f"`{id}`").alias("_id")).agg(F.min(f"`{label}`").alias("_label"))
    share = min(1.0, examples / max(known.count(), 1))
    some = known.where(unit_hash("_id", seed=5) < share)
    chosen = docs.join(F.broadcast(some), F.col(f"`{id}`") == F.col("_id")).select(
        F.col("_id").alias("id"), F.col("_label").cast("int").alias("label"), F.col(f"`{text}`").alias("text")
    )

    def learn(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        known = []
        for b in batches:
            known += [(*_small(features(t, how.bits)), y) for t, y in zip(b["text"], b["label"], strict=True)]
        weights = fit(known, how)
        where = np.flatnonzero(weights)
        yield {"slot": where, "weight": weights[where]}

    one = chosen.repartition(1).sortWithinPartitions(F.xxhash64("id"), "text")
    weights = np.zeros(1 << how.bits)
    for r in map_batches(one, learn, "slot int, weight double").toLocalIterator():
        weights[r["slot"]] = r["weight"]
    return weights


def _small(pair: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return pair[0].astype(np.int32), pair[1].astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, keep: list[str], text: str = "text") -> DataFrame:
    """Per row: the columns ``keep``, then ``score``: how likely the text's label is 1.

    A null or empty text is scored by the intercept alone.
    """
    bits = len(weights).bit_length() - 1
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    return compute(docs, keep, text, lambda t: (score(sent.value, *features(t, bits)),), "score double")
