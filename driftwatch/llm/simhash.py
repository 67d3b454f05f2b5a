"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it. Texts link when their fingerprints differ in few bits.
Links are found with the generalised pigeonhole principle: the 64 bits are dealt
into parts, correlated bits together, and each part gets its own threshold. If
the thresholds of m parts add up to ``max_bits - m + 1``, two fingerprints within
``max_bits`` agree within the threshold in at least one part. A dynamic program
picks the parts' thresholds with the fewest estimated probes and candidates.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.llm.common import Scratch, compute, free_name, row_hash
from driftwatch.llm.components import connected_components

BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        part = words[at : at + BLOCK + shingle - 1]
        rows = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), 42) for r in rows], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 3) -> DataFrame:
    """The columns ``keep`` of every row and its ``fingerprint`` (bigint)."""
    return compute(docs, keep, text, lambda t: (fingerprint(t, shingle),), "fingerprint bigint")


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits into parts of like width, each bit beside those it correlates with."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    scale = np.sqrt((bits**2).sum(axis=0))
    alike = np.abs(bits.T @ bits) / np.maximum(np.outer(scale, scale), 1e-9)
    left, groups = set(range(64)), []
    for i in range(parts):
        group = [min(left, key=lambda j: (-alike[j, list(left)].sum(), j))]
        left.remove(group[0])
        while len(group) < (64 * (i + 1)) // parts - (64 * i) // parts:
            group.append(min(left, key=lambda j: (-alike[j, group].sum(), j)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(sample: np.ndarray, rows: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint with their thresholds; -1 leaves a part out.

    ``sample`` only serves the estimates: any result finds every link.
    """
    rng = np.random.default_rng(7)
    pairs = sample[rng.integers(0, len(sample), (2, 200_000))]
    differ = (pairs[0] ^ pairs[1])[pairs[0] != pairs[1]]
    best = None
    for m in range(1, max_bits + 2):
        groups = group_bits(sample, m)
        table = {0: (0.0, [])}
        for g in groups:
            apart = np.bitwise_count(differ & np.uint64(sum(1 << j for j in g)))
            cost = {-1: 0.0}
            for t in range(max_bits + 1):
                near = sum(comb(len(g), r) for r in range(t + 1))
                share = max(float((apart <= t).mean()) if len(apart) else 0.0, near / 2.0 ** len(g))
                cost[t] = rows * near + rows * rows * share
            step = {}
            for used, (so_far, chosen) in table.items():
                for t, c in cost.items():
                    if (key := used + t + 1) not in step or so_far + c < step[key][0]:
                        step[key] = (so_far + c, [*chosen, t])
            table = step
        total, chosen = table[max_bits + 1]
        if best is None or total < best[0]:
            best = (total, list(zip(groups, chosen, strict=True)))
    return best[1]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _flips(bits: list[int], most: int) -> Column:
    """Masks that flip up to ``most`` of ``bits``."""
    masks = [_signed(sum(1 << j for j in c)) for r in range(most + 1) for c in combinations(bits, r)]
    return F.array(*[F.lit(x).cast("bigint") for x in masks])


def links(prints: DataFrame, max_bits: int = 2, bucket: int = 200, sample_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Every fingerprint is indexed under its value in each part and probes the
    values within the part's threshold; candidates are verified on all bits. A
    bucket of more than ``bucket`` fingerprints isn't paired up: there, each
    fingerprint names the values half the distance away, and those that name the
    same value hang on the smallest of them. That finds the same components with
    as many rows as fingerprints, whatever a bucket's size. ``prints`` holds each
    ``fingerprint`` once; a bounded sample of it steers the estimates alone.
    """
    rows = prints.count()
    share = min(1.0, sample_rows / max(rows, 1))
    some = prints.where(F.abs(F.xxhash64("fingerprint") % 1_000_000) < share * 1_000_000).limit(2 * sample_rows)
    sample = np.array([r[0] for r in some.collect()] or [0], dtype=np.int64).view(np.uint64)
    plan = [(i, g, t) for i, (g, t) in enumerate(allocate(sample, rows, max_bits)) if t >= 0]

    fp = F.col("fingerprint")
    own = [(i, fp.bitwiseAND(F.lit(_signed(sum(1 << j for j in g)))), _flips(g, t)) for i, g, t in plan]
    index = prints.select(fp, F.explode(F.array(*[F.struct(F.lit(i).alias("part"), v.alias("value")) for i, v, _ in own])).alias("k"))
    probes = prints.select(
        fp,
        F.explode(F.concat(*[_values(i, v, f) for i, v, f in own])).alias("k"),
    )
    index, probes = (x.select("k.part", "k.value", "fingerprint") for x in (index, probes))
    full = index.groupBy("part", "value").count().where(F.col("count") > bucket).select("part", "value")
    found = (
        index.join(full, ["part", "value"], "left_anti")
        .withColumnRenamed("fingerprint", "a")
        .join(probes.withColumnRenamed("fingerprint", "b"), ["part", "value"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    crowded = probes.join(full, ["part", "value"], "left_semi").select("fingerprint").distinct()
    return found.union(_stars(crowded, max_bits)).distinct()


def _values(part: int, value: Column, flips: Column) -> Column:
    return F.transform(flips, lambda x: F.struct(F.lit(part).alias("part"), value.bitwiseXOR(x).alias("value")))


def _stars(prints: DataFrame, max_bits: int) -> DataFrame:
    bits = list(range(64))
    name = lambda most: prints.select(
        "fingerprint", F.explode(F.transform(_flips(bits, most), lambda x: F.col("fingerprint").bitwiseXOR(x))).alias("near")
    )
    centre = name(max_bits // 2).groupBy("near").agg(F.min("fingerprint").alias("a"))
    return name(max_bits - max_bits // 2).join(centre, "near").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b"))


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", keep: list[str] | None = None, shingle: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """Per row: ``id``, the columns ``keep``, ``fingerprint``, ``component_id`` and ``root``.

    ``component_id`` is the smallest non-null id in reach by links, null if all
    are null; ``root`` is the component's smallest fingerprint. A null text counts as one without words: fingerprint 0, linked
    like any other. Repeated rows stay and share their component.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.save(fingerprints(docs, [id, *(keep or [])], text, shingle), "fingerprints")
    prints = scratch.save(rows.groupBy("fingerprint").agg(F.min(f"`{id}`").alias("first")), "distinct")
    hung = connected_components(links(prints.select("fingerprint"), max_bits))
    roots = prints.join(hung, prints["fingerprint"] == hung["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    least = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(roots.join(least, "root").select("fingerprint", "component_id", "root"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: the smallest id's.

    Rows of that id that differ are told apart by a hash of the whole row.
    Columns and their order stay.
    """
    key = free_name(docs, "_row")
    keyed = docs.withColumn(key, row_hash(docs))
    groups = near_duplicates(keyed, id, text, [key], shingle, max_bits)
    order = F.struct(F.col(f"`{id}`").isNull(), F.col(f"`{id}`"), F.col(key))
    best = groups.groupBy("root").agg(F.min(order).alias("best"))
    chosen = best.select(F.col("best")[key].alias(key)).distinct()
    kept = keyed.join(chosen, key, "left_semi")
    once = Window.partitionBy(key).orderBy(F.lit(1))
    copy = free_name(keyed, "_copy")
    return kept.withColumn(copy, F.row_number().over(once)).where(F.col(copy) == 1).select(*[F.col(f"`{c}`") for c in docs.columns])
