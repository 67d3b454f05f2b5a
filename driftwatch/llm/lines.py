"""Lines that many documents share, kept track of while documents come and go.

An index of a corpus holds an exact table of reference counts, the number of documents
that have each line, and beside it cuckoo filters of the lines that enough documents
have. Both are split into shards by the line's hash. Cleaning a document first
asks the small filters; only the few lines that pass are looked up in the large table. A
cuckoo filter can forget a line as well, so taking documents out of the index gives
the others their lines back.

Adding or removing documents writes a new index and leaves the old one as it is: an
update that fails changes nothing and can be repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.common import Scratch, compute, unpack
from driftwatch.session import ship_package

KEY = ["high", "low"]
_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends, A-Z in lower case."""
    return line.strip(_SPACE).lower()


def hashed_lines(text: str | None) -> Iterator[tuple[bytes, tuple[int, int] | None]]:
    """Every line of a text with the 128-bit hash of its key, as two signed numbers; none for a blank line."""
    import xxhash

    for line in (text or "").encode().split(b"\n"):
        key = line_key(line)
        digest = xxhash.xxh3_128_digest(key)
        halves = int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)
        yield line, halves if key else None


class CuckooFilter:
    """A set of hashes in 16 bits each, which can forget them again.

    A hash leaves a fingerprint in one of two buckets of four. It is found for certain; a
    hash that was never added is found about once in 8,000 times.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells  # buckets x 4, 0 is free

    @classmethod
    def read(cls, cells: bytes) -> CuckooFilter:
        return cls(np.frombuffer(cells, np.uint16).reshape(-1, 4).copy())

    @classmethod
    def sized(cls, n: int) -> CuckooFilter:
        """An empty filter with room for ``n`` hashes."""
        return cls(np.zeros((1 << max(0, math.ceil(math.log2(max(n, 1) / 3.2))), 4), np.uint16))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        given = hashes.astype(np.int64).view(np.uint64)
        marks = (given >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (given & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return marks, first, self._other(marks, first)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (marks.astype(np.int64) * 0x5BD1E995 & len(self.cells) - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(hashes)
        return ((self.cells[first] == marks[:, None]) | (self.cells[second] == marks[:, None])).any(axis=1)

    def _settle(self, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Put fingerprints into free places of their buckets; tells which found none."""
        left = np.arange(len(marks))
        for _ in range(4):  # one newcomer a bucket at a time
            _, one = np.unique(at[left], return_index=True)
            free = self.cells[at[left[one]]] == 0
            one, slot = left[one[free.any(axis=1)]], free.argmax(axis=1)[free.any(axis=1)]
            self.cells[at[one], slot] = marks[one]
            left = np.setdiff1d(left, one, assume_unique=True)
        return left

    def add(self, hashes: np.ndarray, tries: int = 500) -> bool:
        """Add different hashes; false if there is no room, which leaves the filter unusable."""
        marks, at, other = self._places(hashes)
        left = self._settle(marks, at)
        marks, at, rng = marks[left], other[left], np.random.default_rng(0)
        for _ in range(tries):
            left = self._settle(marks, at)
            marks, at = marks[left], at[left]
            if not len(marks):
                return True
            # Both buckets are full: newcomers take a random place, and who was there moves on.
            _, one = np.unique(at, return_index=True)
            slot = rng.integers(0, 4, len(one))
            moved = self.cells[at[one], slot].copy()
            self.cells[at[one], slot] = marks[one]
            marks[one], at[one] = moved, self._other(moved, at[one])
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Forget hashes that were added; each takes out one fingerprint."""
        for mark, *places in zip(*self._places(hashes), strict=True):
            bucket = next(b for b in places if (self.cells[b] == mark).any())
            self.cells[bucket, (self.cells[bucket] == mark).argmax()] = 0


@dataclass(frozen=True)
class LineIndex:
    """``counts`` has (shard, high, low, documents), ``filters`` (shard, entries, cells) of the lines in ``least`` documents or more."""

    counts: DataFrame
    filters: DataFrame
    least: int
    shards: int
    folder: str


def empty_index(spark: SparkSession, least: int = 10, shards: int = 64) -> LineIndex:
    """An index of no documents. About a million shared lines a shard keep a filter at a few megabytes."""
    counts = spark.createDataFrame([], "shard int, high bigint, low bigint, documents bigint")
    return LineIndex(counts, spark.createDataFrame([], "shard int, entries bigint, cells binary"), least, shards, "")


def open_index(spark: SparkSession, folder: str, least: int = 10, shards: int = 64) -> LineIndex:
    """The index whose ``folder`` an update returned, with the settings it was made with."""
    return LineIndex(spark.read.parquet(f"{folder}/counts"), spark.read.parquet(f"{folder}/filters"), least, shards, folder)


def _lines(docs: DataFrame, text: str, name: str = "same") -> DataFrame:
    """Per row: the MD5 of its text as ``name``, and the hashes of its different lines."""
    given = docs.select(_same(text).alias(name), F.col(f"`{text}`").alias("text"))

    def lines(value: str | None) -> tuple[list[int], list[int]]:
        keys = sorted({k for _, k in hashed_lines(value) if k})
        return [k[0] for k in keys], [k[1] for k in keys]

    return compute(given, [name], "text", lines, "high array<bigint>, low array<bigint>")


def _same(text: str) -> Column:
    return F.md5(F.coalesce(F.col(f"`{text}`"), F.lit("")))


def _pairs(lines: DataFrame) -> DataFrame:
    return lines.select("same", F.explode(F.arrays_zip("high", "low")).alias("line")).select("same", "line.high", "line.low")


def add_documents(index: LineIndex, docs: DataFrame, text: str = "text") -> LineIndex:
    """The index with the rows of ``docs``. A row is a document, so a repeated row counts again; a null text has no lines."""
    return _update(index, docs, text, 1)


def remove_documents(index: LineIndex, docs: DataFrame, text: str = "text") -> LineIndex:
    """The index without the rows of ``docs``, which must have been added with these texts."""
    return _update(index, docs, text, -1)


def _update(index: LineIndex, docs: DataFrame, text: str, sign: int) -> LineIndex:
    scratch = Scratch(docs.sparkSession, "lines")
    change = _pairs(_lines(docs, text)).groupBy("high", "low").agg((F.count("*") * sign).alias("change"))
    known = index.counts.select("high", "low", F.col("documents").alias("was"), F.lit(0).cast("bigint").alias("change"))
    both = change.select("high", "low", F.lit(0).cast("bigint").alias("was"), "change").union(known)
    merged = both.groupBy("high", "low").agg(F.sum("was").alias("was"), (F.sum("was") + F.sum("change")).alias("documents"))
    shard = F.pmod("high", F.lit(index.shards)).cast("int").alias("shard")
    merged = scratch.save(merged.select(shard, "*"), "merged")
    counts = scratch.save(merged.where("documents > 0").select("shard", *KEY, "documents"), "counts")
    filters = scratch.save(_update_filters(index, merged), "filters")
    scratch.drop("merged")
    return LineIndex(counts, filters, index.least, index.shards, scratch.root)


def _update_filters(index: LineIndex, merged: DataFrame) -> DataFrame:
    """The filters with the lines that became shared, and without those that no longer are.

    A filter that would be over-full is built anew from the counts, at twice the size.
    """
    shared, before = F.col("documents") >= index.least, F.col("was") >= index.least
    sizes = merged.groupBy("shard").agg(F.count_if(shared).alias("entries"))
    room = index.filters.select("shard", "cells", (F.octet_length("cells") * 0.4).alias("room"))
    state = sizes.join(room, "shard", "left").withColumn("anew", F.col("cells").isNull() | (F.col("entries") > F.col("room")))
    lines = merged.join(state.select("shard", "anew"), "shard").where(F.when(F.col("anew"), shared).otherwise(shared != before))
    some = lambda which, name: F.collect_list(F.when(which, F.col("low"))).alias(name)
    changes = lines.groupBy("shard").agg(some(shared, "new"), some(~shared, "gone"))
    work = F.struct(F.when(~F.col("anew"), F.col("cells")).alias("cells"), "entries", "new", "gone")
    given = state.join(changes, "shard", "left").select("shard", "entries", work.alias("work"))

    def update(work: dict) -> tuple[bytes]:
        new, gone = (np.array(work[k] or [], np.int64) for k in ("new", "gone"))
        held = CuckooFilter.sized(2 * work["entries"]) if work["cells"] is None else CuckooFilter.read(work["cells"])
        held.remove(gone)
        while not held.add(new):
            if work["cells"] is not None:
                raise RuntimeError("a filter with room to spare took no more lines")
            held = CuckooFilter.sized(8 * len(held.cells))
        return (held.cells.tobytes(),)

    return compute(given, ["shard", "entries"], "work", update, "cells binary")


def find_shared(index: LineIndex, lines: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Those of the different lines (high, low, ...) that the index has in enough documents.

    The filters rule out nearly all others, ``chunk`` lines at a time; the counts decide on the rest.
    """
    chunks = max(1, math.ceil(lines.count() / index.shards / chunk))
    shard, part = F.pmod("high", F.lit(index.shards)).cast("int"), F.pmod("low", F.lit(chunks)).cast("int")
    asked = lines.select(shard.alias("shard"), part.alias("part"), "*")
    filters = index.filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("part"), "cells")

    def probe(given: pa.Table, filters: pa.Table) -> pa.Table:
        if not filters.num_rows or not given.num_rows:
            return given.slice(0, 0)
        found = CuckooFilter.read(filters["cells"][0].as_py()).find(given["low"].to_numpy())
        return given.filter(pa.array(found))

    ship_package(lines.sparkSession)
    hits = asked.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInArrow(probe, asked.schema)
    return hits.select(*lines.columns).join(index.counts.where(F.col("documents") >= index.least).select("high", "low"), ["high", "low"])


def drop_shared_lines(index: LineIndex, docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Per row: the columns ``keep``, ``n_lines``, ``n_dropped`` and ``kept``, its text without the lines that many documents share.

    Lines end at ``\\n``. They are the same if they differ only in white space at their ends
    and in the case of A-Z. Blank lines always stay. A null text is one empty line.
    """
    scratch = Scratch(docs.sparkSession, "shared-lines")
    lines = scratch.save(_lines(docs, text), "lines")
    pairs = _pairs(lines)
    seen = scratch.save(pairs.groupBy("high", "low").agg(F.count("*").alias("n")), "seen")
    shared = scratch.save(find_shared(index, seen), "shared")
    # At most a thousand lines can each be a thousandth of all: those few go to every task, the rest are no hot keys.
    total = seen.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.col("n") * 1000 >= total
    found = pairs.join(F.broadcast(shared.where(often)), KEY).union(pairs.join(shared.where(~often), KEY))
    found = found.groupBy("same").agg(F.collect_set(F.struct("high", "low")).alias("drop")).withColumnRenamed("same", "_same")
    # Likewise a text with a thousandth of all rows is spread over parts, each with its own copy of the text's shared lines.
    copies = lines.groupBy("same").agg(F.count("*").alias("n"))
    many = copies.where(F.col("n") * 1000 >= lines.count()).where("n > 1").select(F.col("same").alias("_same"), F.lit(64).alias("_parts"))
    each = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    found = found.join(F.broadcast(many), "_same", "left").withColumn("_part", each)
    kept = [F.col(f"`{c}`") for c in keep]
    given = docs.select(F.struct(*kept).alias("row"), F.col(f"`{text}`").alias("text"), _same(text).alias("_same"))
    part = F.pmod(F.monotonically_increasing_id(), F.coalesce("_parts", F.lit(1))).cast("int")
    given = given.join(F.broadcast(many), "_same", "left").withColumn("_part", part).join(found.drop("_parts"), ["_same", "_part"], "left")

    def clean(work: dict) -> tuple[int, int, str]:
        drop = {(k["high"], k["low"]) for k in work["drop"] or ()}
        all_lines = list(hashed_lines(work["text"]))
        stay = [line for line, key in all_lines if key not in drop]
        return len(all_lines), len(all_lines) - len(stay), b"\n".join(stay).decode()

    out = compute(given.select("row", F.struct("text", "drop").alias("work")), ["row"], "work", clean, "n_lines bigint, n_dropped bigint, kept string")
    return unpack(out, keep, "n_lines", "n_dropped", "kept")
