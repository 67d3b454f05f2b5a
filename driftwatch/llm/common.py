"""Helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftwatch.session import run_folder, ship_package


class Scratch:
    """Tables that one run writes under the shared checkpoint folder.

    Saving cuts the lineage: a lost executor rereads the files. ``drop`` removes
    a table that this object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self._made = spark, run_folder(spark, name), set()

    def save(self, df: DataFrame, label: str) -> DataFrame:
        path = f"{self.root}/{label}"
        df.write.parquet(path)
        self._made.add(label)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, label: str) -> None:
        if label in self._made:
            self._made.remove(label)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{label}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]], schema: str, rows: int = 1 << 20
) -> DataFrame:
    """Run ``function`` over Arrow batches given and returned as dicts of Python lists, of at most ``rows`` rows.

    Integers stay integers beside nulls, which pandas would turn into floats.
    """
    ship_package(df.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(at, rows) for b in batches for at in range(0, b.num_rows, rows))
        for out in function(p.to_pydict() for p in parts):
            yield pa.RecordBatch.from_pydict(out, schema=fields)

    return df.mapInArrow(run, schema)


def compute(df: DataFrame, keep: Sequence[str], column: str, function: Callable[[Any], tuple], results: str) -> DataFrame:
    """Per row: the columns ``keep``, then ``function`` of ``column`` as the columns ``results`` (DDL).

    A kept column with the name of a result is left out.
    """
    names = StructType.fromDDL(results).names
    keep = [c for c in keep if c.lower() not in names]
    fields = "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in keep)

    def run(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            got = [function(x) for x in b[column]]
            yield {c: b[c] for c in keep} | {n: [g[i] for g in got] for i, n in enumerate(names)}

    return map_batches(df.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*keep, column])]), run, fields + results, rows=500)


def blocks(text: str | bytes, size: int) -> Iterator[tuple[int, int]]:
    """Where to cut a long text into blocks of ``size`` or somewhat more: each ends at white space or at the end."""
    space, at = re.compile(r"\s" if isinstance(text, str) else rb"\s"), 0
    while at < len(text):
        found = space.search(text, at + size)
        end = found.start() if found else len(text)
        yield at, end
        at = end


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes and their counts, added up over ``parts``."""
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([p[1] for p in parts]), len(codes)).astype(np.int64)


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends on the values alone: the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def row_hash(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """128 bits of hash of a whole row, as text. Maps, which have no hash of their own, count by their JSON."""
    given = [
        F.to_json(F.struct(f"`{c}`")) if "map<" in df.schema[c].dataType.simpleString() else F.col(f"`{c}`") for c in (cols or df.columns)
    ]
    return F.concat(*[F.hex(F.xxhash64(F.lit(seed), *given)) for seed in (1, 2)])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def unpack(df: DataFrame, columns: Sequence[str], *results: Column | str) -> DataFrame:
    """The fields of the struct ``row`` that ``columns`` names, then ``results``, which replace fields of their name."""
    new = {c.lower() for c in df.select(*results).columns}
    return df.select(*[F.col(f"row.`{c}`") for c in columns if c.lower() not in new], *results)
