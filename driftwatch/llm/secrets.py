"""Secrets in texts, told from copied examples by who owns them.

Patterns find candidates in every text. A candidate's hash is then counted over
the whole corpus: one that many owners or repositories have, each in a text of its
own, is an example from some manual; any other may be live. Secrets themselves never
leave the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import Scratch, map_batches, unpack

#: In the order in which spans that start together are listed. "other" is any long token that mixes letters and digits.
KINDS = ("assign", "access", "hex", "other")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_OTHER = re.compile(r"[A-Za-z0-9+/_=-]{20,}")


def find_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, place in KINDS, end, secret) of every candidate, in order.

    Matches of one kind don't overlap. "other" only has what no other kind covers.
    """
    text = text or ""
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), k, m.end(), m[0]) for k, p in ((1, _ACCESS), (2, _HEX)) for m in p.finditer(text)]
    found.sort()
    starts, ends = [f[0] for f in found], list(accumulate((f[2] for f in found), max))
    for m in _OTHER.finditer(text):
        mixed = all(re.search(p, m[0]) for p in ("[0-9]", "[a-z]", "[A-Z]"))
        before = bisect_left(starts, m.end())  # the spans that start before this one ends
        if mixed and not (before and ends[before - 1] > m.start()):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def spans_text(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def _holders(each: DataFrame, who: str) -> DataFrame:
    """Per secret: how many of ``who`` have it in a text of their own.

    A text that several have counts for one of them, the one with the fewest texts,
    so neither a copied text nor a site that mirrors others changes the number.
    """
    texts = each.where(F.col(who).isNotNull()).select("secret", "copy", who).distinct()
    sizes = texts.groupBy("secret", who).agg(F.count("*").alias("n"))
    first = texts.join(sizes, ["secret", who]).groupBy("secret", "copy").agg(F.min(F.struct("n", who)).alias("first"))
    return first.groupBy("secret").agg(F.count_distinct(f"first.{who}").alias(f"{who}_count"))


def scan_secrets(
    docs: DataFrame, keep: list[str], text: str = "text", repository: str = "doc_id", owner: str = "source", owners: int = 5,
    repositories: int = 20,
) -> DataFrame:
    """Per row: the columns ``keep``, ``base``, ``spans``, ``live`` and ``repositories``.

    ``base`` has the spans (start, kind, end) of the patterned kinds, whoever owns
    them; ``live`` has those of any kind whose secret fewer than ``owners`` owners
    and fewer than ``repositories`` repositories have; ``spans`` is both together.
    The column ``repositories`` is the largest number of repositories that have one
    of the row's secrets, 0 without any. Copies of a text count once throughout.
    Offsets count code points. Null texts are empty; null owners are nobody and
    make no secret common.
    """
    import xxhash

    scratch = Scratch(docs.sparkSession, "secrets")
    given = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{repository}`").cast("string").alias("repository"),
        F.col(f"`{owner}`").cast("string").alias("owner"), F.col(f"`{text}`").alias("text"), F.xxhash64(F.col(f"`{text}`")).alias("copy"),
    )

    def run(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            spans = [
                [{"start": s, "kind": k, "end": e, "secret": xxhash.xxh64_intdigest(x) - (1 << 63)} for s, k, e, x in find_spans(t)]
                for t in b["text"]
            ]
            yield {c: b[c] for c in ("row", "repository", "owner", "copy")} | {"found": spans}

    fields = f"row {given.schema['row'].dataType.simpleString()}, repository string, owner string, copy bigint"
    span = "struct<start:int,kind:int,end:int,secret:bigint>"
    # The id numbers written rows, so it stays the same whenever they are read.
    rows = scratch.save(map_batches(given, run, f"{fields}, found array<{span}>").withColumn("id", F.monotonically_increasing_id()), "found")
    each = rows.where(F.size("found") > 0).select("id", "repository", "owner", "copy", F.explode("found").alias("s"))
    each = each.select("id", "repository", "owner", "copy", "s", F.col("s.secret").alias("secret"))
    held = each.join(_holders(each, "owner"), "secret", "left").join(_holders(each, "repository"), "secret", "left").select(
        "id", "s", *[F.coalesce(f"{who}_count", F.lit(0)).alias(f"{who}_count") for who in ("owner", "repository")]
    )
    rare = (F.col("owner_count") < owners) & (F.col("repository_count") < repositories)
    judged = held.groupBy("id").agg(
        F.array_sort(F.collect_list(F.when(rare, F.struct("s.start", "s.kind", "s.end")))).alias("live"),
        F.max("repository_count").alias("repositories"),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    base = F.transform(
        F.filter("found", lambda s: s["kind"] < KINDS.index("other")), lambda s: F.struct(s["start"], s["kind"], s["end"])
    ).cast("array<struct<start:int,kind:int,end:int>>")
    full = rows.join(judged, "id", "left").withColumn("base", base).withColumn("live", F.coalesce("live", none))
    return unpack(
        full, keep, "base", F.array_sort(F.array_union("base", "live")).alias("spans"), "live",
        F.coalesce("repositories", F.lit(0)).alias("repositories"),
    )
