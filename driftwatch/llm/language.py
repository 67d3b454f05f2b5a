"""Language identification by rank-order n-gram profiles.

A profile is the list of a language's most frequent letter n-grams, most frequent
first. A text gets the language whose profile is least out of place: the sum,
over the text's own most frequent n-grams, of how far each one's rank is from its
rank in the profile; an n-gram that the profile lacks counts as the profile's length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.llm.common import blocks, compute, map_batches, merge_counts, unit_hash, unpack

UNKNOWN = "und"
LENGTH = 300
BLOCK = 1 << 20
_NO_LETTERS = re.compile(r"[\W\d_]+")


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes and counts of the 1- to 3-grams of a text's lower-cased words.

    A word's edges count as a space; a text without a letter has none. A code packs up to three code points of 21
    bits. Long texts are counted in blocks of whole words, so memory follows the block.
    """
    text, parts, lettered = text or "", [], False
    for at, end in blocks(text, BLOCK):
        words = _NO_LETTERS.sub(" ", text[at:end].lower()).strip()
        if not words:
            continue
        lettered = lettered or has_letter(words)
        one = np.frombuffer(f" {words} ".encode("utf-32-le"), "<u4").astype(np.int64)
        two = one[:-1] << 21 | one[1:]
        three = two[:-1] << 21 | one[2:]
        parts.append(np.unique(np.concatenate([one[one != 32], two, three[one[1:-1] != 32]]), return_counts=True))
    return merge_counts(parts if lettered else [])


class Profiles:
    """Every language's ranks in one table: a row for each n-gram, a column for each language."""

    def __init__(self, ranked: dict[str, list[int]], length: int = LENGTH):
        self.languages, self.length = sorted(ranked), length
        self.codes = np.unique(np.array([c for codes in ranked.values() for c in codes], dtype=np.int64))
        self.ranks = np.full((len(self.codes) + 1, len(ranked)), -1)
        for column, name in enumerate(self.languages):
            self.ranks[np.searchsorted(self.codes, ranked[name]), column] = np.arange(len(ranked[name]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its distance as a share of the largest possible."""
        codes, counts = count_ngrams(text)
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        top = codes[np.argsort(-counts, kind="stable")[: self.length]]
        at = np.searchsorted(self.codes, top)
        at[np.append(self.codes, -1)[at] != top] = len(self.codes)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (self.length * len(top)))


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", length: int = LENGTH, docs_per_language: int = 5_000
) -> Profiles:
    """Profiles from about ``docs_per_language`` texts of each language.

    The bound keeps fitting cheap at any corpus size: a language's most frequent
    n-grams settle within a few thousand texts. Texts are picked by a hash of
    their content, so reruns pick the same. Null languages are ignored.
    """
    given = labelled.where(F.col(f"`{lang}`").isNotNull()).select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"))
    sizes = {r["lang"]: r["count"] for r in given.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles({}, length)
    shares = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, docs_per_language / n))])
    some = given.where(unit_hash("text", seed=11) < shares[F.col("lang")])

    def run(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            found = defaultdict(list)
            for name, body in zip(b["lang"], b["text"], strict=True):
                found[name].append(count_ngrams(body))
            for name, parts in found.items():
                codes, sums = merge_counts(parts)
                yield {"lang": [name] * len(codes), "code": codes, "n": sums}

    counts = map_batches(some, run, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    ranked = defaultdict(list)
    for r in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        ranked[r["lang"]].append(r["code"])
    return Profiles(ranked, length)


def identify_languages(docs: DataFrame, profiles: Profiles, keep: list[str], text: str = "text") -> DataFrame:
    """Per row: the columns ``keep``, then ``lang_pred`` and ``score`` (0 to 1) from the whole text.

    Null texts and texts without a letter get "und" and score 0, and so does
    every text if there are no profiles. Ties go to the first language by name.
    """
    return compute(docs, keep, text, profiles.identify, "lang_pred string, score double")


def keep_identified(
    docs: DataFrame, text: str = "text", lang: str = "lang", wanted: Collection[str] | None = None, lowest: float = 0.25
) -> DataFrame:
    """The rows of ``docs`` whose text is in a wanted language, by profiles of its own labelled rows.

    ``wanted`` are all labels if left out. A text that scores under ``lowest`` is in none of the known languages:
    most of its n-grams are foreign to the nearest profile. Columns and their order stay; ``lang`` becomes the language
    found. Without labels no language is known, and every text with a letter stays as it is.
    """
    row = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))
    profiles = learn_profiles(docs, text, lang)
    if not profiles.languages:
        lettered = compute(row, ["row"], "text", lambda x: (has_letter(x),), "lettered boolean")
        return unpack(lettered.where("lettered"), docs.columns)
    found = identify_languages(row, profiles, ["row"]).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= lowest))
    if wanted is not None:
        found = found.where(F.col("lang_pred").isin(*wanted))
    return found.select(*[F.col("lang_pred").alias(c) if c.lower() == lang.lower() else F.col(f"row.`{c}`") for c in docs.columns])
