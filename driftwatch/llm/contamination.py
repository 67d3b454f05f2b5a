"""Benchmark decontamination: documents that contain passages of test items.

Texts become lower-case words. Every window of 13 words of a test item goes into a
hash set of bounded size, which is sent to all tasks; documents are scanned window by
window, once however large the benchmark is, and windows whose hash is in the set are
compared word by word. All of it is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import Scratch, row_hash, unpack

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())
LEAD = 3


def words(text: str) -> Column:
    """Lower-cased words of a text column (A to Z only); none for null."""
    plain = F.translate(F.col(text), ascii_uppercase + BETWEEN, ascii_lowercase + " " * len(BETWEEN))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, id: str, text: str, window: int) -> DataFrame:
    """Distinct (item, n, gram) of all windows; a shorter item is one window of its own length."""
    split = items.select(F.col(f"`{id}`").cast("string").alias("item"), F.col(f"`{text}`").alias("text")).select(
        "item", words("text").alias("w")
    )
    n = F.least(F.size("w"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - n + 1))
    rows = split.where(F.size("w") > 0).select("item", "w", n.alias("n"), starts.alias("at"))
    return rows.select("item", "n", F.array_join(F.slice("w", F.col("at"), F.col("n")), " ").alias("gram")).distinct()


def _hash_set(hashes: DataFrame, slots: int) -> bytearray:
    """``slots`` bytes: 1 where a hash of the one column falls, else 0."""
    found = hashes.select(F.pmod(hashes.columns[0], F.lit(slots)).alias("slot")).distinct()
    marks = bytearray(slots)
    for r in found.groupBy(F.shiftright("slot", 12)).agg(F.collect_list("slot").alias("slots")).toLocalIterator():
        for slot in r["slots"]:
            marks[slot] = 1
    return marks


def _holds(marks: bytearray, hashed: Column) -> Column:
    slot = F.pmod(hashed, F.lit(len(marks))).cast("int")
    return F.substring(F.lit(marks), slot + 1, F.lit(1)) == F.lit(bytearray(b"\x01"))


def _lead(word: Callable[[int], Column], n: int) -> Column:
    return F.xxhash64(F.lit(n), *[word(k) if k < n else F.lit(None).cast("string") for k in range(LEAD)])


def _scan(w: Column, lengths: list[int], leads: bytearray, every: bytearray) -> Column:
    """The number of words ``w`` and (at, n, gram) of the windows whose hash is in the set.

    Hashing a few words rules out most windows; only the others are hashed in full.
    """

    def hits(n: int) -> Column:
        last = F.size(w) - n + 1
        starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        likely = F.filter(starts, lambda i: _holds(leads, _lead(lambda k: F.get(w, i + k - 1), n)))
        known = F.filter(likely, lambda i: _holds(every, F.xxhash64(F.slice(w, i, n))))
        return F.transform(known, lambda i: F.struct(i.alias("at"), F.lit(n).alias("n"), F.array_join(F.slice(w, i, n), " ").alias("gram")))

    none = F.array().cast("array<struct<at:int,n:int,gram:string>>")
    return F.struct(F.size(w).alias("n_words"), F.concat(none, *[hits(n) for n in lengths]).alias("hits"))


def find_contamination(
    docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 13, one_in: int = 20, most: int = 1 << 23,
) -> DataFrame:
    """Per row: the columns ``keep``, n_words, n_hit, item_ids and ``contaminated``.

    A word is hit if it is in any occurrence of a test window, and a document is
    contaminated if at least one in ``one_in`` of its words is. ``item_ids`` are those
    with such windows, as sorted text. Null texts have no words. The hash set has 32 bytes for
    each window but at most ``most``; a fuller one lets more windows through to the exact
    comparison, which decides.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    grams = scratch.save(item_windows(items, item_id, item_text, window), "windows")
    slots = min(most, max(1 << 12, 32 * grams.count()))
    split = grams.select("n", F.split("gram", " ").alias("w"))
    lengths = sorted(r["n"] for r in split.select("n").distinct().collect())
    lead = [F.when(F.col("n") == n, _lead(lambda k: F.get("w", F.lit(k)), n)) for n in lengths]
    leads = _hash_set(split.select(F.coalesce(*lead, F.lit(0))), slots)
    every = _hash_set(split.select(F.xxhash64("w")), slots)

    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text}`").alias("text"))
    # As a variable of the outer function, the words are split off once per text and not again for each window.
    scan = F.get(F.transform(F.array(words("text")), lambda w: _scan(w, lengths, leads, every)), F.lit(0)).alias("scan")
    # The id numbers written rows, so it stays the same whenever they are read.
    rows = scratch.save(given.select("row", scan).select("row", "scan.*", F.monotonically_increasing_id().alias("id")), "hits")
    hits = rows.where(F.size("hits") > 0).select("id", F.explode("hits").alias("hit"))
    hits = hits.select("id", "hit.*")
    true = hits.join(grams, ["n", "gram"])
    covered = true.select("id", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("word")).distinct()
    found = (
        covered.groupBy("id").agg(F.count("*").alias("n_hit"))
        .join(true.groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("item_ids")), "id")
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return unpack(
        rows.join(found, "id", "left"), keep, F.col("n_words").cast("bigint").alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **how) -> DataFrame:
    """``docs`` without the contaminated rows; columns and repeated rows stay."""
    keyed = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"), row_hash(docs).alias("key"))
    bad = find_contamination(keyed, items, ["key"], "text", **how).where("contaminated").select("key").distinct()
    return unpack(keyed.join(bad, "key", "left_anti"), docs.columns)
