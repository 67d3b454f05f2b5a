"""Mixing sources to target weights by weighted fair queueing.

Every source spends its budget at its own pace: the documents of a source queue in
shuffled order, and each finishes at the source's words so far divided by the
source's target. Sources with a larger target advance more slowly in this virtual
time, so a mix in the order of finish times keeps to the weights throughout. It ends where
the words of all sources together reach the budget. A source may go round more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.rows import with_row
from driftwatch.llm.common import Scratch, row_hash, unit_hash, unpack

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str = "text") -> Column:
    """Words of a text column: runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """``sizes`` (queue, source_size) with ``target``: the source's share of ``budget`` times all words.

    Sources take ``weights`` in turn, in the order of ``queue``. None gets more
    than ``repeats`` times its own words; what it can't take goes to the others by
    weight. There is one row per source, so one task may sort them.
    """
    turn = F.array(*[F.lit(float(w)) for w in weights])
    number = F.row_number().over(Window.orderBy("queue")) - 1
    full = (F.col("source_size") * F.lit(float(repeats))).alias("full")
    weighed = sizes.select("queue", "source_size", full, F.get(turn, number % len(weights)).alias("weight"))
    # Fill the sources that are full first. The rest share what is left at one rate, once all of them can take it.
    order = Window.orderBy(F.col("full") / F.col("weight"), "queue")
    spent = F.coalesce(F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(budget)) - spent
    rate = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rates = weighed.withColumn("rate", rate)
    fits = F.col("rate") <= F.col("full") / F.col("weight")
    # The first that fits: the rate of any later one, even an equal source, counts those before it as full.
    level = F.min_by("rate", F.when(fits, F.struct(F.col("full") / F.col("weight"), "queue"))).over(Window.partitionBy())
    share = F.coalesce(level * F.col("weight"), F.col("full"))
    return rates.select("queue", "source_size", F.least("full", share).alias("target"))


def _queue(
    rows: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, repeats: int = 2, run: int = 2_000
) -> DataFrame:
    """``rows`` (row, source, size, place) with queue, source_size, target, finish and copies."""
    queue = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), F.col("source").cast("string")))
    # Everything but the mix itself is worked out on sizes alone.
    sizes = Scratch(rows.sparkSession, "mixing").save(rows.select(queue.alias("queue"), "size", "place"), "sizes")
    runs = max(1, -(-sizes.count() // run))
    part = F.floor(F.col("place") * runs).alias("part")
    sums = sizes.groupBy("queue", part).agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("queue").agg(F.sum("words").alias("source_size")), weights, budget, repeats)
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("queue", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")).join(targets, "queue")
    inside = Window.partitionBy("queue", "part").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)

    def timed(given: DataFrame) -> DataFrame:
        """With ``finish``, and the times of every copy.

        A copy counts by its middle word, so a source misses its target by about half a document.
        """
        queued = given.withColumn("part", part).join(starts, ["queue", "part"]).withColumn("end", F.col("start") + F.sum("size").over(inside))
        pace = F.when(F.col("target") > 0, 1 / F.col("target"))
        first = (F.col("end") - F.col("size") / 2) * pace
        laps = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda lap: first + lap * F.col("source_size") * pace)
        return queued.withColumn("finish", F.coalesce(F.col("end") * pace, F.lit(0.0))).withColumn("_laps", laps)

    cut = _cut_time(timed(sizes), targets.agg(F.sum("target").alias("budget")), runs)
    taken = F.size(F.filter("_laps", lambda t: t < F.col("cut")))
    mixed = with_row(timed(rows.withColumn("queue", queue)), cut)
    return mixed.withColumn("copies", F.coalesce(taken, F.lit(1))).drop("_laps", "cut")


def _cut_time(queued: DataFrame, budget: DataFrame, runs: int) -> DataFrame:
    """One row, ``cut``: the virtual time at which the mix of all sources reaches the budget.

    Copies are sorted by time in slices of it. Slices are summed up first, and only
    the one in which the budget is reached is put in order.
    """
    copies = queued.select("size", F.explode("_laps").alias("time")).where("size > 0")
    copies = copies.withColumn("slice", F.floor(F.col("time") * runs))
    slices = copies.groupBy("slice").agg(F.sum("size").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    crossed = with_row(slices.withColumn("before", before), budget).where("before < budget and before + words >= budget")
    inside = F.sum("size").over(Window.partitionBy("slice").orderBy("time"))
    last = copies.join(F.broadcast(crossed), "slice").withColumn("sum", F.col("before") + inside).where("sum >= budget")
    # Without a crossing every copy fits.
    return last.agg(F.coalesce(F.min("time"), F.lit(float("inf"))).alias("cut"))


def schedule(docs: DataFrame, source: str = "source", size: str = "size", seed: int = 1, **how) -> DataFrame:
    """``docs`` with source_size, target, ``finish`` (the first copy's time) and ``copies``.

    A copy is in the mix if its middle word comes before the time at which all sources together
    reach the budget. A document's place in
    its source's queue comes from a hash of the whole row, so reruns agree.
    Queues are cut into runs that are summed by themselves, each starting where
    the ones before it end: no task walks a whole source. Sources go by code
    point, null last, as a source of its own. Rows of size 0 keep their place in
    the queue. ``how``: ``weights``, ``budget``, ``repeats``, ``run`` (rows in a run).
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(f"`{source}`").alias("source"), F.coalesce(F.col(f"`{size}`"), F.lit(0)).alias("size"),
        unit_hash(row_hash(docs), seed=seed).alias("place"),
    )
    return unpack(_queue(rows, **how), docs.columns, "source_size", "target", "finish", "copies")


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", seed: int = 1, **how) -> DataFrame:
    """The mix itself: every copy of a document as a row, globally sorted by finish time.

    Columns stay as they are; sizes are words of ``text``. See ``schedule``.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(f"`{source}`").alias("source"), count_words(text).alias("size"),
        unit_hash(row_hash(docs), seed=seed).alias("place"),
    )
    taken = _queue(rows, **how).where("copies > 0").withColumn("lap", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    lap = F.when(F.col("target") > 0, F.col("lap") * F.col("source_size") / F.col("target")).otherwise(F.col("lap"))
    timed = taken.select("row", (F.col("finish") + lap).alias("finish"))
    return unpack(timed.repartitionByRange("finish").sortWithinPartitions("finish"), docs.columns)
