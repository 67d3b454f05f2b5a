"""The text operators on the tables of a folder, with the settings of a full run.

Each function takes ``(spark, folder)``, reads ``folder/<table>.parquet`` whole and
returns a compact result: ids, counts, scores, and digests in place of long texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm import (
    contamination, filters, language, lines, mixing, pages, quality, repair, secrets, sharding, simhash, vectors,
)
from driftwatch.llm.common import Scratch, map_batches
from driftwatch.session import read_table


def _fold(parts: int) -> Column:
    """The fold of a document: from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by profiles learned without the held-out fold."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    profiles = language.learn_profiles(docs.where(_fold(4) != 2))
    return language.identify_languages(docs, profiles, ["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the component of texts near to it."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.count_words().alias("size"))
    queued = mixing.schedule(Scratch(spark, "mix").save(docs, "sizes"))
    return queued.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts along a curve over source, language and size."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    sizes = Scratch(spark, "shards").save(docs, "sizes")
    placed = sharding.one_shard_a_file(sharding.shard_rows(sizes, ["source", "lang", "size"]), sizes.count())
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's near duplicates within its label: their number, their component and whether it is kept."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"]
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, by a classifier trained without the held-out fold."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(_fold(5) == 0, F.lit(False)))
    weights = quality.train(docs, read_table(spark, folder, "labels").where(_fold(5) != 0))
    scored = quality.score_quality(docs, weights, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and which of them its source alone has."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("bigint")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"), secrets.spans_text(F.col("spans")).alias("spans"),
        F.size("live").alias("n_live"), "repositories",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(read_table(spark, folder, "pages"), ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("bigint"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each language, in every order of the filters."""
    failures = filters.find_failures(read_table(spark, folder, "documents"))
    marked = filters.mark_labelled(failures, read_table(spark, folder, "labels"), good="quality", toxic="toxic")
    return filters.audit_filters(marked, "ABCDE", weights={"good_lost": "good", "toxic_lost": "toxic"})


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that ten or more documents have."""
    docs = read_table(spark, folder, "documents")
    index = lines.add_documents(lines.empty_index(spark, least=10), docs)
    clean = lines.drop_shared_lines(index, docs, ["doc_id"])
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conv_id of ``conversations``: the faults of its turns, the edits that mend them, and a digest of the result.

    A conversation without turns has zeros and the digest of an empty text.
    """
    audits = Scratch(turns.sparkSession, "repair").save(repair.audit_conversations(turns), "audits")

    def digests(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        now = None
        for b in batches:
            done = []
            for conv, number, role, text in zip(b["conv_id"], b["turn_no"], b["role"], b["text"], strict=True):
                if not number:
                    done += [now] if now else []
                    now = conv, hashlib.sha256()
                now[1].update(f"{chr(10) * bool(number)}{role}:{text}".encode())
            yield {"conv": [c for c, _ in done], "repaired_sha256": [d.hexdigest() for _, d in done]}
        if now:
            yield {"conv": [now[0]], "repaired_sha256": [now[1].hexdigest()]}

    read = map_batches(repair.repair_conversations(turns, audits), digests, "conv bigint, repaired_sha256 string")
    found = audits.join(read, F.col("conv_id").eqNullSafe(F.col("conv")), "left").drop("conv").withColumnRenamed("conv_id", "conv")
    every = conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("conv")), "left").drop("conv")
    counts = [c for c, kind in found.dtypes if kind == "bigint" and c != "conv"]
    return every.fillna(0, counts).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
