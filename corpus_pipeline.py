"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes it
as Parquet under the shared checkpoint folder and hands it to the next stage.
``folder`` holds the tables that a stage reads besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwatch.llm.common import Scratch
from driftwatch.llm.contamination import drop_contaminated
from driftwatch.llm.language import keep_identified
from driftwatch.llm.mixing import mix_sources
from driftwatch.llm.sharding import one_shard_a_file, shard_rows
from driftwatch.llm.simhash import drop_near_duplicates
from driftwatch.session import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, labelled with the language found."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at their target weights; a document may come twice."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and slot along a curve over source, language and size; a file holds one shard."""
    return one_shard_a_file(shard_rows(docs, ["source", "lang", "n_chars"]), docs.count())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_copies),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, scratch = read_table(spark, folder, "documents"), Scratch(spark, "pipeline")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name)
    return docs
