"""From raw documents to training batches: filter, de-duplicate, decontaminate, redact, pack.

Each stage takes the documents that the one before it kept, and its result is
written before the next one starts, so a lost executor or a stopped run repeats
one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmatch.llm.decontamination import without_contaminated
from seriesmatch.llm.length_packing import pack_by_length, token_counts
from seriesmatch.llm.near_dedup import without_near_duplicates
from seriesmatch.llm.secret_scan import without_secrets
from seriesmatch.llm.toxicity import without_toxic
from seriesmatch.llm.workspace import read_corpus, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return without_toxic(docs, read_corpus(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents with too much text from the benchmark."""
    return without_contaminated(docs, read_corpus(spark, tables_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return without_secrets(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents to batches of similar token length."""
    return pack_by_length(token_counts(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
