"""Batches of similar length: bucket bounds that minimise padding, and a fixed token budget per batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmatch.llm.token_ids import encoder, read_tokenizer
from seriesmatch.llm.words import chunks
from seriesmatch.llm.workspace import saved

# Sequences numbered in one task.
SLICE_ROWS = 100_000


def _counted(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    words = encoder(tokenizer_json)
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for start, stop in chunks(texts, 4 << 20):
            yield pa.record_batch([ids.slice(start, stop - start).cast(pa.int64()),
                                   pa.array(words.counts(texts.slice(start, stop - start)))], names=["doc_id", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; a null text has 0."""
    tokenizer_json = read_tokenizer(tokenizer)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _counted(batches, tokenizer_json), "doc_id long, n_tokens long")


def best_bounds(lengths: np.ndarray, counts: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``lengths`` are the possible bounds in ascending order; ``counts`` and
    ``tokens`` are the sequences up to each bound (and above the one before)
    and the sum of their lengths.
    """
    many = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    total = np.concatenate([[0], np.cumsum(tokens)]).astype(np.float64)
    # Padding if one bucket starts after bound i and ends with bound j.
    padding = lengths[None, :] * (many[None, 1:] - many[:-1, None]) - (total[None, 1:] - total[:-1, None])
    padding[np.tril_indices(len(lengths), -1)] = np.inf
    least, choices = padding[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        options = np.concatenate([[np.inf], least[:-1]])[:, None] + padding
        best = options.argmin(axis=0)
        shorter = options[best, np.arange(len(lengths))]
        choices.append(np.where(shorter < least, best, 0))
        least = np.minimum(shorter, least)
    bounds, at = [], len(lengths)
    for best in reversed([np.zeros(len(lengths), int), *choices]):
        if at:
            bounds.append(int(lengths[at - 1]))
            at = int(best[at - 1])
    return bounds[::-1]


def pack_by_length(lengths: DataFrame, buckets: int = 16, batch_tokens: int = 65_536, longest: int = 4_096) -> DataFrame:
    """Deal sequences to batches of one padded length each.

    ``lengths`` has ``doc_id`` and ``n_tokens``. A document of more than
    ``longest`` tokens becomes several sequences, so every token has its place.
    Returns one row per sequence: ``doc_id``, ``first_token``, ``n_tokens``,
    ``bucket_tokens`` (the length it is padded to) and ``batch`` (numbered
    within its bucket). A batch holds as many sequences as fit into
    ``batch_tokens`` with their padding; only the last one of a bucket may hold
    fewer. Documents without tokens, or with a null length, have no sequence.

    Bounds are chosen from the global histogram. Its cells are single lengths
    below 128 and a 64th of a power of two above, which bounds their number.
    """
    sequences = saved(lengths.where("n_tokens > 0").select(
        "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(longest).cast("long"))).alias("first_token"),
        F.col("n_tokens").alias("all")).select(
        "doc_id", "first_token", F.least(F.lit(longest), F.col("all") - F.col("first_token")).cast("long").alias("n_tokens")), "sequences")
    step = F.greatest(F.lit(1), F.pow(2.0, F.floor(F.log2(F.col("n_tokens"))) - 6)).cast("long")
    cells = sorted(sequences.groupBy(step.alias("step"), F.ceil(F.col("n_tokens") / step).alias("cell")).agg(
        F.max("n_tokens").alias("bound"), F.count("*").alias("count"), F.sum("n_tokens").alias("tokens"))
        .select("bound", "count", "tokens").collect())
    bounds = best_bounds(*np.array(cells, np.int64).T, buckets) if cells else [longest]
    slices = 1 + sum(cell["count"] for cell in cells) // SLICE_ROWS

    bucket = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound >= F.col("n_tokens")), 1)
    dealt = sequences.withColumn("bucket_tokens", bucket.cast("long")) \
        .withColumn("slice", F.pmod(F.xxhash64("doc_id", "first_token"), F.lit(slices)))
    before = dealt.groupBy("bucket_tokens", "slice").count().select(
        "bucket_tokens", "slice",
        (F.sum("count").over(Window.partitionBy("bucket_tokens").orderBy("slice")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("bucket_tokens", "slice").orderBy("doc_id", "first_token")) - 1
    return dealt.withColumn("place", place).join(before, ["bucket_tokens", "slice"]).select(
        "doc_id", "first_token", "n_tokens", "bucket_tokens",
        F.floor((F.col("before") + F.col("place")) / F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")))).alias("batch"))
