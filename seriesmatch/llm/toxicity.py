"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Only positive labels enter the training. What toxic documents contribute to the
unlabelled side is taken off by the class prior, and the corrected risk is kept
from turning negative (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmatch.llm.words import PUNCTUATION, chunks, word_hashes
from seriesmatch.llm.workspace import row_key, without_rows

# Documents that a model is fitted on, at most.
TOXIC_SAMPLE = 2_000
UNLABELLED_SAMPLE = 6_000
# Words and word beginnings that a model weighs, at most, and toxic documents that must have each.
FEATURES = 1_000
LEAST_DOCUMENTS = 4
# Pull of all weights toward 0, shared out among the toxic documents: few of them allow small weights only.
PENALTY = 0.3
# Evidence that a word must give for toxic documents, in units of log likelihood.
LEAST_EVIDENCE = 6.0
_SLOTS = 1 << 22
_PREFIXES = (4, 5, 6)


@dataclass
class ToxicityModel:
    """Weights of some hashed words and word beginnings; all others weigh nothing."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and slot, of every word and of its first 4, 5 and 6 bytes; pairs may repeat."""
    hashes, ends, *starts = word_hashes(texts, PUNCTUATION, _PREFIXES)
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    slots = np.concatenate([hashes, *starts]) & np.uint64(_SLOTS - 1)
    return np.tile(text, 1 + len(starts)), slots.astype(np.int64)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunks(batch.column(1)):
            text, slot = _features(batch.column(1).slice(start, stop - start))
            pairs = np.unique(text * _SLOTS + slot)
            offsets = np.searchsorted(pairs, np.arange(stop - start + 1) * _SLOTS)
            yield pa.record_batch([batch.column(0).slice(start, stop - start), pa.ListArray.from_arrays(
                pa.array(offsets.astype(np.int32)), pa.array((pairs % _SLOTS).astype(np.int32)))], names=["toxic", "slots"])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its number."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


@np.errstate(over="ignore")
def fit(present: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with the least non-negative risk.

    ``present`` has a row per document and a column per feature; rows where
    ``toxic`` is false are unlabelled, a share ``prior`` of them toxic.
    """
    positive, unlabelled = present[toxic], present[~toxic]
    penalty = PENALTY / len(positive)
    weights, moments, squares = np.zeros((3, present.shape[1] + 1), np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        p = positive @ weights[:-1] + weights[-1]
        u = unlabelled @ weights[:-1] + weights[-1]
        # Risk of calling unlabelled documents toxic, without the part that toxic ones cause.
        clean = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        on_p = -prior / (1 + np.exp(p)) / len(p)
        on_u = np.zeros(len(u), np.float32)
        if clean >= 0:
            on_u = 1 / (1 + np.exp(-u)) / len(u)
            on_p -= prior / (1 + np.exp(-p)) / len(p)
        slope = np.append(on_p @ positive + on_u @ unlabelled + penalty * weights[:-1], on_p.sum() + on_u.sum())
        moments = 0.9 * moments + 0.1 * slope
        squares = 0.999 * squares + 0.001 * slope ** 2
        weights -= rate * (moments / (1 - 0.9 ** step)) / (np.sqrt(squares / (1 - 0.999 ** step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic``. Confirmed toxic documents are the
    positive side and documents of any kind the unlabelled side, each a random
    sample of bounded size. The class prior is the toxic share of the labels.
    Without a confirmed toxic document every score is 0.
    """
    training = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = training.agg(F.avg("toxic")).first()[0] or 0.0
    some = F.xxhash64("doc_id")
    sample = training.where("toxic = 1").select("doc_id").orderBy(some, "doc_id").limit(TOXIC_SAMPLE).withColumn("toxic", F.lit(True)) \
        .union(docs.select("doc_id").where(~held_out(F.col("doc_id"))).orderBy(some, "doc_id").limit(UNLABELLED_SAMPLE).withColumn("toxic", F.lit(False)))
    # At most 8,000 numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text") \
        .mapInArrow(_slots, "toxic boolean, slots array<int>").toArrow().combine_chunks()
    toxic = np.array(rows.column("toxic").to_pylist(), dtype=bool)
    if not toxic.any() or toxic.all() or prior >= 1:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), np.inf if toxic.any() else -np.inf)
    lists = rows.column("slots")
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    slots = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    in_toxic = np.bincount(slots[toxic[row]], minlength=_SLOTS)
    chosen = np.flatnonzero(in_toxic >= LEAST_DOCUMENTS)
    in_toxic, in_all = in_toxic[chosen], np.bincount(slots, minlength=_SLOTS)[chosen]
    evidence = in_toxic * np.log(in_toxic / toxic.sum() / (in_all / len(toxic)))
    best = np.argsort(-evidence, kind="stable")[:FEATURES]
    chosen = chosen[best[evidence[best] >= LEAST_EVIDENCE]]
    column = np.full(_SLOTS, -1, np.int16)
    column[chosen] = np.arange(len(chosen))
    at = column[slots]
    present = np.zeros((len(toxic), len(chosen)), np.float32)
    present[row[at >= 0], at[at >= 0]] = 1
    return ToxicityModel(chosen, *fit(present, toxic, min(max(prior, 1e-4), 1 - 1e-4)))


def _scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    weights = np.zeros(_SLOTS, np.float32)
    weights[model.slots] = model.weights
    for batch in batches:
        for start, stop in chunks(batch.column(1)):
            text, slot = _features(batch.column(1).slice(start, stop - start))
            weighty = weights[slot] != 0
            pairs = np.unique(text[weighty] * _SLOTS + slot[weighty])
            total = np.bincount(pairs // _SLOTS, weights[pairs % _SLOTS], minlength=stop - start) + model.bias
            with np.errstate(over="ignore"):
                scores = 1 / (1 + np.exp(-total))
            yield pa.record_batch([batch.column(0).slice(start, stop - start).cast(pa.int64()), pa.array(scores)], names=["doc_id", "score"])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; only the text counts, and a null text is an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scores(batches, sent.value), "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows scored 0.5 or more, in its own columns."""
    scores = toxicity_scores(docs.select(row_key().alias("doc_id"), "text"), train_toxicity(docs, labels))
    return without_rows(docs, scores.where("score >= 0.5").select(F.col("doc_id").alias("row_key")))
