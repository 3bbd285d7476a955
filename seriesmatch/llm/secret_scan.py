"""Secrets in documents: candidate strings, sorted out by a random forest.

Anything that looks random or follows a credential's name is a candidate. Most
false alarms are numbers, paths and identifiers; a forest trained on labelled
findings tells them from secrets by shape, dictionary words and surroundings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmatch.llm.vocabulary import terms_between
from seriesmatch.llm.workspace import saved

REPLACEMENT = "[secret removed]"
# Labelled findings that a forest is trained on, at most.
TRAINING_FINDINGS = 20_000
# Share and number of documents that must have a word for it to count as a dictionary word.
DICTIONARY_SHARE, DICTIONARY_DOCUMENTS = 0.001, 3

# A value given to something named like a credential, whatever stands before and after that name (DB_PASSWORD, SECRET_KEY),
# and a longer run of key characters with a digit, or one long enough to be random with letters of both cases.
_NAMED = re.compile(
    r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|auth|credential)s?(?:[_-][a-z0-9]++){0,3}+"
    r"[\"']?\s*[=:]\s*[\"']?([^\s\"'<>]{6,})")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{12})(?:(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+|(?=[A-Za-z]*?[a-z][A-Z])[A-Za-z+/_-]{24,}+)={0,2}")
_CREDENTIAL_WORDS = re.compile(r"(?i)password|passwd|pwd|secret|token|key|auth|credential|bearer")
# One of these stands in every name that _NAMED knows; texts without them are not searched for one.
_STEMS = ("pass", "pwd", "secret", "token", "key", "auth", "credential")
# Key formats of well-known issuers.
_ISSUED = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{24,}")
# Place of the share of dictionary words among the features.
KNOWN = 9
FINDINGS = "doc_id long, text_key long, first int, length int, features array<double>, label double"


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate, in order and without overlaps."""
    lower = text.lower()
    named = _NAMED.finditer(text) if any(stem in lower for stem in _STEMS) else ()
    spans = sorted({match.span(1) for match in named} | {match.span() for match in _RANDOM.finditer(text)})
    kept: list[tuple[int, int]] = []
    for start, end in spans:
        if kept and start < kept[-1][1]:
            kept[-1] = kept[-1][0], max(end, kept[-1][1])
        else:
            kept.append((start, end))
    return kept


def _kind(sign: str) -> int:
    return 0 if sign.isdigit() else 1 if sign.islower() else 2 if sign.isupper() else 3


def describe(text: str, start: int, end: int, dictionary: set[int]) -> list[float]:
    """What the forest sees of a candidate: its shape, dictionary words in it, and its surroundings."""
    value, before = text[start:end], text[max(0, start - 40):start]
    size = len(value)
    kinds = [_kind(sign) for sign in value]
    known = sum(len(word) for word in re.findall(r"[^\W\d_]{3,}", value.lower()) if xxhash.xxh64_intdigest(word.encode(), 42) in dictionary)
    return [
        float(size), len(set(value)) / size,
        -sum(n / size * math.log2(n / size) for n in Counter(value).values()),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        *(kinds.count(kind) / size for kind in range(4)),
        float(re.fullmatch(r"[0-9a-fA-F]+", value) is not None), known / size,
        float(value.count("/") + (before[-1:] in ("/", "\\", "."))),
        float(_CREDENTIAL_WORDS.search(before) is not None), float(re.search(r"[=:]\s*[\"']?$", before) is not None)]


def rule_label(text: str, start: int, end: int, known: float) -> float | None:
    """A label for clear cases, else none.

    1 for issued keys, and for credentials that mix letters with digits or their cases, or
    that are assigned (``password=...``) without being dictionary words (``known`` is
    their share); 0 for dictionary words after a credential's name, and for plain numbers
    without one. What follows ``token:`` may be a secret or the next word of a sentence.
    """
    value = text[start:end]
    if _ISSUED.fullmatch(value):
        return 1.0
    if not any(match.start(1) == start for match in _NAMED.finditer(text, max(0, start - 60), end)):
        return 0.0 if value.isdigit() else None
    if re.search(r"\d", value) and re.search(r"[A-Za-z]", value) or re.search(r"[a-z][A-Z].*[a-z][A-Z]", value):
        return 1.0
    if known > 0.8:
        return 0.0
    return 1.0 if re.search(r"=[\"']?$", text[max(0, start - 2):start]) else None


def _found(batches: Iterator[pa.RecordBatch], dictionary: set[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            spans = candidates(text)
            key = xxhash.xxh64_intdigest(text.encode(), 42) if spans else 0
            for start, end in spans:
                features = describe(text, start, end, dictionary)
                rows.append((doc_id, key - (key >> 63 << 64), start, end - start, features, rule_label(text, start, end, features[KNOWN])))
        columns = list(zip(*rows)) or [()] * 6
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
            columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.float64()))],
            names=["doc_id", "text_key", "first", "length", "features", "label"])


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate in ``docs``: ``doc_id``, ``text_key`` (hash of the text), place, ``features`` and rule ``label``."""
    dictionary = docs.sparkSession.sparkContext.broadcast(
        {row[0] % (1 << 64) for row in terms_between(docs, DICTIONARY_SHARE, 1.0).where(F.col("documents") >= DICTIONARY_DOCUMENTS).select("term").toLocalIterator()})
    return saved(docs.select("doc_id", "text").mapInArrow(lambda batches: _found(batches, dictionary.value), FINDINGS), "findings")


def train_forest(findings: DataFrame) -> Model | None:
    """Fit a forest on labelled findings (``features``, and ``label`` 0 or 1), a random sample if there are many.

    None if the labels are not of both kinds.
    """
    sample = findings.where("label IS NOT NULL").orderBy(F.xxhash64("features"), "label").limit(TRAINING_FINDINGS) \
        .select(array_to_vector("features").alias("vector"), "label")
    sample = saved(sample, "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(featuresCol="vector", numTrees=30, maxDepth=8, seed=1).fit(sample)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Judge every candidate string in ``docs``.

    ``labelled`` are reviewed findings with ``features`` and ``label``; without
    them the clear cases among the candidates are the training data. Returns
    ``doc_id``, ``text_key``, ``first`` (characters before it), ``length``, ``score`` and
    ``is_secret``. Null, empty and plain texts have no rows. If no forest can be
    trained, rule labels decide, and what they leave open is not a secret.
    """
    findings = find_candidates(docs)
    forest = train_forest(labelled if labelled is not None else findings)
    if forest is None:
        scored = findings.withColumn("score", F.coalesce("label", F.lit(0.0)))
    else:
        scored = forest.transform(findings.withColumn("vector", array_to_vector("features"))) \
            .withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "text_key", "first", "length", "score", (F.col("score") >= 0.5).alias("is_secret"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by REPLACEMENT, and ``n_chars`` (if present) counted anew."""
    spans = scan_secrets(docs).where("is_secret").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "first", "length").distinct() \
        .groupBy("_id", "_key").agg(F.sort_array(F.collect_list(F.struct("first", "length")), asc=False).alias("_spans"))
    # From the last secret to the first, so that places stay right.
    cleaned = F.aggregate("_spans", F.col("text"), lambda text, span: F.concat(
        F.substring(text, F.lit(1), span["first"]), F.lit(REPLACEMENT), F.substring(text, span["first"] + span["length"] + 1, F.length(text))))
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key")), "left")
    changed = {"text": F.coalesce(cleaned, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.char_length(cleaned)).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[changed[name].alias(name) if name in changed else docs[name] for name in docs.columns])
