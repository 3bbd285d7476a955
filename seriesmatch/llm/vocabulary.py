"""Terms of texts and how many documents have them, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def terms_of(text: Column) -> Column:
    """Hashes of a text's distinct terms: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def terms_between(docs: DataFrame, least: float, most: float) -> DataFrame:
    """``term`` and ``documents`` of the terms that a share ``least`` to ``most`` of all documents has.

    There can be no more such terms than the mean number of distinct terms in
    a document divided by ``least``, however large the corpus: small enough to
    send to every task.
    """
    total = docs.count()
    return docs.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("documents")) \
        .where(F.col("documents").between(least * total, most * total))
