"""Removal of repeated passages against a plain count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmatch.llm import passage_dedup
from seriesmatch.llm.passage_dedup import compress, remove_repeated_passages
from tests.llm.corpus import ODD_TEXTS, documents, prose


def plain_removal(texts, window):
    """What is left of every text, and how many words went."""
    split = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(words[k:k + window]) for words in split for k in range(len(words) - window + 1))
    result = []
    for words in split:
        gone = {p for k in range(len(words) - window + 1) if seen[tuple(words[k:k + window])] > 1 for p in range(k, k + window)}
        result.append((b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    return result


def corpus(rng):
    shared = [prose(k, rng.randint(30, 90)) for k in range(6)]
    texts = [" ".join(rng.choice([prose(rng.random(), rng.randint(1, 50)), rng.choice(shared)]) for _ in range(rng.randint(1, 5))) for _ in range(60)]
    # Runs of one word, a period of three words, other spacing, other case, and copies.
    texts += ["la " * 80, "la " * 36 + "end", "la lo li " * 30, shared[0].replace(" ", "\n\t"), shared[1].upper(), texts[0], texts[0]]
    return texts + ODD_TEXTS


@pytest.mark.parametrize("window, chunk_bytes", [(35, 1 << 21), (35, 700), (12, 2000)])
def test_same_words_go_as_in_a_plain_count(spark, monkeypatch, window, chunk_bytes):
    monkeypatch.setattr(passage_dedup, "CHUNK_BYTES", chunk_bytes)
    texts = corpus(random.Random(window))
    found = remove_repeated_passages(documents(spark, texts).repartition(3), window).orderBy("doc_id").collect()
    assert [(r.text, r.n_words, r.n_removed) for r in found] == plain_removal(texts, window)


def test_symbols_inside_a_window_do_not_depend_on_its_surroundings():
    rng = np.random.default_rng(1)
    some = 0
    for size in (2, 5, 1000):
        passage = rng.integers(0, size, 35).astype(np.uint64)
        inner = set()
        for _ in range(20):
            around = [rng.integers(0, size, rng.integers(0, 30)).astype(np.uint64) for _ in range(2)]
            words = np.concatenate([around[0], passage, around[1]])
            symbols, first, last = compress(words, np.zeros(len(words), int))
            start = len(around[0])
            inner.add(tuple(symbols[first[start]:last[start + 34] + 1].tolist()))
        assert len(inner) == 1
        some += len(inner.pop())
    assert some > 3


def test_repeated_and_missing_ids(spark):
    text = prose(1, 40)
    docs = documents(spark, [text, text, prose(2, 40)]).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r.n_removed for r in remove_repeated_passages(docs).collect()) == [0, 40, 40]
    assert remove_repeated_passages(documents(spark, [])).count() == 0
