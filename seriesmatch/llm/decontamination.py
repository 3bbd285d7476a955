"""Benchmark passages in training documents.

Each shard of documents is indexed once for phrase search, and every passage
of the benchmark is looked up in it. The benchmark is the query set: it is
read in blocks, so its size is limited by time, not by memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmatch.llm.phrase_index import PhraseIndex
from seriesmatch.llm.words import PUNCTUATION, chunks, word_hashes
from seriesmatch.llm.workspace import row_key, saved, without_rows

# Benchmark items, and characters of their texts, looked up in one job; a longer item comes alone.
BLOCK_ITEMS = 20_000
BLOCK_CHARS = 20_000_000
HITS = "doc_id long, n_words long, text_key long, spans array<struct<first:int,last:int>>, items array<string>"
_SLOTS = 1 << 20
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Phrases:
    """The distinct word windows of some benchmark items, and which items have each."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        hashes, ends = word_hashes(pa.array(texts, pa.string()), PUNCTUATION)
        self.ids = np.array(ids, dtype=object)
        self.words, numbers = np.unique(hashes, return_inverse=True)
        self.seen = np.zeros(_SLOTS, dtype=bool)
        self.seen[self.words & np.uint64(_SLOTS - 1)] = True
        windows: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, (start, stop) in enumerate(zip(ends, ends[1:])):
            if size := min(window, stop - start):
                rows = np.lib.stride_tricks.sliding_window_view(numbers[start:stop] + 1, size)
                windows.setdefault(int(size), []).append((item, rows))
        # By length: distinct windows, and for each the items that have it (as pairs sorted by window).
        self.by_length = {}
        for size, parts in windows.items():
            distinct, inverse = np.unique(np.concatenate([rows for _, rows in parts]), axis=0, return_inverse=True)
            owners = np.unique(np.stack([inverse.ravel(), np.repeat([item for item, _ in parts], [len(rows) for _, rows in parts])]), axis=1)
            self.by_length[size] = distinct, np.searchsorted(owners[0], np.arange(len(distinct) + 1)), owners[1]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The words' numbers from 1, or 0 for a word in no phrase."""
        found = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.seen[hashes & np.uint64(_SLOTS - 1)])
        at = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
        found[maybe] = np.where(self.words[at] == hashes[maybe], at + 1, 0)
        return found


def _indexed_part(numbers: np.ndarray, ends: np.ndarray, shortest: int) -> np.ndarray:
    """Positions worth indexing: runs, inside one document, of at least ``shortest`` words that phrases have.

    No other word can be part of an occurrence.
    """
    known = np.flatnonzero(numbers)
    if not len(known):
        return known
    starts = np.zeros(len(numbers) + 1, dtype=bool)
    starts[ends] = True
    run = np.cumsum(np.concatenate([[True], (np.diff(known) > 1) | starts[known[1:]]])) - 1
    return known[np.bincount(run)[run] >= shortest]


def _hits(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [word_hashes(batch.column(1).slice(start, stop - start), PUNCTUATION) for start, stop in chunks(batch.column(1))]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(part[0] for part in parts)])
        counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(part[1]) for part in parts)])
        ends = np.concatenate([[0], np.cumsum(counts)])
        keys = np.diff(np.concatenate([[0], np.cumsum(hashes * (np.arange(len(hashes), dtype=np.uint64) | np.uint64(1)))])[ends].astype(np.uint64)).view(np.int64)
        hit = np.zeros(len(hashes) + 1, np.int64)
        pairs = [np.zeros((2, 0), np.int64)]
        if phrases.by_length:
            numbers = phrases.numbers(hashes)
            kept = _indexed_part(numbers, ends, min(phrases.by_length))
            text = np.searchsorted(ends, kept, side="right") - 1
            # A 0 closes each run, and so each document.
            last = np.concatenate([(np.diff(kept) > 1) | (np.diff(text) > 0), [True]])[:len(kept)]
            shift = np.arange(len(kept)) + np.concatenate([[0], np.cumsum(last)])[:len(kept)]
            column = np.zeros(len(kept) + int(last.sum()), np.int64)
            column[shift] = numbers[kept]
            origin = np.zeros(len(column), np.int64)
            origin[shift] = kept
            index = PhraseIndex(column)
            for size, (windows, owned, owners) in phrases.by_length.items():
                phrase, place = index.find(windows)
                place = origin[place]
                np.add.at(hit, place, 1)
                np.add.at(hit, place + size, -1)
                found = np.unique(np.stack([np.searchsorted(ends, place, side="right") - 1, phrase]), axis=1)
                many = np.diff(owned)[found[1]]
                spans = np.concatenate([[0], np.cumsum(many)])
                pairs.append(np.stack([np.repeat(found[0], many), owners[np.repeat(owned[found[1]] - spans[:-1], many) + np.arange(spans[-1])]]))
        inside = np.concatenate([[0], np.cumsum(hit[:-1]) > 0, [0]]).astype(np.int8)
        # Spans end with their document.
        edges = np.zeros(len(hashes) + 1, dtype=bool)
        edges[ends] = True
        first = np.flatnonzero((inside[1:-1] == 1) & ((inside[:-2] == 0) | edges[:-1]))
        final = np.flatnonzero((inside[1:-1] == 1) & ((inside[2:] == 0) | edges[1:]))
        document = np.searchsorted(ends, first, side="right") - 1
        items = np.unique(np.concatenate(pairs, axis=1), axis=1)
        rows = np.arange(len(counts) + 1)
        yield pa.record_batch([
            batch.column(0).cast(pa.int64()), pa.array(counts), pa.array(keys),
            pa.ListArray.from_arrays(
                pa.array(np.searchsorted(document, rows).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array((first - ends[document]).astype(np.int32)),
                                            pa.array((final - ends[document]).astype(np.int32))], ["first", "last"])),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(items[0], rows).astype(np.int32)),
                                     pa.array(phrases.ids[items[1]].tolist(), pa.string())),
        ], names=["doc_id", "n_words", "text_key", "spans", "items"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Words are runs of letters and digits, A-Z in lower case. An item of
    fewer words counts as one passage; null, empty and wordless texts match
    nothing. Returns for each document ``doc_id``, ``n_words``, ``spans`` (first
    and last word of each stretch covered by occurrences; stretches of several
    blocks may overlap) and ``items`` (distinct ids of the items found, without
    null ids). Rows that repeat a document become one row.
    """
    spark = docs.sparkSession
    found, block, held = [], [], 0

    def look_up() -> None:
        phrases = spark.sparkContext.broadcast(Phrases([row[0] for row in block], [row[1] for row in block], window))
        found.append(saved(docs.select("doc_id", "text").mapInArrow(lambda batches: _hits(batches, phrases.value), HITS), "passages"))
        block.clear()

    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        size = len(row["text"] or "")
        if len(block) == BLOCK_ITEMS or block and held + size > BLOCK_CHARS:
            look_up()
            held = 0
        block.append(row)
        held += size
    if block or not found:
        look_up()
    together = found[0]
    for more in found[1:]:
        together = together.union(more.where(F.size("spans") > 0))
    return together.groupBy("doc_id", "n_words", "text_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_list("items"))))).alias("items")).drop("text_key")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """Judge each document: contaminated if at least one word in ``share`` belongs to benchmark passages.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words in passages), ``items``, ``spans`` and ``contaminated``.
    """
    # Sorted stretches: each adds what lies beyond the furthest word counted so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("at")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(done["at"], span["first"] - 1))).alias("n"),
            F.greatest(done["at"], span["last"]).alias("at")),
        lambda done: done["n"])
    return benchmark_passages(docs, benchmark, window).select(
        "doc_id", "n_words", covered.alias("n_hit"), "items", "spans") \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def without_passages(text: str, spans: list[dict], least: int) -> str:
    """``text`` without the stretches of ``least`` covered words or more, each up to the next word."""
    stretches: list[list[int]] = []
    for first, last in sorted((span["first"], span["last"]) for span in spans):
        if stretches and first <= stretches[-1][1] + 1:
            stretches[-1][1] = max(stretches[-1][1], last)
        else:
            stretches.append([first, last])
    starts = [match.start() for match in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for first, last in stretches:
        if last - first + 1 >= least:
            kept.append(text[at:starts[first]])
            at = starts[last + 1]
    return "".join(kept) + text[at:]


def _cut(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(0), pa.array(
            [without_passages(text, spans, least) for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())], pa.string())],
            names=["row_key", "cut_text"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without contaminated rows, and without the benchmark passages in the others.

    Rows that stay lose every stretch of ``window`` or more benchmark words; ``n_chars``
    (if present) is then counted anew. Shorter items standing alone are left, since they
    may be everyday phrases. All other rows and columns stay as they are.
    """
    judged = contamination(docs.select(row_key().alias("doc_id"), "text"), benchmark, window)
    hits = saved(judged.where("n_hit > 0").select(F.col("doc_id").alias("row_key"), "spans", "contaminated"), "contaminated")
    mixed = hits.where("NOT contaminated")
    texts = docs.select(row_key().alias("_key"), "text").join(mixed, F.col("_key") == F.col("row_key")).select("row_key", "text", "spans").dropDuplicates(["row_key"])
    cut = saved(texts.mapInArrow(lambda batches: _cut(batches, window), "row_key long, cut_text string"), "cut-texts")
    kept = without_rows(docs, hits.where("contaminated"))
    changed = {"text": F.coalesce(cut["cut_text"], kept["text"])}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.char_length(cut["cut_text"]), kept["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return kept.join(cut, F.xxhash64(kept["doc_id"], kept["text"]) == cut["row_key"], "left") \
        .select(*[changed[name].alias(name) if name in changed else kept[name] for name in docs.columns])
