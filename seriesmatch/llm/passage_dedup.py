"""Removal of passages that stand more than once in a corpus, by recompression.

Words are replaced by symbols in several rounds. A round first gives each run of one
symbol a new name, then each pair of a left and a right symbol (a bit of a symbol's
name tells its side). A name is a hash of what it stands for, so all tasks give equal
text equal names. Within a repeated passage, symbols away from its ends are the same
wherever it stands, because nothing outside the passage took part in naming them.

A window of words can therefore stand elsewhere only if all its inner symbols do.
Most windows are ruled out this way after an exchange of few symbols. For the others,
two independent hashes of the window's own words are exchanged, which decides.

Texts are bundled in chunks. A chunk sends each symbol or window once, and is told
which of them others have as well, so a line that fills a third of the corpus makes
no more traffic than one entry for each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from seriesmatch.llm.grouped import groups
from seriesmatch.llm.words import SPACE, chunks, mix, word_hashes
from seriesmatch.sources.storage import save_bucketed

ROUNDS = 4
CHUNK_BYTES = 1 << 21
# Chunks whose keys meet in one exchange group, on average.
MEETING = 16

_LEFT, _RIGHT, _RUN = (np.uint64(k) for k in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


# ----------------------------------------------------------------- symbols

def compress(words: np.ndarray, texts: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after ``rounds``, and the first and last ones fixed by a window that begins or ends at each word.

    ``texts`` numbers the text of each word. The symbols from ``first[a]`` to
    ``last[b]`` depend only on the words ``a`` to ``b``.
    """
    symbols, owner = words, texts
    first = last = np.arange(len(words))
    for _ in range(rounds):
        # Runs. The window may cut the runs at its ends, so their names are not fixed by it.
        new = np.ones(len(symbols), bool)
        new[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(new)
        run = np.concatenate([np.cumsum(new) - 1, [len(starts), -1]])
        lengths = np.diff(starts, append=len(symbols)).astype(np.uint64)
        symbols, owner = symbols[starts], owner[starts]
        symbols = np.where(lengths > 1, mix(symbols * _RUN + lengths), symbols)
        first, last = np.minimum(run[first] + 1, len(starts)), np.maximum(run[last] - 1, -1)
        # Pairs of a left and a right symbol. A right one at the start may belong to a pair outside, as a left one at the end.
        left = (mix(symbols ^ _LEFT) & np.uint64(1)).astype(bool)
        padded = np.concatenate([left, [True, False]])
        first, last = first + ~padded[first], last - padded[last]
        opens = np.zeros(len(symbols), bool)
        opens[:-1] = left[:-1] & ~left[1:] & (owner[:-1] == owner[1:])
        second = np.zeros(len(symbols), bool)
        second[1:] = opens[:-1]
        following = np.append(symbols[1:], np.uint64(0)) if len(symbols) else symbols
        symbols = np.where(opens, mix(symbols * _LEFT + mix(following * _RIGHT)), symbols)[~second]
        owner = owner[~second]
        place = np.concatenate([np.cumsum(~second) - 1, [len(symbols), -1]])
        first, last = place[first], place[last]
    return symbols, first, last


def window_keys(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Two independent hashes of the ``window`` words from each of ``starts``."""
    keys = np.zeros((len(starts), 2), np.uint64)
    for column, base in enumerate(_BASES):
        powers = np.full(len(words) + 1, base, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words + np.uint64(base)) * powers[:-1], out=total[1:])
        powers[1:] = pow(base, -1, 1 << 64)
        np.multiply.accumulate(powers, out=powers)
        keys[:, column] = mix((total[starts + window] - total[starts]) * powers[starts])
    return keys


# ------------------------------------------------------- shared and repeated

def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys (rows) together, and the number of each key's group in that order."""
    order = np.argsort(keys[:, 0], kind="stable")
    placed = keys[order]
    changed = placed[1:] != placed[:-1]
    if (changed.any(axis=1) & ~changed[:, 0]).any():
        order = np.lexsort(keys.T[::-1])
        changed = np.diff(keys[order], axis=0) != 0
    return order, np.concatenate([[0], np.cumsum(changed.any(axis=1))]) if len(keys) else order


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order, group = _grouped(keys)
    found = np.zeros(len(keys), bool)
    found[order] = np.bincount(group)[group] > 1 if len(keys) else False
    return found


_SENT = "bucket long, chunk long, keys binary"


def _sent(chunk: int, keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """A chunk's distinct keys, dealt to buckets by their upper bits."""
    order, group = _grouped(keys)
    keys = keys[order][np.flatnonzero(np.diff(group, prepend=-1))]
    bucket = (keys[:, 0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    pieces = [piece.tobytes() for piece in np.split(keys, cuts[1:])] if len(keys) else []
    return pa.RecordBatch.from_arrays([pa.array(bucket[cuts]), pa.array(np.full(len(cuts), chunk)), pa.array(pieces, pa.binary())], ["bucket", "chunk", "keys"])


def _shared(sent: DataFrame, width: int) -> DataFrame:
    """``chunk, shared``: the keys of each chunk that other chunks sent too."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bucket"):
            pieces = [np.frombuffer(piece, np.uint64).reshape(-1, width) for piece in group.column("keys").to_pylist()]
            owner = np.repeat(np.arange(len(pieces)), list(map(len, pieces)))
            keys = np.concatenate(pieces)
            found = _repeated(keys)
            keys, owner = keys[found], owner[found]
            cuts = np.flatnonzero(np.diff(owner, prepend=-1))
            told = [piece.tobytes() for piece in np.split(keys, cuts[1:])] if len(keys) else []
            yield pa.RecordBatch.from_arrays([group.column("chunk").combine_chunks().take(pa.array(owner[cuts])), pa.array(told, pa.binary())], ["chunk", "shared"])

    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "chunk long, shared binary") \
        .groupBy("chunk").agg(F.collect_list("shared").alias("shared"))


# ------------------------------------------------------------------ chunks

def _chunked(docs: DataFrame, id_col: str) -> DataFrame:
    """``chunk, rows``: texts in bundles, saved so that later joins do not move them."""
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("rows", T.ArrayType(docs.select(id_col, "text").schema))])
    arrow = to_arrow_schema(schema)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, stop in chunks(batch.column(1), CHUNK_BYTES):
                part = batch.slice(start, stop - start)
                rows = pa.StructArray.from_arrays(part.columns, fields=list(arrow.field("rows").type.value_type))
                rows = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows).cast(arrow.field("rows").type)
                yield pa.RecordBatch.from_arrays([pa.array([number]), rows], schema=arrow)
                number += 1

    return save_bucketed(docs.select(id_col, F.col("text").alias("text")).mapInArrow(bundle, schema), "text-chunks", ["chunk"])


def _read(batches: Iterator[pa.RecordBatch], width: int = 1) -> Iterator[tuple[int, pa.StructArray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each chunk's number, rows, word hashes, word offsets of the texts, and the keys it was told."""
    for batch in batches:
        for row in range(batch.num_rows):
            rows = batch.column("rows").slice(row, 1).flatten()
            words, ends = word_hashes(rows.field(1), SPACE, lower=False)
            told = batch.column("shared")[row].as_py() if "shared" in batch.schema.names else None
            shared = np.frombuffer(b"".join(told or []), np.uint64).reshape(-1, width)
            yield batch.column("chunk")[row].as_py(), rows, words, ends, shared


def _window_starts(ends: np.ndarray, window: int) -> np.ndarray:
    """Every word from which a whole window fits into its text."""
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    place = np.arange(ends[-1])
    return place[place + window <= ends[1:][text]]


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id") -> DataFrame:
    """All texts without the words of any ``window`` consecutive words that stand elsewhere too.

    Words are separated by white space and compared as they are. A window counts as
    repeated if its words also start at another place, in the same text or another;
    all its copies go. The result has ``id_col``, ``text`` (the words left, with one
    space between), ``n_words`` (before) and ``n_removed``, one row for each row of
    ``docs``. Null and empty texts give an empty text. Rows are handled one by one, so ids
    may be null or repeat; equal rows are copies of one another.
    """
    stored = _chunked(docs, id_col)
    bits = max(stored.count() // MEETING, 1).bit_length() - 1

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, words, ends, _ in _read(batches):
            names, _, _ = compress(words, np.repeat(np.arange(len(ends) - 1), np.diff(ends)))
            yield _sent(chunk, names[:, None], bits)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, words, ends, shared in _read(batches):
            names, first, last = compress(words, np.repeat(np.arange(len(ends) - 1), np.diff(ends)))
            alone = ~_repeated(np.concatenate([names[:, None], shared]))[:len(names)]
            before = np.concatenate([[0], np.cumsum(alone)])
            starts = _window_starts(ends, window)
            low, high = first[starts], last[starts + window - 1] + 1
            # Without an inner symbol, nothing speaks against the window.
            possible = (high <= low) | (before[np.maximum(high, low)] == before[np.minimum(low, len(names))])
            yield _sent(chunk, window_keys(words, starts[possible], window), bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, words, ends, shared in _read(batches, 2):
            starts = _window_starts(ends, window)
            found = starts[_repeated(np.concatenate([window_keys(words, starts, window), shared]))[:len(starts)]]
            change = np.zeros(len(words) + 1, np.int64)
            change[found] += 1
            change[found + window] -= 1
            gone = np.cumsum(change)[:-1] > 0
            texts = []
            for start, stop, text in zip(ends, ends[1:], rows.field(1).to_pylist()):
                # Without an argument, splitting bytes takes the same six white-space characters.
                kept = (text or "").encode().split()
                if gone[start:stop].any():
                    kept = [kept[k] for k in np.flatnonzero(~gone[start:stop])]
                texts.append(b" ".join(kept).decode())
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[ends])
            yield pa.RecordBatch.from_arrays([rows.field(0), pa.array(texts, pa.string()), pa.array(np.diff(ends)), pa.array(removed)],
                                             [id_col, "text", "n_words", "n_removed"])

    inner = _shared(stored.mapInArrow(symbols, _SENT), 1)
    whole = _shared(stored.join(inner, "chunk", "left").mapInArrow(windows, _SENT), 2)
    result = T.StructType([*docs.select(id_col).schema, *(T.StructField(name, kind) for name, kind in (
        ("text", T.StringType()), ("n_words", T.LongType()), ("n_removed", T.LongType())))])
    return stored.join(whole, "chunk", "left").mapInArrow(cut, result)
