"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are turned to whole numbers first, so all sums and distances are exact
and any number of tasks gives the same codebooks. Every task sorts the parts of
its own vectors along a Hilbert curve and cuts them into small blocks of
neighbours, each with the box around it and its sum. In each round the distances
from a box to the codebook leave a short list of entries that can be nearest to
anything in the block. With one entry left, the block's stored sum is all that a
round needs; otherwise the block's parts are compared with the short list alone.

No step shuffles vectors. Only the codebooks' sums, whose number is fixed by the
parameters, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from seriesmatch.llm.workspace import saved

# Parts in a block, and values in a slice: the vectors sorted and stored together.
BLOCK = 32
SLICE_VALUES = 1 << 20


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` holds the whole-number components; ``scale`` units make 1."""

    entries: np.ndarray
    scale: int

    def text(self) -> str:
        """All components in order of part, entry and position, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def _finite(vector: str) -> F.Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _whole_numbers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)``, one row for each vector, shorter ones filled up with zeros.

    Values are held to a range in which squared distances of whole vectors fit into 64 bits.
    """
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    largest = 1 << int((61 - np.log2(max(width, 1))) // 2)
    out[np.arange(width) < sizes[:, None]] = np.clip(values, -largest, largest)
    return out


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points along a Hilbert curve through the box around them.

    The curve runs through the (at most 16) components with the widest range,
    each cut to as many bits as fit into one 64-bit key.
    """
    low, high = points.min(axis=0), points.max(axis=0)
    axes = np.sort(np.argsort(low - high, kind="stable")[:16])
    bits = min(62 // max(len(axes), 1), 16)
    span = np.maximum(high - low, 1)[axes]
    x = ((points[:, axes] - low[axes]) * ((1 << bits) - 1) // span).T.copy()
    # From coordinates to the transposed Hilbert index: undo the turns of each level, then Gray-encode.
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            turned = (x[axis] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0) if len(x) else 0
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = (key << 1) | (((x[axis] ^ flip) >> level) & 1)
    return np.argsort(key, kind="stable")


def _blocks(vectors: np.ndarray, parts: int) -> dict[str, np.ndarray]:
    """Each part's order along its curve, its values in that order, and every block's box and sum."""
    pieces = vectors.reshape(len(vectors), parts, -1).swapaxes(0, 1)
    order = np.stack([hilbert_order(piece) for piece in pieces])
    values = np.take_along_axis(pieces, order[:, :, None], axis=1)
    starts = np.arange(0, len(vectors), BLOCK)
    return {"positions": order.astype(np.int32), "numbers": values.astype(np.int32),
            "low": np.minimum.reduceat(values, starts, axis=1), "high": np.maximum.reduceat(values, starts, axis=1),
            "total": np.add.reduceat(values, starts, axis=1)}


def _shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Whether an entry can be nearest to a point of a block (blocks x entries)."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def _nearest(values: np.ndarray, low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every value (ties to the lower number), and which blocks have one for all."""
    possible = _shortlists(low, high, entries)
    lengths = possible.sum(axis=1)
    chosen = np.repeat(possible.argmax(axis=1), BLOCK)[:len(values)]
    norms = (entries ** 2).sum(axis=1)
    for length in np.unique(lengths[lengths > 1]):
        blocks = np.flatnonzero(lengths == length)
        short = np.nonzero(possible[blocks])[1].reshape(len(blocks), length)
        rows = blocks[:, None] * BLOCK + np.arange(BLOCK)
        inside = rows < len(values)
        points = values[np.minimum(rows, len(values) - 1)]
        # Squared distance without the point's own square, which is the same for all entries.
        distance = norms[short][:, None] - 2 * np.einsum("bpd,bed->bpe", points, entries[short])
        best = np.take_along_axis(short, distance.argmin(axis=2), axis=1)
        chosen[rows[inside]] = best[inside]
    return chosen, lengths == 1


def _part_sums(values: np.ndarray, low, high, total, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts nearest to each entry; blocks with one entry for all add their stored sum."""
    chosen, whole = _nearest(values, low, high, entries)
    sums, counts = np.zeros_like(entries), np.bincount(chosen, minlength=len(entries))
    np.add.at(sums, chosen[::BLOCK][whole], total[whole])
    single = ~np.repeat(whole, BLOCK)[:len(values)]
    np.add.at(sums, chosen[single], values[single])
    return sums, counts


def _stored(batch: pa.RecordBatch, parts: int, depth: int) -> Iterator[tuple[pa.Array, dict[str, np.ndarray]]]:
    """Every slice's carried rows and its arrays; a part has ``depth`` components."""
    for row in range(batch.num_rows):
        rows = batch.column("rows").slice(row, 1).flatten()

        def array(name: str, kind: type, *shape: int) -> np.ndarray:
            return np.frombuffer(batch.column(name)[row].as_buffer(), kind).reshape(parts, *shape)

        blocks = -(-len(rows) // BLOCK)
        yield rows, {"positions": array("positions", np.int32, len(rows)),
                     "numbers": array("numbers", np.int32, len(rows), depth).astype(np.int64),
                     **{name: array(name, np.int64, blocks, depth) for name in ("low", "high", "total")}}


def _save_slices(vectors: DataFrame, vector: str, carried: list[str], parts: int, width: int, scale: int) -> DataFrame:
    size = max(SLICE_VALUES // max(width, 1), 1)
    binary = ["positions", "numbers", "low", "high", "total"]
    schema = T.StructType([T.StructField("rows", T.ArrayType(vectors.select(*carried).schema)), *(T.StructField(name, T.BinaryType()) for name in binary)])
    arrow = to_arrow_schema(schema)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, size):
                batch = whole.slice(start, size)
                arrays = _blocks(_whole_numbers(batch.column(len(carried)), width, scale), parts)
                rows = pa.StructArray.from_arrays([batch.column(k) for k in range(len(carried))], fields=list(arrow.field("rows").type.value_type))
                one = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
                yield pa.RecordBatch.from_arrays(
                    [one.cast(arrow.field("rows").type), *(pa.array([arrays[name].tobytes()], pa.binary()) for name in binary)], schema=arrow)

    return saved(vectors.select(*carried, vector).mapInArrow(slices, schema), "vector-slices")


def _next_codebooks(slices: DataFrame, books: Codebooks) -> Codebooks:
    """Replace every used entry by the mean, rounded down, of the parts nearest to it."""
    parts, _, depth = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            for _, a in _stored(batch, parts, depth):
                for part, entries in enumerate(books.entries):
                    more = _part_sums(*(a[name][part] for name in ("numbers", "low", "high", "total")), entries)
                    total[part] += more[0]
                    count[part] += more[1]
        used = np.broadcast_to(count[:, :, None], total.shape).ravel()
        cells = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells]), pa.array(used[cells])], ["cell", "total", "used"])

    found = slices.mapInArrow(sums, "cell long, total long, used long").groupBy("cell").agg(
        F.sum(F.col("total").cast("decimal(38,0)")), F.sum("used")).collect()
    entries = books.entries.copy()
    for cell, total, used in found:
        entries.flat[cell] = int(total) // used
    return Codebooks(entries, books.scale)


def compress_vectors(vectors: DataFrame, vector: str = "embedding", order: str = "vec_id", carried: tuple[str, ...] = (), parts: int = 16,
                     entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, Codebooks]:
    """A code for every vector, and the codebooks to read it with.

    The first codebooks are the parts of the ``entries`` (at most 256) vectors with the
    smallest ``order``. The result has ``order``, the columns ``carried``, ``code``
    (two hexadecimal digits for each part) and ``error`` (squared distance between
    the whole-number vector and its entries).

    Null vectors, and vectors with a null, NaN or infinite component, are left out.
    Vectors may differ in length: shorter ones count as ending in zeros, as does a
    length that ``parts`` does not divide. Repeated rows each get their code. An
    empty table gives no codes and codebooks without entries.
    """
    carried = [order, *(name for name in carried if name != order)]
    kept = vectors.select(*carried, F.col(vector).cast("array<double>").alias("_vector")).where(F.col("_vector").isNotNull() & _finite("_vector"))
    longest = kept.agg(F.max(F.size("_vector"))).first()[0] or 0
    width = -(-longest // parts) * parts
    first = pa.array([row[0] for row in kept.orderBy(F.col(order).asc_nulls_last(), "_vector").select("_vector").limit(entries).collect()], pa.list_(pa.float64()))
    start = _whole_numbers(first, width, scale).reshape(len(first), parts, width // parts).swapaxes(0, 1)
    books = Codebooks(np.ascontiguousarray(start), scale)
    slices = _save_slices(kept, "_vector", carried, parts, width, scale)
    for _ in range(rounds):
        books = _next_codebooks(slices, books)

    schema = T.StructType([*kept.select(*carried).schema, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, a in _stored(batch, parts, width // parts):
                codes, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for part, book in enumerate(books.entries):
                    chosen, _ = _nearest(a["numbers"][part], a["low"][part], a["high"][part], book)
                    codes[a["positions"][part], part] = chosen
                    error[a["positions"][part]] += ((a["numbers"][part] - book[chosen]) ** 2).sum(axis=1)
                digits = codes.tobytes().hex()
                text = [digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(text, pa.string()), pa.array(error)], schema=arrow)

    return slices.mapInArrow(encode, schema), books
