"""Near-duplicate documents: MinHash bands, odd sketches, and an exact check of shingle sets.

A document's MinHash samples serve twice. Joined into bands they find the
documents that may resemble each other. Folded into a parity bitmap (an odd
sketch) they let two candidates be compared by the population count of an
XOR, which is precise at high similarity; pairs that pass are confirmed on
their whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmatch.llm.graph import connected_components
from seriesmatch.llm.grouped import groups
from seriesmatch.llm.words import chunks, mix, shingle_sets
from seriesmatch.llm.workspace import row_key, saved, without_rows

SKETCH_WORDS = 16  # 1,024 bits
# Share of linked pairs at exactly the threshold that no band may bring together.
MISS = 1e-5
# A tile compares two blocks of documents; a block holds about so many documents and characters.
BLOCK_ROWS = 1024
BLOCK_CHARS = 8_000_000

SIGNATURE = "doc_id long, n_chars long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def band_count(similarity: float, rows: int) -> int:
    """Bands of ``rows`` samples each that leave at most MISS of the pairs at ``similarity`` without a shared band."""
    return math.ceil(math.log(MISS) / math.log(1 - similarity ** rows))


def _signatures(batches: Iterator[pa.RecordBatch], size: int, rows: int, bands: int) -> Iterator[pa.RecordBatch]:
    samples = rows * bands
    seeds = mix(np.arange(1, 2 * samples + 1, dtype=np.uint64)).astype(np.uint32)
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for start, stop in chunks(texts):
            part = texts.slice(start, stop - start)
            values, bounds = shingle_sets(part, size)
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            keys = np.zeros((len(counts), bands), np.int64)
            sums = np.zeros((2, len(counts)), np.int64)
            sketch = np.zeros((len(counts), SKETCH_WORDS * 64), np.uint8)
            if len(full):
                at = bounds[:-1][full]
                for side in range(2):
                    sums[side, full] = np.add.reduceat(mix(values ^ np.uint64(side + 1)), at).view(np.int64)
                low = values.astype(np.uint32)
                band = np.zeros(len(full), np.uint64)
                for k in range(samples):
                    least = np.minimum.reduceat((low ^ seeds[k]) * (seeds[samples + k] | np.uint32(1)), at)
                    mixed = mix(least.astype(np.uint64) | np.uint64(k << 32))
                    sketch[full, mixed & np.uint64(SKETCH_WORDS * 64 - 1)] ^= 1
                    band = mix(band ^ mixed)
                    if k % rows == rows - 1:
                        keys[full, k // rows] = band.view(np.int64)
                        band = np.zeros(len(full), np.uint64)
            bits = np.packbits(sketch, axis=1)
            lengths = np.where(counts > 0, bands, 0)
            yield pa.record_batch([
                ids.slice(start, stop - start).cast(pa.int64()),
                pc.fill_null(pc.utf8_length(part), 0).cast(pa.int64()),
                pa.array(counts.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(keys[full].ravel())),
                pa.array([row.tobytes() for row in bits], pa.binary()),
            ], names=["doc_id", "n_chars", "n_shingles", "set_a", "set_b", "bands", "sketch"])


def most_differing_bits(similarity: float, samples: int) -> int:
    """Population count that sketches of two sets of ``similarity`` exceed about once in a million pairs."""
    bits = SKETCH_WORDS * 64
    spread = math.sqrt(similarity * (1 - similarity) / samples)
    differing = 2 * samples * min(1.0, 1 - similarity + 4.8 * spread)
    mean = bits / 2 * (1 - (1 - 2 / bits) ** differing)
    return math.ceil(mean + 2 * math.sqrt(bits) / 2)


def linked_sets(values: np.ndarray, bounds: np.ndarray, sketches: np.ndarray, percent: int, most: int) -> np.ndarray:
    """For each set the first set of its connected group, where sets of ``percent`` similarity or more are linked.

    Each set is compared once with the sets that no group has taken yet, so a
    large group of copies is taken quickly instead of pair by pair.
    """
    sizes = np.diff(bounds)
    _, codes = np.unique(values, return_inverse=True)
    present = np.zeros(len(values) + 1, dtype=bool)
    group = np.full(len(sizes), -1)
    free = np.arange(len(sizes))
    while len(free):
        first, free = free[0], free[1:]
        group[first], waiting = first, [first]
        while waiting and len(free):
            one = waiting.pop()
            other = free[np.bitwise_count(sketches[free] ^ sketches[one]).sum(axis=1, dtype=np.int64) <= most]
            if not len(other):
                continue
            own = codes[bounds[one]:bounds[one + 1]]
            present[own] = True
            spans = np.concatenate([[0], np.cumsum(sizes[other])])
            at = np.repeat(bounds[other] - spans[:-1], sizes[other]) + np.arange(spans[-1])
            shared = np.add.reduceat(present[codes[at]].astype(np.int64), spans[:-1])
            present[own] = False
            found = other[100 * shared >= percent * (sizes[other] + sizes[one] - shared)]
            group[found] = first
            waiting.extend(found)
            free = free[group[free] < 0]
    return group


def _links(batches: Iterator[pa.RecordBatch], size: int, percent: int, most: int) -> Iterator[pa.RecordBatch]:
    for tile in groups(batches, "tile"):
        values, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        texts = tile.column("text").combine_chunks()
        for start, stop in chunks(texts):
            part, ends = shingle_sets(texts.slice(start, stop - start), size)
            values.append(part)
            bounds.append(bounds[-1][-1] + ends[1:])
        sketches = np.frombuffer(b"".join(tile.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)
        ids = tile.column("doc_id").to_numpy()
        group = linked_sets(np.concatenate(values), np.concatenate(bounds), sketches, percent, most)
        yield pa.record_batch([pa.array(ids), pa.array(ids[group])], names=["a", "b"])


def _block_counts(members: DataFrame, name: str) -> DataFrame:
    return members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_chars") / BLOCK_CHARS)).cast("int").alias(name))


def _first_tiles(members: DataFrame) -> DataFrame:
    """Each block of a candidate group together with the group's block 0."""
    return members.withColumn("with", F.explode(F.expr("if(block = 0, sequence(least(1, blocks - 1), blocks - 1), array(block))"))) \
        .select(F.col("node").alias("doc_id"), "sketch", F.xxhash64("component", "with").alias("tile"))


def _stray_tiles(members: DataFrame, found: DataFrame) -> DataFrame:
    """Tiles for what the first ones left open: documents outside the largest linked part of their candidate group.

    Blocks of such strays meet each other and every block of that part. Within
    the part all documents are linked already.
    """
    parts = members.where("blocks > 2").join(found.select("node", F.col("component").alias("part")), "node", "left") \
        .withColumn("part", F.coalesce("part", "node"))
    largest = parts.groupBy("component", "part").count().groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    parts = parts.join(largest, "component").withColumn("stray", F.col("part") != F.col("largest"))
    parts = parts.join(_block_counts(parts.where("stray"), "stray_blocks"), "component") \
        .withColumn("own", F.pmod(F.xxhash64("node"), "stray_blocks").cast("int"))
    # A tile is a block of strays with a block of the largest part (numbered from -1 down) or with another block of strays.
    tiles = F.expr("""if(stray,
        concat(transform(sequence(0, blocks - 1), at -> struct(own as a, -1 - at as b)),
               transform(array_remove(sequence(0, stray_blocks - 1), own), at -> struct(least(own, at) as a, greatest(own, at) as b))),
        transform(sequence(0, stray_blocks - 1), at -> struct(at as a, -1 - block as b)))""")
    return parts.withColumn("at", F.explode(tiles)).select(
        F.col("node").alias("doc_id"), "sketch", F.xxhash64("component", "at.a", "at.b").alias("tile"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, rows: int = 7) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike, directly or in steps.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of
    the group) and ``kept`` (whether this is that document). Texts are compared
    in lower case for A-Z. A text of fewer words is one shingle. Null, empty and
    blank texts have no shingle and form a group of their own each. Rows that
    repeat a ``doc_id`` are decided together; a null ``doc_id`` has a null
    group and is kept.

    Equal sets are one node from the start, so exact copies cost nothing
    further. Documents that share a band are put into one candidate group, and
    large candidate groups are cut into blocks. First every block is compared
    with one block of its group, which links most copies at a cost in proportion
    to their number; then the documents still apart are compared with all
    others. Only a spanning link per document leaves a comparison.
    """
    bands = band_count(percent / 100, rows)
    most = most_differing_bits(percent / 100, rows * bands)
    signatures = saved(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _signatures(batches, words, rows, bands), SIGNATURE), "signatures")

    known = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = saved(known.groupBy("set_a", "set_b").agg(
        F.min(F.struct("doc_id", "n_chars", "bands", "sketch")).alias("first")).select("set_a", "set_b", "first.*"), "sets")

    banded = sets.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")) \
        .where("leader < last").drop("last")
    candidates = banded.join(shared, ["band", "key"]).where("doc_id > leader").select("doc_id", "leader").distinct()
    grouped = connected_components(candidates, "candidates")

    def compared(tiles: DataFrame) -> DataFrame:
        return tiles.join(docs.select("doc_id", "text"), "doc_id").repartition("tile").sortWithinPartitions("tile") \
            .mapInArrow(lambda batches: _links(batches, words, percent, most), "a long, b long")

    members = grouped.join(sets.select(F.col("doc_id").alias("node"), "n_chars", "sketch"), "node")
    members = saved(members.join(_block_counts(members, "blocks"), "component")
                    .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), "members")
    found = connected_components(compared(_first_tiles(members)), "first-links")
    strays = saved(_stray_tiles(members, found), "stray-tiles")
    # Most groups are whole after the first tiles; then there is no text to read again.
    components = found if strays.isEmpty() else connected_components(found.union(compared(strays)), "links")

    labelled = sets.select("set_a", "set_b", F.col("doc_id").alias("node")).join(components, "node", "left") \
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    return signatures.join(labelled, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of the smallest ``doc_id``, in its own columns.

    Different texts under one ``doc_id`` are different documents. Rows with a null ``doc_id`` are kept.
    """
    known = docs.where("doc_id IS NOT NULL").select("doc_id", row_key().alias("row_key"), "text")
    groups = near_duplicate_groups(known.select(F.col("row_key").alias("doc_id"), "text"), words, percent) \
        .select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    members = saved(known.select("doc_id", "row_key").join(groups, "row_key"), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    return without_rows(docs, members.join(first, "row_key", "left_anti"))
