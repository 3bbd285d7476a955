"""Tokenised corpora as Parquet files from which documents, tokens or lengths can be read alone.

Every file holds a range of documents in ``doc_id`` order. Token ids are a list
column in dictionary encoding, the other columns are delta-encoded; row groups
are small, and each page has its index entry, so a reader that asks for some
documents or only for lengths skips the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmatch.llm.token_ids import encoder, read_tokenizer
from seriesmatch.llm.words import chunks

FILE_SCHEMA = "doc_id long, file_start long, n_tokens long, tokens array<int>"
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    words, before = encoder(tokenizer_json), 0
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for start, stop in chunks(texts, 4 << 20):
            tokens, offsets = words.encode(texts.slice(start, stop - start), end_id)
            yield pa.record_batch([
                ids.slice(start, stop - start).cast(pa.int64()), pa.array(before + offsets[:-1]), pa.array(np.diff(offsets)),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens)),
            ], names=["doc_id", "file_start", "n_tokens", "tokens"])
            before += int(offsets[-1])


def write_token_files(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encode every ``text`` of ``docs`` and write the ids to the new folder ``path`` in ``doc_id`` order.

    ``end_id`` follows each document, so a null or empty text is that id alone.
    Rows without a ``doc_id`` come first; rows that repeat one stay, side by side.
    """
    tokenizer_json = read_tokenizer(tokenizer)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(lambda batches: _encoded(batches, tokenizer_json, end_id), FILE_SCHEMA) \
        .write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens`` of every document.

    A file's own offset is the sum over the files before it: one row per file.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path).select("*", F.col("_metadata.file_name").alias("file"))
    sizes = files.groupBy("file").agg(F.max(F.col("file_start") + F.col("n_tokens")).alias("size"))
    # Part files are numbered in the order of their ranges.
    in_order = Window.orderBy(F.length("file"), "file")
    totals = sizes.select("file", (F.sum("size").over(in_order) - F.col("size")).alias("before"))
    return files.join(F.broadcast(totals), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "tokens")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        offsets = lists.offsets.to_numpy()
        ids = lists.values.to_numpy().astype("<u4")
        sums = [zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])]
        yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())],
                              names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace each document's ids by the CRC-32 of them as little-endian unsigned 32-bit integers."""
    return tokens.select("doc_id", "start", "n_tokens", "tokens") \
        .mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
