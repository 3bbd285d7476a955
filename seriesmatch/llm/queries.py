"""Corpus jobs over a folder of tables, each with its production parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmatch.llm import (
    decontamination,
    length_packing,
    license_scan,
    main_text,
    near_dedup,
    passage_dedup,
    secret_scan,
    text_fingerprints,
    token_files,
    url_rules,
    vector_codes,
)
from seriesmatch.llm import toxicity as toxicity_model
from seriesmatch.llm.workspace import new_folder, read_corpus, saved

# Verdicts by host and start of the path.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, 85 % alike."""
    return near_dedup.near_duplicate_groups(read_corpus(spark, tables_dir, "documents"), words=3, percent=85, rows=8)


def length_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in batches of similar token length."""
    return length_packing.pack_by_length(length_packing.token_counts(read_corpus(spark, tables_dir, "documents")))


def token_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each document's place and checksum from them."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_corpus(spark, tables_dir, "documents"), path, end_id=2)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 13-word passages of the benchmark."""
    found = decontamination.contamination(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted on four fifths of the labels."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = toxicity_model.train_toxicity(docs, read_corpus(spark, tables_dir, "labels"))
    return toxicity_model.toxicity_scores(docs, model).select(
        "doc_id", toxicity_model.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(read_corpus(spark, tables_dir, "pages"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    pages = read_corpus(spark, tables_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(pages, rules, url_rules.page_links(pages))


def fingerprint_resistance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they stay."""
    return text_fingerprints.edit_resistance(read_corpus(spark, tables_dir, "documents"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate secret in the documents, with its score."""
    return secret_scan.scan_secrets(read_corpus(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return license_scan.scan_licenses(read_corpus(spark, tables_dir, "documents"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """16-byte codes of all embeddings, with the squared error of each and of each label, and the codebooks' checksum."""
    codes, books = vector_codes.compress_vectors(read_corpus(spark, tables_dir, "embeddings"), carried=("label",))
    codes = saved(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(books.text().encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document belong to passages of 35 words that stand elsewhere too, and the rest's checksum."""
    kept = passage_dedup.remove_repeated_passages(read_corpus(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
