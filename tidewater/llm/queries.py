"""Corpus jobs over a folder of tables: each takes the session and the folder and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    bpe, decontamination, exact_dedup, language, license_scan, line_dedup, near_dedup, secrets, substring_dedup,
    vector_codes, warc)
from tidewater.llm.common import read_corpus, written

TOKENIZER = "word_bpe_49k.json"


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near copies of which, and the one of each group to keep."""
    return near_dedup.near_duplicates(read_corpus(spark, tables, "documents").select("doc_id", "text"))


def held_out():
    """A third of the documents, by a checksum of their id, that language training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read_corpus(spark, tables, "documents")
    model = language.train(docs.filter(~held_out()))
    return language.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's ids and of their decoded text."""
    docs = read_corpus(spark, tables, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), keep_ids=False)


def boilerplate_free_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that stand on ten sources or more."""
    return line_dedup.without_boilerplate(read_corpus(spark, tables, "documents"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = read_corpus(spark, tables, "documents").select("doc_id", "text")
    return decontamination.find_contamination(docs, read_corpus(spark, tables, "benchmark")).drop("text")


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Web pages written to WARC bundles and read back record by record."""
    return warc.archive_round_trip(read_corpus(spark, tables, "pages"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each document loses because their passage stands earlier in the corpus."""
    return substring_dedup.without_repeats(read_corpus(spark, tables, "documents").select("doc_id", "text"), keep_text=False)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that are equal but for the case of ASCII letters, and the one that stays."""
    return exact_dedup.exact_duplicates(read_corpus(spark, tables, "documents").select("doc_id", "text"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials and long hexadecimal strings in every document."""
    found = secrets.find_secrets(read_corpus(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")


def vector_codes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as a code of 16 bytes, with the error this makes, for itself and for all vectors of its label."""
    vectors = read_corpus(spark, tables, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.learn_codebooks(vectors)
    coded = written(vector_codes.encode_vectors(vectors, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = "" if books is None else ",".join(map(str, books.entries.ravel().tolist()))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names or quotes, and where the most common names stand."""
    found = license_scan.find_licenses(read_corpus(spark, tables, "documents").select("doc_id", "text"))
    named = F.filter("detections", lambda d: d["priority"] == 0)

    def labels(detections):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    starts = F.transform("named", lambda d: d["start"].cast("long"))
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("named")).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))
