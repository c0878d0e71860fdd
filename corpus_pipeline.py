"""Clean a document corpus and encode it: language, exact copies, near copies, benchmark passages, tokens.

Every stage takes the session, the documents its predecessor kept and the
folder of tables, and returns the documents it keeps. ``run`` applies them all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, decontamination, exact_dedup, language, near_dedup
from tidewater.llm.common import read_corpus, written
from tidewater.llm.queries import TOKENIZER


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a language; texts without a letter go. Without any labelled text, all texts with a letter stay."""
    model = language.train(docs)
    if model is None:
        return docs.filter(F.col("text").rlike("\\p{L}"))
    judged = language.identify(docs, model)
    return judged.filter(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts, also of those that share an id or have none."""
    judged = exact_dedup.exact_duplicates(docs).groupBy("doc_id", "text_sha256").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")).filter("not kept or n > 1").select(
        F.col("doc_id").alias("judged_id"), F.col("text_sha256").alias("judged_text"), F.col("kept").alias("repeated"))
    text = exact_dedup.sha256(exact_dedup.normalised("text"))
    marked = docs.join(judged, F.col("doc_id").eqNullSafe(F.col("judged_id")) & (text == F.col("judged_text")), "left")
    again = marked.filter("repeated").dropDuplicates(["judged_id", "judged_text"])
    return marked.filter("repeated is null").unionByName(again).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies. Documents without an id can't be told from one another here and stay."""
    dropped = near_dedup.near_duplicates(docs).filter("not kept and doc_id is not null").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return decontamination.without_contaminated(docs, read_corpus(spark, tables, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids instead of their text."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written before the next one reads it."""
    docs = read_corpus(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
