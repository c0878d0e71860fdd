"""Remove boilerplate lines that spread over many sites.

Each distinct line gets a HyperLogLog sketch of the sites that carry it.
Sketches are built per task and merge in the aggregation, so a line on every
page moves no more data than a rare one. Lines whose estimate lies near the
threshold are counted exactly before the decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import written

#: Sites from which a line is boilerplate, and the estimate's distance from it that calls for an exact count.
MIN_SITES, NEAR = 10, 0.35
#: Base-2 logarithm of a sketch's registers; the standard error is about 0.83 / sqrt(registers), 5 % here.
SKETCH_BITS = 8


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``(line_key, sites)`` for the lines (line_key, site) that stand on at least ``min_sites`` sites.

    ``sites`` is exact near the threshold and an estimate far above it. A null site counts as none.
    """
    sketched = (lines.filter("site is not null").groupBy("line_key")
                .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.count("*").alias("n"))
                .filter(F.col("n") >= min_sites)  # fewer occurrences can't reach so many sites
                .select("line_key", F.hll_sketch_estimate("sketch").alias("sites")))
    guessed = written(sketched.filter(F.col("sites") >= min_sites * (1 - NEAR)), "line-sites")
    near = guessed.filter(F.col("sites") <= min_sites * (1 + NEAR)).select("line_key")
    exact = (lines.filter("site is not null").join(near, "line_key", "left_semi").distinct()
             .groupBy("line_key").agg(F.count("*").alias("sites")).filter(F.col("sites") >= min_sites))
    return guessed.filter(F.col("sites") > min_sites * (1 + NEAR)).union(exact)


def without_boilerplate(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        site_column: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """One row per document: id, ``n_lines``, ``n_removed`` and ``kept_text``.

    Lines end at a line feed and are compared without surrounding spaces; blank
    lines always stay. A null text has no lines and stays null. Rows that repeat
    an id each lose lines of their own text. Other columns play no part.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(site_column).cast("string").alias("site"), F.col(text_column).alias("text"))
    keyed = texts.withColumn("keys", F.transform(F.split("text", "\n"), lambda line: F.xxhash64(F.trim(line))))
    blank = F.xxhash64(F.lit(""))
    lines = keyed.select("site", F.explode("keys").alias("line_key")).filter(F.col("line_key") != blank)
    common = written(boilerplate_lines(lines, min_sites), "boilerplate")

    # A document is known by its text, so equal texts are looked up once.
    own = keyed.select(F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct("keys")).alias("line_key"))
    hits = (own.join(common.select("line_key"), "line_key", "left_semi").groupBy("text_key")
            .agg(F.collect_set("line_key").alias("gone")))
    marked = keyed.withColumn("text_key", F.xxhash64("text")).join(hits, "text_key", "left")
    parts = F.arrays_zip(F.split("text", "\n").alias("line"), F.col("keys").alias("key"))
    kept = F.transform(F.filter(parts, lambda p: ~F.array_contains("gone", p["key"])), lambda p: p["line"])
    lines_left = F.when(F.col("gone").isNull(), F.split("text", "\n")).otherwise(kept)
    return marked.withColumn("left", lines_left).select(
        F.col("id").alias(id_column), F.coalesce(F.size("keys"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("keys") - F.size("left"), F.lit(0)).cast("long").alias("n_removed"),
        F.array_join("left", "\n").alias("kept_text"))
