"""Exact deduplication as a stream whose keyed state never expires.

Arriving documents are reduced to a digest of their normalised text, their id
and a locator of the content. The stream keeps one state row per digest on disk
(RocksDB): the largest id seen, which is the document that stays, and how many
documents share the digest. Restarted on the same folder, it reads only what has
arrived since. A hit on the digest alone decides nothing: the full texts behind it are
read again, and only those equal in every byte form a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import written
from tidewater.session import run_folder

#: State on disk, without the megabytes that RocksDB would reserve for each partition's logs.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column | str) -> Column:
    """The text with A-Z in lower case and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def keep_state(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Run the stream over the folder ``arrivals`` and return its state: digest, keep_id, group_size.

    ``arrivals`` holds Parquet files of (digest, id). ``state`` is this stream's
    own folder for its checkpoint and its output; calling again with the same
    folders reads only new files. Every batch writes the state rows it changed,
    so the row with the largest count is a digest's latest.
    """
    changes = f"{state}/changes"
    before = {key: spark.conf.get(key, None) for key in STATE_OPTIONS}
    for key, value in STATE_OPTIONS.items():
        spark.conf.set(key, value)
    try:
        seen = (spark.readStream.schema("digest string, id long").parquet(arrivals)
                .groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
        (seen.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint")
         .trigger(availableNow=True)
         .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{changes}/batch={number}"))
         .start().awaitTermination())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    changed = spark.read.schema("digest string, keep_id long, group_size long").parquet(changes)
    return changed.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest=sha256) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest id stays. A null id ranks below
    every other: such a row is kept only if no row of its group has an id.
    Rows that repeat both id and text share one decision. Other columns play no
    part. ``digest`` maps a normalised text to the string key of the state.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-dedup")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), normalised(F.col(text_column)).alias("body"))
    texts.select(digest(F.col("body")).alias("digest"), "id", sha256(F.col("body")).alias("text_sha256")
                 ).write.parquet(f"{folder}/arrivals")
    arrived = spark.read.schema("digest string, id long, text_sha256 string").parquet(f"{folder}/arrivals")
    hits = keep_state(spark, f"{folder}/arrivals", f"{folder}/state").filter("group_size > 1")

    # Texts of hits are fetched by id, which spreads a large group of copies over all tasks; equal
    # texts then shrink to one row per task before they meet.
    wanted = arrived.join(hits, "digest", "left_semi").select(F.col("id").alias("hit")).hint("merge")
    exact = written(
        texts.join(wanted, F.col("id").eqNullSafe(F.col("hit")), "left_semi")
        .groupBy("body").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1").select(sha256(F.col("body")).alias("text_sha256"), "keep_id", "group_size"), "equal-texts")
    judged = arrived.join(exact, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return judged.select(F.col("id").alias(id_column), keep.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")
