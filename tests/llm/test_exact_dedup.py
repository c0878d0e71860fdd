"""Exact copies: which row stays, odd rows, restarts, and digests that different texts share."""

from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.exact_dedup import exact_duplicates, keep_state

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("digest", T.StringType())])
TEXTS = ["Same text", "same TEXT", "same text ", None, "", "Été", "été", "x" * 50_000, "X" * 50_000, "alone", "same text"]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(i)
    return {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def result(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "clashing name") for i, t in rows], SCHEMA)
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, **options).collect()}


def test_largest_id_of_equal_texts_stays(spark):
    rows = list(enumerate(TEXTS, 1))
    assert result(spark, rows) == expected(rows)


def test_different_texts_under_one_digest_stay_apart(spark):
    rows = list(enumerate(TEXTS, 1))
    assert result(spark, rows, digest=lambda body: F.length(body).cast("string")) == expected(rows)


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert result(spark, []) == {}
    found = exact_duplicates(spark.createDataFrame([(5, "a", ""), (5, "a", ""), (None, "a", "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found) == [
        (0, 5, 3, False), (5, 5, 3, True), (5, 5, 3, True)]


def test_state_survives_a_restart_and_never_expires(spark, scratch):
    arrivals, state = f"{scratch}/arrivals", f"{scratch}/state"

    def arrive(rows):
        spark.createDataFrame(rows, "digest string, id long").write.mode("append").parquet(arrivals)
        return {r.digest: (r.keep_id, r.group_size) for r in keep_state(spark, arrivals, state).collect()}

    assert arrive([("a", 4), ("b", 1)]) == {"a": (4, 1), "b": (1, 1)}
    assert arrive([("a", 2), ("c", 9)]) == {"a": (4, 2), "b": (1, 1), "c": (9, 1)}
