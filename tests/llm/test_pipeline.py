"""The corpus pipeline over a few made documents: what each stage takes away, and what stays."""

import corpus_pipeline
from tidewater.llm import common

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(first, count=60):
    """Distinct made-up words, so that texts share shingles only where they are meant to."""
    return [f"{first}{LETTERS[i // 26]}{LETTERS[i % 26]}" for i in range(count)]


def test_each_stage_removes_its_own(spark, scratch):
    base, item = words("k"), words("z", 20)
    texts = {1: base, 2: base, 3: [*base[:-1], "changed"], 4: words("m"), 5: [*words("n", 15), *item], 6: None, 7: ["12", "34"]}
    rows = [(i, None if t is None else " ".join(t), "en", "src", 0) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = common.read_corpus(spark, scratch, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = common.written(stage(spark, docs, scratch), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4, 5], [2, 3, 4, 5], [2, 4, 5], [2, 4]]
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == [2, 4]


def test_repeated_rows_shared_ids_and_missing_labels(spark, scratch):
    one, two = " ".join(words("k")), " ".join(words("m"))
    rows = [(1, one), (1, one), (None, two), (None, two), (2, one), (1, "another text under a shared id"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "cast(null as string) lang", "1 judged")
    spoken = corpus_pipeline.known_language(spark, docs, scratch)
    assert spoken.count() == 6 and spoken.columns == docs.columns
    left = corpus_pipeline.without_copies(spark, docs, scratch)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [
        (0, two), (1, "another text under a shared id"), (2, one), (4, "")]
    assert corpus_pipeline.without_near_copies(spark, left, scratch).count() == 4
    assert corpus_pipeline.without_copies(spark, docs.limit(0), scratch).count() == 0
