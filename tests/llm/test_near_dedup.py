"""Near-duplicate groups equal those of a plain comparison of all pairs."""

import random

import pytest
from pyspark.sql import types as T

from tidewater.llm import near_dedup

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("kept", T.StringType())])


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def expected(rows, percent=75):
    """Smallest reachable id by comparing every pair."""
    sets = [(i, shingles(t)) for i, t, _ in rows]
    label = {i: i for i, _ in sets}
    changed = True
    pairs = [(a, b) for n, (a, s) in enumerate(sets) for b, t in sets[n + 1:]
             if s and t and 100 * len(s & t) >= percent * len(s | t)]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return {i: (len(s), label[i], label[i] == i) for i, s in sets}


def result(spark, rows, **options):
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), **options).collect()
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found}


def varied(rng, base, changes):
    words = list(base)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [128, 4])
def test_copies_near_copies_and_strangers(spark, monkeypatch, block):
    """Small blocks cut the group of near copies into many, which must still meet."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block)
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(90)]
    texts = [varied(rng, base, rng.choice([0, 1, 2, 3, 4, 9])) for _ in range(60)]
    texts += [" ".join(f"x{rng.randrange(300)}" for _ in range(rng.randrange(1, 60))) for _ in range(20)]
    texts += [None, "", " \t\n", "one two", "One  TWO", "one two three four five", "Été one", "été one",
              "a b c", "a b c", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    rows = [(i * 3, t, "other") for i, t in enumerate(texts)]
    assert result(spark, rows) == expected(rows)


@pytest.mark.parametrize("copies", [8, 0])
def test_pages_of_one_template_meet_in_bounded_blocks(spark, monkeypatch, copies):
    """Pages too different to be linked share bands, and no block may hold them all."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_dedup, "COPIES", copies, raising=False)
    largest, compare = [], near_dedup._compare

    def watched(members, sets, percent):
        largest.append(max((r["count"] for r in members.groupBy("cell", "block").count().collect()), default=0))
        return compare(members, sets, percent)

    monkeypatch.setattr(near_dedup, "_compare", watched)
    rng = random.Random(8)
    template = [f"t{i}" for i in range(80)]
    texts = [" ".join(template + [f"own{i}-{k}" for k in range(rng.choice([22, 26, 30]))]) for i in range(300)]
    texts += [f"{texts[i]} more words{i}" for i in range(0, 300, 25)] + [" ".join(template)]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    assert result(spark, rows) == expected(rows)
    assert largest[-1] <= 40


@pytest.mark.parametrize("copies", [8, 100])
def test_strangers_meet_a_large_group_once(spark, monkeypatch, copies):
    """Texts just too different to join a large group share many bands with it, but aren't compared anew for each."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 32)
    monkeypatch.setattr(near_dedup, "COPIES", copies)
    compared, compare = [], near_dedup._compare

    def watched(members, sets, percent):
        compared.append(members.count())
        return compare(members, sets, percent)

    monkeypatch.setattr(near_dedup, "_compare", watched)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, varied(rng, base, rng.choice([0, 1, 2, 5, 6, 7])), None) for i in range(300)]
    assert result(spark, rows) == expected(rows)
    assert compared[-1] <= 20 * len(rows)


def test_few_texts_without_candidates_are_moved(spark, monkeypatch):
    """Texts are sorted out by id before the join that shuffles them, and none with a listed id is lost."""
    plans, written = {}, near_dedup.written

    def watched(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return written(df, name)

    monkeypatch.setattr(near_dedup, "written", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert result(spark, [(1, "a b c", None), (2, "a b d", None)])[2] == (1, 2, True)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert 0 < plans["shingle-sets"].index("SortMergeJoin") < plans["shingle-sets"].index("BroadcastHashJoin")
    corpus = spark.range(20_000).selectExpr("id", "concat('text ', id) text").union(spark.sql("select null, 'no id'"))
    passed = {r.id for r in near_dedup._likely_among(corpus, spark.range(0, 20_000, 100)).collect()}
    assert passed >= set(range(0, 20_000, 100)) and len(passed) < 220


def test_threshold_is_exact(spark):
    """Fifteen of twenty shingles shared is linked, fourteen of nineteen is not."""
    shared = [f"s{i}" for i in range(19)]
    linked = [(1, " ".join(shared + ["a1", "a2"]), None), (2, " ".join(shared + ["b1", "b2", "b3"]), None)]
    apart = [(3, " ".join(f"t{i}" for i in range(18)), None), (4, " ".join([f"t{i}" for i in range(18)] + list("vwxyz")), None)]
    rows = linked + apart
    assert result(spark, rows) == expected(rows)
    assert result(spark, rows)[2][1] == 1 and result(spark, rows)[4][1] == 4


def test_empty_table_and_null_id(spark):
    assert result(spark, []) == {}
    assert result(spark, [(None, "a b c", None), (7, "a b c", None)]) == {None: (1, None, True), 7: (1, 7, True)}
