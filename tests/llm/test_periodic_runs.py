"""Periodic stretches compared with a search that tries every period at every place."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm.periodic_runs import LEAST_PERIODS, LEAST_WORDS, collapse_runs, find_runs


def all_runs(words):
    """Stretches by their smallest period: a longer period over the same stretch is found later and skipped."""
    found = {}
    for period in range(1, len(words) // LEAST_PERIODS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1) if end == start else end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9)), max_size=8))
def test_runs_equal_the_plain_search(parts):
    words = [word for part, times in parts for word in part * times]
    assert find_runs(np.array(words, np.int64), len(words)) == all_runs(words)


def test_long_periods():
    pick = random.Random(3)
    block = [pick.randrange(50) for _ in range(700)]
    words = [pick.randrange(50) for _ in range(333)] + block * 5 + block[:11] + [99, 98]
    assert find_runs(np.array(words), len(words)) == all_runs(words)
    assert max(length for _, length, _ in all_runs(words)) >= 3511


def test_documents(spark):
    texts = ["a a a a a a a a", "x a b a b a b a b y", "a b\xa0c\ta b\xa0c a b\xa0c  a b\xa0c", "a a a a a", "no repeats here", "", None, "ü " * 300_000]
    docs = spark.createDataFrame([(i, text, "mine", 5) for i, text in enumerate(texts)],
                                 "doc_id long, text string, collapsed string, `odd name` int")
    rows = {r.doc_id: r for r in collapse_runs(docs.unionByName(docs)).collect()}
    assert rows[0].asDict() == {"doc_id": 0, "odd name": 5, "runs": rows[0].runs, "collapsed": "a"}
    assert [tuple(run) for run in rows[1].runs] == [(1, 8, 2)]
    assert [rows[i].collapsed for i in range(1, 8)] == ["x a b y", "a b\xa0c", "a a a a a", "no repeats here", "", "", "ü"]
    assert [tuple(run) for run in rows[7].runs] == [(0, 300_000, 1)]
    assert collapse_runs(docs.unionByName(docs)).count() == 16 and collapse_runs(docs.limit(0)).count() == 0
