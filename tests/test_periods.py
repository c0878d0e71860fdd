"""Periodic counts of busy and sparse keys against a plain loop."""

import random

from tidewater.operators.timers import periodic_counts


def _by_loop(rows, period):
    out = set()
    for key in {k for k, _ in rows}:
        times, end = sorted(t for k, t in rows if k == key), None
        for t in times:
            if end is None or t > end:
                end = t + period
                out.add((key, end, sum(1 for x in times if x <= end)))
    return out


def test_periods_cross_range_borders(spark):
    pick = random.Random(5)
    busy, t = [], 0
    for _ in range(3_000):  # never pauses for a whole period
        t += pick.choice([0, 1, 3, 9, 10, 11, 40, 99])
        busy.append(("busy", t))
    sparse = [(f"user{pick.randrange(30)}", pick.randrange(-5_000, 20_000)) for _ in range(1_500)]
    edges = [("edge", t) for t in (0, 100, 101, 599, 600, 699, 700, 1_199, 1_300, 1_301, 5_999)]
    rows = busy + sparse + edges
    found = periodic_counts(spark.createDataFrame(rows + [(None, 5), ("busy", None)], "who string, at long"), "who", "at", 100)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == _by_loop(rows, 100)


def test_no_rows(spark):
    assert periodic_counts(spark.createDataFrame([], "who string, at long"), "who", "at", 100).collect() == []
