"""Line parsing at its edges: line breaks, odd spaces and numbers out of range."""

import sys

import pytest
from pyspark import cloudpickle
from tidewater.operators.custom import KeyedProcess, keyed_process

CASES = [("21.5", 21.5), ("21.5\r", None), ("21.5\n", None), ("1e999", None), ("-1e999", None), ("NaN", None),
         (" 1", None), ("-3e2", -300.0), ("", None), (None, None)]


class Renewing(KeyedProcess):
    """Sets a timer for 10 with the first row; each firing up to 30 sets the next one 10 later."""

    def process(self, key, row, ctx):
        if not ctx.state:
            ctx.register_timer(10)
        ctx.state["n"] = ctx.state.get("n", 0) + 1
        return []

    def on_timer(self, key, time, ctx):
        if time < 40:
            ctx.register_timer(time + 10)
        return [{"key": key, "at": time, "n": ctx.state["n"]}]


def test_timers_set_while_firing_fire_before_the_next_row(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import this module
    rows = spark.createDataFrame([("a", 0), ("a", 100), ("b", 5)], "key string, ts long")
    found = keyed_process(rows, "key", "ts", [], Renewing, "key string, at long, n long").collect()
    assert sorted(map(tuple, found)) == [("a", 10, 1), ("a", 20, 1), ("a", 30, 1), ("a", 40, 1), ("b", 10, 1)]
