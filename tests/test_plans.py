"""Plan checks over the batch jobs: no pair-all joins, Python and single-task stages only where intended."""

import contextlib
import inspect
import io
import os

import pytest

from tidewater.plans import clicks, custom, landing, logins, payments, sensors

JOBS = [(m.__name__.rsplit(".", 1)[-1], name, fn)
        for m in (clicks, custom, landing, logins, payments, sensors)
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]]

# Jobs whose work is a user-supplied Python function, or the period chaining (sequential per burst).
PYTHON_STAGES = {"custom_aggregate", "custom_keyed_process", "custom_scalar_udf", "custom_table_function",
                 "periodic_page_views", "sensor_window_apply"}
# A single-partition exchange feeds a window over small inputs only: the rule table, or the
# per-range summaries of the global high-water-mark scan (one row per range of arrival numbers).
SINGLE_PARTITION = {"action_rule_match", "click_disorder_audit", "late_click_routing", "late_tolerant_window_counts"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_shape(spark, data_dir, module, name, fn):
    plan = _plan(fn(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    python = any(op in plan for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"))
    assert python == (name in PYTHON_STAGES), name
    if "SinglePartition" in plan:
        assert name in SINGLE_PARTITION, name
