"""Sequence patterns per key: repeated events, strict runs, and rule-driven pairs.

Patterns are found with ordered scans and lookbacks per key (see
``operators.scan``), never by collecting a key's events into one list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import (DEFAULT_ROWS_PER_BUCKET, keyed_lookback, keyed_scan, last_of,
                                      max_of)


def repeated_events(df: DataFrame, key: str, order: Sequence[str], is_hit: Column,
                    seq: str, ts: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Matches of one hit alone, or two successive hits of a key with anything between them.

    Output: ``key, first_seq, first_ts, second_seq, second_ts`` (the second pair
    null for a single). A key with k hits has 2k - 1 matches.
    """
    hits = df.where(is_hit).select(key, *dict.fromkeys([*order, seq, ts]))
    prev = keyed_scan(hits, [key], order, {"__ps": last_of(seq), "__pt": last_of(ts)},
                      split_on=order[0], exclusive=True, rows_per_bucket=rows_per_bucket)
    singles = prev.select(key, F.col(seq).alias("first_seq"), F.col(ts).alias("first_ts"),
                          F.lit(None).cast("long").alias("second_seq"), F.lit(None).cast("long").alias("second_ts"))
    pairs = prev.where(F.col("__ps").isNotNull()).select(
        key, F.col("__ps").alias("first_seq"), F.col("__pt").alias("first_ts"),
        F.col(seq).alias("second_seq"), F.col(ts).alias("second_ts"))
    return singles.unionByName(pairs)


def strict_sequence(df: DataFrame, key: str, order: Sequence[str], is_hit: Column, n: int,
                    seq: str, ts: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Runs of ``n`` hits next to each other in a key's order, with no other row between.

    Runs may overlap (n + 1 hits in a row give two). Output: ``key``,
    ``first_seq`` and one ``<ordinal>_ts`` column per step, ending at the
    last hit of the run.
    """
    rows = df.select(key, *dict.fromkeys([*order, seq, ts]), is_hit.alias("__hit"))

    def lags(w):
        cols = {f"__h{i}": F.lag("__hit", i).over(w) for i in range(1, n)}
        cols.update({f"__t{i}": F.lag(ts, i).over(w) for i in range(1, n)})
        cols["__s"] = F.lag(seq, n - 1).over(w)
        return cols

    framed = keyed_lookback(rows, [key], order, n - 1, lags, split_on=order[0],
                            rows_per_bucket=rows_per_bucket)
    run = F.col("__hit")
    for i in range(1, n):
        run = run & F.coalesce(F.col(f"__h{i}"), F.lit(False))
    names = _ordinals(n)
    times = [F.col(f"__t{n - 1 - j}").alias(f"{names[j]}_ts") for j in range(n - 1)]
    return framed.where(run).select(key, F.col("__s").alias("first_seq"), *times,
                                    F.col(ts).alias(f"{names[n - 1]}_ts"))


def _ordinals(n: int) -> list[str]:
    words = ["first", "second", "third", "fourth", "fifth", "sixth", "seventh", "eighth", "ninth", "tenth"]
    return words[:n] if n <= len(words) else [f"step{i + 1}" for i in range(n)]


def rules_in_force(rules: DataFrame, valid_from: str = "valid_from", rule_id: str = "rule_id") -> DataFrame:
    """Each rule's interval ``[valid_from, valid_to)`` as the only active rule.

    A rule is replaced by the next one in ``(valid_from, rule_id)`` order, so
    of several rules with the same ``valid_from`` only the largest id is ever
    active. ``valid_to`` is null for the last rule.
    """
    w = Window.partitionBy(F.lit(0)).orderBy(valid_from, rule_id)
    return rules.withColumn("valid_to", F.lead(valid_from).over(w))


def rule_match(actions: DataFrame, rules: DataFrame, key: str, order: Sequence[str], action: str,
               ts: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rows whose previous action (per key, in ``order``) and own action equal the rule in force at ``ts``.

    ``rules`` has ``rule_id, action1, action2, valid_from``. Output: the action
    columns plus ``rule_id, action1, action2``. Rules and actions
    are scanned together in time order per pair of actions, so neither side
    needs to be small.
    """
    prev = keyed_scan(actions, [key], order, {"__prev": last_of(action)}, split_on=order[0],
                      exclusive=True, rows_per_bucket=rows_per_bucket)
    candidates = prev.where(F.col("__prev").isNotNull() & F.col(action).isNotNull())
    timed = rules_in_force(rules).select("rule_id", "action1", "action2", "valid_from", "valid_to")
    acts = candidates.select("*", F.col("__prev").alias("__p1"), F.col(action).alias("__p2"),
                             F.col(ts).alias("__at"), F.lit(1).alias("__kind"))
    rls = timed.select(F.col("action1").alias("__p1"), F.col("action2").alias("__p2"),
                       F.col("valid_from").alias("__at"), F.lit(0).alias("__kind"),
                       F.struct(F.col("valid_from").alias("vf"), "rule_id", "action1", "action2",
                                "valid_to").alias("__rule"))
    both = acts.unionByName(rls, allowMissingColumns=True)
    tie = F.coalesce(F.col("__rule.rule_id"), F.lit(0))
    both = both.withColumn("__tie", tie)
    found = keyed_scan(both, ["__p1", "__p2"], ["__at", "__kind", "__tie", *order],
                       {"__r": max_of(F.when(F.col("__kind") == 0, F.col("__rule")))},
                       split_on="__at", rows_per_bucket=rows_per_bucket)
    hit = (F.col("__kind") == 1) & F.col("__r").isNotNull() & (
        F.col("__r.valid_to").isNull() | (F.col(ts) < F.col("__r.valid_to")))
    cols = [c for c in candidates.columns if c != "__prev"]
    return found.where(hit).select(*cols, F.col("__r.rule_id").alias("rule_id"),
                                   F.col("__r.action1").alias("action1"), F.col("__r.action2").alias("action2"))
