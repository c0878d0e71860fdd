"""Top-N rankings: per group (such as a window) and global, plus text reports.

Ranks break ties deterministically: count descending, then the item ascending
in code-point order. Spark turns ``row_number() <= n`` into a window group
limit applied on both sides of the shuffle, and a global ``orderBy().limit()``
into a single top-N pass, so neither sorts whole groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import format_timestamp
from tidewater.operators.scan import keyed_lookback, keyed_scan, max_of, min_of


def top_n_per_group(counts: DataFrame, group: Sequence[str], item: str, n: int,
                    cnt: str = "cnt", rank: str = "rank") -> DataFrame:
    """Keep the ``n`` best items of each group, ranked from 1 as a bigint."""
    w = Window.partitionBy(*group).orderBy(F.col(cnt).desc(), F.col(item).asc())
    return (counts.withColumn(rank, F.row_number().over(w).cast("long"))
            .where(F.col(rank) <= n))


def global_top_n(counts: DataFrame, item: str, n: int, cnt: str = "cnt",
                 rank: str = "row_num") -> DataFrame:
    """Keep the ``n`` best items overall, ranked from 1."""
    top = counts.orderBy(F.col(cnt).desc(), F.col(item).asc()).limit(n)
    return top.withColumn(rank, F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.col(cnt).desc(), F.col(item).asc())).cast("long"))


def ranking_report(ranked: DataFrame, group_time: str, item: str, item_label: str,
                   count_label: str, cnt: str = "cnt", rank: str = "rank",
                   header: str = "window end: ") -> DataFrame:
    """One text block per group: a header line with the group's time, then one line per rank.

    Lines read ``No.<rank> <item_label>: <item> <count_label>: <cnt>`` and are
    joined by line feeds, without a trailing one.
    """
    line = F.format_string(f"No.%d {item_label}: %s {count_label}: %d",
                           F.col(rank), F.col(item), F.col(cnt))
    per_group = ranked.groupBy(group_time).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), line.alias("l")))).alias("lines"))
    body = F.array_join(F.transform("lines", lambda x: x["l"]), "\n")
    return per_group.select(group_time, F.concat(F.lit(header), format_timestamp(group_time),
                                                 F.lit("\n"), body).alias("report"))


#: Ranges of rows that contenders are sought in, and groups that items are dealt to for it.
RANGES, GROUPS = 256, 16


def contenders(counts: DataFrame, order: str, item: str, cnt: str = "cnt") -> DataFrame:
    """The rows of ``counts`` that may put their item among the best two so far, and few others.

    An item whose count is below what two others had in earlier ranges of ``order`` has no place.
    The highest counts of two groups of items are sure to belong to two items, so one pass of plain
    maxima finds such a bound. Its table has a row per range, however many rows there are.
    """
    low, high = counts.agg(F.min(order), F.max(order)).first()
    if low is None:
        return counts
    part = F.floor((F.col(order) - low) / ((high - low) // RANGES + 1))
    group = F.pmod(F.xxhash64(item), F.lit(GROUPS))
    highest = counts.groupBy(part.alias("__part")).agg(
        *(F.max(F.when(group == i, F.col(cnt))).alias(f"__g{i}") for i in range(GROUPS)))
    earlier = Window.partitionBy().orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    best = F.sort_array(F.array(*(F.max(f"__g{i}").over(earlier) for i in range(GROUPS))), asc=False)
    bounds = highest.select("__part", best[1].alias("__bound"))
    return counts.join(F.broadcast(bounds), part == F.col("__part"), "left").where(
        F.col("__bound").isNull() | (F.col(cnt) >= F.col("__bound"))).select(counts.columns)


def top_two_changes(counts: DataFrame, order: str, item: str, cnt: str = "cnt",
                    hold: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Who took first or second place from whom, for every row that changes one of them.

    Each row of ``counts`` holds an item's count from then on; an item's counts
    never fall. ``order`` is a unique whole number. Ties go to the smaller item.
    Only running minima are needed, which ``keyed_scan`` takes in ranges of
    rows: the leader is the best entry so far. While one item leads, the second
    is the best of the others' entries since it took the lead and of the leader before it.
    ``hold`` may persist steps that are read more than once.
    """
    entry = F.struct((-F.col(cnt)).alias("rank"), F.col(item).alias("item"))
    rows = counts.select(F.col(order).alias("at"), entry.alias("entry"))
    led = hold(keyed_scan(rows, [], ["at"], {"before": min_of("entry")}, split_on="at", exclusive=True).withColumn(
        "first", F.least("before", "entry")))
    taken = ~F.col("first.item").eqNullSafe(F.col("before.item"))
    led = hold(keyed_scan(led.withColumn("taken", taken), [], ["at"], {"since": max_of(F.when(F.col("taken"), F.col("at")))},
                          split_on="at"))
    other = F.when(F.col("taken"), F.col("before")).when(F.col("entry.item") != F.col("first.item"), F.col("entry"))
    board = hold(keyed_scan(led, ["since"], ["at"], {"second": min_of(other)}, split_on="at").select("at", "first", "second"))
    both = keyed_lookback(board, [], ["at"], 1, lambda w: {f"{place}_before": F.lag(f"{place}.item").over(w) for place in (
        "first", "second")}, split_on="at")
    places = F.array(*(F.struct(F.lit(i).cast("long").alias("row_num"), F.col(f"{place}.item").alias("item"),
                                F.col(f"{place}_before").alias("previous"), (-F.col(f"{place}.rank")).alias("cnt"))
                       for i, place in enumerate(("first", "second"), 1)))
    return both.select("at", F.inline(places)).where("item is not null and not item <=> previous").select(
        F.col("at").alias(order), "row_num", F.col("item").alias(item), F.col("previous").alias(f"previous_{item}"), F.col("cnt").alias(cnt))
