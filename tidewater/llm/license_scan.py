"""Detect licences with ordered signature rules.

Hundreds of signatures are far too many to search every text for, so a text's
words decide which of them are tried: those whose keyword it holds. Detections
overlap, since one name is part of another. One that lies within a detection of
a stronger or equal priority is dropped; of equal stretches the stronger
and then the earlier rule stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import written
from tidewater.llm.license_rules import RULES, Rule

FOUND = "array<struct<start:int, end:int, rule:int>>"
DETECTIONS = "array<struct<start:int, end:int, label:string, priority:int, confidence:double>>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Letters, digits and all characters beyond ASCII, in words joined by single spaces; A-Z in lower case."""
    return F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _places(text: Column, rule: Column) -> Column:
    """Where the rule's matches begin and end, counted in words.

    A mark put before each match shows which words begin one. The text has no control characters of its own.
    """
    marked = F.split(F.regexp_replace(text, rule["pattern"], F.lit("\x01$0")), " ")
    begins = F.filter(F.transform(marked, lambda word, i: F.when(word.startswith("\x01"), i)), lambda i: i.isNotNull())
    sizes = F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda match: F.size(F.split(match, " ")))
    return F.transform(F.arrays_zip(begins.alias("start"), sizes.alias("size")), lambda place: F.struct(
        place["start"].alias("start"), (place["start"] + place["size"]).alias("end"), rule["number"].alias("rule")))


def _matches(text: Column, rules: tuple[Rule, ...]) -> Column:
    """All matches of the rules whose keyword is among the words.

    The map lookup keeps the work in line with the few keywords a text holds, not with the number of rules.
    """
    by_keyword: dict[str, list[Column]] = {}
    for i, rule in enumerate(rules):
        by_keyword.setdefault(rule.keyword, []).append(F.struct(
            F.lit(i).alias("number"), F.lit(f"(?<![^ ])(?:{rule.pattern})(?![^ ])").alias("pattern")))
    table = F.create_map(*[part for keyword, tried in by_keyword.items() for part in (F.lit(keyword), F.array(*tried))])
    held = F.array_intersect(F.split(text, " "), F.array(*map(F.lit, by_keyword)))
    return F.flatten(F.transform(held, lambda keyword: F.flatten(F.transform(
        F.filter(table[keyword], lambda rule: F.rlike(text, rule["pattern"])), lambda rule: _places(text, rule)))))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its id, ``n_words`` and ``detections``.

    ``detections`` is an array of (start, end, label, priority, confidence) by
    start, with places counted in words from 0 and the end exclusive. Null is
    an empty text. Rows that repeat an id each get their own detections. Other
    columns play no part. Only texts with a match are shuffled, and only their matches.
    """
    texts = docs.select(F.col(id_column).alias("id"), plain_words(F.coalesce(text_column, F.lit(""))).alias("plain"))
    n_words = F.when(F.col("plain") == "", 0).otherwise(F.size(F.split("plain", " "))).cast("long")
    scanned = written(texts.select("id", F.monotonically_increasing_id().alias("row"), n_words.alias("n_words"),
                                   _matches(F.col("plain"), rules).cast(FOUND).alias("found")), "license-matches")
    none = scanned.filter(F.size("found") == 0).select("id", "n_words", F.array().cast(DETECTIONS).alias("detections"))
    return none.unionByName(_undisputed(scanned, rules)).withColumnRenamed("id", id_column)


def _undisputed(scanned: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The detections of each text that lie within no other of at least their priority."""
    levels = sorted({r.priority for r in rules})

    def of_rule(values: list) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("rule") + 1)

    rows = scanned.filter(F.size("found") > 0).select("id", "row", "n_words", F.explode("found").alias("match")).select(
        "id", "row", "n_words", "match.*").withColumn("priority", of_rule([r.priority for r in rules]))
    # What can enclose a detection stands before it in this order.
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "priority", "rule").rowsBetween(
        Window.unboundedPreceding, -1)
    reach = {level: F.max(F.when(F.col("priority") <= level, F.col("end"))).over(before) for level in levels}
    enclosed = reduce(lambda rest, level: F.when(F.col("priority") == level, F.col(f"reach{level}")).otherwise(rest), levels, F.lit(None))
    kept = rows.withColumns({f"reach{level}": end for level, end in reach.items()}).filter(
        F.coalesce(enclosed < F.col("end"), F.lit(True)))
    detection = F.struct("start", "end", of_rule([r.label for r in rules]).alias("label"), "priority",
                         of_rule([r.confidence for r in rules]).alias("confidence"))
    return kept.groupBy("row").agg(F.any_value("id").alias("id"), F.any_value("n_words").alias("n_words"),
                                   F.array_sort(F.collect_list(detection)).alias("detections")).drop("row")
