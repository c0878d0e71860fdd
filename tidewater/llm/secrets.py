"""Find secrets in versioned texts with a ledger of what has been scanned.

Every version of every file is addressed by the SHA-256 of its content (a
blob). The ledger holds one row per blob and rule version, so a text is scanned
once however many paths, versions or runs hold it, and a changed rule scans the
blobs again. Findings join back to all versions by blob.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import run_folder


class Rule(NamedTuple):
    """Matches of ``pattern``, leftmost and not overlapping; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, "AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, "[0-9a-f]{24,}", 0, 24),
)
MATCHES = "array<struct<gap:int, size:int, counts:boolean>>"
LEDGER = f"blob string, kind string, version int, matches {MATCHES}"


def _matches(rule: Rule) -> Column:
    """The rule's matches in ``text``: code points since the match before, their length, and whether they are long enough."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    gaps = F.slice(F.split("text", rule.pattern), F.lit(1), F.size(whole))
    parts = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    return F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("match"), parts.alias("part")), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("size"), (F.length(m["part"]) >= rule.least).alias("counts")))


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows of each blob (blob, text, seen) for the rules not in ``seen``; a clean text has a row without matches."""
    found = [F.when(~F.array_contains("seen", f"{r.kind}:{r.version}"), F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
        F.when(F.col("text").rlike(r.pattern), _matches(r)).otherwise(F.array().cast(MATCHES)).alias("matches"))) for r in rules]
    return (blobs.select("blob", F.explode(F.array(*found)).alias("found")).filter("found is not null")
            .select("blob", "found.*"))


def _addressed(versions: DataFrame, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return versions.withColumns({"text": text, "blob": F.sha2(text.cast("binary"), 256)})


def update_ledger(versions: DataFrame, ledger: str, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the pairs of blob and rule version that ``ledger`` lacks, append them, and return the ledger.

    ``ledger`` is a folder of Parquet files that the first call creates. Calls
    that share it must follow one another. Null texts count as empty.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)
    seen = (known.withColumn("rule", F.concat_ws(":", "kind", "version")).filter(
        F.col("rule").isin([f"{r.kind}:{r.version}" for r in rules])).groupBy("blob").agg(F.collect_set("rule").alias("seen")))
    # Copies of a blob shrink to one row per task before they meet.
    blobs = _addressed(versions.select(text_column), text_column).groupBy("blob").agg(F.any_value("text").alias("text"))
    unseen = (blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
              .filter(F.size("seen") < len(rules)))
    scan(unseen, rules).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def find_secrets(versions: DataFrame, id_column: str = "doc_id", text_column: str = "text", ledger: str | None = None,
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per version: its id, ``findings`` (start, end, kind, ordered by start, then rule) and their text forms.

    Adds ``n_<kind>`` for every rule and ``spans``, the findings as
    ``kind:start:end`` joined by commas. Without ``ledger`` everything is
    scanned into a new one. Null texts are empty. Rows that repeat an id each
    get the findings of their own text. Other columns play no part.
    """
    ledger = ledger or f"{run_folder(versions.sparkSession, 'secret-ledger')}/ledger"
    rows = update_ledger(versions, ledger, text_column, rules).filter(F.size("matches") > 0)
    current = F.coalesce(*[F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), F.lit(i)) for i, r in enumerate(rules)])
    matches = (rows.withColumn("rule", current).filter("rule is not null").dropDuplicates(["blob", "rule"])
               .select("blob", "rule", "kind", F.posexplode("matches").alias("place", "match")))
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(Window.partitionBy("blob", "rule").orderBy("place")).cast("int")
    per_blob = (matches.withColumn("end", end).filter("match.counts").groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
        (F.col("end") - F.col("match.size")).alias("start"), "rule", "end", "kind"))).alias("findings")))
    source = versions.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    addressed = _addressed(source, "text").select("id", "blob")
    empty = F.array().cast("array<struct<start:int, rule:int, end:int, kind:string>>")
    found = addressed.join(per_blob, "blob", "left").withColumn("findings", F.coalesce("findings", empty))
    counts = [F.expr(f"cast(size(filter(findings, f -> f.kind = '{r.kind}')) as long)").alias(f"n_{r.kind}") for r in rules]
    words = F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"]))
    return found.select(F.col("id").alias(id_column), *counts, F.array_join(words, ",").alias("spans"),
                        F.transform("findings", lambda f: F.struct(f["start"], f["end"], f["kind"])).alias("findings"))
