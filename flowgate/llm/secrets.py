"""Find credentials in every version of every text, and scan each content only once.

A ledger keeps, by content hash, rule and rule version, what has been found. A run scans only contents
and rules that the ledger lacks, and joins all findings back to every path that holds the content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.llm.blocks import documents, saved


class Rule(NamedTuple):
    """A kind of secret: matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Places of a rule's matches in characters from 0, end exclusive: the gaps between matches give them."""
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("value"),
    )

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(match["value"] >= rule.least, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))
    return F.when(text.rlike(rule.pattern), F.aggregate(found, start, step, lambda s: s["out"])).otherwise(F.array().cast(SPANS))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows (blob, rule, version, spans) for contents and rule versions that `ledger` lacks.

    `versions` holds a `text` and its `blob`, the content's hash. Every distinct content is scanned once.
    """
    contents = versions.select("blob", "text").dropDuplicates(["blob"])
    seen = F.array().cast("array<string>")
    if ledger is not None:
        known = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "rule", "version")).alias("seen"))
        contents = contents.join(known, "blob", "left")
        seen = F.coalesce(F.col("seen"), seen)
    scans = [
        F.when(
            ~F.array_contains(seen, f"{rule.kind}:{rule.version}"),
            F.struct(F.lit(rule.kind).alias("rule"), F.lit(rule.version).alias("version"), spans(F.col("text"), rule, rank).alias("spans")),
        )
        for rank, rule in enumerate(rules)
    ]
    return contents.select("blob", F.explode(F.filter(F.array(*scans), F.isnotnull)).alias("scan")).select("blob", "scan.*")


def find_secrets(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """All versions with `secrets`, their spans by start and then rule; and the ledger's new rows, to be kept.

    Positions count characters. A null text counts as empty. Overlapping spans of different rules are all
    reported. Repeated rows stay. The columns `blob` and `secrets` are replaced if they exist.
    """
    keyed = versions.withColumn("blob", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    new = saved(scan_unseen(keyed, ledger, rules))
    every = new if ledger is None else new.unionByName(ledger.select(*new.columns))
    current = F.concat_ws(":", "rule", "version").isin([f"{rule.kind}:{rule.version}" for rule in rules])
    found = every.where(current & (F.size("spans") > 0)).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("secrets"))
    joined = keyed.drop("secrets").join(found, "blob", "left").drop("blob")
    return joined.withColumn("secrets", F.coalesce("secrets", F.array().cast(SPANS))), new


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in `text` by a mark; overlapping secrets become one. Drops `secrets`."""

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secrets", start, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind it holds, and where."""
    found, _ = find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"size(filter(secrets, s -> s.kind = '{rule.kind}'))").cast("long").alias(f"n_{rule.kind}") for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
