"""Quality rules for texts, tried in the order that rejects most for the least time."""

from __future__ import annotations

import time
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.llm.blocks import documents, saved

SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 2000


class QualityRule(NamedTuple):
    name: str
    fails: Column


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words to documents.

    Words are runs of characters other than ASCII white space. Lines count if they hold a word.
    n_repeat_words counts words inside any three-word window found twice or more in the text. A null
    text counts as empty. Columns of these names are replaced; repeated rows and null doc_ids stay.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE, -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.withColumns({"_words": words, "_lines": lines})
    windows = F.expr("transform(sequence(0, size(_words) - 3), i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as h, i as at))")
    measured = measured.withColumn("_windows", F.when(F.size("_words") >= 3, F.array_sort(windows)))
    repeats = F.expr("filter(_windows, (w, i) -> w.h <=> get(_windows, i - 1).h or w.h <=> get(_windows, i + 1).h)")
    measured = measured.withColumn("_starts", F.array_sort(F.transform(repeats, lambda w: w["at"])))
    covered = F.expr("aggregate(transform(_starts, (at, i) -> least(3, coalesce(get(_starts, i + 1) - at, 3))), 0L, (n, x) -> n + x)")
    return measured.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_windows", "_starts")


def rules() -> tuple[QualityRule, ...]:
    """Rules over the measures of `measure_texts`."""
    return (
        QualityRule("too few words", F.col("n_words") < 50),
        QualityRule("repeated windows", 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        QualityRule("repeated lines", 100 * F.col("n_dup_lines") > 60 * F.col("n_lines")),
        QualityRule("symbols", 100 * F.col("n_symbols") > 40 * F.col("word_chars")),
        QualityRule("run-on words", F.col("word_chars") > 50 * F.col("n_words")),
    )


def order_rules(measured: DataFrame, tried: tuple[QualityRule, ...], sample_rows: int = SAMPLE_ROWS) -> list[QualityRule]:
    """Rules by rejected rows per second on a sample of at most `sample_rows` rows."""
    sample = saved(measured.limit(sample_rows))
    gains = []
    for rule in tried:
        began = time.perf_counter()
        rejected = sample.where(rule.fails).count()
        gains.append(rejected / (time.perf_counter() - began))
    return [rule for _, rule in sorted(zip(gains, tried, strict=True), key=lambda pair: -pair[0])]


def cascade(df: DataFrame, ordered: list[QualityRule]) -> DataFrame:
    """Add `kept`: whether no rule fails. Later rules are not evaluated once one fails; null passes."""
    verdict: Any = F
    for rule in ordered:
        verdict = verdict.when(rule.fails, False)
    return df.withColumn("kept", verdict.otherwise(True) if ordered else F.lit(True))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: measures of its text, whether it fails the length or repetition rule, and the verdict."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    tried = rules()
    sample = spark.createDataFrame(docs.take(SAMPLE_ROWS), docs.schema)
    ordered = order_rules(measure_texts(sample), tried)
    failed = tried[0].fails | tried[1].fails
    return cascade(measure_texts(docs), ordered).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept",
    )
