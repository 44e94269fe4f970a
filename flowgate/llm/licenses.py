"""Find which licenses a text names, quotes or links to.

Hundreds of signatures are tried in a fixed order, but each only on texts that hold its keyword. Where matches
overlap, one that lies inside a match of a better rank, or inside a longer one of its own rank, is dropped: "GNU
Lesser General Public License, version 3" is no GPL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.llm.blocks import documents
from flowgate.llm.license_rules import MENTION, SURENESS, Signature, signatures

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PLACE = "struct<first:int,end:int,rank:int,label:string>"

#: Marks the first and the last character of every match in the line of words, and tells the marked words' numbers.
#: The array of one text makes Spark work out its keywords and line once, not again for every rule.
PLACES = r"""
transform(array(struct(_keywords as keywords, _line as line)), t -> flatten(transform(
  transform(filter(_rules, r -> array_contains(t.keywords, r.keyword) and t.line rlike r.pattern),
    r -> struct(r, split(regexp_replace(t.line, r.pattern, '\u0001$0\u0002'), ' ') as words)),
  m -> zip_with(
    filter(transform(m.words, (w, i) -> if(startswith(w, '\u0001'), i, null)), i -> i is not null),
    filter(transform(m.words, (w, i) -> if(endswith(w, '\u0002'), i + 1, null)), i -> i is not null),
    (first, end) -> struct(first, end, m.r.rank as rank, m.r.label as label)))))[0]
"""

#: In this order, a match can only lie inside an earlier one.
IN_ORDER = """
array_sort(_places, (a, b) -> case
  when a.first <> b.first then a.first - b.first
  when a.end <> b.end then b.end - a.end
  else a.rank - b.rank end)
"""

#: One digit for each match, 1 if it stays. `reach` holds how far matches of each rank or a better one have come.
STAYS = """
aggregate(_places, struct(array_repeat(0, {ranks}) as reach, '' as stays),
  (s, p) -> struct(
    transform(s.reach, (end, rank) -> if(rank >= p.rank, greatest(end, p.end), end)) as reach,
    concat(s.stays, if(p.rank = {mention} or s.reach[p.rank] < p.end, '1', '0')) as stays),
  s -> split(s.stays, ''))
"""


def _rules(rules: tuple[Signature, ...]) -> Column:
    # Words stand between single spaces, so a pattern matches whole words if no other character touches it.
    return F.array(*(
        F.struct(F.lit(r.keyword).alias("keyword"), F.lit(f"(?<![^ ])(?:{r.pattern})(?![^ ])").alias("pattern"), F.lit(r.rank).alias("rank"), F.lit(r.label).alias("label"))
        for r in rules
    )).cast("array<struct<keyword:string,pattern:string,rank:int,label:string>>")


def find_licenses(docs: DataFrame, rules: tuple[Signature, ...] | None = None) -> DataFrame:
    """Documents with n_words and `licenses`: first word, end, rank and label of every match that stays, in text order.

    Words are runs of digits, letters and non-ASCII characters, counted from 0, in lower case. Matches of the rank
    MENTION always stay. Of two labels for the very same words, the better rank wins, then the earlier rule. A null text
    has no words. Repeated rows and all other columns stay; columns named n_words or licenses are replaced. Columns
    named _words, _keywords, _rules, _line, _places or _stays are taken for inner use and dropped.
    """
    rules = signatures() if rules is None else rules
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), NOT_WORD, -1), "")
    keywords = F.array(*map(F.lit, dict.fromkeys(r.keyword for r in rules))).cast("array<string>")
    found = docs.withColumn("_words", words).withColumn("_keywords", F.array_intersect(keywords, F.col("_words")))
    line = F.when(F.size("_keywords") > 0, F.array_join("_words", " "))
    found = found.withColumns({"n_words": F.size("_words").cast("long"), "_line": line, "_rules": _rules(rules)})
    none = F.array().cast(f"array<{PLACE}>")
    found = found.withColumn("_places", F.when(F.col("_line").isNotNull(), F.expr(PLACES)).otherwise(none))
    found = found.withColumn("_places", F.expr(IN_ORDER))
    found = found.withColumn("_stays", F.expr(STAYS.format(ranks=len(SURENESS), mention=MENTION)))
    found = found.withColumn("licenses", F.expr("filter(zip_with(_places, _stays, (p, stays) -> if(stays = '1', p, null)), p -> p is not null)"))
    return found.drop("_words", "_keywords", "_rules", "_line", "_places", "_stays")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: where it mentions common licenses, all licenses found in it, and how sure the best of them is."""
    found = find_licenses(documents(spark, data_dir).select("doc_id", "text"))
    found = found.withColumn("_base", F.filter("licenses", lambda p: p["rank"] == MENTION))
    sureness = F.array(*map(F.lit, SURENESS))
    score = F.array_max(F.transform("licenses", lambda p: F.get(sureness, p["rank"])))
    return found.select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min("_base.first").cast("long").alias("first_word"), F.array_max("_base.first").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("_base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("licenses.label")), ",").alias("labels"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
    )
