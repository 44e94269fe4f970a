"""Find benchmark passages in training texts with a positional inverted index.

The index lists, for every term the benchmark uses, the documents and positions that hold it. A passage
is looked up from its rarest terms: their lists are shifted by each term's place in the passage and
intersected. What is left is compared word by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.llm.blocks import documents, saved

WIDTH = 13
RAREST = 2
#: Tables drawn from the benchmark are broadcast up to this many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 200_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_terms(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, in lower case for A-Z; null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_WORD, -1), "")


def _small(df: DataFrame) -> DataFrame:
    """A saved copy, to be broadcast if it has few rows."""
    df = saved(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc, at) of the given `terms` in all documents, written to the shared folder."""
    postings = _keyed(docs).select("doc", F.posexplode(split_terms(F.col("text"))).alias("at", "term"))
    return saved(postings.join(_small(terms), "term").select("term", "doc", "at"))


def choose_rarest(items: DataFrame, index: DataFrame, width: int = WIDTH) -> DataFrame:
    """Terms to look up (item, at, term): the rarest of every window of `width` words of each item."""
    counts = _small(index.groupBy("term").agg(F.count("*").alias("n")))
    terms = items.select("item", F.posexplode("words").alias("at", "term")).join(counts, "term", "left")
    ranked = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term")
    lists = terms.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("at", ranked.alias("ranked")))).alias("terms"))
    rarest = F.expr(f"""flatten(transform(sequence(0, greatest(size(terms) - {width}, 0)),
        i -> slice(array_sort(slice(terms.ranked, i + 1, {width})), 1, {RAREST})))""")
    return lists.select("item", F.explode(F.array_distinct(rarest)).alias("chosen")).select("item", "chosen.at", "chosen.term")


def look_up(index: DataFrame, chosen: DataFrame) -> DataFrame:
    """Shifted postings (doc, item, shift, at): `shift` is where the item would start in the document."""
    chosen = _small(chosen.withColumnRenamed("at", "item_at"))
    return index.join(chosen, "term").select("doc", "item", (F.col("at") - F.col("item_at")).alias("shift"), F.col("item_at").alias("at"))


def near_matches(found: DataFrame, slop: int = 5) -> DataFrame:
    """Items (doc, item) of which two rare terms lie as far apart in the document as in the item, give or take `slop`."""
    terms = found.groupBy("doc", "item").agg(F.array_sort(F.collect_set(F.struct("shift", "at"))).alias("terms"))
    close = F.expr(f"size(filter(terms, (t, i) -> i > 0 and t.at <> terms[i - 1].at and t.shift - terms[i - 1].shift <= {slop})) > 0")
    return terms.where(close).select("doc", "item")


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Documents with the places of all benchmark passages of `width` words.

    Returns doc_id, text, n_words and `hits`: first word, end and item_id, sorted. An item of fewer words is one
    passage; an item without words has none. Item_ids are text, and null is allowed. Null and empty texts
    have no words. Repeated rows and null doc_ids keep their rows. Other columns are ignored.
    """
    words = split_terms(F.col("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0).distinct()
    items = _small(items.withColumn("item", F.xxhash64("item_id", "words")))
    index = build_index(docs, items.select(F.explode("words").alias("term")).distinct())
    found = look_up(index, choose_rarest(items, index, width))
    aligned = found.groupBy("doc", "item", "shift").agg(F.count_distinct("at").alias("n"))
    aligned = aligned.join(items, "item").where(F.col("n") >= F.least(F.lit(RAREST), F.size("words")))
    by_doc = aligned.groupBy("doc").agg(F.collect_list(F.struct("shift", "item_id", "words")).alias("_aligned"))
    joined = _keyed(docs).join(by_doc, "doc", "left").withColumn("_words", words)
    hits = F.expr(f"""array_sort(flatten(transform(coalesce(_aligned, array()), c -> transform(
        filter(sequence(0, greatest(size(c.words) - {width}, 0)),
            i -> c.shift + i >= 0 and slice(_words, c.shift + i + 1, {width}) = slice(c.words, i + 1, {width})
              or size(c.words) < {width} and c.shift >= 0 and slice(_words, c.shift + 1, size(c.words)) = c.words),
        i -> struct(c.shift + i as first, c.shift + i + least({width}, size(c.words)) as end, c.item_id as item_id)))))""")
    return joined.select("doc_id", "text", F.size("_words").cast("long").alias("n_words"), hits.alias("hits"))


def judge(found: DataFrame) -> DataFrame:
    """Add n_hit, the words inside any passage, the sorted `items`, and `contaminated`: a twentieth or more is hit."""
    covered = F.expr("""aggregate(hits, struct(0 as at, 0L as n),
        (s, h) -> struct(greatest(s.at, h.end) as at, s.n + greatest(h.end - greatest(s.at, h.first), 0) as n), s -> s.n)""")
    found = found.withColumn("n_hit", covered).withColumn("items", F.array_sort(F.array_distinct(F.filter("hits.item_id", F.isnotnull))))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, of how many items, and the verdict."""
    found = judge(find_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, "contaminated")
