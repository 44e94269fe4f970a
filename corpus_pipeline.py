"""Turn raw documents into tokens for training: the stages in order, each applied to what the last one kept.

Every stage but the last returns the columns of `documents`. Each result is written to the cluster's shared
folder and read back before the next stage starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.llm.blocks import documents, saved
from flowgate.llm.contamination import find_passages, judge
from flowgate.llm.importance import classify
from flowgate.llm.near_duplicates import group_near_duplicates
from flowgate.llm.secrets import find_secrets, redact
from flowgate.llm.word_tokens import decode, encode, read_vocabulary

#: Least similarity of near copies, of which one stays in the corpus.
NEAR_COPY = 0.8


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose doc_id isn't in `dropped`; those without a doc_id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_unwanted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic and poor texts, as models of the labelled documents tell them."""
    return classify(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).where("wanted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return _without(docs, group_near_duplicates(docs, NEAR_COPY).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, judge(find_passages(docs, benchmark)).where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mark, and count the characters anew."""
    found, _ = find_secrets(docs)
    changed = F.size("secrets") > 0
    clean = redact(found.withColumn("changed", changed))
    n_chars = F.when(F.col("changed"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", n_chars).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the text they decode to."""
    vocabulary = read_vocabulary()
    # Saved in between, so that no executor encodes and decodes at once.
    return decode(saved(encode(docs, vocabulary)), vocabulary)


STAGES = [
    ("quality classifier", drop_unwanted),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
