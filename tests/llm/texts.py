"""Small made-up documents with odd rows, shared by the tests of this folder."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, bucket string"


def frame(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with null columns and with extra columns whose names could clash with an operator's own."""
    rows = [(i, t, None, "a", None if t is None else len(t), "x", None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def passages(seed: int, count: int, words: int) -> list[str]:
    """Random passages over a small vocabulary of mixed case, with punctuation and non-ASCII letters."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in ("the", "Of", "é", "über", "x1", "QA") for b in ("", "n", ".", "ing", "Ö", " z")]
    return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(count)]


ODD = [None, "", " \n\t ", "one", "One", "a b c d", "a  b\tc\nd", " ", "ÉCOLE école", "x" * 5000, "word " * 3000]
