import random
import re
from collections import Counter

from pyspark.sql import functions as F

from flowgate.llm.text_quality import QualityRule, cascade, measure_texts, order_rules, rules
from tests.llm.texts import ODD, frame, passages


def brute_force(text):
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered)


def test_measures_match_brute_force(spark):
    rng = random.Random(2)
    lines = [*passages(3, 8, 7), "#$ | 🙂", "", "  ", "a\x1cb"]
    texts = list(enumerate([*ODD, *ODD, *("\n".join(rng.choices(lines, k=rng.randrange(1, 30))) for _ in range(80))]))
    found = {r.doc_id: r for r in measure_texts(frame(spark, texts)).collect()}
    for doc_id, text in texts:
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == brute_force(text), text
    assert measure_texts(frame(spark, [])).count() == 0


def test_cascade_rejects_what_any_rule_rejects_and_tries_the_best_rule_first(spark):
    df = spark.range(100)
    few, many = QualityRule("few", F.col("id") < 1), QualityRule("many", F.col("id") >= 5)
    assert order_rules(df, (few, many))[0] == many
    never = QualityRule("never reached", F.when(F.col("id") >= 5, F.raise_error(F.lit("evaluated"))).cast("boolean"))
    assert cascade(df, [many, few, never]).where("kept").count() == 4
    assert len(rules()) == 5 and cascade(df, []).where("kept").count() == 100
