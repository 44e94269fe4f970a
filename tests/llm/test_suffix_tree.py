import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from flowgate.llm.blocks import SHUFFLE_CLEANUP
from flowgate.llm.suffix_tree import score_texts
from flowgate.workspace import shared_root
from tests.llm.texts import ODD, frame, passages

LEAST, DIVERGENCE = 8, 0.05


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*(w for w in re.split("[\x20\x09-\x0d]+", lowered) if w), None]


def brute_force(texts, depth):
    counts = Counter()
    for i, text in texts:
        if i % 3:
            words = tokens(text)
            counts.update(tuple(words[at - n : at + 1]) for n in range(depth + 1) for at in range(n, len(words)))
    total, vocabulary = sum(c for k, c in counts.items() if len(k) == 1), sum(len(k) == 1 for k in counts)
    following = {}
    for key, count in counts.items():
        if len(key) > 1:
            following.setdefault(key[:-1], {})[key[-1]] = count
    states = {}
    for context, after in following.items():
        n = sum(after.values())
        shorter = following[context[1:]] if len(context) > 1 else {k[0]: c for k, c in counts.items() if len(k) == 1}
        gain = sum(c / n * math.log(c / n / (shorter[w] / sum(shorter.values()))) for w, c in after.items())
        if n >= LEAST and gain >= DIVERGENCE:
            states[context] = n, len(after)
    out = {}
    for i, text in texts:
        words, base, score = tokens(text), 0, 0
        for at, word in enumerate(words):
            chance = (counts[(word,)] + 1) / (total + vocabulary + 1)
            base += math.log10(chance)
            for n in range(1, min(depth, at) + 1):
                context = tuple(words[at - n : at])
                if context in states:
                    seen, kinds = states[context]
                    chance = (counts[(*context, word)] + kinds * chance) / (seen + kinds)
            score += math.log10(chance)
        out[i] = len(words), sum(counts[(w,)] > 0 for w in words), total, base, score
    return out


@pytest.mark.parametrize("depth", [1, 3])
def test_matches_brute_force(spark, depth):
    rng = random.Random(5)
    shared = passages(9, 4, 12)
    texts = list(enumerate([*ODD, *(" ".join([*rng.choices(shared, k=2), *passages(i, 1, 20)]) for i in range(80))]))
    found = score_texts(frame(spark, texts), F.col("doc_id") % 3 == 0, depth, LEAST, DIVERGENCE).collect()
    expected = brute_force(texts, depth)
    assert len(found) == len(texts)
    for row in found:
        *whole, base, score = expected[row.doc_id]
        assert [row.n_tokens, row.n_known, row.train_tokens] == whole and row.held_out == (row.doc_id % 3 == 0)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and math.isclose(row.score, score, rel_tol=1e-9)


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    rng = random.Random(6)
    after = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}
    texts = []
    for i in range(90):
        words = ["a"]
        while len(words) < 50:
            words.append(rng.choice(after[words[-1]]))
        texts.append((i, " ".join(words)))
    rows = score_texts(frame(spark, texts), F.col("doc_id") % 3 == 0).where("held_out").collect()
    assert all(r.score > r.base_score + 5 for r in rows)


def test_contexts_stay_states_in_a_larger_corpus(spark):
    """"left right" occurs 30 times, however many other words there are."""
    pairs = [(i, "left right") for i in range(31)]
    others = [(i, " ".join(f"w{i}x{j}" for j in range(4000))) for i in range(100, 150)]
    row, = score_texts(frame(spark, pairs + others), F.col("doc_id") == 0).where("held_out").collect()
    assert row.score > row.base_score + 5


def test_no_documents_and_nothing_to_learn_from(spark):
    assert score_texts(frame(spark, []), F.lit(False)).count() == 0
    row, = score_texts(frame(spark, [(None, "a b")]), F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)


def test_no_step_stores_more_than_the_texts(spark):
    """Counts of every token would take more room than the texts. The words are made up."""
    rng = random.Random(7)
    texts = [(i, " ".join(f"w{min(rng.randrange(1, 4000), rng.randrange(1, 4000))}" for _ in range(3000))) for i in range(60)]
    cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    folder = Path(shared_root(spark).removeprefix("file:")) / "flowgate"
    earlier = set(folder.glob("corpus-*"))
    score_texts(frame(spark, texts), F.col("doc_id") % 3 == 0)
    stored = [sum(f.stat().st_size for f in new.glob("*.parquet")) for new in set(folder.glob("corpus-*")) - earlier]
    assert max(stored) < 1.3 * len(zstandard.compress("".join(text for _, text in texts).encode()))
    assert spark.conf.get(SHUFFLE_CLEANUP) == cleanup
