import random
import re

import pytest

from flowgate.llm import contamination
from flowgate.llm.contamination import build_index, choose_rarest, find_passages, judge, look_up, near_matches, split_terms
from tests.llm.texts import ODD, frame, passages


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = terms(text), set(), set()
    for item_id, item in items:
        item = terms(item)
        width = min(13, len(item))
        for window in {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} if item else ():
            for at in range(len(words) - width + 1):
                if tuple(words[at : at + width]) == window:
                    hit.update(range(at, at + width))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("broadcast_rows", [contamination.BROADCAST_ROWS, 0])
def test_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(contamination, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(7)
    items = [*enumerate([*passages(11, 6, 25), "the the the the the the the the the the the the the the", "Short item, É!", "", None, "!!"]), (3, "other text of three"), (10, "ÉCOLE")]
    shared = [t for _, t in items if t]
    texts = [" ".join([*passages(i, 1, rng.choice([3, 200])), rng.choice(shared), *rng.choice(shared).split()[3:18], *passages(i + 99, 1, 9)]) for i in range(60)]
    texts = list(enumerate([*ODD, *ODD, *texts, "the " * 40, "short-ITEM é"]))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in judge(find_passages(frame(spark, texts), benchmark)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        r = found[doc_id]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == brute_force(text, items), text


def test_near_matches_allow_for_inserted_words(spark):
    docs = frame(spark, [(1, "alpha one beta two gamma"), (2, "alpha one big beta two gamma"), (3, "gamma " + "x " * 30 + "alpha")])
    items = spark.createDataFrame([(1, "alpha one beta two gamma")], "item long, text string").select("item", split_terms("text").alias("words"))
    index = build_index(docs, items.selectExpr("explode(words) as term"))
    assert near_matches(look_up(index, choose_rarest(items, index)), 2).count() == 2


def test_no_documents_no_benchmark_and_repeated_rows(spark):
    benchmark = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b")], "item_id long, text string")
    assert judge(find_passages(frame(spark, []), benchmark)).count() == 0
    assert judge(find_passages(frame(spark, [(1, "a")]), benchmark.limit(0))).first().n_hit == 0
    found = judge(find_passages(frame(spark, [(2, "x a b c"), (2, "x a b c"), (None, "a b c")]), benchmark)).collect()
    assert sorted((r.n_words, r.n_hit, tuple(r["items"])) for r in found) == [(3, 3, ("1",)), (4, 3, ("1",)), (4, 3, ("1",))]
