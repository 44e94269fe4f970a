import random
import re

import pytest

import corpus_pipeline
from flowgate.llm.components import connected_components
from flowgate.llm.near_duplicates import group_near_duplicates, limits_for
from tests.llm.texts import ODD, frame, passages


def roots(edges, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[\x20\x09-\x0d]+", lowered) if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(1)
    edges = [*((i, i + 1) for i in range(60)), *((100, i) for i in range(101, 140)), *((rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)), (7, 7)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == roots(edges, nodes) and len(found) == len(nodes)


@pytest.mark.parametrize("percent", [85, 80, 60])
def test_matches_brute_force(spark, percent):
    rng = random.Random(12)
    texts = [*ODD, *ODD]
    for seed in range(12):
        words = passages(seed, 1, 150)[0].split(" ")
        for _ in range(8):
            texts.append(" ".join(words))
            for _ in range(rng.choice([1, 2])):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
    texts = list(enumerate(texts))
    rng.shuffle(texts)
    sets = {i: shingles(t) for i, t in texts}
    edges = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = roots(edges, sets)
    found = group_near_duplicates(frame(spark, texts), percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_corpus_keeps_one_of_two_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(94)]
    docs = frame(spark, [(1, " ".join(words)), (2, " ".join([*words[:84], *(f"new{i}" for i in range(10))]))])
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]
    assert group_near_duplicates(docs).where("kept").count() == 2


def test_pairs_just_similar_enough_rarely_share_no_band():
    for percent in range(50, 100):
        limits = limits_for(percent / 100)
        assert (1 - (percent / 100) ** 5) ** limits.bands <= 5e-7
    with pytest.raises(ValueError, match="similarity"):
        limits_for(0)


def test_no_documents_and_null_ids(spark):
    assert group_near_duplicates(frame(spark, [])).count() == 0
    found = group_near_duplicates(frame(spark, [(None, "a b"), (2, "a b"), (None, None), (4, "")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 2, False), (2, 2, True), (4, 4, True)]
