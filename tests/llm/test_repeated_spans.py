import random
import re

from flowgate.llm.repeated_spans import remove_repeated_spans
from tests.llm.texts import ODD, frame, passages


def brute_force(texts, width):
    words = {i: [w for w in re.split("[\x20\x09-\x0d]+", t or "") if w] for i, t in texts}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][at : at + width]), i)
    out = {}
    for i, own in words.items():
        gone = {p for at in range(len(own) - width + 1) if first[tuple(own[at : at + width])] < i for p in range(at, at + width)}
        out[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    shared = passages(1, 6, 30)
    texts = list(enumerate([*ODD, *ODD, *(" ".join(rng.sample([*shared, *passages(i, 3, 9)], 4)) for i in range(60))]))
    found = remove_repeated_spans(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == brute_force(texts, 13)
    for row in found:
        covered = {p for s in row.spans for p in range(s.first, s.last + 1)}
        assert len(covered) == row.n_removed and all(s.source < row.doc_id for s in row.spans)


def test_no_documents_null_ids_and_repeated_rows(spark):
    text = passages(5, 1, 20)[0]
    assert remove_repeated_spans(frame(spark, [])).count() == 0
    found = remove_repeated_spans(frame(spark, [(4, text), (4, text), (None, text), (None, None)])).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed) for r in found) == [(-1, 0, 0), (-1, 20, 20), (4, 20, 0), (4, 20, 0)]
