import random
import re
from string import ascii_lowercase, ascii_uppercase

from flowgate.llm.license_rules import MENTION, signatures
from flowgate.llm.licenses import find_licenses, license_report
from tests.llm.texts import ODD, frame

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
    "Released under the MIT License.": {"mit"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
    "GNU Lesser General Public License, version 3": {"gpl", "lgpl-3.0"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "// SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2.0"},
    "see https://www.mozilla.org/en-US/MPL/2.0/": {"mpl-2.0"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": {"mit"},
    "Apache and MIT are names. The license is elsewhere.": set(),
    "Smith licensed a general store to the public.": set(),
}


def words_of(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, rules):
    """All rules on all texts; then every match against every other."""
    line = " ".join(words_of(text))
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", line):
            first = line[: m.start()].count(" ")
            found.append((first, first + m[0].count(" ") + 1, rule.rank, rule.label, order))

    def inside(a, b):
        if a is b or not (b[0] <= a[0] and a[1] <= b[1]):
            return False
        return b[2] < a[2] or b[2] == a[2] and (b[1] - b[0] > a[1] - a[0] or (b[1] - b[0] == a[1] - a[0] and b[4] < a[4]))

    return sorted(a[:4] for a in found if a[2] == MENTION or not any(inside(a, b) for b in found))


def texts():
    """Random texts made of pieces of notices, so that matches touch, repeat and overlap."""
    rng = random.Random(8)
    parts = " ".join(NOTICES).split() + ["GNU", "general public license", "MIT license", "\n", "é", "v2", "2.0", "LGPL", "creative commons"]
    made = []
    for _ in range(250):
        at = rng.randrange(len(parts))
        made.append(" ".join(parts[at : at + rng.randrange(30)] + rng.choices(parts, k=rng.randrange(40))))
    return [*ODD, *NOTICES, *made, *ODD]


def test_matches_brute_force(spark):
    rows = list(enumerate(texts()))
    found = find_licenses(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = dict(rows)[row.doc_id]
        assert row.n_words == len(words_of(text)) and row.block == "x"
        assert sorted(tuple(p) for p in row.licenses) == brute_force(text, signatures()), text


def test_report(spark, tmp_path):
    rows = list(enumerate(texts()))
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for row in license_report(spark, str(tmp_path)).collect():
        text = dict(rows)[row.doc_id]
        words = words_of(text)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(filter(None, row.labels.split(",")))
        if text in NOTICES:
            assert set(filter(None, row.labels.split(","))) == NOTICES[text], text
        assert (row.score > 0) == bool(row.labels) and 0 <= row.score <= 1


def test_a_text_of_nothing_but_mentions_ends(spark):
    found = find_licenses(frame(spark, [(1, "MIT License, " * 30_000)])).first()
    assert len(found.licenses) == 60_000
    assert find_licenses(frame(spark, [])).count() == 0
    assert find_licenses(frame(spark, [(1, "MIT License"), (None, None)]), ()).selectExpr("size(licenses) as n").distinct().first().n == 0


def test_every_pattern_needs_its_keyword():
    for rule in signatures():
        outer = re.sub(r"\([^()]*\)", "#", re.sub(r"\([^()]*\)", "#", re.sub(r"\([^()]*\)", "#", rule.pattern)))
        assert all(re.search(rf"(?<![a-z0-9]){rule.keyword}(?![a-z0-9])", part) for part in outer.split("|")), rule
