import hashlib
import re

from flowgate.llm.fill_middle import fill_middle_report, rearrange, restore
from tests.llm.texts import ODD, frame, passages

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKED = ["a <P> b c", "<S>", "x <M", "< P> <", "<", " a ", "a\n\n", "🙂 é z <S", "b\x1c c"]


def brute_force(doc_id, text):
    """(n, form, prefix, middle, output) by joining strings."""
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_joined_strings_and_restores_every_text(spark):
    texts = list(enumerate([*ODD, *MARKED, *MARKED, *MARKED, *passages(5, 400, 12), *ODD]))
    rows = restore(rearrange(frame(spark, texts))).collect()
    forms = set()
    assert len(rows) == len(texts) and all(r.block == "x" for r in rows)
    for row in rows:
        text = dict(texts)[row.doc_id]
        assert tuple(row.arranged) == brute_force(row.doc_id, text), text
        assert row.restored == (text or "")
        forms.add(row.arranged.form)
    assert forms == {"plain", "psm", "spm"}


def test_rates_and_odd_rows(spark):
    docs = frame(spark, [(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (8, None)])
    rows = rearrange(docs, rate=100, suffix_first=0).select("doc_id", "arranged.*").collect()
    assert sorted(r.form for r in rows) == ["plain", "psm", "psm", "psm"]
    assert len({r.output for r in rows if r.doc_id is None}) == 1
    assert rearrange(rearrange(docs)).columns == [*docs.columns, "arranged"]
    assert restore(rearrange(frame(spark, []))).count() == 0


def test_report(spark, tmp_path):
    texts = list(enumerate(["", None, *passages(6, 60, 9)]))
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in fill_middle_report(spark, str(tmp_path)).collect():
        *numbers, output = brute_force(row.doc_id, dict(texts)[row.doc_id])
        assert [row.n, row.form, row.prefix_chars, row.middle_chars] == numbers
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((dict(texts)[row.doc_id] or "").encode()).hexdigest()
