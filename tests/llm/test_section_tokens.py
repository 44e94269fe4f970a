import os
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from flowgate.llm.section_tokens import VOCABULARY, count_section_tokens
from flowgate.llm.word_tokens import read_vocabulary
from tests.llm.texts import ODD, frame, passages


def test_counts_add_up_and_follow_first_characters(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    vocabulary = read_vocabulary(None, VOCABULARY)
    library = Tokenizer.from_str(vocabulary)
    texts = list(enumerate([*ODD, *("\n".join(passages(i, 4, 6)) for i in range(20)), "\n\n\na\n\n 🙂é\n"]))
    rows = defaultdict(list)
    for r in count_section_tokens(frame(spark, texts), vocabulary, ("source", "text")).collect():
        rows[r.doc_id].append(r)
    for doc_id, text in texts:
        whole = "a" + (text or "")
        starts = [first for first, _ in library.encode(whole, add_special_tokens=False).offsets]
        assert sum(r.n_tokens for r in rows[doc_id]) == len(starts)
        assert all(r.n_tokens == sum(r.first <= s < r.end for s in starts) for r in rows[doc_id]), text
        assert "".join(whole[r.first : r.end] for r in sorted(rows[doc_id], key=lambda r: (r.first, r.end))) == whole
    assert count_section_tokens(frame(spark, []), vocabulary).count() == 0
    assert count_section_tokens(frame(spark, [(None, "a"), (1, "a"), (1, "a")]), vocabulary).count() == 3
